"""Small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from footfall.llm.tables import DOCUMENTS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "é É ß\u00a0x\u2003y\u0085z 🙂 漢字 ١٢٣",
    "nul\x00inside and\x1fa separator",
    "it's they'RE 'll ''s  x\n\n\ny <|endoftext|> a\n\n<|endoftext|>'s end  ",
    "line\nline\n\nline\r\n \n \nline",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row id no_id kept component_id n_shingles n_words score counts limits part version lane hub"
    " segment slot start kinds held_out section rank size title odd.name"
).split()


def generate_text(seed, n_words, words_per_line=12):
    rng = random.Random(seed)
    syllables = "an be cor di el fu gra hin jo ka lum mer".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line) for line in lines)


# Long enough to span multiple chunks, blocks and token runs.
LONG_TEXT = generate_text("long", 330_000)


def create_documents_df(spark, rows, n_partitions=3):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    full_rows = [
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS.schema).coalesce(n_partitions)


def make_edge_case_rows():
    """Return rows with edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, LONG_TEXT),
        (60, generate_text(1, 40)),
        (60, generate_text(1, 40)),
    ]
    return rows + [
        (70, generate_text(2, 30)),
        (70, generate_text(3, 35)),
        (None, generate_text(4, 25)),
        (None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def fetch_sorted_sql_rows(data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return sorted(connection.sql(query).fetchall())


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))

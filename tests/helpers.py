"""Helpers for building small test tables and comparing results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.sources import tables

TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(path: Path, table: tables.Table, rows) -> None:
    """Write tuples to a Parquet file. Timestamps are given as epoch microseconds."""
    columns = [column.split() for column in table.schema.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path, row_group_size=10_000)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write every table to a data directory. Tables that are not supplied are written empty."""
    for name, table in TABLES.items():
        write_rows(folder / f"{name}.parquet", table, rows_by_table.get(name, []))
    return str(folder)


def make_visit(user, event_ms, received_ms=0):
    return user, None if event_ms is None else event_ms * 1000, received_ms * 1000


def records(lines, first_offset=0):
    """Build one topic record per line, all in a single partition."""
    return [
        (offset, 0, None, line, 0) for offset, line in enumerate(lines, first_offset)
    ]


def append_and_run(job, table, rows):
    """Add a file to a job's input, and run the job from its checkpoint until it has caught up."""
    input_dir = job.folder / "inbox"
    write_rows(Path(input_dir.path, f"{len(input_dir.names())}.parquet"), table, rows)
    return job.run(table.stream(input_dir))


def create_clicks_df(spark, clicks, user_type="bigint"):
    return spark.createDataFrame(clicks, f"user_id {user_type}, event_ms bigint")


def check_concurrently(spark, check, cases) -> None:
    """Run ``check(session, case)`` for all cases concurrently, as each mostly waits on query planning."""

    def run_case(case):
        try:
            check(spark.newSession(), case)
        except BaseException as error:
            error.add_note(f"in the case {case}")
            raise

    with ThreadPoolExecutor(len(cases)) as pool:
        list(pool.map(run_case, cases))


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return table_to_tuples(run_sql(data_dir, query))


def _sort_key(row):
    return [
        (value is None, f"{value:.6e}" if isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    return sorted(
        table_to_tuples(df.select(*columns or ["*"]).toArrow()), key=_sort_key
    )


def assert_matches_sql(df, data_dir: str, query: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    if pa.float64() not in actual.schema.types:
        assert Counter(table_to_tuples(actual)) == Counter(table_to_tuples(expected))
        return
    expected_approx = [
        tuple(
            pytest.approx(v, rel=1e-13, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in sorted(table_to_tuples(expected), key=_sort_key)
    ]
    assert sorted(table_to_tuples(actual), key=_sort_key) == expected_approx

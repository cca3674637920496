"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last return the ``documents``
schema. Extra input columns are dropped, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.decontamination import drop_contaminated
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.packing import build_boundary_records, pack_documents
from footfall.llm.pseudonyms import get_session_secret, with_pseudonyms
from footfall.llm.quality import drop_low_quality
from footfall.llm.tables import BENCHMARK, DOCUMENTS
from footfall.session import build_session
from footfall.storage.scratch import create_scratch_folder, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the row-level quality rules, including null and empty texts."""
    return drop_low_quality(docs.select(*COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a similarity threshold of 0.8, keeping the lowest id in each cluster.

    Rows with no words or no id are always kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, along with any rows that share their id."""
    return drop_contaminated(docs.select(*COLUMNS), BENCHMARK.read(spark, sf_dir))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows and the length of each text."""
    return with_pseudonyms(docs.select(*COLUMNS), get_session_secret(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into sequence segments. A null text yields only the end token."""
    return build_boundary_records(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(folder.path)
        if previous_folder is not None:
            previous_folder.remove()
        docs = folder.read(result.schema)
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Helpers for running vectorized code inside Spark tasks, on chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.arrays import slice_by_weight
from footfall.storage.scratch import materialize
from footfall.storage.shipping import ship_package

# Output columns in schema order: Arrow arrays, numpy arrays or lists.
Columns = Sequence[pa.Array | np.ndarray | Sequence]

CHUNK_BYTES = 2 * 2**20
_BYTES_PER_ROW = 256

# Each batch is held off-heap by both the executor and its Python worker.
_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = CHUNK_BYTES * 7 // 8

# By default Parquet checks its buffer sizes only every 100 rows, too rarely for large values.
_LARGE_VALUE_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
    "parquet.enable.dictionary": "false",
}


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size, unless already configured.

    Evaluation is lazy, so the setting cannot be restored here. It does not affect results.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_OPTION, None) is None:
        spark.conf.set(_BATCH_OPTION, _BATCH_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Return ``column`` as ``text``, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias("text")


def materialize_large_values(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with large values, using small row groups to limit task memory."""
    return materialize(df, _LARGE_VALUE_OPTIONS)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW
        for row_slice in slice_by_weight(sizes, chunk_bytes):
            yield batch[row_slice]


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream the batches of each partition through ``func``."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batches):
            yield _to_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``, which must have a non-null ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must bound the group size."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group):
        columns = func(pa.concat_batches(group.to_batches()))
        return pa.Table.from_batches([_to_batch(columns, arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)

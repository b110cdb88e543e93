"""Helpers for running vectorized Arrow and NumPy kernels on a text column in small blocks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tonearm.operators.columns import with_computed

# Small enough that a block's intermediate arrays fit in the CPU cache.
BLOCK_BYTES = 256 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 * 1024**2

Columns = dict[str, np.ndarray | pa.Array]


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _MAX_BATCH_BYTES)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split ``texts`` into contiguous slices, each at most ``block_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*block_starts, len(texts)]))


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a kernel that returns one value per text in a block."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_block_slices(texts, block_bytes):
                yield kernel(texts[block])

    limit_batch_bytes(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each row with plain Python values."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    limit_batch_bytes(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def flat_map_texts(
    df: DataFrame,
    kernel: Callable[[pa.Array], tuple[np.ndarray, Columns]],
    new_columns_ddl: str,
) -> DataFrame:
    """Map each ``text`` to zero or more rows, passing the other columns through.

    For a block of texts, the kernel returns each output row's source index and the new columns.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_names = [name for name in batch.column_names if name != "text"]
            for block in iter_block_slices(batch["text"]):
                source_indices, new_columns = kernel(batch["text"][block])
                if len(source_indices):
                    passthrough_columns = {
                        name: batch[name][block].take(source_indices)
                        for name in passthrough_names
                    }
                    yield pa.record_batch(passthrough_columns | new_columns)

    limit_batch_bytes(df.sparkSession)
    passthrough_fields = [f"{name} {dtype}" for name, dtype in df.drop("text").dtypes]
    return df.mapInArrow(apply, ", ".join([*passthrough_fields, new_columns_ddl]))


def to_struct_array(columns: Columns) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    computed_df = with_computed(df, temp_col, struct_col)
    field_names = computed_df.schema[temp_col].dataType.names
    return computed_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def row_key() -> Column:
    """Build a key that identifies a row even if its ``doc_id`` is null or has several texts."""
    return F.struct("doc_id", F.hash("text").alias("version"))


def join_by_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to ``results``, which must have one row per `row_key`, stored in ``key``."""
    join_key = unique_column_name(docs, "key")
    results = results.withColumnRenamed("key", join_key)
    return docs.join(results, row_key() == F.col(join_key), how).drop(join_key)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow side that grows with the corpus and can't be broadcast.

    Each task builds a hash table from its partition, so the wide side doesn't need sorting.
    """
    return df.hint("shuffle_hash")

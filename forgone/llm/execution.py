"""Run vectorised text functions on the executors in batches of a few megabytes."""

import threading
import weakref
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgone.sources.task_files import ship_package

Columns = Mapping[str, pa.Array | np.ndarray | list]

_SLICE_BYTES = 2 * 2**20
_ROW_BYTES = 64
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_users = weakref.WeakKeyDictionary()
_cleanup_lock = threading.Lock()


def sanitised_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns`` with the field order and types of ``schema``."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose ``sizes`` sum to at most ``limit``. A larger row gets its own slice.

    Unused memory is released after each slice. Arrow's allocator would otherwise retain it, even
    while the worker is idle.
    """
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = consumed = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(cumulative_sizes, consumed + limit, "right")), start + 1
        )
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()
        start, consumed = stop, cumulative_sizes[stop - 1]


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of a few megabytes of text each, using :func:`slice_by_size`."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, _SLICE_BYTES)


def with_text_columns(
    docs: DataFrame, compute: Callable[..., Columns], schema: str, *arguments: Column
) -> DataFrame:
    """Add the columns in ``schema`` by running ``compute(texts, *arguments)`` in an Arrow UDF.

    ``compute`` must return one value per text in each column. Only the text and the ``arguments``
    are sent from the JVM to Python.
    """
    ship_package(docs.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_texts(batch.field(0)):
                yield to_record_batch(
                    compute(*batch[rows].flatten()), arrow_schema
                ).to_struct_array()

    # A deterministic UDF would be evaluated twice when a filter on its result is pushed down.
    nondeterministic_udf = process_batches.asNondeterministic()
    temp_column = unique_column_name(docs, "computed")
    return (
        docs.withColumn(
            temp_column, nondeterministic_udf(F.struct(sanitised_text(), *arguments))
        )
        .withColumns({field: F.col(temp_column)[field] for field in arrow_schema.names})
        .drop(temp_column)
    )


def flat_map_texts(
    docs: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *arguments: Column | str,
) -> DataFrame:
    """Apply ``compute(texts, *arguments)`` to batches of ``docs``, producing any number of rows."""
    ship_package(docs.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch.column(0)):
                yield to_record_batch(compute(*batch[rows].columns), arrow_schema)

    return docs.select(sanitised_text().alias("text"), *arguments).mapInArrow(
        process_batches, schema
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to partition their work."""
    return docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when it ends, instead of at garbage collection.

    Intended for queries that end in a checkpoint, whose shuffle output is never read again. The
    setting is session-wide, so it is reference-counted across threads and restored on the last exit.
    Other concurrent queries return the same results, but may have to recompute a shuffle.
    """
    with _cleanup_lock:
        ref_count, original_value = _cleanup_users.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP),
        )
        _cleanup_users[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            ref_count, original_value = _cleanup_users.pop(spark)
            if ref_count > 1:
                _cleanup_users[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_value)

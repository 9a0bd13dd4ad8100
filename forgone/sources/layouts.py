"""Physical table layouts that enable data skipping and shuffle-free joins."""

import itertools
import math
import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import itemgetter
from typing import Any, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Parquet keeps min/max statistics per page and row group, and skips those that can't match.
_MIN_ROWS_PER_PAGE = 2**8
_MAX_ROWS_PER_PAGE = 2**12
_PAGES_PER_TABLE = 2**10
_ROWS_PER_ROW_GROUP = 2**17
_ROWS_PER_RANGE = 2**18
_MAX_KEYS = 10_000
_MAX_PUSHED_RANGES = 128

_registered_tables: set[str] = set()
_catalog_lock = threading.Lock()


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a table. The default is unpartitioned, unbucketed and unsorted.

    - ``partition_by``: a non-null integer column. Each value gets a partition directory, which
      filters can prune and updates can overwrite independently.
    - ``bucket_by``: a key that is hashed into ``n_buckets`` sorted files. Identically bucketed
      tables join on it without a shuffle.
    - ``cluster_by``: columns that rows are sorted by across files. The first enables file
      skipping, and the others spread its skewed values over several files.
    - ``sort_by``: a sort key within each file. It enables page skipping without a shuffle.
    - ``rows_per_page``: the page size, which is the minimum a point lookup reads of a sorted file.
    """

    partition_by: str | None = None
    bucket_by: str | None = None
    n_buckets: int = 0
    cluster_by: Sequence[str] = ()
    sort_by: str | None = None
    rows_per_page: int = _MIN_ROWS_PER_PAGE

    def sized_for(self, n_rows: int) -> Self:
        """Return a copy with the page size scaled to a small fraction of the estimated ``n_rows``.

        Larger pages compress better and are faster to write and scan.
        """
        scaled_page_rows = max(n_rows // _PAGES_PER_TABLE, _MIN_ROWS_PER_PAGE)
        return replace(self, rows_per_page=min(scaled_page_rows, _MAX_ROWS_PER_PAGE))

    def in_ranges(self, df: DataFrame, n_rows: int = 0) -> DataFrame:
        """Range-partition ``df`` by ``cluster_by``, sizing partitions by the estimated ``n_rows``.

        Spark would size them by compressed bytes, which is a poor estimate of sort memory.
        """
        n_partitions = math.ceil(n_rows / _ROWS_PER_RANGE)
        if n_partitions > df.sparkSession.sparkContext.defaultParallelism:
            return df.repartitionByRange(n_partitions, *self.cluster_by)
        return df.repartitionByRange(*self.cluster_by)

    def writer(self, df: DataFrame, is_clustered: bool = False) -> DataFrameWriter:
        """Return a writer for ``df`` configured with this layout, to pass to :meth:`save`."""
        parquet_opts = {
            "parquet.page.row.count.limit": self.rows_per_page,
            "parquet.block.row.count.limit": _ROWS_PER_ROW_GROUP,
        }
        if self.bucket_by:
            writer = df.repartition(self.n_buckets, self.bucket_by).write.options(
                **parquet_opts
            )
            writer = writer.bucketBy(self.n_buckets, self.bucket_by).sortBy(
                self.bucket_by
            )
        elif is_clustered:
            writer = df.write.options(**parquet_opts)
        elif self.cluster_by:
            sorted_df = self.in_ranges(df).sortWithinPartitions(*self.cluster_by)
            writer = sorted_df.write.options(**parquet_opts)
        elif self.sort_by:
            sorted_df = df.sortWithinPartitions(
                *filter(None, (self.partition_by, self.sort_by))
            )
            writer = sorted_df.write.options(**parquet_opts)
        else:
            writer = df.write
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def survives_upserts_by(self, key: Sequence[str]) -> bool:
        """Return whether upserts on ``key`` keep all versions of a row in one bucket or range.

        An empty key means append-only writes.
        """
        if self.bucket_by:
            return self.bucket_by in key and not self.partition_by
        return not (self.cluster_by and key) or self.cluster_by[0] in key

    def save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write to a new ``path``."""
        if not self.bucket_by:
            writer.save(path)
            return
        # Bucketed writes require a catalog table. Dropping an external table keeps its files.
        name = f"forgone_writing_{uuid.uuid4().hex}"
        writer.saveAsTable(name, path=path)
        spark.sql(f"DROP TABLE {name}")

    def read_buckets(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        path: str,
        partition_by: Sequence[str],
        partitions: Mapping[tuple[int, ...], str],
    ) -> DataFrame:
        """Read files as external table ``name``, as Spark needs the catalog for bucket metadata."""
        columns = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        partitioning = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        template = ", ".join(f"{column} = {{}}" for column in partition_by)
        partition_specs = " ".join(
            f"PARTITION ({template.format(*values)}) LOCATION {_quote_sql_string(location)}"
            for values, location in partitions.items()
        )
        with _catalog_lock:
            if name not in _registered_tables or not spark.catalog.tableExists(name):
                spark.sql(
                    f"""CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partitioning}
                    CLUSTERED BY ({self.bucket_by}) SORTED BY ({self.bucket_by})
                    INTO {self.n_buckets} BUCKETS LOCATION {_quote_sql_string(path)}"""
                )
                if partition_specs:
                    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
                _registered_tables.add(name)
        return spark.table(name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class KeyRanges:
    """Sorted, inclusive ranges of ``column`` that cover all requested keys, and possibly others."""

    column: str
    bounds: Sequence[tuple[Any, Any]]

    @classmethod
    def of_values(cls, column: str, values: Iterable[Any]) -> Self:
        """Create one range for each distinct value in ``values``."""
        return cls(column, [(value, value) for value in sorted(set(values))])

    @classmethod
    def covering(cls, rows: DataFrame, column: str) -> Self:
        """Create one range per key in ``rows``, or a single min/max range if there are too many."""
        values = [
            value for (value,) in rows.select(column).dropna().take(_MAX_KEYS + 1)
        ]
        if len(values) <= _MAX_KEYS:
            return cls.of_values(column, values)
        return cls(column, [tuple(rows.agg(F.min(column), F.max(column)).first())])

    def overlap(self, low: Any, high: Any) -> bool:
        """Return whether any range overlaps ``[low, high]``."""
        index = bisect_left(self.bounds, low, key=itemgetter(1))
        return index < len(self.bounds) and self.bounds[index][0] <= high

    def condition(self) -> Column:
        """Build a pushdown predicate to skip buckets and pages, merging ranges above the limit."""
        step = max(math.ceil(len(self.bounds) / _MAX_PUSHED_RANGES), 1)
        batches = (
            self.bounds[start : start + step]
            for start in range(0, len(self.bounds), step)
        )
        key = F.col(self.column)
        merged = ((batch[0][0], batch[-1][1]) for batch in batches)
        predicates = [
            key == low if low == high else key.between(low, high)
            for low, high in merged
        ]
        while len(predicates) > 1:
            pairs = itertools.zip_longest(
                predicates[::2], predicates[1::2], fillvalue=F.lit(False)
            )
            predicates = [left | right for left, right in pairs]
        return predicates[0] if predicates else F.lit(False)

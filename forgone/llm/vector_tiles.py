"""Tiled comparison of query vectors with a corpus, one pair of size-bounded blocks per task."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.llm.execution import Columns, ddl_to_arrow_schema, to_record_batch
from forgone.sources.task_files import ship_package

TILE_COLUMNS = ("tile_row", "tile_column", "dimensions")

IS_FINITE = "forall(embedding, x -> abs(x) < double('inf'))"
"""SQL predicate: true unless ``embedding`` is null or has a null, infinite or NaN component."""


@dataclass(frozen=True)
class TileGrid:
    """Partitions queries into ``n_rows`` blocks and the corpus into ``n_columns`` blocks.

    Rows are hash-partitioned on ``vec_id``, so frequent labels and duplicates can't cause skew.
    """

    n_rows: int
    n_columns: int

    @classmethod
    def of(cls, spark: SparkSession, query_blocks: float, corpus_blocks: float) -> Self:
        """Create a grid with at least the given block counts and at least one tile per core."""
        n_rows = max(math.ceil(query_blocks), 1)
        n_cores = spark.sparkContext.defaultParallelism
        return cls(n_rows, math.ceil(max(corpus_blocks, n_cores / n_rows)))

    def row_of(self, id_column: str) -> Column:
        """Return the block index of a query as ``tile_row``."""
        return F.expr(f"pmod(xxhash64({id_column}), {self.n_rows}) AS tile_row")

    def column_of(self, id_column: str) -> Column:
        """Return the block index of a corpus vector as ``tile_column``."""
        return F.expr(f"pmod(xxhash64({id_column}), {self.n_columns}) AS tile_column")

    def spread(
        self, queries: DataFrame, corpus: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Replicate each query and corpus row to every tile that contains its block."""
        all_columns = F.expr(
            f"explode(sequence(0L, {self.n_columns - 1}L)) AS tile_column"
        )
        all_rows = F.expr(f"explode(sequence(0L, {self.n_rows - 1}L)) AS tile_row")
        return (
            queries.select("*", self.row_of("vec_id"), all_columns),
            corpus.select("*", all_rows, self.column_of("vec_id")),
        )


def apply_in_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    compute: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup on :data:`TILE_COLUMNS` and apply ``compute`` to tiles with rows on both sides."""
    ship_package(corpus.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_tile(tile_queries: pa.Table, tile_corpus: pa.Table) -> pa.Table:
        if not len(tile_queries) or not len(tile_corpus):
            return arrow_schema.empty_table()
        return pa.table(
            to_record_batch(compute(tile_queries, tile_corpus), arrow_schema)
        )

    # The inputs may share lineage, so re-alias their columns to avoid ambiguous references.
    grouped = (df.toDF(*df.columns).groupBy(*TILE_COLUMNS) for df in (queries, corpus))
    return next(grouped).cogroup(next(grouped)).applyInArrow(process_tile, schema)


def as_matrix(vectors: pa.ChunkedArray, dtype: type | None = None) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    values = np.asarray(vectors.combine_chunks().flatten().to_numpy(), dtype)
    return values.reshape(len(vectors), len(values) // len(vectors))

"""Row numbers, running totals and top-N queries that avoid sorting all rows in one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgone.session import checkpoint

Order = Sequence[Column | str]


def with_global_row_number(
    df: DataFrame, order: Order, output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``. ``order`` must have no ties.

    Rows are range-partitioned and numbered within each partition, then offset by the row counts
    of the preceding partitions. Checkpointing keeps the sampled range boundaries stable.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _row",
        )
    )
    stats = (
        sorted_df.groupBy("_part")
        .agg(F.expr("count(*)"), F.expr("min(_row)"))
        .collect()
    )
    offsets = [0] * (max((partition_id for partition_id, _, _ in stats), default=0) + 1)
    next_row_number = first
    for partition_id, n_rows, min_row_id in sorted(stats):
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += n_rows
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    return sorted_df.withColumn(output_col, F.expr(f"_row + {offset_expr}")).drop(
        "_part", "_row"
    )


def with_running_total(
    df: DataFrame,
    position_col: str,
    value_col: str,
    output_col: str,
    block_size: int = 2**18,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col``, ordered by the gapless ``position_col``.

    Blocks of positions are summed in parallel; only the block totals go through a global window.
    """
    blocks = df.withColumn("_block", F.expr(f"{position_col} DIV {block_size}"))
    offsets = (
        blocks.groupBy("_block")
        .agg(F.sum(value_col).alias("_total"))
        .selectExpr("_block", "sum(_total) OVER (ORDER BY _block) - _total AS _before")
    )
    block_cumsum = (
        f"sum({value_col}) OVER (PARTITION BY _block ORDER BY {position_col})"
    )
    return blocks.join(offsets, "_block").selectExpr(
        *df.columns, f"_before + {block_cumsum} AS {output_col}"
    )


def top_rows(df: DataFrame, order: Order, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits at most ``n`` rows."""
    top_n = df.orderBy(*order).limit(n)
    return top_n.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_rows_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the rows ranked in the top ``n`` for each key; ties share a rank.

    Spark also applies the limit before the shuffle, so no task receives all rows of a hot key.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).where(f"{rank_col} <= {n}")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the top-ranked rows for each key, including ties."""
    return top_rows_per_key(df, keys, order, 1, "_rank").drop("_rank")

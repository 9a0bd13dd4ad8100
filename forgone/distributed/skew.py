"""Joins and aggregations for large tables with skewed keys."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.distributed.lookup import Lookup
from forgone.session import checkpoint

_N_SALTS = 1024
_N_HASH_BUCKETS = 4096
_ROWS_PER_TASK = 2**18


def hint_no_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to prevent a broadcast when both join sides grow with the data.

    The planner estimates derived tables from their compressed input files, and can severely
    underestimate their size.
    """
    return df.hint("merge")


def _with_salt(df: DataFrame, salt_by: str, n_salts: int = _N_SALTS) -> DataFrame:
    return df.withColumn("_salt", F.expr(f"pmod(xxhash64({salt_by}), {n_salts})"))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    salt_by: str,
    refine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add per-group aggregates to every row, as a skew-resistant alternative to a window.

    Rows are salted by ``salt_by``. A group's aggregates are replicated once per salt present in
    the group, so small groups add no overhead and large ones are joined across many tasks.
    ``refine`` can extend or filter the aggregates before the join; unmatched rows get nulls.
    ``df`` is read twice.
    """
    salted = _with_salt(df, salt_by)
    aggregated = salted.groupBy(*keys).agg(
        *aggregates, F.expr("collect_set(_salt) AS _salt")
    )
    if refine:
        aggregated = refine(aggregated)
    replicated = aggregated.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def salted_join(
    df: DataFrame, skewed_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner-join ``df`` with ``skewed_df`` on ``key``, spreading hot keys across tasks.

    ``skewed_df`` is salted by ``salt_by`` and read twice.
    """
    salted = _with_salt(skewed_df, salt_by)
    key_salts = salted.select(key, "_salt").distinct()
    return df.join(key_salts, key).join(salted, [key, "_salt"]).drop("_salt")


def find_duplicate_key_rows(
    df: DataFrame, key: str, salt_by: str, expect_few_duplicates: bool = True
) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, in a table where most keys are unique.

    ``df`` is salted by ``salt_by`` and read twice. Each key's salts are stored in a bitmask, so
    counting the keys remains a plain hash aggregation. With ``expect_few_duplicates``, the
    duplicate keys are joined as a :class:`Lookup` to avoid shuffling the other rows.
    """
    salted = _with_salt(df, salt_by, n_salts=64)
    salts = "filter(sequence(0L, 63L), salt -> bit_get(salt_bits, int(salt)) = 1)"
    duplicate_key_salts = (
        salted.groupBy(key)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("bit_or(shiftleft(1L, int(_salt))) AS salt_bits"),
        )
        .where("n > 1")
        .selectExpr(key, f"explode({salts}) AS _salt")
    )
    if expect_few_duplicates:
        lookup = Lookup.measure(duplicate_key_salts)
        salted = lookup.near(salted, [key])
        right = lookup.side
    else:
        right = hint_no_broadcast(checkpoint(duplicate_key_salts))
    return salted.join(right, [key, "_salt"]).drop("_salt")


def _hash_bucket(key: str) -> Column:
    return F.expr(f"pmod(xxhash64({key}), {_N_HASH_BUCKETS})")


@dataclass(frozen=True)
class HotKeys:
    """Tracks values of ``key`` that may overload a single task, in a table of ``n_rows`` rows.

    Rows are counted in a fixed number of hash buckets, which needs only a negligible shuffle, and
    ``slots`` lists the hot buckets. Once those are pre-aggregated, the remaining rows can safely
    be shuffled unaggregated.
    """

    key: str
    slots: Sequence[int]
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame, key: str, many: int = 2**16) -> Self:
        """Detect hot buckets in ``df``: those with more rows than twice the mean plus ``many``."""
        counts = dict(df.groupBy(_hash_bucket(key)).count().collect())
        n_rows = sum(counts.values())
        threshold = many + 2 * n_rows / _N_HASH_BUCKETS
        return cls(
            key, sorted(bucket for bucket, n in counts.items() if n > threshold), n_rows
        )

    def thin(self, df: DataFrame, *measures: str) -> DataFrame:
        """Pre-aggregate hot keys by summing ``measures``, grouped by all other columns.

        Rows outside the hot buckets pass through unchanged.
        """
        if not self.slots:
            return df
        is_hot = _hash_bucket(self.key).isin(self.slots)
        grouped = df.where(is_hot).groupBy(df.drop(*measures).columns)
        aggregated = grouped.agg(*(F.sum(name).alias(name) for name in measures))
        return df.where(~is_hot).unionByName(aggregated)

    def gather(
        self, df: DataFrame, partition_cols: Sequence[str], *measures: str
    ) -> DataFrame:
        """Apply :meth:`thin`, then repartition by ``partition_cols`` to bound partition size."""
        reduced = self.thin(df, *measures)
        n_partitions = math.ceil(self.n_rows / _ROWS_PER_TASK)
        if n_partitions > df.sparkSession.sparkContext.defaultParallelism:
            return reduced.repartition(n_partitions, *partition_cols)
        return reduced.repartition(*partition_cols)

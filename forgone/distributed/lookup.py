"""Joins with derived lookup tables that are usually, but not always, small enough to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.distributed.ranking import with_global_row_number
from forgone.distributed.sieve import BloomFilter
from forgone.session import checkpoint, checkpoint_and_measure

BROADCAST_LIMIT_SETTING = "spark.forgone.broadcastLimitBytes"

_DEFAULT_BROADCAST_LIMIT = str(64 * 2**20)
_BYTES_PER_FIELD = 24
# Salt shuffle joins so that no key sends much more than 1 / _N_SALTS of all rows to one task.
_N_SALTS = 4096


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table, with a flag for whether it is small enough to broadcast.

    The planner estimates a ledger's distinct values to be as large as the ledger itself, and would
    shuffle the whole ledger to join them. Measuring their size first allows a broadcast join.
    Larger tables fall back to a shuffle join, whose hot keys :meth:`attach` can salt. Because the
    table is checkpointed, adaptive query execution can also split skewed partitions, which it
    can't do when one side of the join is an aggregation.
    """

    rows: DataFrame
    is_small: bool = False
    usage: DataFrame | None = None

    @classmethod
    def measure(cls, df: DataFrame) -> Self:
        """Checkpoint ``df`` while estimating its size. Columns must be strings or fixed-width."""
        sizes = (
            f" + nvl(octet_length({c}), 0)"
            for c, dtype in df.dtypes
            if dtype == "string"
        )
        row_size = f"{_BYTES_PER_FIELD * len(df.columns)}L{''.join(sizes)}"
        checkpointed, n_bytes = checkpoint_and_measure(
            df, F.expr(f"nvl(sum({row_size}), 0)")
        )
        limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, _DEFAULT_BROADCAST_LIMIT
        )
        return cls(checkpointed, n_bytes <= int(limit))

    @property
    def side(self) -> DataFrame:
        """The table as a join input, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def near(self, df: DataFrame, on: Sequence[str], or_if: str = "false") -> DataFrame:
        """Prefilter ``df`` with a Bloom filter on the join keys, unless this table is broadcast.

        This avoids shuffling most unmatched rows. Rows that satisfy the SQL condition ``or_if``
        are always kept.
        """
        return (
            df
            if self.is_small
            else BloomFilter(self.rows.select(*on)).passing(df, or_if)
        )

    def others(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Anti-join ``df`` with this table, using ``on`` as the join keys."""
        if self.is_small:
            return df.join(self.side, list(on), "anti").select(df.columns)
        return BloomFilter(self.rows.select(*on)).others(df)

    def numbered(self, columns: Sequence[str], output_col: str) -> Self:
        """Add a consecutive 0-based surrogate key, ordered by ``columns`` with nulls last."""
        order = [F.asc_nulls_last(column) for column in columns]
        return replace(
            self, rows=with_global_row_number(self.rows, order, output_col, first=0)
        )

    def with_usage(self, count_col: str) -> Self:
        """Move the source row counts in ``count_col`` to ``usage``, for hot key detection."""
        usage = self.rows.withColumnRenamed(count_col, "count")
        return replace(self, rows=self.rows.drop(count_col), usage=usage)

    def attach(
        self,
        df: DataFrame,
        on: Sequence[str],
        columns: Sequence[str],
        spread_by: str | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Add this table's ``columns`` to ``df`` with a null-safe inner or left join.

        If the join needs a shuffle, hot keys are salted by ``spread_by``. Detecting them costs
        an extra pass over ``df``, unless :meth:`with_usage` has provided the counts.
        """
        right = self.side
        if spread_by and not self.is_small:
            hot_keys = self._hot_keys(df, on)
            df = _salt_hot_keys(
                df, on, hot_keys, f"pmod(xxhash64({spread_by}), _n_pieces)"
            )
            right = _salt_hot_keys(
                right, on, hot_keys, "explode(sequence(0L, _n_pieces - 1))"
            )
            on = [*on, "_piece"]
        right = right.selectExpr(*(f"{key} AS _lookup_{key}" for key in on), *columns)
        join_condition = F.expr(" AND ".join(f"{key} <=> _lookup_{key}" for key in on))
        return df.join(right, join_condition, how).drop(
            "_piece", *(f"_lookup_{key}" for key in on)
        )

    def annotate(
        self,
        df: DataFrame,
        on: Sequence[str],
        columns: Sequence[str],
        spread_by: str | None = None,
    ) -> DataFrame:
        """Left-join like :meth:`attach`, optimised for the case where few rows match.

        If the join needs a shuffle, ``df`` is read twice and rows rejected by a Bloom filter
        bypass the shuffle.
        """
        matched = self.attach(self.near(df, on), on, columns, spread_by, "left")
        if self.is_small:
            return matched
        unmatched = BloomFilter(self.rows.select(*on)).failing(df)
        return matched.unionByName(unmatched, allowMissingColumns=True)

    def _hot_keys(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the hash and salt count of each hot key; there are fewer than ``_N_SALTS``."""
        has_counts = self.usage is not None and set(on) <= set(self.usage.columns)
        usage = self.usage if has_counts else df.select(*on, F.lit(1).alias("count"))
        counts = checkpoint(
            usage.groupBy(_hash_keys(on).alias("_hot")).agg(F.expr("sum(count) n"))
        )
        row_fraction = F.col("n") / counts.agg(F.sum("n")).scalar()
        salt_counts = counts.select(
            "_hot", F.ceil(_N_SALTS * row_fraction).alias("_n_pieces")
        )
        return checkpoint(salt_counts.where("_n_pieces > 1"))


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash the key columns as strings, so that the hash doesn't depend on integer width."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def _salt_hot_keys(
    df: DataFrame, on: Sequence[str], hot_keys: DataFrame, salt: str
) -> DataFrame:
    joined = df.join(F.broadcast(hot_keys), _hash_keys(on) == F.col("_hot"), "left")
    salted = joined.fillna(1, "_n_pieces").withColumn("_piece", F.expr(salt))
    return salted.drop("_hot", "_n_pieces")

"""Bloom filter for ruling out rows that can't match a large key set, without shuffling them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS = 2**20
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in range(32, 56, 6)
)
_MIGHT_CONTAIN_SQL = f"(~nvl(_bits, 0L) & ({_BIT_MASK_SQL})) = 0"


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the rows of ``keys``, small enough to broadcast for any number of keys.

    There are no false negatives. The false positive rate grows as the filter fills up, so
    filtering must be followed by an exact join.
    """

    keys: DataFrame

    def passing(self, df: DataFrame, or_if: str = "false") -> DataFrame:
        """Return the rows that might match a key or that satisfy the SQL condition ``or_if``."""
        return self._where(df, f"{_MIGHT_CONTAIN_SQL} OR ({or_if})")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely match no key."""
        return self._where(df, f"NOT ({_MIGHT_CONTAIN_SQL})")

    def others(self, df: DataFrame) -> DataFrame:
        """Anti-join ``df`` with the keys exactly, reading it twice but shuffling few rows."""
        false_positives = self.passing(df).join(self.keys, self.keys.columns, "anti")
        return self.failing(df).unionByName(false_positives)

    def _where(self, df: DataFrame, condition: str) -> DataFrame:
        # Hash the keys as strings, so that the hash doesn't depend on integer width.
        key_hash = F.xxhash64(
            *(F.col(name).cast("string") for name in self.keys.columns)
        )
        keys, probe_df = (
            frame.withColumn("_hash", key_hash) for frame in (self.keys, df)
        )
        word_idx = F.expr(f"pmod(_hash, {_WORDS})")
        bitset = keys.groupBy(word_idx.alias("_word")).agg(
            F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits")
        )
        joined = probe_df.join(F.broadcast(bitset), word_idx == F.col("_word"), "left")
        return joined.where(condition).drop("_hash", "_word", "_bits")

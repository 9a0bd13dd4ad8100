"""Dictionary encoding of frequent strings, to reduce the data volume of shuffles and sorts."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.lookup import Lookup
from forgone.distributed.ranking import top_rows
from forgone.session import checkpoint

_MAX_ENTRY_BYTES = 2**12


@dataclass(frozen=True)
class DictionaryEncoder:
    """Maps the most frequent value combinations of string ``columns`` to 1-based integer codes.

    The number and size of entries are bounded, so the dictionary can be broadcast. Rows without
    an entry keep their original strings. Multiple encoders can be applied to the same DataFrame
    as long as each has its own ``code`` column.
    """

    columns: Sequence[str]
    entries: DataFrame
    code: str = "_code"

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_entries: int = 2**13,
        code: str = "_code",
    ) -> Self:
        """Build an encoder from the most frequent value combinations in ``df``."""
        within_size_limit = (
            F.octet_length(F.concat_ws("", *columns)) <= _MAX_ENTRY_BYTES
        )
        counts = df.groupBy(*columns).count().where(within_size_limit)
        most_frequent = top_rows(counts, [F.desc("count"), *columns], max_entries, code)
        return cls(columns, checkpoint(most_frequent.drop("count")), code)

    def shorten(self, df: DataFrame) -> DataFrame:
        """Encode ``df``: add the code column and set strings found in the dictionary to null."""
        lookup = Lookup(self.entries, is_small=True)
        joined = lookup.attach(df, self.columns, [self.code], how="left")
        return joined.withColumns(
            {c: F.when(F.isnull(self.code), F.col(c)) for c in self.columns}
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Decode the output of :meth:`shorten`, avoiding a join to preserve the sort order."""
        sorted_entries = F.sort_array(
            F.collect_list(F.struct(self.code, *self.columns))
        )
        entry = F.get(self.entries.agg(sorted_entries).scalar(), F.col(self.code) - 1)
        decoded_cols = {
            name: F.coalesce(name, F.col("_entry")[name]) for name in self.columns
        }
        return (
            df.withColumn("_entry", entry)
            .withColumns(decoded_cols)
            .drop(self.code, "_entry")
        )

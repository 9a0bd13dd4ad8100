"""An inverted index of character n-grams that limits a search to candidate rows.

A row can contain the search text only if it has all of its n-grams. Intersecting their posting
lists returns every match plus a few false positives, which the regular search then filters out.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.skew import hint_no_broadcast
from forgone.functions.text import fold, fold_text

MAX_GRAM = 3
"""Maximum n-gram length. Shorter n-grams are also indexed to support queries of any length."""

EMPTY_GRAM = ""
"""Sentinel n-gram whose posting list holds every key in a block. The other lists index into it."""

_BLOCKS_PER_TASK = 4


def grams_of(text: str) -> list[str]:
    """Return the n-grams to look up for ``text``. Empty text has none and matches everything."""
    normalized = fold_text(text)
    size = min(len(normalized), MAX_GRAM)
    return sorted(
        {normalized[i : i + size] for i in range(len(normalized) - size + 1)} - {""}
    )


def build_posting_lists(
    df: DataFrame, key: str, columns: Sequence[str], rows_per_block: int = 4096
) -> DataFrame:
    """Map each ``gram`` in the normalized ``columns`` to the ``keys`` of the rows containing it.

    Rows are hash-partitioned into blocks and each posting list is split by ``block``, so even the
    list of a very frequent n-gram is built, stored and intersected in bounded chunks.
    """
    return unpack_posting_lists(
        build_packed_posting_lists(df, key, columns, rows_per_block)
    )


def build_packed_posting_lists(
    df: DataFrame, key: str, columns: Sequence[str], rows_per_block: int = 4096
) -> DataFrame:
    """Build the bitmap-encoded form of :func:`build_posting_lists`, which stores each key once.

    Only :data:`EMPTY_GRAM` has ``keys``. Other n-grams have ``bits``: one bitmask per 64 keys,
    marking those that contain the n-gram. Rows are shuffled before being exploded into n-grams.
    """
    n_blocks = max(math.ceil(df.count() / rows_per_block), 1)
    partitioned = (
        df.dropna(subset=key)
        .withColumn("block", F.expr(f"pmod(xxhash64({key}), {n_blocks})"))
        .repartition(math.ceil(n_blocks / _BLOCKS_PER_TASK), "block")
    )
    key_index = F.expr(f"dense_rank() OVER (PARTITION BY block ORDER BY {key}) - 1")
    # The lookahead captures an n-gram, and the dot advances by one whole character.
    gram_exprs = (
        f"regexp_extract_all(field, '(?s)(?=(.{{{n}}})).')"
        for n in range(1, MAX_GRAM + 1)
    )
    bitmaps = (
        partitioned.withColumn("place", key_index)
        .select(
            "block", "place", F.explode(F.array(*map(fold, columns))).alias("field")
        )
        .selectExpr(
            "block", "place", f"explode(concat({', '.join(gram_exprs)})) AS gram"
        )
        .groupBy("gram", "block", F.expr("shiftright(place, 6) AS slot"))
        .agg(F.expr("bit_or(shiftleft(1L, place % 64)) AS marks"))
        .groupBy("gram", "block")
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(slot, marks)))) AS bits"
            )
        )
    )
    block_keys = partitioned.groupBy(F.lit(EMPTY_GRAM).alias("gram"), "block").agg(
        F.sort_array(F.collect_set(key)).alias("keys")
    )
    return bitmaps.unionByName(block_keys, allowMissingColumns=True)


def unpack_posting_lists(packed: DataFrame) -> DataFrame:
    """Decode packed posting lists to ``keys``. Input must include the :data:`EMPTY_GRAM` rows."""
    is_empty_gram = F.col("gram") == EMPTY_GRAM
    block_keys = packed.where(is_empty_gram).select("block", "keys")
    set_bits = "filter(sequence(0, 63), n -> bit_get(slot.value, n) = 1)"
    decode_slot = f"slot -> transform({set_bits}, n -> keys[64 * slot.key + n])"
    return (
        packed.where(~is_empty_gram)
        .drop("keys")
        .join(hint_no_broadcast(block_keys), "block")
        .selectExpr(
            "gram",
            "block",
            f"flatten(transform(map_entries(bits), {decode_slot})) AS keys",
        )
    )


def candidates(postings: DataFrame, texts: Sequence[str], key: str) -> DataFrame:
    """Return the ``key`` of each row that contains all n-grams of at least one of ``texts``."""
    query_grams = F.array(
        *(F.array(*map(F.lit, grams_of(text))) for text in dict.fromkeys(texts))
    )
    exploded_queries = F.posexplode(query_grams.cast("ARRAY<ARRAY<STRING>>")).alias(
        "text", "grams"
    )
    intersection_expr = (
        "reduce(lists, lists[0], (so_far, more) -> array_intersect(so_far, more))"
    )
    return (
        postings.select("*", exploded_queries)
        .where("array_contains(grams, gram)")
        .groupBy("text", "block", F.size("grams").alias("n_grams"))
        .agg(F.collect_list("keys").alias("lists"))
        .where("size(lists) = n_grams")
        .selectExpr(f"explode({intersection_expr}) AS {key}")
        .distinct()
    )

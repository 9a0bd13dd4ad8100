"""Exact token counts for a word-level BPE tokenizer, using Spark SQL joins and aggregations.

These tokenizers split text into words and merge each word's bytes independently. Each distinct
word is therefore tokenized once, and a text's token count is the sum over its words.
"""

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from forgone.distributed.skew import hint_no_broadcast
from forgone.llm.chunks import read_tokenizer
from forgone.llm.execution import sanitised_text
from forgone.session import checkpoint, checkpoint_and_measure

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {"type": "Split", "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_ADDED_TOKEN_OPTIONS = ("single_word", "normalized")

# Symbols are hex-encoded. The end-of-word marker is a byte that never occurs in UTF-8.
_WORD_END = "FF"
_MAX_COMMON_BYTES = 64
_WORD_BYTES_PER_TASK = 2**19


def sum_word_tokens(
    docs: DataFrame, keys: Sequence[str], tokenizer_path: str, n_common: int = 2**17
) -> DataFrame:
    """Sum ``n_tokens`` over untruncated texts, grouped by ``keys``, without adding BOS/EOS tokens.

    Token counts for up to ``n_common`` frequent words are broadcast; all other words use a shuffle
    join. Raises ``ValueError`` if the tokenizer is unsupported.
    """
    spec = json.loads(read_tokenizer(tokenizer_path))
    _require_word_level(spec)
    words = _explode_words(docs, keys, spec)
    word_counts = (
        words.where("word IS NOT NULL")
        .groupBy("word")
        .agg(F.expr("count(*) AS n_uses"))
    )
    vocabulary = checkpoint(
        _with_token_counts(word_counts, _parse_merges(spec["model"]))
    )
    frequent_words = _select_frequent_words(vocabulary, n_common).drop("n_uses")
    partial_sums = checkpoint(
        words.join(F.broadcast(frequent_words), "word", "left")
        .groupBy(*keys, F.expr("IF(size IS NULL, word, NULL) AS word"))
        .agg(
            F.expr("count(*) AS n"), F.expr("sum(nvl(size, 0) + n_special) AS n_tokens")
        )
    )
    rare_sums = partial_sums.join(hint_no_broadcast(vocabulary), "word").select(
        *keys, F.expr("n * size AS n_tokens")
    )
    token_counts = partial_sums.select(*keys, "n_tokens").union(rare_sums)
    return token_counts.groupBy(*keys).agg(F.sum("n_tokens").alias("n_tokens"))


def _select_frequent_words(vocabulary: DataFrame, max_words: int) -> DataFrame:
    """Filter short words by the lowest power-of-two frequency that keeps at most ``max_words``."""
    short_words = vocabulary.where(F.octet_length("word") <= _MAX_COMMON_BYTES)
    log_freq = F.log2("n_uses")
    for bucket, n_words in sorted(
        short_words.groupBy(F.floor(log_freq)).count().collect(), reverse=True
    ):
        max_words -= n_words
        if max_words < 0:
            return short_words.where(F.floor(log_freq) > bucket)
    return short_words


def _explode_words(docs: DataFrame, keys: Sequence[str], spec: dict) -> DataFrame:
    """Explode texts into one row per ``word``, keeping at least one row per text.

    Only the first row of a text carries its special token count, ``n_special``.
    """
    added_tokens = sorted(
        (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
    )
    special_pattern = F.lit("|".join(map(re.escape, added_tokens)) or "(?!)")
    word_pattern = F.lit(
        "(?U)" + spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    )
    # Spark has no NFC normalization function, so call its bundled ICU library.
    nfc_method = F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose")
    plain_text = F.regexp_replace(sanitised_text(), special_pattern, F.lit(" "))
    texts = docs.select(
        *keys,
        F.regexp_count(sanitised_text(), special_pattern).alias("n_special"),
        F.java_method(*nfc_method, plain_text, F.lit(False)).alias("text"),
    )
    # The tokenizer lowercases each character independently, so it never produces a final sigma.
    matches = F.regexp_extract_all(
        F.expr("lower(replace(text, 'Σ', 'σ'))"), word_pattern, 0
    )
    words = texts.select(
        *keys, "n_special", F.posexplode_outer(matches).alias("position", "word")
    )
    return words.select(
        *keys, "word", F.expr("IF(position > 0, 0, n_special) AS n_special")
    )


def _with_token_counts(
    vocabulary: DataFrame, merges: list[tuple[str, str]]
) -> DataFrame:
    """Add each ``word``'s token count as ``size``, applying the merges that match its substrings."""
    spark = vocabulary.sparkSession
    # Key substrings by a numeric id rather than the word, since long words have many substrings.
    indexed_words = vocabulary.withColumn("word_no", F.monotonically_increasing_id())
    indexed_words, n_bytes = checkpoint_and_measure(
        indexed_words, F.sum(F.octet_length("word"))
    )
    n_partitions = max(
        (n_bytes or 0) // _WORD_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    rules = {
        "part": [bytes.fromhex(left + right) for left, right in merges],
        "rank": range(len(merges)),
        "pair": [f"<{left}><{right}>" for left, right in merges],
    }
    max_merge_bytes = max(map(len, rules["part"]))
    symbols_sql = (
        f"regexp_replace(hex(word) || '{_WORD_END}', '(..(?:{_WORD_END})?)', '<$1>')"
    )
    merge_sql = (
        "(symbols, rule) -> replace(symbols, rule.pair, replace(rule.pair, '><'))"
    )
    partitioned_words = indexed_words.repartition(n_partitions, "word_no")
    matching_rules = (
        partitioned_words.selectExpr(
            "word_no", f"concat(binary(word), X'{_WORD_END}') AS bytes"
        )
        .selectExpr("*", "explode(sequence(1, length(bytes) - 1)) AS start")
        .selectExpr("word_no", f"substring(bytes, start, {max_merge_bytes}) AS ahead")
        .selectExpr("*", "explode(sequence(2, length(ahead))) AS n")
        .selectExpr("word_no", "substring(ahead, 1, n) AS part")
        .join(F.broadcast(spark.createDataFrame(pa.table(rules))), "part")
        .groupBy("word_no")
        .agg(F.expr("sort_array(collect_set(struct(rank, pair))) AS rules"))
    )
    tokens_sql = f"aggregate(nvl(rules, array()), {symbols_sql}, {merge_sql})"
    return partitioned_words.join(
        hint_no_broadcast(matching_rules), "word_no", "left"
    ).selectExpr(*vocabulary.columns, f"regexp_count({tokens_sql}, '<') AS size")


def _parse_merges(model: dict) -> list[tuple[str, str]]:
    """Return the BPE merges as hex-encoded symbol pairs, in rank order."""
    alphabet = sorted(ByteLevel.alphabet())
    printable_bytes = [ord(char) for char in alphabet if ord(char) < 256]
    byte_values = printable_bytes + sorted(set(range(256)) - set(printable_bytes))
    char_to_hex = {
        ord(char): f"{value:02X}"
        for char, value in zip(alphabet, byte_values, strict=True)
    }

    def to_hex(symbol: str) -> str:
        stripped = symbol.removesuffix(model["end_of_word_suffix"])
        return stripped.translate(char_to_hex) + _WORD_END * (stripped != symbol)

    merges = [(to_hex(left), to_hex(right)) for left, right in model["merges"]]
    merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        merge_ranks.get(part, -1) > rank
        for rank, pair in enumerate(merges)
        for part in pair
    ):
        raise ValueError("Every merge must come after those that make its parts")
    return merges


def _require_word_level(spec: dict) -> None:
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if (
        not model.get("end_of_word_suffix")
        or any(model.get(option) for option in _MODEL_OPTIONS)
        or (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or len(steps) != len(_PRE_TOKENIZERS)
        or any(
            step | expected != step
            for step, expected in zip(steps, _PRE_TOKENIZERS, strict=True)
        )
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in _ADDED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            "Only lower-casing BPE tokenizers with an end-of-word mark are supported"
        )

"""Byte-level prediction by partial matching (PPM), with the context trie stored as a DataFrame.

A byte is encoded in the longest context in which it occurred in training. Each longer context
first encodes an *escape*, weighted by the number of distinct bytes seen there (method C of Moffat,
"Implementing the PPM Data Compression Scheme", 1990). Those bytes are then *excluded* from the
shorter contexts, since they would have been encoded already.

The model is pretrained and doesn't adapt during scoring. The code length of a byte therefore
depends only on the n-gram that ends in it, and the trie is traversed once per distinct n-gram.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgone.distributed.skew import hint_no_broadcast
from forgone.llm.language_models.scoring import count_token_frequencies
from forgone.llm.words import Tokens, get_text_buffer
from forgone.session import checkpoint

# This byte never occurs in UTF-8, so it is a safe sentinel for the start and end of a text.
_BOUNDARY = 0xFF
_N_SYMBOLS = 256
_MAX_ORDER = 6
_KEY_BYTES = 8
# A node id is its context bytes prefixed with a 1 bit. Ids below this have at most one such byte.
_FIRST_DEEP_NODE = 1 << 16


def gram_keys(texts: pa.Array, order: int) -> Tokens:
    """Pack each byte and end-of-text marker with its ``order`` preceding bytes into a key."""
    data, bounds = get_text_buffer(texts)
    stream = np.insert(data, np.repeat(bounds, _KEY_BYTES), _BOUNDARY)
    windows = np.ndarray(len(stream) - _KEY_BYTES, ">i8", stream, offset=1, strides=1)
    # Of the windows that end in a text's trailing padding, only the first is a valid n-gram.
    text_ends = bounds[1:] + _KEY_BYTES * np.arange(len(texts))
    padding = (text_ends[:, None] + np.arange(1, _KEY_BYTES)).ravel()
    ngrams = np.delete(windows & ((1 << 8 * (order + 1)) - 1), padding)
    return Tokens.encode(pa.array(ngrams), bounds + np.arange(len(bounds)))


class PpmModel:
    """PPM model trained on all texts in ``docs``, with contexts of up to ``order`` bytes.

    Scoring produces ``ppm_score``: the log10 probability of a text's bytes and end marker. With no
    training data, the distribution is uniform over all 256 symbols.

    ``trie`` has one row per context (``node``), with the counts of the symbols that followed it
    (``children``), their ``total``, and ``excluded``: the total count of the same symbols in the
    context that is one byte shorter.
    """

    columns = ("ppm_score",)

    def __init__(self, docs: DataFrame, order: int = 4):
        if not 0 <= order <= _MAX_ORDER:
            raise ValueError(f"The order must lie between 0 and {_MAX_ORDER}")
        self.order = order
        self.tokenize = functools.partial(gram_keys, order=order)
        self.counts = count_token_frequencies(docs, self.tokenize)
        self.trie = checkpoint(self._grow_trie())

    def with_values(self, keys: DataFrame) -> DataFrame:
        """Add ``ppm_score``: the log10 probability of each n-gram's last byte given its context."""
        backoff_window = Window.partitionBy("key").orderBy(F.desc("depth"))

        def from_longer_context(column: str) -> Column:
            return F.lag(column, default=0).over(backoff_window)

        escape_count = F.col("n_symbols") - from_longer_context("n_symbols")
        denominator = F.col("total") - from_longer_context("excluded") + escape_count
        step_probability = (
            F.when((from_longer_context("n") > 0) | (escape_count == 0), 1.0)
            .when(F.col("n") > 0, F.col("n") / denominator)
            .otherwise(escape_count / denominator)
        )
        n_unseen = F.expr(f"IF(depth = 0 AND n = 0, {_N_SYMBOLS} - n_symbols, 1)")
        return (
            self._visit_nodes(keys)
            .withColumn("step", F.log10(step_probability / n_unseen))
            .groupBy(*keys.columns)
            .agg(F.sum("step").alias("ppm_score"))
        )

    def _contexts(self, keys: DataFrame) -> DataFrame:
        """Explode each n-gram into one row per context, from the empty context to the longest."""
        return keys.selectExpr(
            "*", f"explode(sequence(0, {self.order})) AS depth"
        ).selectExpr(
            "*",
            f"{_context_node_sql('shiftright(key, 8)', 'depth')} AS node",
            "int(key & 255) AS symbol",
        )

    def _grow_trie(self) -> DataFrame:
        """Build the trie. No hot keys: a node has at most 256 children and 256 longer contexts."""
        edges = checkpoint(
            self._contexts(self.counts)
            .groupBy("depth", "node", "symbol")
            .agg(F.expr("sum(n) n"))
        )
        suffix_counts = edges.selectExpr("node AS suffix", "symbol", "n AS n_in_suffix")
        return (
            edges.withColumn(
                "suffix", F.expr(_context_node_sql("node", "greatest(depth - 1, 0)"))
            )
            .join(hint_no_broadcast(suffix_counts), ["suffix", "symbol"])
            .groupBy("node")
            .agg(
                F.expr("map_from_entries(collect_list(struct(symbol, n))) AS children"),
                F.expr("sum(n) AS total"),
                F.expr("sum(n_in_suffix) AS excluded"),
            )
        )

    def _visit_nodes(self, keys: DataFrame) -> DataFrame:
        """Join each n-gram's contexts to the trie.

        Every n-gram hits the top two levels (257 nodes), so those are broadcast to avoid skew.
        """
        contexts = self._contexts(keys)
        is_deep = F.col("node") >= _FIRST_DEEP_NODE
        shallow = contexts.where(~is_deep).join(
            F.broadcast(self.trie.where(~is_deep)), "node", "left"
        )
        deep = contexts.where(is_deep).join(
            hint_no_broadcast(self.trie.where(is_deep)), "node", "left"
        )
        return shallow.unionByName(deep).selectExpr(
            *keys.columns,
            "depth",
            "nvl(try_element_at(children, symbol), 0) AS n",
            "IF(children IS NULL, 0, size(children)) AS n_symbols",
            "nvl(total, 0) AS total",
            "nvl(excluded, 0) AS excluded",
        )


def _context_node_sql(context: str, depth: str) -> str:
    """Return a SQL expression for the node id of the last ``depth`` bytes of ``context``."""
    marker = f"shiftleft(1L, 8 * {depth})"
    return f"({marker} | ({context} & ({marker} - 1)))"

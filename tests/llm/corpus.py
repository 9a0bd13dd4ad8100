"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from forgone.llm.chunks import resolve_tokenizer_path
from tests.support import assert_same_rows, rows

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "utf8",
            "lang": "utf8",
            "source": "utf8",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": "int64", "text": "utf8"}),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "one",
    "One",
    "  two words \n",
    "It's  2024,  isn't it?\n\n\nYes.No,maybe...\x1c\x85  　 x",
    "<|endoftext|>",
    "a\n\n<|endoftext|> b<|startoftext|><|endoftext|>  <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul Café J̌ 世界，你好。 😀👍🏽 \x00 ǅ ß",
    "x" * 5000,
    "la " * 300,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def folded(text: str | None) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return (text or "").encode().lower().decode()


def vocabulary(letters: str = "abcdefgh", size: int = 3000) -> list[str]:
    rng = random.Random(letters)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(size)]


_VOCABULARY = vocabulary()


def generate_text(
    seed: object, n_words: int, words: Sequence[str] = _VOCABULARY
) -> str:
    """Generate ``n_words`` random words, grouped into ten-word sentences."""
    sampled_words = random.Random(str(seed)).choices(words, k=n_words)
    sentences = (" ".join(sampled_words[i : i + 10]) for i in range(0, n_words, 10))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def encode_texts(tokenizer_name: str, texts: Iterable[str | None]) -> list[list[int]]:
    """Return the token IDs of each full text, using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id`` and ``text``. IDs default to 0, 1, 2, ..."""
    texts = pa.array(texts, pa.string())
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": texts})
    ).repartition(3)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda r: r[0]
        )
    ]


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to ``data_dir``. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches ``sql`` run on ``data_dir``, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert_same_rows(rows(df, *expected.columns), expected.fetchall())

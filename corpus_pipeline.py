"""Build training sequences from raw documents: clean, deduplicate, redact, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last return the ``documents`` schema, with ``n_chars`` matching the output text. Every stage
processes text without truncation, ignores extra columns, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.llm import tables
from forgone.llm.chunks import resolve_tokenizer_path
from forgone.llm.mixing import explode_copies, mix_to_targets
from forgone.llm.near_duplicates import drop_near_duplicates
from forgone.llm.packing import pack_sequences
from forgone.llm.pii import PiiDetector, planted_examples
from forgone.llm.quality import apply_quality_rules
from forgone.session import scratch_dir


def _replace_text(docs: DataFrame, text_col: str) -> DataFrame:
    updated_cols = {"text": F.col(text_col), "n_chars": F.length(text_col).cast("long")}
    return docs.withColumns(updated_cols).select(*tables.DOCUMENT_COLUMNS)


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and remove failing lines from the rest.

    Null and empty texts are rejected. Rows with a null or duplicate id are evaluated independently.
    """
    return _replace_text(apply_quality_rules(docs).where("kept"), "clean_text")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates.

    Null and empty texts are never treated as duplicates. One row is kept per duplicate id, and
    all rows with a null id are kept.
    """
    return drop_near_duplicates(docs.select(*tables.DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags.

    All rows are kept, including those with a null or duplicate id. Null text becomes empty.
    """
    return _replace_text(
        PiiDetector.fit(planted_examples(docs)).redact(docs), "redacted_text"
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample without replacement that meets the target token share per language.

    A null or empty text has no tokens and counts equally toward all languages. Rows with the same
    id and text are all counted, and are kept or dropped together. If there are no labelled
    examples, all rows are kept.
    """
    examples = tables.load_language_examples(spark, docs, sf_dir)
    weights = tables.LANGUAGE_WEIGHTS
    tokenizer = resolve_tokenizer_path(tables.PACKING_TOKENIZER)
    mixed = mix_to_targets(
        docs, examples, weights, max_rate=1.0, tokenizer_path=tokenizer
    )
    return explode_copies(mixed).select(*tables.DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into ``token_ids`` sequences of power-of-two length, with checksums.

    A null or empty text yields only the end-of-document token. Rows with a null or duplicate id
    are all packed.
    """
    tokenizer = resolve_tokenizer_path(tables.PACKING_TOKENIZER)
    sequences = pack_sequences(docs, tokenizer, tables.END_OF_DOCUMENT_ID)
    return sequences.selectExpr("*", "0L AS offset")


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences.

    Each stage writes Parquet to a new subdirectory of ``out_dir`` named after the stage, which the
    next stage reads. ``out_dir`` defaults to a location in the shared checkpoint directory.
    """
    out_dir = out_dir or scratch_dir(spark, "corpus")
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs

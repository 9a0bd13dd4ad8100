"""Corpus table readers and settings shared by the queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from forgone.distributed.skew import hint_no_broadcast
from forgone.sources.folder import Folder
from forgone.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
# Target fraction of training tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}

_SMALL_TABLE_BYTES = 64 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory.

    Available tables are ``documents``, ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
    text) and ``embeddings`` (vec_id, embedding, label).
    """
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning a single small file to use all cores, not one task."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_single_file = len(docs.inputFiles()) == 1
    if (
        is_single_file
        and Folder(spark, data_dir).size("documents.parquet") < _SMALL_TABLE_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def load_language_examples(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return the ``text`` and language (as ``domain``) of documents labelled high quality."""
    quality_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .where("quality = 1")
        .select("doc_id")
    )
    return docs.selectExpr("doc_id", "text", "lang AS domain").join(
        hint_no_broadcast(quality_ids), "doc_id", "semi"
    )

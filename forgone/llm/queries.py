"""Run each corpus operator on the full tables in a data directory with production settings."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.llm import tables
from forgone.llm.chunks import resolve_tokenizer_path
from forgone.llm.hard_negatives import mine_hard_negatives
from forgone.llm.importance import ImportanceModel, draw_by_weight
from forgone.llm.language_models import PpmModel, UnigramModel, score_texts
from forgone.llm.mixing import mix_to_targets
from forgone.llm.near_duplicates import JaccardJoin
from forgone.llm.neighbours import nearest_neighbours
from forgone.llm.packing import pack_sequences
from forgone.llm.pii import PiiDetector, planted_examples
from forgone.llm.pii.candidates import HIGH_CONFIDENCE_KINDS
from forgone.llm.quality import LINE_FAILURE_REASONS, apply_quality_rules
from forgone.llm.repeated_spans import SpanRule, remove_repeated_spans
from forgone.llm.tables import read_corpus_table, read_documents
from forgone.llm.token_counts import count_tokens
from forgone.llm.token_files import read_token_files, write_token_files
from forgone.llm.toxicity import ToxicityModel
from forgone.session import scratch_dir


def _is_held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents by the CRC-32 of the id. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def _n_bytes() -> Column:
    return F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast(
        "long"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum.

    Every chunk has a power-of-two length and fills an entire sequence, so its offset is 0.
    """
    tokenizer_path = resolve_tokenizer_path(tables.PACKING_TOKENIZER, tokenizer_dir)
    docs = read_documents(spark, data_dir)
    return pack_sequences(docs, tokenizer_path, tables.END_OF_DOCUMENT_ID).selectExpr(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "bucket",
        "batch_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and report removal counts per document.

    Detects every repeated three-sentence span and every cross-document duplicate of over 50 words.
    """
    rule = SpanRule(passage_words=51)
    return remove_repeated_spans(read_documents(spark, data_dir), rule).selectExpr(
        "doc_id",
        "clean_text AS text",
        "bigint(size(removed)) AS n_removed_passages",
        "aggregate(removed, 0L, (n, gone) -> n + gone.end - gone.start) AS n_removed_chars",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII detected in each document as ``kind:start:end`` spans.

    The counts and ``base_sha256`` cover only high-confidence spans, which retraining can't change.
    """
    docs = read_documents(spark, data_dir)

    def format_spans_sql(col_name: str) -> str:
        return f"array_join(transform({col_name}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = [
        f"bigint(size(filter(certain_spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in HIGH_CONFIDENCE_KINDS
    ]
    detections_df = PiiDetector.fit(planted_examples(docs)).redact(docs)
    return detections_df.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans_sql('certain_spans')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find ``k`` nearest neighbours for each embedding whose id is divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.where(F.col("vec_id") % query_every == 0), embeddings, k
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the underlying metrics."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        *(f"n_{reason}_lines" for reason in LINE_FAILURE_REASONS),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a PPM model and a unigram baseline.

    Both models are trained on the 90% of documents that aren't held out.
    """
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        "text",
        _is_held_out(10).alias("held_out"),
        _n_bytes().alias("n_bytes"),
    )
    train_df = docs.where("NOT held_out")
    baseline = UnigramModel(train_df)
    return score_texts(docs, [baseline, PpmModel(train_df)]).select(
        "doc_id",
        "held_out",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        F.col("ppm_score").alias("score"),
        (-math.log2(10) * F.col("ppm_score") / (F.col("n_bytes") + 1)).alias(
            "bits_per_byte"
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its lowest document id."""
    return JaccardJoin(read_documents(spark, data_dir)).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out the labels of 20% of documents."""
    docs = read_documents(spark, data_dir)
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out(5))
    return (
        ToxicityModel.fit(docs, train_labels)
        .score(docs)
        .select(
            "doc_id",
            _is_held_out(5).alias("held_out"),
            F.col("toxicity").alias("score"),
            (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
            F.size("toxic_passages").cast("long").alias("n_passages"),
        )
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates to match the target language mix by word count."""
    docs = read_documents(spark, data_dir)
    examples = tables.load_language_examples(spark, docs, data_dir)
    posterior_exprs = [
        f"nvl(try_element_at(posteriors, '{language}'), 0D) AS posterior_{language}"
        for language in tables.LANGUAGE_WEIGHTS
    ]
    rates_df = mix_to_targets(docs, examples, tables.LANGUAGE_WEIGHTS)
    sampling_cols = ("rate", "n_copies", "on_target")
    return rates_df.selectExpr(
        "doc_id", "source", "n_tokens", *posterior_exprs, *sampling_cols
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    tokenizer_path = resolve_tokenizer_path(tables.COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum.

    ``out_dir`` must be a new directory. It defaults to one under the shared checkpoint directory.
    """
    out_dir = out_dir or scratch_dir(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(tables.PACKING_TOKENIZER, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, out_dir, tokenizer_path, tables.END_OF_DOCUMENT_ID)
    tokens_df = read_token_files(spark, out_dir)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def importance_draws(spark: SparkSession, data_dir: str, percent: int = 5) -> DataFrame:
    """Return each document's importance weight for the benchmark, and its rank if sampled."""
    docs = read_documents(spark, data_dir)
    model = ImportanceModel.fit(docs, read_corpus_table(spark, data_dir, "benchmark"))
    weighted_df = model.weigh(docs).select("doc_id", "n_words", "n_features", "weight")
    return draw_by_weight(weighted_df, percent).drop("n_words")


def training_triples(
    spark: SparkSession, data_dir: str, anchor_every: int = 50
) -> DataFrame:
    """Mine positives and hard negatives for embeddings with ids divisible by ``anchor_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings, F.col("vec_id") % anchor_every == 0)

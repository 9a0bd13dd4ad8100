"""Test each pipeline stage, and all queries on edge-case and empty tables."""

import re
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from forgone.cli import discover_commands
from forgone.llm import queries
from forgone.llm.tables import DOCUMENT_COLUMNS, LANGUAGE_WEIGHTS
from tests.llm.corpus import generate_text, stored, write_corpus
from tests.support import make_df, rows

QUERIES = discover_commands([queries])
NON_DOCUMENT_QUERIES = {"embedding_neighbours", "packed_sequences", "training_triples"}
PER_DOCUMENT_QUERIES = sorted(set(QUERIES) - NON_DOCUMENT_QUERIES)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, name):
    assert QUERIES[name](spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", PER_DOCUMENT_QUERIES)
def test_query_returns_one_complete_row_per_edge_case_document(spark, odd_corpus, name):
    results = QUERIES[name](spark, odd_corpus).drop("source", "rank").collect()
    assert sorted(row.doc_id for row in results) == list(
        range(len(stored(odd_corpus, "documents")))
    )
    assert all(value is not None and value == value for row in results for value in row)


@pytest.fixture(scope="module")
def long_corpus(tmp_path_factory):
    """Write a corpus with duplicate ids and a multi-megabyte text ending in a fake email."""
    long_text = f"{generate_text('long', 350_000)}\n{generate_text(1, 60)} Write to someone@mail.example.com."
    texts = [
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (1, generate_text(2, 60)),
        (2, long_text),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("long_corpus"),
        documents=[(doc_id, text, "en", "web", len(text)) for doc_id, text in texts],
        labels=[(1, 1, 1), (1, 1, 1), (2, 1, 0)],
    )


@pytest.mark.parametrize(
    ("name", "proof"),
    [
        ("packed_sequences", "sum(length) = max(doc_tokens) AND sum(length) > 350063"),
        ("repeated_passages", f"sum(n_removed_chars) = {len(generate_text(1, 60))}"),
        ("personal_data", "sum(n_email) = 1"),
        ("quality_verdicts", "sum(n_words) = 350063"),
        ("language_model_scores", "sum(n_tokens) = 350064 AND sum(score) < -1e6"),
        ("near_duplicate_groups", "sum(n_shingles) = 350059"),
        ("toxicity_scores", "count(score) = 1"),
        ("mixing_rates", "sum(n_tokens) = 350063"),
        ("token_counts", "sum(n_tokens) > 350063 AND sum(n_bytes) > 2e6"),
        ("stored_token_ids", "sum(n_tokens) > 350063"),
        # This query tokenizes the email address as four words.
        ("importance_draws", "sum(n_features) = 3 * 350066 - 3"),
    ],
)
def test_query_does_not_truncate_large_document(spark, long_corpus, name, proof):
    result_df = spark.createDataFrame(QUERIES[name](spark, long_corpus).toArrow())
    assert result_df.where("doc_id = 2").selectExpr(proof).first()[0]
    assert not result_df.where("doc_id = 1").isEmpty()


def test_large_document_passes_through_all_stages(spark, long_corpus, tmp_path):
    sequences_df = corpus_pipeline.run(spark, long_corpus, str(tmp_path))
    mixed_texts = dict(
        rows(spark.read.parquet(str(tmp_path / "mixing")), "doc_id", "text")
    )
    assert (
        set(mixed_texts) == {1, 2}
        and len(mixed_texts[2]) > 2e6
        and mixed_texts[2].endswith("Write to [EMAIL].")
    )
    assert sequences_df.where("doc_id = 2").groupBy().sum("length").first()[0] > 350_063


def test_packed_tokens_match_target_language_weights(spark, sample_dir):
    # In the smaller sample, one long document can skew a language's share by several points.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    languages = {doc["doc_id"]: doc["lang"] for doc in stored(data_dir, "documents")}
    token_counts = Counter()
    for doc_id, length in (
        corpus_pipeline.run(spark, data_dir).select("doc_id", "length").collect()
    ):
        token_counts[languages[doc_id]] += length
    shares = {
        language: token_counts[language] / token_counts.total()
        for language in LANGUAGE_WEIGHTS
    }
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.01)


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    sequences = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(tuple(df.columns) == DOCUMENT_COLUMNS for df in stage_dfs)
    cleaned, deduplicated, redacted, mixed = (
        {r.doc_id: r for r in df.collect()} for df in stage_dfs
    )

    passed_df = queries.quality_verdicts(spark, sample_dir).where("kept")
    assert set(cleaned) == {doc_id for (doc_id,) in rows(passed_df, "doc_id")}
    assert not any(
        re.search("^All rights reserved.$", row.text, re.M) for row in cleaned.values()
    )
    assert deduplicated.items() < cleaned.items()
    assert len({row.text for row in deduplicated.values()}) == len(deduplicated)
    assert set(redacted) == set(deduplicated)
    assert any("@" in row.text for row in deduplicated.values())
    assert all(
        "@" not in row.text and row.n_chars == len(row.text)
        for row in redacted.values()
    )
    assert mixed.items() < redacted.items()
    total_tokens = sum(segment.length for segment in sequences)
    english_tokens = sum(
        segment.length for segment in sequences if mixed[segment.doc_id].lang == "en"
    )
    assert english_tokens / total_tokens == pytest.approx(
        LANGUAGE_WEIGHTS["en"], abs=0.06
    )
    assert {row.doc_id for row in sequences} == set(mixed)


def test_pipeline_runs_on_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_column_conflicts(
    spark, odd_corpus, name, stage
):
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    duplicate_row = (0, generate_text(1, 60), "en", "web", 1)
    edge_case_rows = [
        (None, generate_text(2, 60), None, None, None),
        (2, None, "en", None, 0),
        (3, "", None, "", 0),
    ]
    docs = make_df(spark, schema, [duplicate_row, duplicate_row, *edge_case_rows])
    conflicting_df = docs.selectExpr(
        "*", *(f"'x' AS {n}" for n in ("kept", "spans", "domain", "length"))
    )
    results = stage(spark, conflicting_df, odd_corpus).collect()
    assert len({row.doc_id for row in results}) == (2 if name == "quality_rules" else 4)

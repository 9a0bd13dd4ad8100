"""Test that operators that shuffle return the same rows after losing intermediate output."""

import pytest

from forgone.llm import queries
from tests.support import (
    assert_same_rows,
    simulate_executor_loss,
    losing_executors,
    rows,
)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.repeated_passages,
        queries.embedding_neighbours,
        queries.language_model_scores,
        queries.near_duplicate_groups,
        queries.toxicity_scores,
        queries.mixing_rates,
        queries.stored_token_ids,
        queries.importance_draws,
        queries.training_triples,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, odd_corpus, query):
    expected = rows(query(spark, odd_corpus))
    with losing_executors(spark) as recomputed_shuffles:
        result_df = query(spark, odd_corpus)
        assert_same_rows(rows(result_df), expected)
    assert recomputed_shuffles
    simulate_executor_loss(spark)
    assert_same_rows(rows(result_df), expected)

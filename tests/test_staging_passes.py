"""Tests that a build stages its ledgers without checkpointing the raw records."""

from unittest import mock

import pytest

from forgone.operators import staging
from forgone.plans.ledger import Ledger
from forgone.sources.ledger_files import LAYOUTS
from tests.support import rows


@pytest.mark.parametrize("layout", LAYOUTS)
def test_stored_ledger_splits_into_staged_and_rejected_without_checkpoint(
    spark, odd_dir, layout
):
    raw_ledger = Ledger(spark, odd_dir)
    raw_df = raw_ledger.table(f"waiver_{layout}")
    expected = list(map(rows, staging.sort_out(raw_df, layout)))
    with mock.patch.object(
        type(raw_df), "checkpoint", side_effect=AssertionError("copied")
    ):
        staged, rejected = map(rows, raw_ledger.sort_out(layout))
    assert [staged, rejected] == expected
    assert staged and rejected
    assert len(staged) + len(rejected) == raw_df.count()

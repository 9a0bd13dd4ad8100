"""Query tests on small synthetic ledgers, with manually computed expected results."""

import pytest

from forgone.jobs.increments import restatement_impact
from forgone.plans import anomalies, classification, model
from forgone.sources.tables import TOTALS_FIELDS
from tests.support import (
    csv_bytes,
    make_download,
    make_entity_id,
    ledger,
    record,
    rows,
    write_tables,
)

A = make_entity_id(1)
B = make_entity_id(2)
C = make_entity_id(3)


def test_entity_history_spans_gaps_and_nulls_but_adds_version_when_value_reverts(
    spark, tmp_path
):
    city_by_year = {2015: "X", 2017: None, 2018: "x", 2020: "X"}
    totals = ledger(
        *(record(A, year, 1, city=city) for year, city in city_by_year.items())
    )
    history_df = model.build_entity_history(
        spark, write_tables(tmp_path, waiver_totals=totals)
    )
    assert rows(
        history_df, "version_no", "city", "valid_from", "valid_to", "n_years", "amount"
    ) == [
        (1, "X", 2015, 2017, 2, 2),
        (2, "x", 2018, 2019, 1, 1),
        (3, "X", 2020, None, 1, 1),
    ]


def test_worklist_flags_groups_until_unidentified_share_reaches_target(spark, tmp_path):
    totals = ledger(
        record(make_entity_id(1, 2), 2020, 40, industry_code="10000"),
        record(make_entity_id(1, 3), 2020, 45, industry_code="20000"),
        record(A, 2020, 10),
        record(B, 2020, 3),
        record("-3", 2020, 2),
    )
    rules = [("prefix_activity", "10", "Food"), ("prefix_activity", "20", "Chemicals")]
    data_dir = write_tables(tmp_path, waiver_totals=totals, label_maps=rules)
    assert rows(
        classification.unidentified_worklist(spark, data_dir).drop("group_name")
    ) == [
        (A[:8], "conflict", 1, 10, 1, 5, 0.05, True),
        (B[:8], "no_evidence", 1, 3, 2, 2, 0.02, False),
    ]


def test_restatement_shifts_rank_of_unchanged_groups(spark, tmp_path):
    restatement_csv = csv_bytes(TOTALS_FIELDS, [record(B, 2020, 8), record(C, 2020, 6)])
    data_dir = write_tables(
        tmp_path,
        waiver_totals=ledger(
            record(A, 2019, 1), record(A, 2020, 5), record(B, 2020, 2)
        ),
        ledger_files=[make_download(1, "f.csv", 1, restatement_csv)],
    )
    assert rows(
        restatement_impact(spark, data_dir).where("tax_year = 2020").drop("tax_year")
    ) == [
        (A[:8], 5, 5, 0, 0, 1, 3, -2, 7, 19),
        (B[:8], 2, 8, 6, 1, 2, 1, 1, 7, 19),
        (C[:8], None, 6, 6, 1, None, 2, None, 7, 19),
    ]


def test_peer_z_score_requires_twenty_peers_with_positive_amounts(spark, tmp_path):
    peer_counts = {2019: 19, 2020: 20}
    records = [
        record(make_entity_id(n), year, 2**n)
        for year, count in peer_counts.items()
        for n in range(count)
    ]
    data_dir = write_tables(
        tmp_path, waiver_totals=ledger(*records, record(make_entity_id(99), 2019, 0))
    )
    scored_df = anomalies.robust_z_peers(spark, data_dir).where(
        f"group_id = '{make_entity_id(0)[:8]}'"
    )
    # On a log2 scale the 20 amounts span 0 to 19, with median 9.5 and median absolute deviation 5.
    expected = [(2019, None), (2020, pytest.approx(-9.5 / (1.4826 * 5)))]
    assert rows(scored_df, "tax_year", "z_peer") == expected

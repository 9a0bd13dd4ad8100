"""Tests for the most error-prone ledger rules, using hand-calculated expected values.

All recipients and figures are synthetic.
"""

from decimal import Decimal

import pytest

from forgone.errors import DataCheckError
from forgone.operators import audits, checks, concentration, issuers, staging
from forgone.plans import (
    anomalies,
    classification,
    comparisons,
    model,
    quality,
    real_terms,
    recipients,
)
from forgone.plans.ledger import Ledger
from tests.support import make_entity_id, make_df, ledger, record, rows, write_tables

# The price index is 100 throughout 2020, rises from 10 to 120 in 2021, and is 200 in the base period.
PRICES = {
    "macro_series": [
        *(("prices", f"2020{month:02d}", "100") for month in range(1, 13)),
        *(("prices", f"2021{month:02d}", str(10 * month)) for month in range(1, 13)),
        ("prices", "202608", "200"),
        ("prices", "202609", "..."),
        ("prices", "202610", "999"),
    ],
    "year_coverage": [(2020, 1, 12), (2021, 1, 3), (2022, 1, 12)],
}


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a query on only the given ledger records and reference tables."""

    def run_query(query, totals=(), detail=(), options=None, **tables):
        data_dir = write_tables(
            tmp_path_factory.mktemp("case"),
            waiver_totals=ledger(*totals),
            waiver_detail=ledger(*detail),
            **tables,
        )
        return query(spark, data_dir, **(options or {}))

    return run_query


def test_every_record_is_staged_or_quarantined(spark, odd_dir):
    raw_df = Ledger(spark, odd_dir).table("waiver_totals")
    quarantined_df = staging.quarantine(raw_df)
    lineage_cols = ("file_name", "record_no")
    output_rows = rows(staging.stage_totals(raw_df), *lineage_cols) + rows(
        quarantined_df, *lineage_cols
    )
    assert sorted(output_rows) == sorted(rows(raw_df, *lineage_cols))
    expected_reasons = {"no_entity_id", "unreadable_year", "unreadable_amount"}
    assert {reason for (reason,) in rows(quarantined_df, "reason")} == expected_reasons


def test_summing_maximum_amounts_preserves_decimal_precision(run):
    totals = [record(make_entity_id(1), 2020, "999999999999999,99")] * 200
    assert rows(run(model.mart_year, totals), "amount") == [
        (Decimal("199999999999999998.00"),)
    ]


def test_dim_entity_uses_latest_non_null_value_per_attribute(run):
    totals = [
        record("7", 2019, 1, legal_name="Z", city="Old", industry_code="28518"),
        record("7", 2020, 1, legal_name="A", city="New"),
        record("7", 2020, 1, legal_name="B"),
        record("7", 2021, 1),
    ]
    result_df = run(model.dim_entity, totals)
    assert rows(result_df, "legal_name", "city", "industry_code") == [
        ("B", "New", "00000")
    ]


def test_dim_group_uses_largest_member_with_non_null_attribute(run):
    totals = [
        record(make_entity_id(1, 1), 2020, 1, legal_name="Head office", city="Alto"),
        record(make_entity_id(1, 2), 2020, 9, legal_name="Plant"),
        record(make_entity_id(1, 3), 2020, 9, legal_name="Twin plant"),
    ]
    assert rows(run(model.dim_group, totals), "group_name", "city") == [
        ("Plant", "Alto")
    ]


def test_lowest_numbered_matching_rule_determines_mechanism(run):
    rules = [
        (6, "legal_basis", "contains", "zona", "Any zone"),
        (2, "legal_basis", "contains", "zona franca", "Free zone"),
        (1, "benefit", "prefix", "Meal", "Meals"),
    ]
    detail = [
        record(
            "1", 2020, 1, waiver_kind="Import duty", legal_basis="Lei da ZÔNA Franca"
        ),
        record("1", 2020, 2, waiver_kind="Import duty", benefit="Meal"),
        record(
            "1", 2020, 3, waiver_kind="Declared", benefit="meal", legal_basis="zona"
        ),
    ]
    items_df = run(model.dim_item, detail=detail, mechanism_rules=rules)
    expected = {1: "Free zone", 2: "Other import basis", 3: "meal"}
    assert dict(rows(items_df, "total_amount", "mechanism")) == expected


def test_hhi_of_three_groups(run):
    totals = [
        record(make_entity_id(group), 2020, amount)
        for group, amount in enumerate([50, 30, 20])
    ]
    assert rows(run(model.mart_year, totals), "hhi") == [(pytest.approx(3800),)]


def test_change_is_measured_from_the_previous_observed_year(run):
    mart_df = run(
        model.mart_group_year, [record("1", 2018, 100), record("1", 2021, 150)]
    )
    changes = rows(mart_df, "tax_year", "delta", "pct_change", "is_debut")
    assert changes == [(2018, None, None, True), (2021, 50, 0.5, False)]


def test_robust_z_scores_require_four_years_with_nonzero_dispersion(run):
    histories = {"a": [1, 2, 4, 8, 1024], "b": [1, 2, 4, -5], "c": [3, 3, 3, 3]}
    totals = [
        record(g, 2015 + n, x) for g, xs in histories.items() for n, x in enumerate(xs)
    ]
    scored_rows = rows(
        run(anomalies.robust_z_history, totals), "group_id", "tax_year", "z_history"
    )
    expected = [-1.348982, -0.674491, 0, 0.674491, 5.395926] + [None] * 8
    assert [score for _, _, score in scored_rows] == pytest.approx(expected, abs=1e-6)


def test_median_polish_detects_single_outlier(run):
    totals = [
        record(
            make_entity_id(size),
            2015 + n,
            size * year_effect * (50 if (size, n) == (3, 2) else 1),
        )
        for size in range(1, 6)
        for n, year_effect in enumerate([1, 2, 30, 4, 500])
    ]
    outliers_df = run(anomalies.median_polish_outliers, totals).where("is_outlier")
    assert rows(outliers_df, "group_id", "tax_year") == [("00000003", 2017)]


def test_partial_year_deflation_factor_uses_only_covered_months(run):
    factors_df = run(real_terms.coverage_factors, **PRICES)
    assert rows(factors_df, "tax_year", "base_period", "origin_index", "factor") == [
        (2020, "202608", 100, 2),
        (2021, "202608", 20, 10),
        (2022, "202608", None, None),
    ]


def test_amounts_are_inflation_adjusted_before_ranking(run):
    totals = [
        record(make_entity_id(1), 2020, 40),
        record(make_entity_id(2), 2021, 10),
        record(make_entity_id(3), 2022, 999),
        record("-3", 2020, 110),
    ]
    top_groups_df = run(recipients.top_groups_real, totals, **PRICES)
    assert rows(top_groups_df, "rank_no", "group_id", "real_amount", "share") == [
        (1, "00000002", 100, 0.25),
        (2, "00000001", 80, 0.2),
    ]


@pytest.mark.parametrize(
    ("n_groups", "per_mille", "sizes"),
    [(1001, (1, 10, 50, 100), [2, 11, 51, 101]), (100, (70,), [7])],
)
def test_band_sizes_are_rounded_up_exactly(spark, n_groups, per_mille, sizes):
    groups_df = spark.range(n_groups).selectExpr(
        "string(id) AS group_id", "1.00 AS nominal_amount", "1D AS real_amount"
    )
    bands_df = concentration.compute_concentration_bands(
        concentration.rank_real_totals(groups_df), per_mille
    )
    actual = sorted(rows(bands_df.where("scenario = 'all'"), "n_top", "real_amount"))
    assert actual == [(size, size) for size in sizes]


def test_classify_entities_applies_each_fallback_rule(run):
    expected = {
        (make_entity_id(1, 1), "28518"): ("code", "Rigs"),
        (make_entity_id(1, 2), "04000"): ("override", "Curated"),
        (make_entity_id(2, 1), "6000"): ("code", "Oil"),
        (make_entity_id(2, 2), "123456"): ("sibling", "Oil"),
        (make_entity_id(2, 3)[:-1], "00000"): ("no_code", "Unidentified"),
        (make_entity_id(3, 1), "28518"): ("code", "Rigs"),
        (make_entity_id(3, 2), "28526"): ("code", "Machines"),
        (make_entity_id(3, 3), "04000"): ("unmapped", "Unidentified"),
    }
    activity_by_prefix = {
        "28518": "Rigs",
        "285": "Machines",
        "06": "Oil",
        "12": "Too long",
    }
    classified_df = run(
        classification.classify_entities,
        [
            record(entity_id, 2020, 1, industry_code=code)
            for entity_id, code in expected
        ],
        label_maps=[("prefix_activity", *rule) for rule in activity_by_prefix.items()],
        group_overrides=[{"group_id": "00000001", "activity": "Curated"}],
    )
    assert {row[:2]: row[2:4] for row in rows(classified_df)} == expected


def test_strict_mode_raises_only_when_a_check_fails(run):
    records = [record(make_entity_id(1), 2020, 1, industry_code="28518")]
    strict_options = {"strict": True}
    with pytest.raises(DataCheckError, match="28518"):
        run(classification.unmapped_labels, records, options=strict_options)
    with pytest.raises(DataCheckError, match="add up"):
        run(quality.reconcile_breakdowns, records, options=strict_options)
    catalog = [("industry_catalog", "28518", "Rigs")]
    unmapped_df = run(
        classification.unmapped_labels,
        records,
        options=strict_options,
        label_maps=catalog,
    )
    assert unmapped_df.isEmpty()
    assert (
        run(quality.reconcile_breakdowns, records, records, strict_options).count() == 5
    )


def test_unmatched_id_fails_reconciliation_even_with_zero_amount(run):
    result_df = run(
        quality.reconcile_sources,
        [record("a", 2020, "0,00")],
        [record("b", 2020, "n/a")],
    )
    assert rows(result_df, "entity_id", "status") == [
        ("a", "totals_only"),
        ("b", "detail_only"),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_duplicates_are_numbered_across_blocks_and_files(spark):
    base_record = record("1", 2020, "5,0", tax="a")
    records = [base_record | {"file_name": f"2020_{n % 2}.csv"} for n in range(40)]
    near_duplicates = [
        {"amount": "5,00"},
        {"tax": None, "tax_form": "a"},
        {"file_name": "2021_0.csv"},
    ]
    raw_df = make_df(
        spark,
        "waiver_detail",
        ledger(*records, *(base_record | overrides for overrides in near_duplicates)),
    )
    duplicates_df = audits.duplicate_rows(raw_df, block_size=4)
    expected_order = [*range(2, 42, 2), *range(3, 42, 2)]
    assert (
        sorted(rows(duplicates_df, "occurrence", "record_no"))
        == list(enumerate(expected_order, 1))[1:]
    )
    assert set(rows(duplicates_df, "first_file_name", "first_record_no")) == {
        ("2020_0.csv", 2)
    }


@pytest.mark.parametrize("keys", [[1, 2, 3], [0, 2], [0, 0, 1], [0, None], [0, 0, 2]])
def test_dense_key_check_rejects_gaps_duplicates_and_nulls(spark, keys):
    df = make_df(spark, "id BIGINT", [(key,) for key in keys])
    profile_df = checks.profile_key(df, "table", ["id"], dense=True)
    assert rows(profile_df, "is_contiguous", "ok") == [(False, False)]
    with pytest.raises(DataCheckError):
        checks.require_dense_key(df, "id")


@pytest.mark.parametrize("n_excluded", [1, 500])
def test_top_names_skips_excluded_names_and_preserves_original_ranks(run, n_excluded):
    names = ["A", *(f"B{n}" for n in range(n_excluded)), "C", "D"]
    totals = [
        record("1", 2020, 999 - n, legal_name=name) for n, name in enumerate(names)
    ]
    links = [{"link_no": 1, "name_text": "b", "link_kind": "own", "is_excluded": True}]
    top_names_df = run(
        comparisons.top_names,
        totals,
        options={"count": 2},
        issuer_links=links,
        **PRICES,
    )
    expected = [(1, 1, "A"), (2, n_excluded + 2, "C")]
    assert rows(top_names_df, "line_no", "fiscal_rank", "legal_name") == expected


def test_usd_statement_mislabelled_as_brl_is_converted(run):
    def make_snapshot(ticker, market_cap):
        metadata = (
            f'{{"info": {{"financialCurrency": "BRL", "marketCap": {market_cap}}}}}'
        )
        return (
            ticker,
            metadata,
            ",2024-12-31,2022-12-31\nEBITDA,1,100\nTotal Revenue,1,250",
        )

    result_df = run(
        comparisons.convert_currency,
        issuer_snapshots=map(make_snapshot, "AB", (1000, 1001)),
    )
    assert rows(result_df, "ticker", "ebitda_brl") == [
        ("A", 100),
        ("B", pytest.approx(485)),
    ]


def test_comparison_check_fails_on_inconsistent_deflation_factors(spark):
    schema = "legal_name STRING, nominal_2023 DOUBLE, real_2023 DOUBLE, ebitda DOUBLE"
    consistent_rows = [("A", 10, 11, 1), ("B", 20, 22, None), ("C", 0, 0, 1)]
    for comparison, expected_ok in (
        (consistent_rows, True),
        ([*consistent_rows, ("D", 10, 11.001, None)], False),
    ):
        check_df = issuers.check_comparison(make_df(spark, schema, comparison), 2023)
        assert rows(check_df, "n_with_denominator", "ok") == [(2, expected_ok)]

"""Report tests on a synthetic ledger of three company groups, with manually computed results.

    group     2021  2022  2023
    mill         -    10    50   head office changes state and industry; branch has no industry code
    chemist      5     -    50   has no 2022 record; initially uses a variant of the mill's name
    zeta         -     8     -   has no industry code or state code

The price index is 50 in 2021 and 80 in 2022. In 2023 it is 100 through June, when ledger coverage
ends, and 150 afterwards. The base index was 200 and is now 400, giving inflation adjustment factors
of 8, 5 and 4.
"""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from forgone.cli import get_commands
from forgone.errors import DataCheckError
from forgone.jobs.serving import serve_from_warehouse
from forgone.plans import anomalies, quality
from tests.support import make_entity_id, ledger, record, rows, write_tables

HEAD_OFFICE = make_entity_id(1, 1)
BRANCH = make_entity_id(1, 2)
PLANT = make_entity_id(2)
SHOP = make_entity_id(3)
MILL = HEAD_OFFICE[:8]
CHEMIST = PLANT[:8]
ZETA = SHOP[:8]
NAME = "Açúcar do Norte SA"
RESPELT = "ACUCAR DO NORTE S.A."
MISSPELT = "Acucar do Norti SA"
OPEN, LAW = "Unidentified", "Lei das Máquinas"
FETCHED_AT = datetime(2025, 1, 1)


def make_snapshot(
    ticker: str, *lines: str, currency: str = "BRL", market_cap: int = 1
) -> tuple:
    info = {"financialCurrency": currency, "marketCap": market_cap}
    return ticker, json.dumps({"info": info}), "\n".join(lines)


def assert_table(df: DataFrame, columns: tuple[str, ...], *expected: tuple) -> None:
    """Assert that ``columns`` of ``df`` match the ``expected`` rows, ignoring row order."""

    def round_floats(row: tuple) -> tuple:
        return tuple(
            round(value, 6) if isinstance(value, float) else value for value in row
        )

    assert Counter(map(round_floats, rows(df, *columns))) == Counter(
        map(round_floats, expected)
    )


@pytest.fixture(scope="module")
def three_groups(tmp_path_factory):
    regional_fields = {"waiver_kind": "Declared", "benefit": "North 75%"}
    levels = {2021: [50] * 12, 2022: [80] * 12, 2023: [100] * 6 + [150] * 6}
    price_index = {
        f"{y}{m:02d}": level for y in levels for m, level in enumerate(levels[y], 1)
    }
    price_index |= {"202412": 200, "202609": 400, "202610": 999}
    return write_tables(
        tmp_path_factory.mktemp("three_groups"),
        waiver_totals=ledger(
            record(
                HEAD_OFFICE,
                2022,
                10,
                legal_name=NAME,
                industry_code="01110",
                state_code="SP",
            ),
            record(
                HEAD_OFFICE,
                2023,
                30,
                legal_name=NAME,
                industry_code="10110",
                state_code="RJ",
            ),
            record(BRANCH, 2023, 20, legal_name=NAME, state_code="SP"),
            record(
                PLANT,
                2021,
                5,
                legal_name=RESPELT,
                industry_code="20110",
                state_code="SP",
            ),
            record(PLANT, 2023, 50, legal_name=MISSPELT, industry_code="20110"),
            record(SHOP, 2022, 8, legal_name="Zeta"),
        ),
        waiver_detail=ledger(
            record(HEAD_OFFICE, 2023, 30, **regional_fields),
            record(BRANCH, 2023, 20, industry_code="64000", **regional_fields),
            record(PLANT, 2023, 30, **regional_fields),
            record(PLANT, 2023, 20, waiver_kind="Import duty", legal_basis=LAW),
        ),
        mechanism_rules=[
            (1, "benefit", "prefix", "North", "Regional"),
            (2, "legal_basis", "contains", "maquinas", "Machinery"),
        ],
        label_maps=[
            ("prefix_activity_old", "10", "Food"),
            ("prefix_activity", "10", "Food"),
            ("prefix_activity", "101", "Sugar"),
            ("prefix_activity", "20", "Chemicals"),
            ("activity_sector", "Food", "Farming"),
            ("activity_sector", "Sugar", "Farming"),
            ("mechanism_theme", "Regional", "Development"),
            ("section_name", "C", "Manufacturing"),
        ],
        group_overrides=[{"group_id": ZETA, "activity": "Food"}],
        macro_series=[
            ("prices", period, str(level)) for period, level in price_index.items()
        ],
        year_coverage=[(2021, 1, 12), (2022, 1, 12), (2023, 1, 6)],
        issuer_links=[
            (1, "norti", None, "own", None, False, None),
            (2, "AÇÚCAR", "MILL3", "proxy", None, False, None),
            (3, "zeta", "ZETA3", "own", None, True, "EBITDA 3.3 | Net 1.3"),
            (4, "unused", "ZETA3", "own", None, False, "EBITDA 3.2"),
            (5, "unused", "GONE3", "own", None, False, "EBITDA 1"),
        ],
        issuer_snapshots=[
            make_snapshot("MILL3", ",2023-12-31", "EBITDA,500"),
            make_snapshot("ZETA3", ",2023-12-31", "EBITDA,3350000000"),
        ],
    )


def test_served_amounts_are_rebased_to_requested_price_year(spark, three_groups):
    served_df = serve_from_warehouse(spark, three_groups, price_year=2022)
    assert_table(
        served_df.where("request = 'group_detail' AND key_b = 'year'"),
        ("key_a", "key_c", "nominal_amount", "rebased_amount"),
        (MILL, "2022", 10, 10),
        (MILL, "2023", 50, 40),
        (CHEMIST, "2021", 5, 8),
        (CHEMIST, "2023", 50, 40),
        (ZETA, "2022", 8, 8),
    )


def test_rounds_half_to_even_with_less_drift_at_coarser_grain(spark, tmp_path):
    midpoint_records = [record(HEAD_OFFICE, 2023, "2,50"), record(PLANT, 2023, "0,50")]
    data_dir = write_tables(
        tmp_path,
        waiver_totals=ledger(*midpoint_records, record(SHOP, 2023, "-3,50")),
        waiver_detail=ledger(*midpoint_records),
    )
    assert_table(
        quality.rounding_differences(spark, data_dir),
        ("grain", "n_cells", "exact_amount", "rounded_amount", "drift"),
        ("entity_year", 3, -0.5, -2, 1.5),
        ("item_year", 2, 3, 2, 1),
        ("cube", 1, 3, 3, 0),
    )


def test_bulletin_reconciliation_requires_twelve_months_averaging_to_annual_index(
    spark, tmp_path
):
    def make_bulletin(doc_id: int, year: int, levels: list[str]) -> tuple:
        months = "JAN FEV MAR ABR MAI JUN JUL AGO SET OUT NOV DEZ".split()
        lines = "\n".join(map(" ".join, zip(months, levels, strict=False)))
        return doc_id, "7", "prices", "bulletin", FETCHED_AT, f"{year} {lines}"

    body = [
        {"V": "Value"},
        *({"D1C": "7", "D3C": f"2020{m:02d}", "V": "10"} for m in range(1, 13)),
    ]
    documents = [
        (0, "7", "prices", "flat", FETCHED_AT, json.dumps(body)),
        make_bulletin(1, 2020, ["9,50", "10,50"] * 6),
        make_bulletin(2, 2020, ["10,00"] * 11 + ["10,12"]),
        make_bulletin(3, 2020, ["10,00"] * 11),
        make_bulletin(4, 2021, ["10,00"] * 12),
    ]
    assert_table(
        quality.reconcile_bulletins(
            spark, write_tables(tmp_path, series_documents=documents)
        ),
        ("doc_id", "n_months", "bulletin_mean", "annual_value", "status"),
        (1, 12, 10, 10, "ok"),
        (2, 12, 10.01, 10, "differs"),
        (3, 11, 10, 10, "incomplete"),
        (4, 12, 10, None, "no_annual"),
    )


def test_budget_reconciliation_sums_only_direct_children(spark, tmp_path):
    budget_lines = [
        ("4. All", 30),
        (" 4.1 Staff", 12),
        ("  4.1.2 Pay", 11),
        (" 4.10 Aid", 18),
        ("4a", 1),
    ]
    annual = [
        ("annual", n, "2023", label, Decimal(millions))
        for n, (label, millions) in enumerate(budget_lines)
    ]
    monthly = [("monthly", 1, f"2023-{m:02d}-01", "", Decimal(1)) for m in range(1, 13)]
    monthly += [
        ("monthly", 2, f"2023-{m:02d}-01", "", Decimal(1)) for m in range(1, 12)
    ]
    assert_table(
        quality.reconcile_budget(
            spark, write_tables(tmp_path, budget_cells=annual + monthly)
        ),
        (
            "outline",
            "n_months",
            "months_ok",
            "n_children",
            "children_millions",
            "children_ok",
        ),
        ("4", 0, False, 2, 30, True),
        ("4.1", 12, True, 1, 11, False),
        ("4.1.2", 11, False, 0, 0, None),
        ("4.10", 0, False, 0, 0, None),
        (None, 0, False, 0, 0, None),
    )


def test_suspect_records_are_listed_per_finding_and_duplicates_can_swap_ranks(
    spark, tmp_path
):
    duplicate_record = record(HEAD_OFFICE, 2023, 3, industry_code="10110")
    detail = ledger(
        duplicate_record,
        duplicate_record,
        record(PLANT, 2023, 5, industry_code=" 00000 "),
        record("-3", 2023, -1),
        record(SHOP, 2023, "1.234,56", industry_code="10110"),
    )
    data_dir = write_tables(tmp_path, waiver_detail=detail)
    assert_table(
        quality.find_suspect_records(spark, data_dir),
        ("record_no", "finding"),
        (4, "no_code"),
        (5, "no_code"),
        (5, "negative"),
        (5, "sentinel"),
        (6, "unreadable"),
    )
    assert_table(
        quality.duplicate_impact_by_group(spark, data_dir),
        ("group_id", "amount", "n_repeats", "net_amount", "rank_with", "rank_without"),
        (MILL, 6, 1, 3, 1, 2),
        (CHEMIST, 5, 0, 5, 2, 1),
        ("-3", -1, 0, -1, 3, 3),
    )


def test_flags_outliers_in_both_tails(spark, tmp_path):
    records = [record(make_entity_id(n), 2020, 2**n) for n in range(20)]
    data_dir = write_tables(tmp_path, waiver_totals=ledger(*records))
    # The min and max have an absolute z-score of 9.5 / (1.4826 * 5) = 1.28; adjacent values, 1.15.
    outliers_df = anomalies.flag_outliers(spark, data_dir, threshold=1.2)
    assert_table(outliers_df, ("amount", "reason"), (1, "peer"), (2**19, "peer"))


@pytest.mark.parametrize(
    ("last_year", "missing", "complaint"),
    [
        (2023, [("gdp", 2024), ("prices", 2024)], "lack ledger years"),
        (2024, [], None),
        (2025, [], "years that the ledgers lack"),
    ],
)
def test_strict_mode_requires_series_years_to_match_ledger_years(
    spark, tmp_path, last_year, missing, complaint
):
    def make_response(series_name: str, periods_per_year: int) -> tuple:
        periods = (
            f"{y}{n + 1:02d}"
            for y in range(2015, last_year + 1)
            for n in range(periods_per_year)
        )
        body = [
            {"V": "Value"},
            *({"D1C": "7", "D3C": period, "V": "1"} for period in periods),
        ]
        return periods_per_year, "7", series_name, "flat", FETCHED_AT, json.dumps(body)

    data_dir = write_tables(
        tmp_path,
        series_documents=[make_response("prices", 12), make_response("gdp", 4)],
    )
    assert (
        rows(
            quality.find_missing_periods(spark, data_dir), "series_name", "series_year"
        )
        == missing
    )
    if complaint:
        with pytest.raises(DataCheckError, match=complaint):
            quality.find_missing_periods(spark, data_dir, strict=True)
    else:
        assert quality.find_missing_periods(spark, data_dir, strict=True).isEmpty()

"""Test jobs that persist state between runs.

All recipients, responses and figures are synthetic test data.
"""

import hashlib
import json
from datetime import datetime
from functools import partial
from itertools import permutations
from pathlib import Path

import pytest
from forgone.errors import DataCheckError
from forgone.jobs import increments, publishing, regional, sector_labels, staging
from forgone.operators import intake
from forgone.plans.ledger import Ledger
from forgone.session import run_concurrently
from forgone.sources.store import Release, Store
from forgone.sources.tables import TOTALS_FIELDS
from tests.support import (
    add_file,
    assert_matches_sql,
    csv_bytes,
    make_download,
    make_entity_id,
    ledger,
    record,
    rows,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "out")


def test_staging_quarantines_rejected_rows(spark, odd_dir, store):
    staged_df = staging.stage_detail(spark, odd_dir, store.root)
    n_raw = Ledger(spark, odd_dir).table("waiver_detail").count()
    assert 0 < store.latest().read("quarantine").count() == n_raw - staged_df.count()


def test_unusable_responses_and_missing_years_are_reported(spark, tmp_path, store):
    quarters = [{}] + [
        {"D3C": f"20200{quarter}", "V": "1.5"} for quarter in range(1, 5)
    ]
    bodies = [json.dumps(quarters), "[{}]", "<html>"]
    documents = [
        (n, "R", "gdp", "flat", datetime(2026, 1, 1 + n), b)
        for n, b in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path / "in", series_documents=documents)
    assert rows(regional.build_macro_tables(spark, data_dir, store.root)) == [
        ("R", "gdp", 2020, 6e6, 0)
    ]
    unusable_df = store.latest().read("unusable_responses.csv")
    assert rows(unusable_df, "doc_id", "problem") == [(1, "empty"), (2, "unreadable")]
    assert store.latest().read("missing_years.csv").count() == 19


def test_invalid_or_stale_response_does_not_overwrite_price_base(
    spark, tmp_path, store
):
    def run_update(doc_id, period, value, suffix=""):
        series = [{"localidade": {"id": "R"}, "serie": {period: value}}]
        body = json.dumps([{"id": "2266", "resultados": [{"series": series}]}]) + suffix
        documents = [(doc_id, "R", "prices", "nested", datetime(2026, 9, doc_id), body)]
        data_dir = write_tables(tmp_path / str(doc_id), series_documents=documents)
        (is_current,) = rows(
            regional.update_price_base(spark, data_dir, store.root), "is_current"
        )
        (price_base,) = rows(
            store.latest().read("price_bases.json"), "base_month", "base_index"
        )
        return *is_current, *price_base

    assert run_update(1, "202607", "7.5") == (True, "2026-07", 7.5)
    assert run_update(2, "202608", "...") == (False, "2026-07", 7.5)
    assert run_update(3, "202606", "7.0") == (False, "2026-07", 7.5)
    assert run_update(4, "202608", "8.0") == (True, "2026-08", 8.0)
    assert run_update(5, "202609", "9.0", suffix=',"x":1') == (False, "2026-08", 8.0)


def test_only_current_factors_are_published(spark, sample_dir, store):
    publishing.check_before_publishing(spark, sample_dir, store.root)
    assert list(store.child("published").latest().tables) == ["current.json"]


def test_refresh_rewrites_only_labels_and_rejects_changed_recipients(
    spark, tmp_path, store
):
    data_dir = write_tables(
        tmp_path / "in",
        waiver_totals=ledger(record(make_entity_id(1), 2020, 5, industry_code="28518")),
        label_maps=[
            ("prefix_activity_old", "28", "Tools"),
            ("prefix_activity", "285", "Machines"),
        ],
    )

    def run_refresh():
        refreshed_df = sector_labels.refresh_sector_labels(spark, data_dir, store.root)
        return rows(refreshed_df, "total_amount", "activity", "relabelled")

    assert run_refresh() == [(5, "Machines", True)]
    add_file(data_dir, "waiver_totals", ledger(record(make_entity_id(1), 2019, 100)))
    assert run_refresh() == [(5, "Machines", True)]
    assert store.latest().tables["amounts"]["folders"] == ["v000001/amounts"]

    published_version = store.latest().version
    add_file(
        data_dir,
        "waiver_totals",
        ledger(record(make_entity_id(1), 2021, 1, industry_code="06000")),
    )
    with pytest.raises(DataCheckError):
        run_refresh()
    assert store.latest().version == published_version


def _make_restatement(download_id, file_name, day, **amounts):
    records = [record(entity_id, 2020, amount) for entity_id, amount in amounts.items()]
    return make_download(download_id, file_name, day, csv_bytes(TOTALS_FIELDS, records))


def _merge_in_every_order(spark, base_dir, files):
    """Merge one file per run and return the final fact table rows for each arrival order."""

    def merge(run_id, arrival_order):
        totals = ledger(*(record(entity_id, 2020, 1) for entity_id in "abc"))
        data_dir = write_tables(base_dir / f"in-{run_id}", waiver_totals=totals)
        store = Store(spark, base_dir / f"out-{run_id}")
        for file in arrival_order:
            add_file(data_dir, "ledger_files", [file])
            increments.merge_restatements(spark, data_dir, store.root)
        return rows(
            intake.with_merge_outcome(store.latest().read(increments.FACT_TABLE))
        )

    return run_concurrently(
        spark, *(partial(merge, *run) for run in enumerate(permutations(files)))
    )


def test_restatement_merge_is_independent_of_arrival_order(spark, tmp_path):
    files = [
        _make_restatement(1, "1.csv", 9, a=2, d=5),
        _make_restatement(2, "2.csv", None, a=3, b=1, d=6),
    ]
    for merged_rows in _merge_in_every_order(spark, tmp_path, files):
        assert merged_rows == [
            ("a", 2020, 2, 1, "1.csv", "updated"),
            ("b", 2020, 1, 1, "2.csv", "confirmed"),
            ("c", 2020, 1, 1, None, "untouched"),
            ("d", 2020, 5, None, "1.csv", "inserted"),
        ]


@pytest.mark.parametrize(
    ("last", "fact"),
    [
        (
            _make_restatement(3, "g.csv", None, b=4),
            [(3, "f.csv"), (4, "g.csv"), (1, None)],
        ),
        (make_download(3, "f.csv", 3, b""), [(1, None)] * 3),
    ],
)
def test_corrected_file_retracts_all_rows_from_previous_version(
    spark, tmp_path, last, fact
):
    files = [
        _make_restatement(1, "f.csv", 1, a=2, b=99, d=5),
        _make_restatement(2, "f.csv", 2, a=3),
        last,
    ]
    for merged_rows in _merge_in_every_order(spark, tmp_path, files):
        assert [(amount, source) for _, _, amount, _, source, _ in merged_rows] == fact

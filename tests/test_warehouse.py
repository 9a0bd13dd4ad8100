"""Tests for warehouse builds, updates and publishing, with manually computed expected results.

All recipients and amounts are synthetic.
"""

import hashlib

import pytest

from forgone.errors import DataCheckError, WrongStoreError
from forgone.jobs import increments
from forgone.jobs.maintenance import update_warehouse
from forgone.jobs.provenance import publish_with_provenance
from forgone.jobs.warehouse import build_warehouse
from forgone.plans import recipients
from forgone.plans.warehouse import TABLES
from forgone.sources.store import Release, Store
from forgone.sources.tables import DETAIL_FIELDS, TOTALS_FIELDS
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


def test_incremental_updates_match_full_rebuild(spark, tmp_path):
    store = Store(spark, tmp_path / "out")

    def run_update(dir_name, **tables):
        return update_warehouse(
            spark, write_tables(tmp_path / dir_name, **tables), store.root
        )

    initial_records = ledger(
        record(A, 2020, 1, state_code="N"), record(B, 2020, 5, state_code="N")
    )
    restated_record = record(A, 2020, 7, state_code="S")
    superseded_records = [record(B, 2020, 99), record(C, 2020, 9)]
    downloads = [
        make_download(1, "t.csv", 1, csv_bytes(TOTALS_FIELDS, superseded_records)),
        make_download(
            2, "d.csv", 1, csv_bytes(DETAIL_FIELDS, [record(B, 2020, 2)] * 2)
        ),
    ]
    first_df = run_update(
        "first",
        waiver_totals=initial_records,
        waiver_detail=initial_records,
        ledger_files=downloads,
    )
    assert rows(first_df.where("mart = 'mart_year'")) == [
        ("mart_year", "", 2020, 109, 3, None)
    ]

    new_year_records = ledger(record(B, 2024, 3), record(B, 2024, "unreadable"))
    correction = make_download(
        3, "t.csv", 2, csv_bytes(TOTALS_FIELDS, [restated_record])
    )
    previous_version = store.latest().version
    original_upsert = Release.upsert

    def upsert_and_interrupt(release, name, *args, **kwargs):
        original_upsert(release, name, *args, **kwargs)
        if name == "dim_entity":
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Release, "upsert", upsert_and_interrupt)
        run_update("stopped", waiver_totals=new_year_records, ledger_files=[correction])
    assert store.latest().version == previous_version

    second_df = run_update(
        "second", waiver_totals=new_year_records, ledger_files=[correction]
    )
    updated_release = store.latest()
    assert rows(
        run_update("again", waiver_totals=new_year_records, ledger_files=downloads)
    ) == rows(second_df)
    assert store.latest().version == updated_release.version
    assert rows(updated_release.read("quarantine_totals"), "reason") == [
        ("unreadable_amount",)
    ]

    rebuild_dir = write_tables(
        tmp_path / "clean",
        waiver_totals=ledger(restated_record, initial_records[1], *new_year_records),
        waiver_detail=ledger(
            initial_records[0], record(B, 2020, 2), record(B, 2020, 2)
        ),
    )
    build_warehouse(spark, rebuild_dir)
    for name in TABLES:
        dfs = (updated_release.read(name), spark.table(name))
        incremental_rows, rebuilt_rows = (
            rows(df.drop("file_name", "record_no")) for df in dfs
        )
        assert incremental_rows == rebuilt_rows, name


@pytest.mark.parametrize(
    "job", [update_warehouse, increments.add_new_year, increments.merge_restatements]
)
def test_job_rejects_store_written_by_another_job(spark, empty_dir, tmp_path, job):
    with Store(spark, tmp_path).publish() as release:
        release.write("dim_entity", spark.range(1))
    with pytest.raises(WrongStoreError):
        job(spark, empty_dir, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == [release.version]


@pytest.mark.parametrize(
    "content", [b"a;b\r\n", csv_bytes(TOTALS_FIELDS, []) + b"1;2\r\n"]
)
def test_build_fails_on_invalid_header_or_field_count(
    spark, empty_dir, tmp_path, content
):
    (tmp_path / "2020.csv").write_bytes(content)
    with pytest.raises(DataCheckError):
        build_warehouse(spark, empty_dir, files_dir=str(tmp_path))


def test_publish_records_source_provenance(spark, tmp_path):
    files = {
        "2020_d.csv": (
            9,
            csv_bytes(DETAIL_FIELDS, [record(A, 2020, 2, legal_basis="L")] * 2),
        ),
        "2021_t.csv": (3, csv_bytes(TOTALS_FIELDS, [record(A, 2021, 4)])),
        "2022_x.csv": (20, b"not a ledger"),
    }
    data_dir = write_tables(
        tmp_path / "in",
        ledger_files=[
            make_download(n, name, *file)
            for n, (name, file) in enumerate(files.items())
        ],
        year_coverage=[(2020, 1, 12)],
    )
    with pytest.raises(DataCheckError):
        publish_with_provenance(spark, data_dir, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()

    expected_audit = {"n_records": "202", "n_repeats": "101", "n_mismatches": "112"}
    count_metrics = ("n_entities", "n_item_years", "n_legal_bases", "n_mechanisms")
    assert set(rows(publish_with_provenance(spark, data_dir, rule_version="v7"))) == {
        *(
            ("sha256", name, hashlib.sha256(data).hexdigest())
            for name, (_, data) in files.items()
        ),
        *(
            (metric, year, value)
            for metric, values in expected_audit.items()
            for year, value in zip(("2020", "2021", "all"), values, strict=True)
        ),
        *((metric, "", "1") for metric in count_metrics),
        ("year_gap", "2020", "coverage_only"),
        ("year_gap", "2021", "ledger_only"),
        ("source_date", "", "2025-01-03"),
        ("rule_version", "", "v7"),
        ("extracted_on", "", "2026-09-17"),
    }

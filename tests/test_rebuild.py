"""Tests for the full rebuild: stage outputs and resuming after a failure."""

import shutil
from dataclasses import replace

import pytest
from forgone.jobs import rebuild
from forgone.sources.store import Store
from forgone.sources.tables import DETAIL_FIELDS
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    make_entity_id,
    ledger,
    record,
    rows,
    query_reference_sql,
    write_tables,
)


class SimulatedClusterFailure(Exception):
    """Raised to simulate a cluster failure."""


@pytest.fixture(scope="module")
def root(spark, odd_dir, tmp_path_factory):
    """Return the output store of a rebuild that failed partway through a stage and was resumed."""
    out_dir = str(tmp_path_factory.mktemp("rebuilt"))

    def write_partial_then_fail(source, release):
        release.write("cube", source.years)
        raise SimulatedClusterFailure

    stages = [
        (
            replace(stage, write=write_partial_then_fail)
            if stage.name == "explorer"
            else stage
        )
        for stage in rebuild.FROM_WAREHOUSE
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedClusterFailure):
        patch.setattr(rebuild, "FROM_WAREHOUSE", stages)
        rebuild.rebuild_all(spark, odd_dir, out_dir)
    assert Store(spark, out_dir).child("publication").latest().version is None
    rebuild.rebuild_all(spark, odd_dir, out_dir)
    return Store(spark, out_dir)


def test_resume_reruns_only_the_failed_stage(root):
    versions = root.child("publication").latest().notes["stages"]
    assert versions.pop("explorer") == "v000002"
    assert list(versions.values()) == ["v000001"] * 5


def test_evidence_files_contain_raw_records(odd_dir, root):
    audit_release = root.child("raw_audit").latest()
    duplicates_df = audit_release.read("repeated_records.csv")
    assert set(DETAIL_FIELDS) < set(duplicates_df.columns)
    lineage_sql = "SELECT file_name, record_no FROM stated"
    assert_same_rows(
        rows(duplicates_df, "file_name", "record_no"),
        query_reference_sql(odd_dir, "duplicate_rows", lineage_sql),
    )
    raw_records_sql = (
        f"SELECT file_name, record_no, {', '.join(DETAIL_FIELDS)} FROM stated WHERE "
    )
    for name, condition in (
        ("negative", "value < 0"),
        ("sentinel", "entity_id = '-3'"),
    ):
        expected = query_reference_sql(
            odd_dir, "valued_detail", raw_records_sql + condition
        )
        evidence_df = audit_release.read(f"{name}_records.csv")
        assert_same_rows(
            rows(evidence_df, "file_name", "record_no", *DETAIL_FIELDS), expected
        )


def test_failed_checks_are_reported_without_stopping_the_run(root):
    report = root.child("real_terms").latest()
    composition = root.child("composition").latest()
    reconciliation = dict(rows(report.read("reconciliation.json"), "breakdown", "ok"))
    assert {name for name, ok in reconciliation.items() if ok} == {
        "sector",
        "section",
        "group",
    }
    reasons = dict(rows(report.read("unpriced_years.json"), "tax_year", "reason"))
    assert (reasons[2014], reasons[2017]) == ("no_coverage", "missing_index_months")
    assert set(rows(composition.read("check_outcomes.json"), "ok")) == {(False,)}
    assert root.child("publication").latest().notes["publishable"] is False


def test_copied_store_is_self_contained(spark, root, tmp_path):
    shutil.copytree(root.child("composition").root, tmp_path / "copy")
    items_df = Store(spark, tmp_path / "copy").latest().read("items.json")
    assert all(str(tmp_path) in path for path in items_df.inputFiles())
    years = [entry.tax_year for entry in items_df.first().years]
    assert years == sorted(set(years)) and len(years) > 10


def test_new_coverage_reruns_and_unblocks_only_dependent_stages(spark, tmp_path):
    records = ledger(record(make_entity_id(1), 2020, 5))
    data_dir = write_tables(
        tmp_path / "in",
        waiver_totals=records,
        waiver_detail=records,
        macro_series=[("prices", "202001", "100"), ("prices", "202608", "300")],
    )
    out_dir = str(tmp_path / "out")
    assert rows(rebuild.rebuild_all(spark, data_dir, out_dir)) == [
        (2020, 5, None, 5, 5, True)
    ]

    add_file(data_dir, "year_coverage", [(2020, 1, 1)])
    assert rows(rebuild.rebuild_all(spark, data_dir, out_dir)) == [
        (2020, 5, 15, 5, 5, True)
    ]
    metadata = Store(spark, out_dir).child("publication").latest().notes
    rerun_stages = {
        name for name, version in metadata["stages"].items() if version != "v000001"
    }
    assert (rerun_stages, metadata["publishable"]) == (
        {"real_terms", "composition"},
        True,
    )

"""Tests that streaming results match batch results regardless of input order, batching or failures."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException
from forgone.session import run_concurrently
from forgone.sources.store import Store
from forgone.sources.tables import TOTALS_FIELDS
from forgone.streaming.audits import stream_reconcile_sources, stream_repeat_alerts
from forgone.streaming.downloads import stream_ledger_files
from forgone.streaming.model import stream_entity_upsert, stream_mechanism_totals
from tests.support import (
    add_file,
    assert_matches_sql,
    csv_bytes,
    make_download,
    ledger,
    record,
    rows,
    write_tables,
)

STREAMED_TABLES = ("waiver_detail", "waiver_totals", "ledger_files")
STREAMS = [
    stream_ledger_files,
    stream_mechanism_totals,
    stream_entity_upsert,
    stream_repeat_alerts,
    stream_reconcile_sources,
]


@contextmanager
def crash(when):
    """Inject a failure "before" or "after" the next batch is published and assert the stream fails."""
    original_publish = Store.publish

    @contextmanager
    def publish_and_crash(store, carry_over):
        with original_publish(store, carry_over) as release:
            yield release
            if when == "before":
                raise OSError("simulated crash")
        raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "publish", publish_and_crash)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            yield


def test_reconciliation_mismatch_is_reported_resolved_and_reopened(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    out_dir = str(tmp_path / "out")

    def append_and_reconcile(table_name, amount):
        add_file(data_dir, table_name, ledger(record("a", 2020, amount)))
        return rows(
            stream_reconcile_sources(spark, data_dir, out_dir), "status", "difference"
        )

    assert append_and_reconcile("waiver_totals", 5) == [("totals_only", -5)]
    assert append_and_reconcile("waiver_detail", 5) == []
    assert append_and_reconcile("waiver_detail", 2) == [("differs", 2)]


def test_stream_uses_rocksdb_state_store_and_restores_session_config(
    spark, odd_dir, tmp_path
):
    stream_repeat_alerts(spark, odd_dir, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "_stream" / "offsets" / "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_rejects_existing_releases_without_checkpoint(spark, odd_dir, tmp_path):
    with Store(spark, tmp_path).publish() as release:
        release.notes["batch_id"] = 7
    with pytest.raises(RuntimeError, match="use a new one"):
        stream_entity_upsert(spark, odd_dir, str(tmp_path))


def test_stream_with_trigger_interval_polls_until_stopped(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", waiver_totals=ledger(record("a", 2020, 1)))
    store = Store(spark, tmp_path / "out")

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while store.latest().notes.get("batch_id") != batch_id:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            stream_entity_upsert, spark, data_dir, store.root, interval="1 second"
        )
        try:
            wait_for_batch(0)
            add_file(data_dir, "waiver_totals", ledger(record("a", 2019, 2)))
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert rows(future.result(), "entity_id", "total_amount") == [("a", 3)]


def test_latest_file_version_is_stored_regardless_of_arrival_order(spark, tmp_path):
    original_csv = csv_bytes(
        TOTALS_FIELDS, [record("a", 2020, 2), record("b", 2020, 9), record("", 1, 1)]
    )
    corrected_csv = csv_bytes(TOTALS_FIELDS, [record("a", 2020, 3)])
    downloads = [
        make_download(n, "f.csv", n, data)
        for n, data in enumerate([original_csv, corrected_csv, b""], 1)
    ]
    expected = {1: ([("a", 2), ("b", 9)], 1), 2: ([("a", 3)], 0), 3: ([], 1)}

    def ingest_and_verify(run_id, arrival_order):
        data_dir = write_tables(tmp_path / f"in-{run_id}")
        store = Store(spark, tmp_path / f"out-{run_id}")
        for n_arrived, download in enumerate(arrival_order, 1):
            add_file(data_dir, "ledger_files", [download])
            stream_ledger_files(spark, data_dir, store.root)
            staged_rows = rows(
                store.latest().read("stage_totals"), "entity_id", "amount"
            )
            latest_download_id, *_ = max(arrival_order[:n_arrived])
            assert (staged_rows, store.latest().read("quarantine").count()) == expected[
                latest_download_id
            ]

    run_concurrently(
        spark,
        *(
            partial(ingest_and_verify, *run)
            for run in enumerate(permutations(downloads))
        ),
    )

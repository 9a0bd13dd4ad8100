"""A streaming sink that commits each micro-batch to a store exactly once."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forgone.sources.folder import Folder
from forgone.sources.store import Release, Store

_PROGRESS_DIR = "_stream"

# State is never evicted, so use RocksDB to let it grow beyond the JVM heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query, applying defaults for any state store settings the session hasn't set.

    The query copies the configuration at startup, so the session's is restored immediately.
    """
    with _start_lock:
        unset_keys = [
            key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_CONF[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def consume_stream(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, Release], None],
    out_dir: str | None,
    interval: str | None = None,
) -> Release:
    """Process all input that has arrived since the last run, and return the latest release.

    With a trigger ``interval`` such as "1 minute", poll for input until the query is stopped.

    ``apply_batch`` writes one micro-batch to a release that inherits the previous one's tables.
    The batch ID is committed with the release, so batches replayed after a restart are skipped.
    For streaming aggregations, ``apply_batch`` receives only the updated rows.
    """
    spark = stream.sparkSession
    store = Store(spark, out_dir)
    if store.latest().version and not Folder(spark, store.root).has(_PROGRESS_DIR):
        # Without the checkpoint, batch IDs would restart and new input would be skipped as replays.
        raise RuntimeError(
            f"{store.root} has releases but no {_PROGRESS_DIR} folder; use a new one"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.latest().notes.get("batch_id", -1):
            # The output is already committed, but the batch must still run to persist its state.
            batch.write.format("noop").mode("append").save()
            return
        with store.publish(carry_over=True) as release:
            apply_batch(batch, release)
            release.notes["batch_id"] = batch_id

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root}/{_PROGRESS_DIR}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    query = _start_query(spark, writer)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return store.latest()

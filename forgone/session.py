"""Spark sessions, the shared working directory and reliable checkpoints."""

import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many similar stages, which can share their generated and compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a call site for every Column costs more than planning a short query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_dir_lock = threading.Lock()


def build_session(local_cores: int | None = None, memory: str = "8g") -> SparkSession:
    """Get or create a Spark session tuned for these jobs.

    If ``local_cores`` is set, Spark runs in local mode with ``memory`` of driver heap.
    Otherwise the master and resource settings come from ``spark-submit``.
    """
    builder = SparkSession.builder.appName("forgone").config(map=_SPARK_CONF)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.driver.memory": memory,
                "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
                "spark.sql.shuffle.partitions": local_cores,
                # Local tasks are cheap to start, so even small tables can use every core.
                "spark.sql.files.openCostInBytes": "256k",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
                "spark.ui.showConsoleProgress": "false",
            }
        )
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        current = context.getCheckpointDir()
        if configured:
            if (
                current is None
                or f"{urlparse(configured).path.rstrip('/')}/" not in current
            ):
                context.setCheckpointDir(configured)
            return configured
        if current is None:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            context.setCheckpointDir(tempfile.mkdtemp(prefix="forgone-"))
        return context.getCheckpointDir()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and evaluate the aggregate ``metric`` over it in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, metric.alias("metric")))
    return checkpointed, observation.get["metric"]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""Test helpers for building small input tables and comparing Spark results with DuckDB."""

import csv
import io
import math
import re
import threading
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from forgone import plain_sql
from forgone.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(20,8)": pa.decimal128(20, 8),
    "DECIMAL(30,2)": pa.decimal128(30, 2),
}


def _arrow_table(schema: str, records: Iterable[dict | tuple]) -> pa.Table:
    types = {
        name: _ARROW_TYPES[sql_type]
        for name, sql_type in map(str.split, schema.split(", "))
    }
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(types, r, strict=True)) for r in records
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(types))


def make_df(
    spark: SparkSession, schema: str, records: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from records. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(_arrow_table(SCHEMAS.get(schema, schema), records))


def add_file(data_dir: Path | str, table: str, records: Iterable[dict | tuple]) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(_arrow_table(SCHEMAS[table], records), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def make_entity_id(group: int, branch: int = 1) -> str:
    """Build a valid establishment ID."""
    return f"{group:08d}{branch:04d}00"


def record(
    entity_id: str | None, year: int | str | None, amount: object, **fields: object
) -> dict:
    """Build a raw ledger record. Omitted fields are null."""
    values = {"entity_id": entity_id, "tax_year": year, "amount": amount, **fields}
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }


def ledger(*records: dict) -> list[dict]:
    """Add a file name and record number to each record, defaulting to one file per tax year."""
    return [
        {
            "file_name": f"{fields['tax_year']}_ledger.csv",
            "record_no": record_no,
            **fields,
        }
        for record_no, fields in enumerate(records, start=2)
    ]


def csv_bytes(
    fields: Sequence[str], records: Iterable[dict], **dialect: object
) -> bytes:
    """Serialize records in the publisher's ledger format: semicolon-delimited Latin-1 CSV."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, fields, delimiter=";", extrasaction="ignore", **dialect
    )
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().encode("latin-1", "replace")


def make_download(
    download_id: int, file_name: str, day: int | None, content: bytes
) -> tuple:
    """Build a ``ledger_files`` row for a file modified on the given day of January 2025."""
    return (
        download_id,
        file_name,
        day and datetime(2025, 1, day),
        datetime(2025, 2, 1),
        content,
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_reference_sql(
    data_dir: str, name: str, query: str = "SELECT * FROM stated"
) -> list[tuple]:
    """Run ``query`` with the reference SQL statement ``name`` exposed as the CTE ``stated``."""
    with connect(data_dir) as connection:
        return connection.sql(
            f"WITH stated AS ({plain_sql.build_query(name)}) {query}"
        ).fetchall()


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan of ``df``."""
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", physical_plan(df, "formatted")
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def collect_scan_metrics(df: DataFrame) -> dict[str, Counter]:
    """Execute ``df`` and return the number of ``rows`` and ``files`` scanned per table."""
    df.collect()
    metrics_by_table = defaultdict(Counter)
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            path = node.relation().location().rootPaths().mkString(" ")
            table_match = re.search(r"/v\d{6}/(\w+)|(\w+)\.parquet|$", path)
            partitions = node.inputRDD().filePartitions()
            metrics_by_table[table_match[1] or table_match[2]].update(
                rows=node.metrics().apply("numOutputRows").value(),
                files=sum(
                    len(partitions.apply(n).files()) for n in range(partitions.size())
                ),
            )
        elif node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += (node.children().apply(n) for n in range(node.children().size()))
    return dict(metrics_by_table)


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[set[str], int]]:
    """Return the column names and row count of each shuffle in an already executed ``df``."""
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            n_rows = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((set(node.schema().fieldNames()), n_rows))
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += (node.children().apply(n) for n in range(node.children().size()))
    return shuffles


@contextmanager
def counting_shuffles(spark: SparkSession) -> Iterator[Counter]:
    """Count shuffled rows per column across all ``checkpoint`` and ``collect`` calls."""
    shuffled_row_counts, executed_dfs = Counter(), []

    def with_tracking(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            executed_dfs.append(df)
            return action(df)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect"):
            patch.setattr(df_class, name, with_tracking(getattr(df_class, name)))
        yield shuffled_row_counts
    for df in executed_dfs:
        for columns, n_rows in collect_shuffle_metrics(df):
            shuffled_row_counts.update(dict.fromkeys(columns, n_rows))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so float rounding can't reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order: floats within tolerance, other values exactly."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected, strict=False):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as ``sql`` run in DuckDB on ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
        assert_same_rows(rows(df), expected.fetchall())


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by dropping all shuffle output and cached blocks.

    A real executor loss is reported to the scheduler as an event. Removing output without that
    event while a stage is finishing can hang the job, so wait for the scheduler to be idle first.
    """
    sc = spark.sparkContext
    while not sc._jsc.sc().dagScheduler().activeJobs().isEmpty():
        time.sleep(0.01)
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in sc._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[list[int]]:
    """Call :func:`simulate_executor_loss` before the final stage of every checkpoint and collect.

    Yields a list that accumulates the IDs of recomputed shuffles.
    """
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    next_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId
    lock, recomputed_ids = threading.RLock(), []

    def with_executor_loss(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            with lock:
                first_shuffle_id = next_shuffle_id()
                # Adaptive query execution runs all but the last stage to finalize the plan.
                df._jdf.queryExecution().toRdd()
                lost_ids = range(first_shuffle_id, next_shuffle_id())
                simulate_executor_loss(spark)
                result = action(df)
                recomputed_ids.extend(filter(tracker.getNumAvailableOutputs, lost_ids))
                return result

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(df_class, name, with_executor_loss(getattr(df_class, name)))
        yield recomputed_ids

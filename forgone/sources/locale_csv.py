"""Read and write ledger files in the publisher's format: Latin-1, semicolons, CRLF and a header.

Fields may contain line breaks, so Spark's CSV reader reads each file in a single task. Files larger
than ``spark.forgone.splitCsvAboveBytes`` are instead read in parallel by byte range, and their
records then go through the same parser.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from forgone.distributed.lookup import Lookup
from forgone.functions.codes import extract_file_year
from forgone.session import checkpoint
from forgone.sources.csv_splits import assemble_records
from forgone.sources.side_files import extract_file_name

SPLIT_THRESHOLD_CONF_KEY = "spark.forgone.splitCsvAboveBytes"
ENCODING = "ISO-8859-1"
SEPARATOR = ";"
CRLF = "\r\n"

_DEFAULT_SPLIT_THRESHOLD_BYTES = str(128 * 2**20)
_CSV_FIELD_OPTIONS = {
    "sep": SEPARATOR,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_FILE_OPTIONS = {**_CSV_FIELD_OPTIONS, "encoding": ENCODING, "header": True}
_MAX_RECORDS_PER_FILE = 500_000
_LINES_PER_CHUNK = 2**14

Paths = str | list[str]


def _normalize_line_breaks(fields: Sequence[str]) -> list[str]:
    return [rf"replace({field}, '\r\n', '\n') AS {field}" for field in fields]


def ledger_writer(
    raw_df: DataFrame, headings: Mapping[str, str], partition_column: str
) -> DataFrameWriter:
    """Return a CSV writer for the fields ``headings`` maps to, partitioned by ``partition_column``.

    Characters outside Latin-1 are written as ``?``.
    """
    # The writer turns every LF into CRLF, so a CRLF would otherwise gain a second CR.
    normalized = raw_df.selectExpr(
        partition_column, *_normalize_line_breaks(list(headings.values()))
    )
    writer = (
        normalized.toDF(partition_column, *headings)
        .write.format("csv")
        .partitionBy(partition_column)
    )
    return writer.options(**_CSV_FILE_OPTIONS, lineSep=CRLF, emptyValue="")


def write_yearly_files(raw_df: DataFrame, fields: Sequence[str], path: str) -> None:
    """Write raw ledger records to a new ``path``, partitioned by file year."""
    with_year = raw_df.withColumn("file_year", extract_file_year())
    writer = ledger_writer(with_year, {field: field for field in fields}, "file_year")
    writer.save(path, maxRecordsPerFile=_MAX_RECORDS_PER_FILE)


def read_yearly_files(
    spark: SparkSession, path: str, fields: Sequence[str]
) -> DataFrame:
    """Read the ``file_year=...`` partitions under ``path`` as one DataFrame of string columns.

    Empty fields are null, and CRLF inside a field becomes LF. Evaluating the DataFrame fails if
    a header does not match ``fields`` or a record has the wrong field count.
    """
    records = _read_small_files(spark, path, fields, fields, CRLF, ["file_year"])
    if large_file_records := _read_large_files(
        spark, path, fields, fields, ["file_year"]
    ):
        records = records.unionByName(large_file_records.drop("record_no"))
    return records.selectExpr("nvl(file_year, '') AS file_year", *fields)


def read_with_lineage(
    spark: SparkSession, path: Paths, headings: Mapping[str, str], line_end: str = CRLF
) -> DataFrame:
    """Read the files matching ``path`` into the raw ledger schema.

    ``headings`` maps the source column names, in file order, to ledger fields. Each record gets
    its ``file_name`` and a ``record_no`` that starts at 2 and counts records, not lines. Value
    handling and validation are the same as in :func:`read_yearly_files`.
    """
    return read_with_record_numbers(
        spark, path, list(headings.values()), list(headings), line_end
    )


def read_with_record_numbers(
    spark: SparkSession,
    path: Paths,
    fields: Sequence[str],
    header: Sequence[str] | None = None,
    line_end: str = CRLF,
) -> DataFrame:
    """Read files like :func:`read_with_lineage`, mapping columns to ``fields`` by position.

    Without ``header``, the header row is skipped unvalidated. The read is eager and fails fast.
    """
    small_file_records = _read_small_files(spark, path, fields, header, line_end)
    small_file_records = checkpoint(
        small_file_records.withColumn("row_id", F.monotonically_increasing_id())
    )
    first_row_ids = Lookup.measure(
        small_file_records.groupBy("file_path").agg(F.expr("min(row_id) AS first_id"))
    )
    records = first_row_ids.attach(
        small_file_records, ["file_path"], ["first_id"]
    ).selectExpr("file_path", "row_id - first_id + 2 AS record_no", *fields)
    if large_file_records := _read_large_files(spark, path, fields, header):
        records = records.unionByName(checkpoint(large_file_records))
    return records.select(
        extract_file_name("file_path").alias("file_name"), "record_no", *fields
    )


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _large_file_predicate(spark: SparkSession) -> str:
    """Return a file size predicate that Spark uses to prune files before opening any."""
    return f"_metadata.file_size > {int(spark.conf.get(SPLIT_THRESHOLD_CONF_KEY, _DEFAULT_SPLIT_THRESHOLD_BYTES))}"


def _read_small_files(
    spark: SparkSession,
    path: Paths,
    fields: Sequence[str],
    header: Sequence[str] | None,
    line_end: str,
    folder_columns: Sequence[str] = (),
) -> DataFrame:
    reader = spark.read.options(
        **_CSV_FILE_OPTIONS, multiLine=True, enforceSchema=not header, mode="FAILFAST"
    )
    return (
        reader.schema(_string_schema([*(header or fields), *folder_columns]))
        .csv(path, lineSep=line_end, recursiveFileLookup=not folder_columns)
        .where(f"NOT {_large_file_predicate(spark)}")
        .selectExpr("_metadata.file_path", "*")
        .toDF("file_path", *fields, *folder_columns)
        .selectExpr("file_path", *_normalize_line_breaks(fields), *folder_columns)
    )


def _read_large_files(
    spark: SparkSession,
    path: Paths,
    fields: Sequence[str],
    header: Sequence[str] | None,
    folder_columns: Sequence[str] = (),
) -> DataFrame | None:
    reader = spark.read.schema(_string_schema(["value", *folder_columns]))
    raw_df = reader.text(path, lineSep="\n", recursiveFileLookup=not folder_columns)
    raw_df = raw_df.where(_large_file_predicate(spark))
    if raw_df.isEmpty():
        return None
    # The text reader does not validate the encoding, so each line's bytes can be decoded later.
    line_bytes = "binary(value)"
    without_cr = f"substring({line_bytes}, 1, length({line_bytes}) - int(endswith({line_bytes}, X'0D')))"
    lines = raw_df.selectExpr(
        "_metadata.file_path",
        *folder_columns,
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS line_no",
        f"decode({without_cr}, '{ENCODING}') AS line",
    ).selectExpr(
        "*", f"struct(file_block_start, line_no DIV {_LINES_PER_CHUNK}) AS chunk"
    )
    records = assemble_records(lines, ["file_path", *folder_columns], SEPARATOR)

    options = {**_CSV_FIELD_OPTIONS, "columnNameOfCorruptRecord": "_unparsed"}
    parsed = F.from_csv(
        "record_text", _string_schema([*fields, "_unparsed"]).toDDL(), options
    )
    is_valid = F.expr("_unparsed IS NULL AND NOT is_unclosed")
    if header:
        actual, expected = (
            F.array(*map(F.lower, names)) for names in (fields, map(F.lit, header))
        )
        is_valid &= (F.col("record_no") > 1) | (actual == expected)
    error_message = F.format_string(
        "[FAILED_READ_FILE] Record %d of %s", "record_no", "file_path"
    )
    return (
        records.select("*", F.inline(F.array(parsed)))
        .where(
            F.when(is_valid, F.col("record_no") > 1).otherwise(
                F.raise_error(error_message)
            )
        )
        .select("file_path", "record_no", *fields, *folder_columns)
    )

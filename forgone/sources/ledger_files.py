"""Parse ledger files downloaded as bytes (Latin-1, semicolon-delimited CSV)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.distributed.lookup import Lookup
from forgone.distributed.ranking import first_per_key
from forgone.functions.documents import split_csv_fields, split_csv_records
from forgone.session import checkpoint
from forgone.sources.csv_splits import assemble_records
from forgone.sources.tables import DETAIL_FIELDS, TOTALS_FIELDS

LAYOUTS = {"detail": DETAIL_FIELDS, "totals": TOTALS_FIELDS}
REJECTED = "rejected"

VERSION_COLUMNS = ("modified_at", "download_id")
"""Columns that order downloads from oldest to newest. A null timestamp sorts as the oldest."""

CHUNK_BYTES_CONF_KEY = "spark.forgone.downloadChunkBytes"
"""Config key for the approximate chunk size. Larger downloads are split before decoding."""

_DEFAULT_CHUNK_BYTES = str(4 * 2**20)
_FILE_COLUMNS = ("file_name", *VERSION_COLUMNS)
_RECORDS_PER_BLOCK = 1024
# Lookahead sizes in bytes for finding a line end. Each is tried only if the previous found none.
_LOOKAHEADS = (2**12, 2**17, 2**22, 2**26, 2**31 - 1)


def get_latest_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows from the latest download for each key."""
    return first_per_key(
        df, keys, [F.desc_nulls_last(column) for column in VERSION_COLUMNS]
    )


def filter_newer_than_stored(
    df: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows with a new key or a newer version, joined to the stored row's other columns."""
    version = f"struct({', '.join(VERSION_COLUMNS)})"
    stored_versions = stored.withColumn("stored_version", F.expr(version)).drop(
        *VERSION_COLUMNS
    )
    return (
        df.join(stored_versions, list(keys), "left")
        .where(f"stored_version IS NULL OR {version} > stored_version")
        .drop("stored_version")
    )


def get_latest_downloads(
    downloads: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return the latest download per file name, unless ``stored`` already has it or a newer one.

    Deduplication uses only the file name and version columns, to avoid shuffling file contents.
    """
    versions = downloads.select("file_name", *VERSION_COLUMNS)
    latest = get_latest_per_key(versions, "file_name")
    if stored is not None:
        latest = filter_newer_than_stored(latest, stored, ["file_name"])
    excluded_ids = Lookup.measure(
        versions.select("download_id").join(latest, "download_id", "anti")
    )
    return downloads.join(excluded_ids.side, "download_id", "anti")


def download_manifest(downloads: DataFrame) -> DataFrame:
    """Return each file's latest size, timestamps and hash, with its download and version counts."""
    metadata = downloads.selectExpr(
        "file_name",
        *VERSION_COLUMNS,
        "fetched_at",
        "bigint(length(file_bytes)) AS n_bytes",
        "sha2(file_bytes, 256) AS sha256",
    )
    return (
        metadata.groupBy("file_name")
        .agg(
            F.max(F.struct(*VERSION_COLUMNS, "fetched_at", "n_bytes", "sha256")).alias(
                "newest"
            ),
            F.expr("count(*) AS n_downloads"),
            F.expr("count(DISTINCT sha256) AS n_versions"),
        )
        .selectExpr(
            "file_name",
            "newest.download_id",
            "newest.modified_at",
            "newest.fetched_at",
            "newest.n_bytes",
            "newest.sha256",
            "n_downloads",
            "n_versions",
        )
    )


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse downloads into one row per record, with its record number and raw ledger fields.

    Record 1 represents the header and exists for every file, even an empty one, so that every
    file is reported. ``layout`` is the layout matching the header, or ``rejected``; a rejected
    file has no further rows. A record with the wrong field count is flagged ``is_malformed``:
    it keeps its ``record_text``, but its ledger fields are null.

    Downloads above the size set by :data:`CHUNK_BYTES_CONF_KEY` are decoded in parallel chunks.
    """
    chunk_bytes = int(
        downloads.sparkSession.conf.get(CHUNK_BYTES_CONF_KEY, _DEFAULT_CHUNK_BYTES)
    )
    is_large = F.length("file_bytes") > chunk_bytes
    records = _split_small_downloads(downloads.where(~is_large))
    if downloads.where(is_large).count():
        records = records.unionByName(
            _split_large_downloads(downloads.where(is_large), chunk_bytes)
        )
    field_count_cases = " ".join(
        f"WHEN '{name}' THEN {len(fields)}" for name, fields in LAYOUTS.items()
    )
    is_malformed = F.expr(f"size(fields) <> CASE layout {field_count_cases} END")
    return (
        records.withColumn("fields", split_csv_fields("record_text", ";"))
        .withColumn("is_malformed", is_malformed)
        .selectExpr(
            *_FILE_COLUMNS,
            "layout",
            "record_no",
            "record_text",
            "is_malformed",
            *map(_raw_field_sql, DETAIL_FIELDS),
        )
    )


def _detect_layout(header: str) -> Column:
    map_entries = ", ".join(
        f"array{fields}, '{name}'" for name, fields in LAYOUTS.items()
    )
    layout = F.try_element_at(
        F.expr(f"map({map_entries})"), split_csv_fields(header, ";")
    )
    return F.coalesce(layout, F.lit(REJECTED)).alias("layout")


def _split_small_downloads(downloads: DataFrame) -> DataFrame:
    files = downloads.withColumn(
        "records", split_csv_records("decode(file_bytes, 'ISO-8859-1')", ";")
    )
    records_sql = f"IF(layout = '{REJECTED}', array(get(records, 0)), records)"
    return (
        files.withColumn("layout", _detect_layout("get(records, 0)"))
        .selectExpr(
            *_FILE_COLUMNS,
            "layout",
            f"posexplode({records_sql}) AS (position, record_text)",
        )
        # Repartition the records, as compressed downloads produce few, skewed input splits.
        .repartition("download_id", F.expr(f"position DIV {_RECORDS_PER_BLOCK}"))
        .selectExpr("* EXCEPT (position)", "position + 1L AS record_no")
    )


def _split_large_downloads(downloads: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split downloads into records, slicing bytes at line ends and decoding after the shuffle."""

    def line_end_sql(offset: str) -> str:
        lookaheads = (
            f"decode(substring(file_bytes, {offset}, {n}), 'ISO-8859-1')"
            for n in _LOOKAHEADS
        )
        distances = ", ".join(rf"nullif(instr({text}, '\n'), 0)" for text in lookaheads)
        return f"nvl({offset} - 1 + coalesce({distances}), length(file_bytes))"

    offsets = f"sequence(0, length(file_bytes), {chunk_bytes})"
    lines = (
        downloads.selectExpr("*", f"explode({offsets}) AS chunk")
        .selectExpr(
            "*",
            f"IF(chunk = 0, 0, {line_end_sql('chunk')}) AS start",
            f"{line_end_sql(f'chunk + least({chunk_bytes}, length(file_bytes) - chunk)')} AS stop",
        )
        .selectExpr(
            *_FILE_COLUMNS,
            "chunk",
            "substring(file_bytes, start + 1, stop - start) bytes",
        )
        .repartition(*_FILE_COLUMNS, "chunk")
        .selectExpr("*", "decode(bytes, 'ISO-8859-1') AS text")
        .selectExpr(
            *_FILE_COLUMNS,
            "chunk",
            r"""posexplode(regexp_extract_all(replace(text, '\r\n', '\n'), r'(?!\z)([^\n]*+)\n?'))
                AS (line_no, line)""",
        )
    )
    records = assemble_records(lines, _FILE_COLUMNS, ";").drop("is_unclosed")
    # A download with only empty lines has no first record, but must still be reported.
    first_records = records.where("record_no = 1").select("download_id", "record_text")
    headers = checkpoint(
        downloads.select(*_FILE_COLUMNS)
        .join(first_records, "download_id", "left")
        .select("*", _detect_layout("record_text"), F.expr("1L AS record_no"))
    )
    accepted = headers.where(f"layout <> '{REJECTED}'")
    layouts = Lookup.measure(accepted.select("download_id", "layout"))
    data_records = layouts.attach(
        drop_header_records(records), ["download_id"], ["layout"], "record_no"
    )
    return headers.unionByName(data_records)


def _raw_field_sql(name: str) -> str:
    """Build SQL to extract a field from a split record: null if empty or not in the layout."""
    layout_cases = " ".join(
        f"WHEN layout = '{layout}' THEN get(fields, {fields.index(name)})"
        for layout, fields in LAYOUTS.items()
        if name in fields
    )
    return f"nullif(CASE WHEN is_malformed THEN NULL {layout_cases} END, '') AS {name}"


def drop_header_records(parsed: DataFrame) -> DataFrame:
    """Drop the header rows from the output of :func:`parse_downloads`."""
    return parsed.where("record_no > 1")

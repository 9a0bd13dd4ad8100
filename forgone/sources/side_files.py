"""Read manually maintained side inputs and build manifests of input files."""

import hashlib
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.errors import DataCheckError, naming_unreadable_files, require_empty
from forgone.functions.documents import parse_strict_json
from forgone.session import checkpoint, run_concurrently
from forgone.sources.folder import Folder
from forgone.sources.tables import SCHEMAS
from forgone.sources.task_files import open_file, ship_package


class SideInput(NamedTuple):
    """A side input's file name, unique key columns and other required (non-null) columns."""

    file: str
    key: Sequence[str]
    required: Sequence[str] = ()


SIDE_INPUTS = {
    "macro_series": SideInput("macro_series.csv", ["series_name", "period_code"]),
    "mechanism_rules": SideInput(
        "mechanism_rules.csv",
        ["rule_no"],
        ["applies_to", "match_kind", "match_text", "mechanism"],
    ),
    "label_maps": SideInput("label_maps.json", ["map_name", "map_key"], ["map_value"]),
    "group_overrides": SideInput("group_overrides.json", ["group_id"], ["activity"]),
    "year_coverage": SideInput(
        "year_coverage.json", ["tax_year"], ["first_month", "last_month"]
    ),
}
# For each JSON input: the type of its values, then the select expressions that build the table.
_JSON_PARSE_SPECS = {
    "label_maps": (
        "MAP<STRING, STRING>",
        "key AS map_name",
        "explode(entry) AS (map_key, map_value)",
    ),
    "group_overrides": (
        "STRUCT<activity: STRING, source_url: STRING, evidence: STRING, checked_on: DATE>",
        "key AS group_id",
        "entry.*",
    ),
    "year_coverage": (
        "STRUCT<first_month: INT, last_month: INT>",
        "try_cast(key AS BIGINT) AS tax_year",
        "entry.*",
    ),
}
_HEAD_BYTES = 2**16
_STREAM_THRESHOLD_BYTES = 2**20


def read_side_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the :data:`SIDE_INPUTS` as input tables. Each may be a file or a folder of files.

    The JSON files are objects, keyed by map name, group id and year. Raises
    :class:`DataCheckError`, naming the file, if one is missing, empty or unreadable, lacks a
    required value or has a duplicate key.
    """

    def read_and_validate(name: str) -> DataFrame:
        file_name, keys, required = SIDE_INPUTS[name]
        path = f"{folder}/{file_name}"
        with naming_unreadable_files(path):
            if name in _JSON_PARSE_SPECS:
                value_type, *select_exprs = _JSON_PARSE_SPECS[name]
                entries = read_json_lookup(spark, path, value_type).toDF(
                    "file", "key", "entry"
                )
                table = entries.selectExpr(*select_exprs)
            else:
                table = read_typed_csv(spark, path, SCHEMAS[name])
            table = checkpoint(table)
        if not Folder(spark, folder).size(file_name):
            raise DataCheckError(f"{path} is empty")
        has_null = " OR ".join(f"{column} IS NULL" for column in (*keys, *required))
        key_checks = table.groupBy(*keys).agg(
            F.expr(f"count(*) > 1 OR any({has_null}) AS is_faulty")
        )
        invalid_keys = key_checks.where("is_faulty").select(*keys)
        require_empty(
            invalid_keys,
            f"{path} has entries that are repeated or lack a required value",
        )
        return table

    tables = run_concurrently(
        spark, *(partial(read_and_validate, name) for name in SIDE_INPUTS)
    )
    return dict(zip(SIDE_INPUTS, tables, strict=True))


def read_typed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a comma-separated UTF-8 table, failing on a mismatched header or a malformed value.

    Empty fields are null if unquoted and '' if quoted. Leading and trailing spaces are preserved.
    """
    options = {"header": True, "escape": '"', "multiLine": True, "enforceSchema": False}
    reader = spark.read.schema(schema).options(
        **options, nullValue=chr(0xFFFF), mode="FAILFAST"
    )
    return reader.csv(path)


def read_json_lookup(
    spark: SparkSession, path: str, value_type: str = "STRING"
) -> DataFrame:
    """Read one JSON object per file into rows of ``map_name``, ``map_key`` and ``map_value``.

    The map name comes from the ``map_name=...`` partition or else the file name, so a folder of
    such files reads as a ``label_maps`` table. ``value_type`` may be a struct type. Reading
    fails if a file is not complete JSON matching this schema.
    """
    documents = _read_json_documents(spark, path, f"MAP<STRING, {value_type}>")
    return documents.selectExpr("map_name", "explode(body) AS (map_key, map_value)")


def read_json_list(
    spark: SparkSession, path: str, key_field: str, value_field: str
) -> DataFrame:
    """Read one JSON array of objects per file, with the same output as :func:`read_json_lookup`."""
    schema = f"ARRAY<STRUCT<`{key_field}`: STRING, `{value_field}`: STRING>>"
    entries = _read_json_documents(spark, path, schema).selectExpr(
        "map_name", "inline(body)"
    )
    return entries.toDF("map_name", "map_key", "map_value")


def _read_json_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    files = spark.read.text(path, wholetext=True)
    if "map_name" in files.columns:
        files = spark.read.schema("value STRING, map_name STRING").text(
            path, wholetext=True
        )
    else:
        stem = F.regexp_replace("_metadata.file_name", r"\.json$", "")
        files = files.withColumn("map_name", stem)
    parse_error = F.raise_error(
        F.concat("_metadata.file_path", F.lit(f" isn't JSON of shape {schema}"))
    )
    return files.select(
        "map_name",
        F.coalesce(parse_strict_json("value", schema), parse_error).alias("body"),
    )


def list_files(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    """Return the URI (``path``), size, mtime and ``content`` of every data file under ``paths``.

    A file is opened only if its content is selected. Empty files are omitted.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    listing = files.select(
        "_metadata.file_path", "length", "modificationTime", "content"
    )
    return listing.toDF("path", "n_bytes", "modified_at", "content")


def extract_file_name(uri: str) -> Column:
    """Extract the decoded file name from a percent-encoded URI."""
    return F.expr(f"url_decode(replace(substring_index({uri}, '/', -1), '+', '%2B'))")


def file_manifest(
    spark: SparkSession, paths: Collection[str], stream_above: int = 16 * 2**20
) -> DataFrame:
    """Return :func:`list_files` metadata with each file's ``sha256`` and first 64 KiB (``head``).

    Files over ``stream_above`` bytes are hashed as streams, in constant memory. SHA-256 can't be
    parallelized within a file, so each of these files gets its own task.
    """
    files = list_files(spark, paths)
    digest_exprs = (
        "sha2(content, 256) AS sha256",
        f"substring(content, 1, {_HEAD_BYTES}) AS head",
    )
    manifest = files.where(f"n_bytes <= {stream_above:d}").selectExpr(
        "* EXCEPT (content)", *digest_exprs
    )
    large_files = files.where(f"n_bytes > {stream_above:d}").drop("content")
    if n_large_files := large_files.count():
        ship_package(spark)
        repartitioned = large_files.repartitionByRange(n_large_files, "path")
        return manifest.union(repartitioned.mapInArrow(_hash_files, manifest.schema))
    return manifest


def stream_digest(uri: str) -> tuple[str, bytes]:
    """Return a file's SHA-256 and leading bytes without loading the whole file into memory."""
    with open_file(uri) as stream:
        head = stream.read(_HEAD_BYTES)
        digest = hashlib.sha256(head)
        while block := stream.read(_STREAM_THRESHOLD_BYTES):
            digest.update(block)
    return digest.hexdigest(), head


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, heads = zip(*map(stream_digest, batch["path"].to_pylist()), strict=True)
        yield batch.append_column("sha256", pa.array(hashes)).append_column(
            "head", pa.array(heads)
        )


def files_fingerprint(spark: SparkSession, paths: Collection[str]) -> str:
    """Return a fingerprint that changes when a file under ``paths`` is added, removed or rewritten."""
    fingerprint_sql = "count(*) || '-' || hex(coalesce(bit_xor(xxhash64(path, n_bytes, modified_at)), 0))"
    return list_files(spark, paths).selectExpr(fingerprint_sql).first()[0]

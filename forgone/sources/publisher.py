"""Read a folder of the publisher's ledger files, with configurable headers and file names."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.errors import DataCheckError, naming_unreadable_files
from forgone.session import checkpoint, run_concurrently
from forgone.sources.ledger_files import LAYOUTS
from forgone.sources.locale_csv import (
    CRLF,
    ENCODING,
    SEPARATOR,
    read_with_record_numbers,
)
from forgone.sources.side_files import file_manifest, extract_file_name, list_files
from forgone.sources.tables import DETAIL_FIELDS, TOTALS_FIELDS, empty_table

# Maps column names in the published files to ledger fields.
PUBLISHER_HEADER_MAP = {
    "Ano-calendário": "tax_year",
    "CNPJ": "entity_id",
    "Razão Social": "legal_name",
    "Nome Fantasia": "trade_name",
    "Código CNAE": "industry_code",
    "CNAE": "industry_desc",
    "Município": "city",
    "UF": "state_code",
    "Tipo Renúncia": "waiver_kind",
    "Benefício Fiscal": "benefit",
    "Fundamento Legal": "legal_basis",
    "Descrição": "benefit_desc",
    "Tributo": "tax",
    "Forma Tributação": "tax_form",
    "Valor Renúncia Fiscal (R$)": "amount",
}
# Glob patterns for the published files, which are stored in one folder per year.
TOTALS_PATTERN = "*/*_RenúnciasFiscaisPorBeneficiário.csv"
DETAIL_PATTERN = "*/*_RenúnciasFiscais.csv"


@dataclass(frozen=True)
class PublisherFiles:
    """Location and column mapping of the publisher's ledger files.

    ``headings`` maps source column names to ledger fields. If set, columns may be in any order and
    unknown ones are ignored. Otherwise, a header must exactly match a ledger's field names.
    ``patterns`` maps ``totals`` and ``detail`` to globs relative to the folder; other files are
    ignored. If unset, every file is read as a ledger file, with its layout inferred from its header.
    """

    folder: str
    headings: Mapping[str, str] | None = None
    patterns: Mapping[str, str] | None = None

    def read(self, spark: SparkSession) -> tuple[dict[str, DataFrame], DataFrame]:
        """Return both raw ledgers by table name, and each file's name, layout, mtime and SHA-256.

        Files may be of any size. Raises :class:`DataCheckError`, naming the file, if one is empty,
        is missing a column, or has a record whose field count differs from its header's.
        """
        globs = {
            layout: f"{self.folder}/{glob}"
            for layout, glob in (self.patterns or {}).items()
        }
        globs = globs or {"": self.folder}
        with naming_unreadable_files(self.folder):
            inventory_jobs = (
                partial(_build_file_inventory, spark, *glob) for glob in globs.items()
            )
            files = reduce(DataFrame.union, run_concurrently(spark, *inventory_jobs))
            # Collecting is safe: the driver needs every file path to plan the scan anyway.
            path_groups, layout_column = defaultdict(list), F.lit(None).cast("string")
            for path, *group_key in files.select(
                "path", "declared", "header"
            ).collect():
                path_groups[*group_key].append(path)
            readers = {
                layout: [partial(empty_table, spark, f"waiver_{layout}")]
                for layout in LAYOUTS
            }
            for (declared, header), paths in path_groups.items():
                layout, fields = self._interpret(paths[0], declared, header)
                line_end = CRLF if header.endswith("\r") else "\n"
                readers[layout].append(
                    partial(_read, spark, paths, layout, fields, line_end)
                )
                is_in_group = (F.col("declared") == declared) & (
                    F.col("header") == header
                )
                layout_column = F.when(is_in_group, layout).otherwise(layout_column)
            tables = {
                f"waiver_{layout}": reduce(
                    DataFrame.union, run_concurrently(spark, *layout_readers)
                )
                for layout, layout_readers in readers.items()
            }
        return tables, files.select(
            extract_file_name("path").alias("file_name"),
            layout_column.alias("layout"),
            F.col("modified_at").cast("TIMESTAMP_NTZ"),
            "sha256",
            "path",
            "n_bytes",
        )

    def _interpret(
        self, path: str, declared: str, header: str
    ) -> tuple[str, tuple[str, ...]]:
        """Validate a file's header and return its layout and the field name for each column."""
        column_names = next(csv.reader([header], delimiter=SEPARATOR))
        fields = (
            column_names
            if self.headings is None
            else list(map(self.headings.get, column_names))
        )
        detail_only_fields = set(fields) & set(DETAIL_FIELDS) - set(TOTALS_FIELDS)
        layout = declared or ("detail" if detail_only_fields else "totals")
        expected = LAYOUTS[layout]
        if invalid_fields := [field for field in expected if fields.count(field) != 1]:
            raise DataCheckError(
                f"{unquote(path)} needs one heading for each of {invalid_fields}"
            )
        if self.headings is None and tuple(fields) != expected:
            raise DataCheckError(f"The header of {unquote(path)} isn't {expected}")
        return layout, tuple(
            f if f in expected else f"unused_{i}" for i, f in enumerate(fields)
        )


def _build_file_inventory(spark: SparkSession, declared: str, glob: str) -> DataFrame:
    header_sql = (
        rf"regexp_extract(decode(head, '{ENCODING}'), r'[^\r\n]+\r?', 0) AS header"
    )
    manifest = file_manifest(spark, [glob]).selectExpr("* EXCEPT (head)", header_sql)
    files = checkpoint(manifest.withColumn("declared", F.lit(declared)))
    listed_paths = list_files(spark, [glob]).inputFiles()
    if files.count() < len(listed_paths):
        # Spark skips empty files, but here an empty file indicates a failed download.
        scanned_paths = {
            urlparse(row.path).path for row in files.select("path").collect()
        }
        empty_path = next(
            path for path in listed_paths if urlparse(path).path not in scanned_paths
        )
        raise DataCheckError(f"{unquote(empty_path)} is empty")
    return files


def _escape_glob(uri: str) -> str:
    """Decode a URI and escape its glob metacharacters so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _read(
    spark: SparkSession,
    uris: list[str],
    layout: str,
    fields: Sequence[str],
    line_end: str,
) -> DataFrame:
    records = read_with_record_numbers(
        spark, list(map(_escape_glob, uris)), fields, line_end=line_end
    )
    return records.select("file_name", "record_no", *LAYOUTS[layout])

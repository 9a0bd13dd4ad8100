"""Tests for building the report from a directory of source files. All data is synthetic."""

import csv
import hashlib
import json
from pathlib import Path

import pytest

from forgone import cli
from forgone.sources.publisher import PUBLISHER_HEADER_MAP
from forgone.sources.side_files import extract_file_name, read_side_inputs
from forgone.sources.store import Store
from forgone.sources.tables import DETAIL_FIELDS, TOTALS_FIELDS
from tests.support import csv_bytes, make_entity_id, record, rows

A = make_entity_id(1)
B = make_entity_id(1, 2)
C = make_entity_id(2)
TOTALS_PATH = "2020/2020_RenúnciasFiscaisPorBeneficiário.csv"
DETAIL_PATH = "2020/2020 [1]_RenúnciasFiscais.csv"
HEADER_BY_FIELD = {field: header for header, field in PUBLISHER_HEADER_MAP.items()}


def published(fields, *records: dict) -> bytes:
    renamed = (
        {HEADER_BY_FIELD.get(f, f): value for f, value in r.items()} for r in records
    )
    return csv_bytes(
        [HEADER_BY_FIELD.get(f, f) for f in fields], renamed, quoting=csv.QUOTE_ALL
    )


def make_waiver_record(
    entity_id: str, amount: object, benefit: str = "For cars"
) -> dict:
    return record(entity_id, 2020, amount, waiver_kind="Declared", benefit=benefit)


FILES = {
    TOTALS_PATH: published(
        ["Unused", *reversed(TOTALS_FIELDS)],
        record(A, 2020, 30, industry_code="29100", legal_name="AÇO; S/A"),
        record(B, 2020, 30),
        record(C, 2020, 45),
    ),
    DETAIL_PATH: published(
        DETAIL_FIELDS,
        make_waiver_record(B, 30),
        make_waiver_record(A, 30),
        make_waiver_record(C, "n/a"),
        make_waiver_record(C, 40),
        make_waiver_record(C, 5, "Scars"),
    ),
    "2020/2020_registry.csv": b"not;a;ledger\r\n1\r\n",
    "macro_series.csv": "\n".join(
        ["series_name,period_code,value_text", "prices,202101,200", "prices,202102,"]
        + [f"prices,2020{month:02},100" for month in range(1, 13)]
        + [f"gdp,20200{quarter},0.00025" for quarter in range(1, 5)]
    ).encode(),
    "mechanism_rules.csv": (
        "rule_no,applies_to,match_kind,match_text,mechanism\n1,benefit,contains, cars,Automóveis\n"
        '2,legal_basis,prefix,"","A ""rest"", "\n'
    ).encode(),
    "label_maps.json": {
        "prefix_activity": {"29": "Cars"},
        "activity_sector": {"Cars": "Vehicles", " Oil ": "Energy"},
        "mechanism_theme": {"Automóveis": "Industry"},
    },
    "group_overrides.json": {C[:8]: {"activity": " Oil ", "checked_on": "2026-01-31"}},
    "year_coverage.json": {"2020": {"first_month": 1, "last_month": 6}},
}


def write_source_folder(source_dir: Path, overrides: dict | None = None) -> str:
    for name, content in (FILES | (overrides or {})).items():
        (source_dir / name).parent.mkdir(parents=True, exist_ok=True)
        if content is not None:
            encoded = (
                content if isinstance(content, bytes) else json.dumps(content).encode()
            )
            (source_dir / name).write_bytes(encoded)
    return str(source_dir)


def test_read_side_inputs_preserves_values(spark, tmp_path):
    tables = read_side_inputs(spark, write_source_folder(tmp_path))
    assert rows(tables["mechanism_rules"], "rule_no", "match_text", "mechanism") == [
        (1, " cars", "Automóveis"),
        (2, "", 'A "rest", '),
    ]
    assert ("prices", "202102", None) in rows(tables["macro_series"])
    assert [str(value) for value in tables["group_overrides"].first()] == [
        C[:8],
        " Oil ",
        "None",
        "None",
        "2026-01-31",
    ]


def test_cli_accepts_header_mapping(spark, empty_dir, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "2020.csv").write_bytes(
        FILES[TOTALS_PATH].replace(b"\r\n", b"\n")
    )
    path_args = [
        "--files-dir",
        str(tmp_path / "files"),
        "--out-dir",
        str(tmp_path / "out"),
    ]
    header_args = map("=".join, PUBLISHER_HEADER_MAP.items())
    cli.main(["build_warehouse", empty_dir, *path_args, "--headings", *header_args])
    staged_df = Store(spark, tmp_path / "out").latest().read("stage_totals")
    assert rows(staged_df, "record_no", "entity_id", "amount") == [
        (2, A, 30),
        (3, B, 30),
        (4, C, 45),
    ]

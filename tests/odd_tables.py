"""Generate deterministic input tables in which most rows are edge cases.

All names, IDs and figures are synthetic, and much of the text is intentionally corrupted.
"""

import csv
import json
import random
from datetime import date, datetime
from decimal import Decimal

from forgone.sources.tables import DETAIL_FIELDS, TOTALS_FIELDS
from tests.support import csv_bytes, make_download, make_entity_id

INVALID_IDS = [
    None,
    "",
    "-3",
    " ",
    "0000000100010",
    make_entity_id(1) + "\n",
    " " + make_entity_id(2),
    "invalid",
    "çã",
]
YEARS = [*map(str, range(2014, 2025)), "2023", "2023", "2027"]
INVALID_YEARS = [
    None,
    "",
    "19",
    "2.019",
    " 2020",
    "2021\xa0",
    "+202",
    "2019\n",
    "٢٠١٩",
    "0999",
]
EDGE_CASE_AMOUNTS = [
    *(
        "0,00",
        "-0,001",
        "2,50",
        "3,50",
        "-2,50",
        "-0,4",
        "5",
        "5,0",
        "5,00",
        "1.239",
        "-1,999",
    ),
    *(" 7,1 ", "\xa08,25\xa0", "0012,30", "1,5\xa0", "999999999,99"),
    *(
        None,
        "",
        "n/a",
        "1.234,56",
        "+5",
        "5,",
        ",50",
        "1e3",
        "1 000",
        "9" * 16,
        "4,00\n",
        "\t4",
    ),
]
INDUSTRY_CODES = [
    *(
        "28518",
        "28526",
        "28100",
        "46354",
        "46397",
        "06000",
        "6000",
        "04000",
        "51111",
        "99999",
    ),
    *("00000", "0", "", None, "123456", " 28518", "28.518", "2", " 00000 ", "\xa0"),
]
NAMES = [
    *(
        "ÁGUA QUÍMICA LTDA",
        "Agua Quimica Ltda.",
        "AGUA QUIMICA LTD",
        "ÁGUA QUÍMICAS LTDA",
    ),
    *(
        "METÁLICA DO VALE S.A.",
        "METALICA DO VALE SA",
        "METÁLICA DO MALE S/A",
        " ÓRBITA\xa0",
    ),
    *('THE "BIG"; ONE', "LINE\nBREAK \\ CO", "ŽELEZO ΆΛΦΑ 株式会社", "...", "", None),
]
WAIVER_KINDS = [
    "Declared by firm",
    " Declared",
    "declared",
    "Import duty x",
    "Import duty",
    "Other",
    None,
]
BENEFITS = [
    "Canteen aid",
    "Old Canteen aid",
    "canteen aid",
    "Schools",
    "Unknown",
    "",
    None,
]
TAXES = ["Excise", "excise", "Levy", "Unknown", None]
LEGAL_BASES = [
    *(
        "ZORVAÇÃO free zone, art. 9º",
        "zorvacao",
        "Free  zone 75% cut",
        "750 cut; art. 9o",
    ),
    *("Drawback of ZONE parts", "İ ŽONE x", "Unknown", " ", None, "two\r\nlines"),
]


def _amount(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(EDGE_CASE_AMOUNTS)
    return f"{rng.lognormvariate(6, 2):.2f}".replace(".", ",")


def _random_record(rng: random.Random) -> dict:
    group = rng.choice([1, rng.randint(2, 70), rng.randint(2, 70)])
    branch = rng.randint(1, 30 if group == 1 else 1 + group % 3)
    default_code = (
        "28518"
        if group % 2
        else INDUSTRY_CODES[(group // 2 + branch * 5) % len(INDUSTRY_CODES)]
    )
    chained_name = f"CHAIN WORKS {group + rng.randint(0, 1)}"
    return {
        "tax_year": rng.choice(INVALID_YEARS if rng.random() < 0.08 else YEARS),
        "entity_id": (
            rng.choice(INVALID_IDS)
            if rng.random() < 0.08
            else make_entity_id(group, branch)
        ),
        "legal_name": rng.choice(NAMES) if group < 25 else chained_name,
        "trade_name": rng.choice(NAMES),
        "industry_code": (
            rng.choice(INDUSTRY_CODES) if rng.random() < 0.15 else default_code
        ),
        "industry_desc": rng.choice(["Machines", " Trade ", "", None]),
        "city": rng.choice(["Alto", "Éden", "", None]) if group % 5 else None,
        "state_code": rng.choice(["XA", "xa", " XB", None]) if group % 7 else None,
        "waiver_kind": rng.choice(WAIVER_KINDS),
        "benefit": rng.choice(BENEFITS),
        "legal_basis": rng.choice(LEGAL_BASES),
        "benefit_desc": rng.choice(["a", "", None]),
        "tax": rng.choice(TAXES),
        "tax_form": rng.choice(["a", "", None]),
        "amount": _amount(rng),
    }


def _add_lineage(rng: random.Random, records: list[dict]) -> list[dict]:
    def make_file_name(record: dict) -> str:
        year = record["tax_year"] if record["tax_year"] in YEARS else "2024"
        return f"{rng.choice([year] * 8 + ['2024', 'misc'])}_{rng.randint(1, 2)}.csv"

    return [
        {"file_name": make_file_name(r), "record_no": n, **r}
        for n, r in enumerate(records, 2)
    ]


def _random_downloads(rng: random.Random) -> list[tuple]:
    def make_content() -> bytes:
        fields = rng.choice([DETAIL_FIELDS, TOTALS_FIELDS, TOTALS_FIELDS])
        valid = csv_bytes(
            fields,
            [_random_record(rng) for _ in range(rng.choice([0, 3, 40]))],
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator=rng.choice(["\r\n", "\n"]),
        )
        malformed = [
            valid + b"\r\n2020;short\r\n" + b";" * 20,
            valid.rstrip(),
            b"\r\n" + valid + b" ",
        ]
        rejected = [
            b"",
            b"\r\n",
            b"<html>Forbidden</html>",
            valid.upper(),
            b"\xef\xbb\xbf" + valid,
        ]
        return rng.choice([valid] * 6 + malformed * 2 + rejected)

    names = [f"2020_r{n}.csv" for n in range(30)] + [
        "../up.csv",
        "a b/ç.csv",
        "",
        "x" * 300,
    ]
    days = [None, 1, 2, 3]
    return [
        make_download(n, rng.choice(names), rng.choice(days), make_content())
        for n in range(90)
    ]


def _random_flat_body(rng: random.Random, series: str) -> str | None:
    entries = [
        {"D3C": f"{year}{period:02d}", "V": f"{100 + period}.5"}
        for year in (2020, 2021)
        for period in range(1, 5 if series == "gdp" else 13)
    ]
    overrides = [
        {"V": "..."},
        {"V": None},
        {"V": "-1.5"},
        {"V": "1e2"},
        {"D3C": "2021"},
        {},
    ]
    entries[-1] |= rng.choice(overrides)
    body = json.dumps(
        [{"D3C": "Period", "V": "Value"}, *entries, *rng.choice([[], [{}]])]
    )
    malformed = [
        None,
        "",
        "[]",
        "[{}]",
        body[:-1],
        body + " x",
        '{"V": "1"}',
        "[{}, 3]",
        "[{}, null]",
    ]
    return rng.choice([body] * 12 + malformed)


def _random_nested_body(rng: random.Random, region: str) -> str | None:
    period = rng.choice(
        ["202607", "202608", "202609"] * 2 + ["202610", "202613", "2026-08"]
    )
    observations = {
        period: rng.choice(["812.30", "7"] * 4 + ["0.0", "-1", "...", None])
    }
    series = {
        "localidade": {"id": rng.choice([region] * 8 + ["9"])},
        "serie": observations,
    }
    observations |= rng.choice([{}] * 8 + [{"202501": "1"}])
    element = {
        "id": rng.choice(["2266"] * 8 + ["63"]),
        "resultados": [{"series": [series]}],
    }
    body = json.dumps([element])
    empty_results_body = json.dumps([element | {"resultados": []}])
    malformed = [None, "[]", body[:-2], json.dumps([element] * 2), empty_results_body]
    return rng.choice([body] * 20 + malformed)


def _random_bulletin(rng: random.Random) -> str | None:
    months = "JAN FEV MAR ABR MAI JUN JUL AGO SET OUT NOV DEZ".split()
    lines = ["NOTES", "DEZ 1,0"]
    for year in (2020, 2021, 2022):
        for month_no, month in enumerate(months, 1):
            lines.append(
                f"{year if month_no == 1 else ' '}\t{month}  {100 + month_no},5 -0,14"
            )
            lines += rng.choice(
                [[]] * 30 + [["jan 1,0", "MAR note", "", "ABR 5"], ["MAI 9,9x"]]
            )
    lines[-30] = lines[-30].replace(",5", rng.choice([",5", ",9"]))
    return rng.choice([None] + ["\n".join(lines), "\r\n".join(lines)] * 4)


def _documents(rng: random.Random) -> list[tuple]:
    documents = []
    for doc_id in range(150):
        region = rng.choice(["1", "2", "3", "4", "5", "6", ' 7,"', ""])
        series = rng.choice(["prices", "prices", "gdp", "Prices"])
        bodies = {
            "flat": _random_flat_body(rng, series),
            "nested": _random_nested_body(rng, region),
            "bulletin": _random_bulletin(rng),
        }
        layout = rng.choice(["flat", "flat", "nested", "nested", "bulletin", "other"])
        fetched_at = datetime(2026, 9, rng.randint(1, 3))
        body = bodies.get(layout, bodies["flat"])
        documents.append((doc_id, region, series, layout, fetched_at, body))
    return documents


def _random_snapshot(rng: random.Random, ticker: str) -> tuple:
    headers = ["2024-12-31", "2023-12-31", "2023-03-31", "2022-12-31", "2021-12-31"]
    headers += ["2023-02-30", "ttm"]
    metrics = [
        "EBITDA",
        "EBITDA",
        "Normalized EBITDA",
        "Total Revenue",
        '"Rent, ""net"""',
        "",
    ]
    cells = [
        "1500000000.0",
        "2e9",
        "3000000000",
        '"4.5E8"',
        "-7.5",
        "0",
        "",
        "n/a",
        " 1",
        "NaN",
    ]
    lines = ["," + ",".join(rng.sample(headers, rng.randint(1, 4)))]
    for metric in rng.sample(metrics, 5):
        lines.append(",".join([metric, *rng.choices(cells, k=rng.randint(2, 5))]))
    statement = rng.choice(["\n", "\r\n", "\n\n"]).join(lines)
    currency = rng.choice(["BRL", "BRL", "BRL", "USD", "SEK", "brl", None])
    market_cap = 10 ** rng.randint(9, 11)
    info = {
        "longName": "株式 Co",
        "financialCurrency": currency,
        "marketCap": market_cap,
    }
    meta = json.dumps({"ticker": ticker, "info": info})
    return (
        ticker,
        rng.choice([meta] * 10 + [None, meta[:-1], "{}", '{"info": {}}']),
        rng.choice([statement] * 10 + [None, "", lines[0]]),
    )


def _label_maps() -> list[tuple]:
    maps = {
        "prefix_activity": {
            **{
                "28518": "Rigs",
                "285": "Machines",
                "28": "Tools",
                "463": "Food",
                "06": "Oil",
            },
            **{
                "46354": "Drinks",
                "2852": "Never",
                "00": "Zeros",
                "77": "Unused",
                "51": "Flights",
            },
        },
        "prefix_activity_old": {"28": "Tools", "46": "Food", "04": "Mines"},
        "activity_sector": {
            "Rigs": "Industry",
            "Machines": "Industry",
            "Food": "Química",
        },
        "mechanism_theme": {
            "Meals": "Social",
            "Free zone": "Regions",
            "Cuts": "Regions",
        },
        "section_name": {"B": "Mining", "C": "Making", "G": "Making"},
        "industry_catalog": {"28518": "RIGS", "06000": "OIL"},
    }
    return [
        (name, key, value)
        for name, entries in maps.items()
        for key, value in entries.items()
    ]


def _macro_series() -> list[tuple]:
    values = {
        (
            "prices",
            f"{year}{month:02d}",
        ): f"{100 + 7 * (year - 2014) + month * 0.37:.2f}"
        for year in range(2014, 2027)
        for month in range(1, 14)
    }
    values |= {
        ("gdp", f"{y}0{q}"): f"{y + q}.5"
        for y in range(2015, 2025)
        for q in range(1, 6)
    }
    values |= {
        ("prices", "201703"): "...",
        ("prices", "202609"): "0",
        ("prices", "202210"): "-5",
    }
    values |= {
        ("gdp", "201602"): None,
        ("gdp", "Period"): "Value",
        ("other", "202001"): "1",
    }
    return [(*key, value) for key, value in values.items()]


def _random_budget(rng: random.Random) -> list[tuple]:
    labels = {
        63: "4. All",
        64: "  4.1 Pensions ",
        65: "   4.1.2 Rural",
        72: "4.2. Wages",
        79: None,
    }
    labels |= {85: "4.10", 141: "4..1 Typo", 175: "Note 4.1", 176: "41 Other"}
    cells = []
    for row_no, label in labels.items():
        for year in ("2022", "2023"):
            annual_amount = rng.choice(
                [Decimal("12.00000012"), Decimal(24), Decimal(0), None]
            )
            cells.append(("annual", row_no, year, label, annual_amount))
            monthly_amount = rng.choice([Decimal("1.00000001"), Decimal(2), None])
            headers = [
                f"{year}-{n:02d}-01" for n in range(1, rng.choice([12, 13, 13]))
            ] + [year]
            cells += [
                ("monthly", row_no, header, label, monthly_amount) for header in headers
            ]
    return cells


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    totals = [_random_record(rng) for _ in range(1200)]
    detail = rng.sample(totals, 700) + [_random_record(rng) for _ in range(200)]
    duplicates = rng.choices(detail[:40], k=120) + [detail[0]] * 150
    null_variants = [
        {name: value or None for name, value in r.items()} for r in detail[:60]
    ]
    unmatched = [r | {"entity_id": make_entity_id(99)} for r in detail[:5]] + [
        detail[1]
        | {"entity_id": make_entity_id(1), "tax_year": "2030", "amount": "1,00"}
    ]
    return {
        "waiver_totals": _add_lineage(rng, totals),
        "waiver_detail": _add_lineage(
            rng, detail + duplicates + null_variants + unmatched
        ),
        "ledger_files": _random_downloads(rng),
        "group_overrides": [
            (
                f"{group:08d}",
                rng.choice(["Food", "Curated"]),
                rng.choice(["u", None]),
                None,
                day,
            )
            for group, day in zip(
                range(0, 70, 4), [date(2026, 1, 1), None] * 9, strict=True
            )
        ],
        "series_documents": _documents(rng),
        "issuer_snapshots": [_random_snapshot(rng, f"T{n}") for n in range(60)],
        "label_maps": _label_maps(),
        "mechanism_rules": [
            (30, "benefit", "contains", "Canteen", "Old meals"),
            (20, "benefit", "prefix", "Canteen", "Meals"),
            (50, "legal_basis", "contains", "zone ", "Any zone"),
            (40, "legal_basis", "other", "free zone", "Free zone"),
            (45, "legal_basis", "contains", "75%", "Cuts"),
            (60, "legal_basis", "prefix", "zorv", "Zorv"),
            (10, "legal_basis", "contains", "ZONE", "Never"),
            (5, "tax", "contains", "", "Never"),
        ],
        "year_coverage": [
            *((year, 1, 12) for year in (2015, 2016, 2017, 2018, 2023, 2025)),
            *((2019, 9, 3), (2020, 0, 12), (2021, 4, 3), (2022, 2, 9), (2024, 1, 6)),
        ],
        "macro_series": _macro_series(),
        "issuer_links": [
            (4, "química", "T1", "own", None, False, "EBITDA 3.3 | Net 1.3"),
            (2, "ÁGUA QUIMICA LTDA.", "T2", "proxy", "A parent", False, None),
            (3, "metál", "T3", "proxy", None, False, "EBITDA -1.0 EBITDA 2"),
            (1, "S/A", "T3", "own", None, True, "none"),
            (5, "works 3", None, "own", None, False, "EBITDA 0"),
            (6, "works 4", "GONE", "own", None, False, None),
            (7, "ŽELEZO αλφα", "T4", "own", None, False, "EBITDA 1.5"),
            (8, " 5", "T5", "own", None, True, None),
            *(
                (n, f"works {n}", f"T{n - 50}", "proxy", None, False, None)
                for n in range(60, 70)
            ),
        ],
        "budget_cells": _random_budget(rng),
    }

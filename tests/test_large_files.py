"""Tests for files too large for one task: chunked downloads, byte-range reads and streamed hashes.

Size limits are set very low so that chunk boundaries fall at arbitrary offsets. All data is synthetic.
"""

import csv
import hashlib
import io
import random
import tracemalloc

import pytest
from forgone.session import checkpoint
from forgone.sources import csv_splits, locale_csv, side_files
from forgone.sources.csv_splits import assemble_records
from forgone.sources.ledger_files import CHUNK_BYTES_CONF_KEY, parse_downloads
from forgone.sources.locale_csv import (
    SPLIT_THRESHOLD_CONF_KEY,
    read_with_lineage,
    read_yearly_files,
)
from forgone.sources.tables import TOTALS_FIELDS
from tests.support import (
    assert_matches_sql,
    csv_bytes,
    make_download,
    make_df,
    rows,
    shuffled_columns,
)

FRAGMENTS = [
    "0",
    "é",
    "\xff",
    "\x85",
    " ",
    ";",
    '"',
    '""',
    "\\",
    "\n",
    "\n\n",
    "\r\n",
    "#",
    "x" * 150,
]
BYTE_RANGE_SPLIT_CONF = {
    SPLIT_THRESHOLD_CONF_KEY: 0,
    "spark.sql.files.maxPartitionBytes": 2000,
}


def generate_edge_case_records(seed: int, count: int, fields) -> list[dict]:
    rng = random.Random(seed)
    return [
        {
            field: "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 3)))
            for field in fields
        }
        for _ in range(count)
    ]


def as_read(value: str) -> str | None:
    return value.replace("\r\n", "\n") or None


def test_assemble_records_matches_sequential_parser_on_random_chunks(
    spark, like_a_cluster
):
    rng, lines, expected = random.Random(0), [], []
    for file_id in range(150):
        file_lines = [
            "".join(rng.choices('a;"""', k=rng.randint(0, 5))) for _ in range(25)
        ]
        chunk_ids = sorted(rng.choices(range(12), k=len(file_lines)))
        lines += [(file_id, chunk_ids[n], n, line) for n, line in enumerate(file_lines)]
        parser = csv.reader([*file_lines, "end"], delimiter=";")
        start_line = 0
        for record_no, _ in enumerate(filter(None, parser), 1):
            record_lines = file_lines[start_line : parser.line_num]
            if parser.line_num <= len(file_lines):
                expected.append(
                    (file_id, record_no, False, "\n".join(record_lines).lstrip("\n"))
                )
            else:
                remaining_lines = enumerate(filter(None, record_lines))
                expected += [
                    (file_id, record_no + n, n == 0, line)
                    for n, line in remaining_lines
                ]
            start_line = parser.line_num
    lines_df = make_df(spark, "file INT, chunk INT, line_no INT, line STRING", lines)
    records_df = assemble_records(lines_df, ["file"], ";")
    assert (
        sorted(rows(records_df, "file", "record_no", "is_unclosed", "record_text"))
        == expected
    )


@pytest.mark.parametrize("step", [1, -1])
def test_line_numbering_avoids_shuffle_for_any_input_order(
    spark, configure, monkeypatch, step
):
    shuffles = []

    def checkpoint_spy(df):
        shuffles.append(shuffled_columns(df))
        return checkpoint(df)

    monkeypatch.setattr(csv_splits, "checkpoint", checkpoint_spy)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    records = ["a;b", '"c\n\nd";"e\nf"', '"g";h'] * 9
    lines = [
        (0, n // 20, n, line) for n, line in enumerate("\n\n".join(records).split("\n"))
    ]
    lines_df = make_df(
        spark, "file INT, chunk INT, line_no INT, line STRING", lines[::step]
    )
    actual = rows(assemble_records(lines_df, ["file"], ";"), "record_no", "record_text")
    assert sorted(actual) == list(enumerate(records, 1))
    assert shuffles == [[]]


def test_chunked_download_parsing_matches_whole_file_parsing(spark, configure):
    records = generate_edge_case_records(1, 60, TOTALS_FIELDS)
    records[7]["city"] = "a long line " * 1000
    minimally_quoted = csv_bytes(TOTALS_FIELDS, records)
    all_quoted = csv_bytes(
        TOTALS_FIELDS, records, quoting=csv.QUOTE_ALL, lineterminator="\n"
    )
    contents = [
        minimally_quoted + b'2020;a 12" pipe\r\n\r\n' + minimally_quoted.rstrip(),
        b"\r\n" * 90 + all_quoted,
        minimally_quoted + b';;;;;;;;"never closed\r\n' + b';;"";;;;;;\r\n\r\n' * 50,
        minimally_quoted.upper(),
        b"\r\n" * 200,
        b"",
    ]
    files = [
        make_download(n, f"{n}.csv", n or None, content)
        for n, content in enumerate(contents)
    ]
    downloads_df = make_df(spark, "ledger_files", files)
    whole_file_rows = rows(parse_downloads(downloads_df))
    configure({CHUNK_BYTES_CONF_KEY: 97})
    chunked_df = parse_downloads(downloads_df)
    assert rows(chunked_df) == whole_file_rows
    actual = rows(
        chunked_df.where("download_id = 1 AND record_no > 1"),
        "record_no",
        *TOTALS_FIELDS,
    )
    assert sorted(actual) == [
        (n, *map(as_read, r.values())) for n, r in enumerate(records, 2)
    ]


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_byte_range_read_is_parallel_and_matches_whole_file_read(
    spark, tmp_path, configure, monkeypatch, line_end
):
    header_map = {"Razão": "a", "Valor (R$)": "b"}
    records = generate_edge_case_records(2, 900, header_map)
    content = csv_bytes(list(header_map), records, lineterminator=line_end)
    (tmp_path / "ação 1+1.csv").write_bytes(content)
    expected = [
        ("ação 1+1.csv", n, *map(as_read, r.values())) for n, r in enumerate(records, 2)
    ]
    assert (
        sorted(rows(read_with_lineage(spark, str(tmp_path), header_map, line_end)))
        == expected
    )

    partition_counts = []

    def assemble_records_spy(lines_df, *args):
        partition_counts.append(lines_df.rdd.getNumPartitions())
        return assemble_records(lines_df, *args)

    monkeypatch.setattr(locale_csv, "assemble_records", assemble_records_spy)
    configure(BYTE_RANGE_SPLIT_CONF)
    assert (
        sorted(rows(read_with_lineage(spark, str(tmp_path), header_map, line_end)))
        == expected
    )
    assert partition_counts[0] > 10


def test_read_yearly_files_unions_small_and_large_files(spark, tmp_path, configure):
    expected = []
    for year, count in (("0019", 3), ("2020", 200)):
        records = generate_edge_case_records(count, count, "ab")
        (tmp_path / f"file_year={year}").mkdir()
        (tmp_path / f"file_year={year}" / "part.csv").write_bytes(
            csv_bytes(["a", "b"], records)
        )
        expected += [(year, *map(as_read, record.values())) for record in records]
    configure({**BYTE_RANGE_SPLIT_CONF, SPLIT_THRESHOLD_CONF_KEY: 3000})
    actual = rows(read_yearly_files(spark, str(tmp_path), "ab"))
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


@pytest.mark.parametrize(
    "content",
    [
        b"a;c\r\n1;2\r\n",
        b"a;b\r\n1\r\n",
        b"a;b\r\n1;2;3\r\n",
        b'a;b\r\n1;"2\r\n3;4\r\n',
    ],
)
def test_byte_range_read_fails_on_malformed_file(spark, tmp_path, configure, content):
    (tmp_path / "file_year=2020").mkdir()
    (tmp_path / "file_year=2020" / "faulty.csv").write_bytes(content)
    configure(BYTE_RANGE_SPLIT_CONF)
    with pytest.raises(Exception, match="FAILED_READ_FILE.*faulty.csv"):
        read_yearly_files(spark, str(tmp_path), ["a", "b"]).select("a").collect()


def test_streamed_hashes_match_in_memory_hashes(spark, tmp_path):
    contents = {
        "small": b"x",
        "große 100%.bin": random.Random(0).randbytes(3 * 2**20 + 1),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    expected = {
        (name, hashlib.sha256(c).hexdigest(), c[: 2**16])
        for name, c in contents.items()
    }
    for threshold in (10, 2**30):
        manifest_df = side_files.file_manifest(
            spark, [str(tmp_path)], stream_above=threshold
        )
        assert (
            set(
                rows(
                    manifest_df, side_files.extract_file_name("path"), "sha256", "head"
                )
            )
            == expected
        )


def test_file_exceeding_binary_column_limit_is_hashed_in_constant_memory(
    spark, tmp_path
):
    # The file is sparse, so it uses no disk space.
    with io.FileIO(tmp_path / "zeros", "w") as file:
        file.truncate(2**31)
    tracemalloc.start()
    digest, _ = side_files.stream_digest((tmp_path / "zeros").as_uri())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * 2**20
    assert digest == "a7c744c13cc101ed66c29f672f92455547889cc586ce6d44fe76ae824958ea51"
    assert rows(side_files.file_manifest(spark, [str(tmp_path)]), "sha256") == [
        (digest,)
    ]

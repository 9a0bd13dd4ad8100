"""Test token file blocks against a reference decoder, and lossless round trips through Spark."""

import io
import itertools
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgone.llm import queries
from forgone.llm.chunks import resolve_tokenizer_path
from forgone.llm.tables import PACKING_TOKENIZER
from forgone.llm.token_files import ShardReader, read_token_files, write_token_files
from forgone.llm.token_files.blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from forgone.llm.token_files.shard import DOCUMENT_DTYPE, ShardWriter
from forgone.llm.words import sizes_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_texts,
    generate_text,
    stored,
)
from tests.support import rows

VALUES = st.one_of(st.integers(0, 9), st.integers(0, 70_000), st.integers(0, 2**32 - 1))


def reference_decode(block: bytes) -> list[int]:
    """Decode one block according to the documented format."""
    base, bit_width, n_exceptions, patch_size = struct.unpack_from("<IBBB", block)
    packed = int.from_bytes(block[7 : 7 + 16 * bit_width], "little")
    exception_bytes = block[7 + 16 * bit_width :]
    deltas = [packed >> n * bit_width & (1 << bit_width) - 1 for n in range(128)]
    patches = itertools.batched(exception_bytes[n_exceptions:], patch_size)
    for position, patch in zip(exception_bytes[:n_exceptions], patches, strict=True):
        deltas[position] += int.from_bytes(bytes(patch), "little") << bit_width
    return [base + delta for delta in deltas]


def write(docs, output_dir, **options):
    return write_token_files(
        docs, str(output_dir), resolve_tokenizer_path(PACKING_TOKENIZER), 2, **options
    )


def stored_ids(df) -> list[tuple]:
    sorted_rows = sorted(df.collect(), key=lambda row: row.start)
    return [
        (r.doc_id, r.start, np.frombuffer(r.token_ids, "<u4").tolist())
        for r in sorted_rows
    ]


def expected_ids(doc_ids, texts) -> list[tuple]:
    ids = [[*token_ids, 2] for token_ids in encode_texts(PACKING_TOKENIZER, texts)]
    return list(
        zip(doc_ids, itertools.accumulate(map(len, ids), initial=0), ids, strict=False)
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(VALUES, st.integers(1, 90)), min_size=1, max_size=30),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_block_encoding_round_trips(runs, percentile):
    values = [value for value, count in runs for _ in range(count)]
    data, sizes = encode_blocks(np.array(values), percentile)
    offsets = sizes_to_offsets(sizes)
    assert decode_blocks(data, offsets[:-1])[: len(values)].tolist() == values
    reference_blocks = [
        reference_decode(data[a:b].tobytes()) for a, b in itertools.pairwise(offsets)
    ]
    assert [value for block in reference_blocks for value in block][
        : len(values)
    ] == values


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 40_000 + np.arange(BLOCK_SIZE) % 8
    values[[5, 77]] = 49_000
    patched, unpatched = (
        encode_blocks(values, percentile)[0] for percentile in (90, 100)
    )
    assert struct.unpack_from("<IBBB", patched) == (40_000, 3, 2, 2)
    assert (len(patched), len(unpatched)) == (7 + 16 * 3 + 2 * 3, 7 + 16 * 14)


class CountingFile(io.BytesIO):
    n_read = 0

    def read(self, size):
        self.n_read += size
        return super().read(size)


def test_range_reads_use_block_index():
    rng = np.random.default_rng(0)
    file = CountingFile()
    ids = rng.zipf(1.3, 200_000).astype("<u4")
    writer = ShardWriter(file, 90)
    for doc_id, doc_tokens in enumerate(np.split(ids, [1, 130, 150_001])):
        writer.add(
            np.array([(doc_id, False, len(doc_tokens))], DOCUMENT_DTYPE), doc_tokens
        )
    writer.finish()
    reader = ShardReader(file)
    assert reader.document_starts.tolist() == [0, 1, 130, 150_001, 200_000]
    for start, stop in [
        (0, 0),
        (0, 200_000),
        *np.sort(rng.integers(0, 200_001, (20, 2))),
    ]:
        assert np.array_equal(reader.tokens(start, stop), ids[start:stop])
    file.n_read = 0
    reader.tokens(1000 * BLOCK_SIZE - 1, 1001 * BLOCK_SIZE)
    assert file.n_read == reader.block_starts[1001] - reader.block_starts[999]

    with pytest.raises(IndexError):
        reader.tokens(0, 200_001)
    content = file.getvalue()
    for corrupted in (b"", content[:-1], content[:-40] + b"x" + content[-39:]):
        with pytest.raises(ValueError, match="token file"):
            ShardReader(io.BytesIO(corrupted))


def test_documents_round_trip_in_order_across_many_small_shards(
    spark, tmp_path, like_a_cluster
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 7 * n) for n in range(60))]
    doc_ids = range(-20, -20 + 3 * len(texts), 3)
    docs = documents(spark, texts, doc_ids).selectExpr(
        "*", "1 AS part", "'x' AS version"
    )
    manifest = write(docs, tmp_path / "a folder", shard_tokens=1000).collect()
    expected = expected_ids(doc_ids, texts)
    assert stored_ids(read_token_files(spark, str(tmp_path / "a folder"))) == expected
    file_sizes = {
        path.name: path.stat().st_size for path in tmp_path.glob("*/shards/*")
    }
    assert {
        row.file.removeprefix("shards/"): row.n_bytes for row in manifest
    } == file_sizes
    assert len(file_sizes) > 20

    # Corrupt the first shard to verify that reading a later ID range skips it.
    first_shard = tmp_path / "a folder" / min(manifest).file
    first_shard.write_bytes(
        bytes([first_shard.read_bytes()[0] ^ 1]) + first_shard.read_bytes()[1:]
    )
    subset_df = read_token_files(spark, str(tmp_path / "a folder"), range(100, 131))
    assert stored_ids(subset_df) == [row for row in expected if 100 <= row[0] <= 130]
    with pytest.raises(Exception, match="don't match their checksum"):
        read_token_files(spark, str(tmp_path / "a folder")).collect()


def test_null_and_duplicate_ids_are_stored_regardless_of_partitioning(spark, tmp_path):
    docs = documents(spark, ["a b", "a b", "c", None, "d"], [1, 1, 1, None, -5])
    for name, df in {"one": docs, "other": docs.coalesce(1)}.items():
        write(df, tmp_path / name)
    baseline, coalesced = (
        stored_ids(read_token_files(spark, str(tmp_path / n))) for n in ("one", "other")
    )
    assert baseline == coalesced
    assert baseline[:2] == expected_ids([None, -5], [None, "d"])
    assert sorted((doc_id, len(ids)) for doc_id, _, ids in baseline[2:]) == [
        (1, 2),
        (1, 3),
        (1, 3),
    ]
    with pytest.raises(FileExistsError):
        write(docs, tmp_path / "one")


def test_corpus_round_trip_checksums_match_tokenizer_library(
    spark, sample_dir, tmp_path
):
    records = sorted(
        (doc["doc_id"], doc["text"]) for doc in stored(sample_dir, "documents")
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected_ids(*zip(*records, strict=True))
    ]
    assert (
        sorted(rows(queries.stored_token_ids(spark, sample_dir, str(tmp_path))))
        == expected
    )
    n_bytes = sum(path.stat().st_size for path in tmp_path.glob("shards/*"))
    assert n_bytes < 2.2 * sum(row[2] for row in expected)

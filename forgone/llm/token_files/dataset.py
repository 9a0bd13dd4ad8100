"""Read and write a sharded token dataset on the executors.

``shards`` contains the data files, and the Parquet table ``manifest`` lists them in order. It is
written last and readers rely only on it, so aborted jobs and task retries never expose partial data.
"""

import itertools
import math
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.distributed.ranking import with_global_row_number, with_running_total
from forgone.llm.chunks import read_tokenizer, token_ids
from forgone.llm.execution import (
    ddl_to_arrow_schema,
    slice_by_size,
    to_record_batch,
    count_text_bytes,
    slice_texts,
    sanitised_text,
)
from forgone.llm.token_files.shard import DOCUMENT_DTYPE, ShardReader, ShardWriter
from forgone.llm.words import to_binary_array, sizes_to_offsets
from forgone.session import checkpoint
from forgone.sources.folder import Folder
from forgone.sources.task_files import create_file, open_file, ship_package

_SHARDS_SCHEMA = """file STRING, first_doc_id BIGINT, last_doc_id BIGINT, n_documents BIGINT,
    n_tokens BIGINT, n_bytes BIGINT, ids_crc32 BIGINT"""
_DOCUMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY"
_TEXT_BYTES_PER_TASK = 32 * 2**20
# Tasks stream their rows, so partitions can safely grow once this cap is reached.
_MAX_TASKS = 2**16
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**24,
    percentile: float = 90.0,
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id``, and write the ids to a new directory.

    Documents are sorted by ascending ``doc_id``. Each shard holds about ``shard_tokens`` tokens and
    only whole documents. The bit width of each block covers ``percentile`` percent of its ids; the
    rest are stored as exceptions. Returns the :func:`read_manifest` table.

    Null or empty text produces only ``end_id``, and empty input produces no shards. Every row is
    written: null ids sort first, and rows with duplicate ids are ordered by text hash.
    """
    if not 0 < percentile <= 100 or shard_tokens < 1:
        raise ValueError(
            "The percentile must lie in (0, 100], and a file must hold a token"
        )
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} isn't empty")
    ship_package(spark)
    tokenizer_bc = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    uri = folder.uri
    schema = ddl_to_arrow_schema(_SHARDS_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_batches = _iter_shard_batches(
            batches, tokenizer_bc.value, end_id, shard_tokens
        )
        for name, group in itertools.groupby(shard_batches, itemgetter(0)):
            yield pa.RecordBatch.from_pylist(
                [_write_shard(uri, name, group, percentile)], schema
            )

    n_tasks = min(math.ceil(count_text_bytes(docs) / _TEXT_BYTES_PER_TASK), _MAX_TASKS)
    sort_cols = ["doc_id", "version"]
    shards = checkpoint(
        docs.select(sanitised_text().alias("text"), F.col("doc_id").cast("long"))
        .withColumn("version", F.xxhash64("text"))
        .repartitionByRange(
            max(n_tasks, spark.sparkContext.defaultParallelism), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .select("text", "doc_id", F.spark_partition_id().alias("part"))
        .mapInArrow(write_partition, _SHARDS_SCHEMA)
    )
    numbered = with_global_row_number(shards, ["file"], "shard_no", first=0)
    with_offsets = with_running_total(numbered, "shard_no", "n_tokens", "stop")
    manifest = with_offsets.selectExpr(
        "shard_no", "stop - n_tokens AS start", *shards.columns
    )
    manifest.write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per ``file`` with its shard number, doc id range, sizes and token checksum.

    ``start`` is the shard's global token offset.
    """
    schema = f"shard_no BIGINT, start BIGINT, {_SHARDS_SCHEMA}"
    return spark.read.schema(schema).parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: range | None = None
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset, and ``token_ids`` are little-endian unsigned
    32-bit integers. If ``doc_ids`` is given, shards and blocks outside that range are pruned.
    Token checksums are verified only for shards read in full; a mismatch fails the read.
    """
    ship_package(spark)
    shards = read_manifest(spark, path)
    uri = Folder(spark, path).uri
    if doc_ids is not None:
        if doc_ids.step != 1:
            raise ValueError("The range of ids must have no gaps")
        shards = shards.where(
            f"last_doc_id >= {doc_ids.start} AND first_doc_id < {doc_ids.stop}"
        )
    schema = ddl_to_arrow_schema(_DOCUMENTS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with open_file(f"{uri}/{shard['file']}") as source:
                yield from _read_shard(ShardReader(source), shard, doc_ids, schema)

    n_tasks = min(max(shards.count(), 1), _MAX_TASKS)
    return shards.repartitionByRange(n_tasks, "shard_no").mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, shard_tokens: int
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Tokenise a partition and yield small batches of (shard name, documents, token ids).

    Shard boundaries are determined by the cumulative token count, so task retries are idempotent.
    """
    token_offset = 0
    for batch in (
        batch[rows] for batch in batches for rows in slice_texts(batch["text"])
    ):
        ids, sizes = token_ids(batch["text"], tokenizer, end_id)
        documents = np.zeros(len(sizes), DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        documents["is_null"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        documents["n_tokens"] = sizes
        offsets = sizes_to_offsets(sizes)
        shard_ids, starts = np.unique(
            (token_offset + offsets[:-1]) // shard_tokens, return_index=True
        )
        for shard_id, start, stop in zip(
            shard_ids, starts, [*starts[1:], len(sizes)], strict=True
        ):
            name = f"shards/{batch['part'][0].as_py():010d}-{shard_id:010d}.pfor"
            yield name, documents[start:stop], ids[offsets[start] : offsets[stop]]
        token_offset += len(ids)


def _write_shard(
    uri: str, name: str, batches: Iterable[tuple], percentile: float
) -> dict:
    checksum = 0
    with create_file(f"{uri}/{name}") as sink:
        writer = ShardWriter(sink, percentile)
        for _, documents, ids in batches:
            writer.add(documents, ids)
            checksum = zlib.crc32(ids, checksum)
        documents = writer.finish()
        n_bytes = sink.tell()
    non_null_ids = documents["doc_id"][~documents["is_null"]].tolist()
    return {
        "file": name,
        "first_doc_id": min(non_null_ids, default=None),
        "last_doc_id": max(non_null_ids, default=None),
        "n_documents": len(documents),
        "n_tokens": documents["n_tokens"].sum(),
        "n_bytes": n_bytes,
        "ids_crc32": checksum,
    }


def _read_shard(
    reader: ShardReader, shard: dict, doc_ids: range | None, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    documents = reader.documents
    offsets = reader.document_starts
    if doc_ids is not None:
        n_null = np.count_nonzero(documents["is_null"])
        non_null_ids = documents["doc_id"][n_null:]
        start, stop = n_null + non_null_ids.searchsorted([doc_ids.start, doc_ids.stop])
        documents = documents[start:stop]
        offsets = offsets[start:]
    checksum = 0
    for rows in slice_by_size(documents["n_tokens"], _TOKENS_PER_BATCH):
        batch = documents[rows]
        ids = reader.tokens(offsets[rows.start], offsets[rows.stop])
        checksum = zlib.crc32(ids, checksum)
        columns = {
            "doc_id": pa.array(batch["doc_id"].copy(), mask=batch["is_null"].copy()),
            "start": shard["start"] + offsets[rows],
            "n_tokens": batch["n_tokens"].copy(),
            "token_ids": to_binary_array(ids, sizes_to_offsets(batch["n_tokens"])),
        }
        yield to_record_batch(columns, schema)
    if len(documents) == len(reader.documents) and checksum != shard["ids_crc32"]:
        raise ValueError(f"The tokens of {shard['file']} don't match their checksum")

"""File format for a single shard of token ids. All numbers are little-endian.

| Section | Content |
|---|---|
| blocks | The concatenated token ids of all documents, encoded by ``blocks`` |
| block index | The byte offset of each block, plus the end offset of the last one (int64) |
| documents | One record per document: id, null flag and token count |
| footer | Block count, document count, a CRC-32 of the two metadata tables, and magic bytes |

Metadata comes last, so a shard is written in a single pass without buffering the whole file.
"""

import os
import struct
import zlib
from typing import BinaryIO

import numpy as np

from forgone.llm.token_files.blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from forgone.llm.words import sizes_to_offsets

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])

_OFFSET_DTYPE = np.dtype("<i8")
_FOOTER = struct.Struct("<qqI8s")
_MAGIC_BYTES = b"PFOR128\x01"
_TOKENS_PER_CHUNK = 512 * BLOCK_SIZE


class ShardWriter:
    """Streams documents into ``sink``."""

    def __init__(self, sink: BinaryIO, percentile: float):
        self._sink, self._percentile = sink, percentile
        self._waiting = np.zeros(0, "<u4")
        self._block_sizes = [np.zeros(0, np.int64)]
        self._documents = [np.zeros(0, DOCUMENT_DTYPE)]

    def add(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append :data:`DOCUMENT_DTYPE` records and their concatenated token ``ids``."""
        self._documents.append(documents)
        ids = np.concatenate([self._waiting, ids])
        full_block_ids, self._waiting = np.split(
            ids, [len(ids) - len(ids) % BLOCK_SIZE]
        )
        self._write_blocks(full_block_ids)

    def finish(self) -> np.ndarray:
        """Flush buffered tokens, write the metadata and footer, and return the document records."""
        self._write_blocks(self._waiting)
        index = sizes_to_offsets(np.concatenate(self._block_sizes)).astype(
            _OFFSET_DTYPE
        )
        documents = np.concatenate(self._documents)
        metadata = index.tobytes() + documents.tobytes()
        self._sink.write(metadata)
        self._sink.write(
            _FOOTER.pack(
                len(index) - 1, len(documents), zlib.crc32(metadata), _MAGIC_BYTES
            )
        )
        return documents

    def _write_blocks(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), _TOKENS_PER_CHUNK):
            data, sizes = encode_blocks(
                ids[start : start + _TOKENS_PER_CHUNK], self._percentile
            )
            self._sink.write(data)
            self._block_sizes.append(sizes)


class ShardReader:
    """Random-access token reader for a seekable ``source``. Does not require a Spark session.

    Document ``n`` covers the token range ``[document_starts[n], document_starts[n + 1])``.
    Raises ``ValueError`` if the file is truncated, is in another format, or has corrupt metadata.
    """

    def __init__(self, source: BinaryIO):
        self._source = source
        footer_start = source.seek(0, os.SEEK_END) - _FOOTER.size
        footer = self._read(max(footer_start, 0), _FOOTER.size)
        if footer_start < 0 or not footer.endswith(_MAGIC_BYTES):
            raise ValueError("This isn't a complete token file")
        n_blocks, n_documents, checksum, _ = _FOOTER.unpack(footer)
        index_size = (n_blocks + 1) * _OFFSET_DTYPE.itemsize
        metadata_size = min(
            max(index_size + n_documents * DOCUMENT_DTYPE.itemsize, 0), footer_start
        )
        metadata = self._read(footer_start - metadata_size, metadata_size)
        if zlib.crc32(metadata) != checksum:
            raise ValueError("The index of this token file is damaged")
        self.block_starts = np.frombuffer(metadata[:index_size], _OFFSET_DTYPE)
        self.documents = np.frombuffer(metadata[index_size:], DOCUMENT_DTYPE)
        self.document_starts = sizes_to_offsets(self.documents["n_tokens"])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.document_starts[-1]:
            raise IndexError(f"The file has no tokens {start} to {stop}")
        ids = np.empty(stop - start, "<u4")
        for chunk_start in range(start, stop, _TOKENS_PER_CHUNK):
            chunk = ids[chunk_start - start :][:_TOKENS_PER_CHUNK]
            last_block = (chunk_start + len(chunk) - 1) // BLOCK_SIZE
            offsets = self.block_starts[chunk_start // BLOCK_SIZE : last_block + 2]
            data = np.frombuffer(
                self._read(offsets[0], offsets[-1] - offsets[0]), np.uint8
            )
            decoded = decode_blocks(data, offsets[:-1] - offsets[0])
            chunk[:] = decoded[chunk_start % BLOCK_SIZE :][: len(chunk)]
        return ids

    def _read(self, offset: int, n_bytes: int) -> bytes:
        self._source.seek(int(offset))
        return self._source.read(int(n_bytes))

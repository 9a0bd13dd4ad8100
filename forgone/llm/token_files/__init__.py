"""Compact binary storage for a tokenised corpus, with random access for training jobs.

``blocks`` compresses ids with patched frame-of-reference (PFOR) encoding, ``shard`` defines the
file layout (blocks, block index, documents), and ``dataset`` handles distributed reads and writes.
"""

from forgone.llm.token_files.dataset import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from forgone.llm.token_files.shard import ShardReader

__all__ = ["ShardReader", "read_manifest", "read_token_files", "write_token_files"]

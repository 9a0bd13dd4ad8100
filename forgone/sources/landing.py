"""Write downloaded files to the landing directory from the executors."""

import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.sources.folder import Folder

_MAX_NAME_LENGTH = 200


def landing_path() -> Column:
    """Return a file's path relative to the landing directory: ``<sha256>/<file name>``.

    A corrected file doesn't overwrite its earlier version. The name is URL-encoded to prevent
    path traversal, and a name that is invalid or too long is replaced by its hash.
    """
    escaped = "url_encode(file_name)"
    is_valid = (
        f"length({escaped}) <= {_MAX_NAME_LENGTH} AND file_name NOT IN ('', '.', '..')"
    )
    return F.expr(f"sha256 || '/' || IF({is_valid}, {escaped}, sha2(file_name, 256))")


def land_files(files: DataFrame, landing_dir: str, path: Column | None = None) -> int:
    """Write each row's ``file_bytes`` unchanged to ``path``, by default its :func:`landing_path`.

    Each file is written to a temporary path and then renamed, and complete files are skipped, so
    task retries and reruns are idempotent. Return the number of files written.
    """
    uri = re.sub(r"^s3[an]:", "s3:", Folder(files.sparkSession, landing_dir).uri)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        n_written = 0
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["file_bytes"], strict=True
            ):
                target = f"{root}/{path}"
                data = content.as_buffer()
                if filesystem.get_file_info(target).size == data.size:
                    continue
                parent_dir = posixpath.dirname(target)
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                filesystem.create_dir(parent_dir)
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(data)
                filesystem.move(temp_path, target)
                n_written += 1
        yield pa.record_batch({"n_written": [n_written]})

    files_with_paths = files.withColumn("sha256", F.sha2("file_bytes", 256)).select(
        (landing_path() if path is None else path).alias("path"), "file_bytes"
    )
    counts = files_with_paths.mapInArrow(write_files, "n_written BIGINT")
    return counts.agg(F.sum("n_written")).first()[0] or 0

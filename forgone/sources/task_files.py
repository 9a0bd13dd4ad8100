"""Streaming file I/O within tasks, for files that Spark would otherwise hold fully in memory.

Files are identified by the percent-encoded URIs that Spark and :class:`Folder` return, and are
opened with PyArrow.
"""

import io
import posixpath
import re
import string
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

import forgone
from forgone.session import scratch_dir
from forgone.sources.folder import Folder

_contexts_with_package = weakref.WeakSet()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed."""
    with _shipping_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        root = Path(forgone.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in root.rglob("*.py"):
                archive.writestr(
                    path.relative_to(root.parent).as_posix(), path.read_bytes()
                )
        folder = Folder(spark, scratch_dir(spark, "code"))
        folder.create_bytes("forgone-sources.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/forgone-sources.zip")
        _contexts_with_package.add(spark.sparkContext)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    encoded_uri = quote(uri, safe=string.punctuation)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", encoded_uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading as a seekable binary stream."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)

"""Exceptions and helpers for data quality checks that must fail a job."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

_MAX_EXAMPLE_ROWS = 5
_READ_FAILURE_PATTERN = re.compile(
    r"\[(?:FAILED_READ_FILE|PATH_NOT_FOUND|USER_RAISED_EXCEPTION)\S* (.*)"
)


class DataCheckError(RuntimeError):
    """Raised when data violates a constraint that downstream steps depend on."""


class WrongStoreError(RuntimeError):
    """Raised when a directory doesn't contain the tables that a job expects to read or update."""


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise :class:`DataCheckError` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(_MAX_EXAMPLE_ROWS)
    if examples:
        raise DataCheckError(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )


@contextmanager
def naming_unreadable_files(path: str) -> Iterator[None]:
    """Re-raise a failure to find or parse a file under ``path`` as a :class:`DataCheckError`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if match := _READ_FAILURE_PATTERN.search(str(error)):
            raise DataCheckError(f"Can't read {path}: {unquote(match[1])}") from error
        raise

"""Record boundary detection for chunked CSV files whose fields may contain line breaks.

A task can't tell whether its chunk starts inside a quoted field, so it numbers its records for both
cases and reports the final quote state of each. A prefix scan over these summaries, one row per
chunk, resolves each chunk's initial quote state and record offset.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.lookup import Lookup
from forgone.session import checkpoint
from forgone.sources.task_files import ship_package

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_NUMBERING_SCHEMA = (
    "first_line_no BIGINT, flipped BOOLEAN, forced BOOLEAN,"
    " n_filled BIGINT, n_if_outside BIGINT, n_if_inside BIGINT"
)


def assemble_records(
    lines: DataFrame, file: Sequence[str], separator: str
) -> DataFrame:
    """Assemble ``lines`` into records: ``file`` columns, 1-based ``record_no`` and ``record_text``.

    Each ``line`` excludes its terminator and is positioned by ``chunk`` and ``line_no``. Empty
    lines between records are skipped, and embedded line breaks are normalized to LF. A record with
    an unterminated quote is flagged ``is_unclosed``. It doesn't consume the rest of the file: from
    that point on, each line is a separate record.

    Lines are numbered within their partitions, and only multiline records are shuffled. The result
    doesn't depend on the order of ``lines``, but the original read order is cheapest.
    """
    numbered = checkpoint(_number_within_chunks(lines, file, separator))
    start_states = Lookup.measure(_compute_chunk_start_states(numbered, file))
    state_columns = ["starts_inside", "n_before", "n_in_file", "unclosed_at"]
    resolved = start_states.attach(
        numbered, [*file, "chunk"], state_columns
    ).selectExpr(
        "*",
        "IF(n_filled >= unclosed_at, n_filled - unclosed_at, NULL) AS past_unclosed",
        f"past_unclosed IS NULL AND (opens OR {_begins_in_quotes_sql('starts_inside')}) AS is_part",
        """nvl(n_in_file + past_unclosed, n_before + IF(starts_inside, n_if_inside, n_if_outside))
            AS record_no""",
        "past_unclosed <=> 0 AS is_unclosed",
    )
    single_line_records = resolved.where("NOT is_part AND line <> ''")
    sorted_lines_sql = "sort_array(collect_list(struct(chunk, line_no, line))).line"
    multiline_records = (
        resolved.where("is_part")
        .groupBy(*file, "record_no", "is_unclosed")
        .agg(F.expr(rf"array_join({sorted_lines_sql}, '\n') AS line"))
    )
    records = single_line_records.select(multiline_records.columns).union(
        multiline_records
    )
    return records.withColumnRenamed("line", "record_text")


def _number_within_chunks(
    lines: DataFrame, file: Sequence[str], separator: str
) -> DataFrame:
    quoted_tail = '(?:[^"]++|"")*+"'
    field = f'(?:"{quoted_tail}|(?!"))[^{separator}]*+'
    remaining_fields = rf"(?:{separator}{field})*+\z"
    transitions = lines.selectExpr(
        *file,
        "chunk",
        "line_no",
        "line",
        "line <> '' AS is_filled",
        rf"""contains(line, '"') AND line NOT RLIKE r'\A{field}{remaining_fields}' AS opens""",
        rf"""NOT contains(line, '"')
            OR line NOT RLIKE r'\A{quoted_tail}[^{separator}]*+{remaining_fields}' AS stays_open""",
    )
    transitions = transitions.withColumn("chunk_id", F.xxhash64(*file, "chunk"))
    ship_package(lines.sparkSession)
    numbered = transitions.mapInArrow(
        _number_runs, f"{transitions.schema.toDDL()}, {_NUMBERING_SCHEMA}"
    )
    runs = numbered.withColumn("chunk", F.struct("chunk", "first_line_no"))
    return runs.drop("chunk_id", "first_line_no")


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each run of a chunk's consecutive lines within a batch as a separate chunk."""
    for batch in filter(len, batches):
        inputs = ("chunk_id", "line_no", "opens", "stays_open", "is_filled")
        outputs = _numbers(
            *(batch[name].to_numpy(zero_copy_only=False) for name in inputs)
        )
        yield pa.record_batch(
            [*batch.columns, *outputs.values()], [*batch.schema.names, *outputs]
        )


def _numbers(
    chunk_ids: np.ndarray,
    line_nos: np.ndarray,
    opens: np.ndarray,
    stays_open: np.ndarray,
    is_nonempty: np.ndarray,
) -> dict[str, pa.Array]:
    """Compute per-line running counts and quote state (see :func:`_with_preceding_quote_state`)."""
    indices = np.arange(len(line_nos))
    is_run_start = np.append(True, (np.diff(chunk_ids) != 0) | (np.diff(line_nos) != 1))
    run_starts = np.maximum.accumulate(indices * is_run_start)

    def running_count(flags: np.ndarray) -> np.ndarray:
        counts = np.cumsum(flags, dtype=np.int64)
        return counts - (counts - flags)[run_starts]

    flips = opens & ~stays_open
    flipped = (running_count(flips) - flips) % 2 == 1
    last_forced_idx = np.append(
        -1, np.maximum.accumulate(np.where(opens == stays_open, indices, -1))[:-1]
    )
    is_unforced = last_forced_idx < run_starts
    forced = (opens != flipped)[last_forced_idx]
    return {
        "first_line_no": pa.array(line_nos[run_starts], pa.int64()),
        "flipped": pa.array(flipped),
        "forced": pa.array(forced, mask=is_unforced),
        "n_filled": pa.array(running_count(is_nonempty)),
        "n_if_outside": pa.array(
            running_count(is_nonempty & ((forced & ~is_unforced) == flipped))
        ),
        "n_if_inside": pa.array(
            running_count(is_nonempty & ((forced | is_unforced) == flipped))
        ),
    }


def _compute_chunk_start_states(numbered: DataFrame, file: Sequence[str]) -> DataFrame:
    """Compute each chunk's initial quote state and record offset within its file.

    If the file ends inside quotes, ``unclosed_at`` is the start of the unterminated record,
    counted in non-empty lines from the start of the chunk.
    """
    chunks = numbered.groupBy(*file, "chunk").agg(
        F.expr(f"max_by({_ends_in_quotes_sql('false')}, line_no) AS opens"),
        F.expr(f"max_by({_ends_in_quotes_sql('true')}, line_no) AS stays_open"),
        *(
            F.max(column).alias(column)
            for column in ("n_filled", "n_if_outside", "n_if_inside")
        ),
        F.expr(
            f"max(IF({_begins_in_quotes_sql('false')}, NULL, n_filled)) AS last_if_outside"
        ),
        F.expr(
            f"max(IF({_begins_in_quotes_sql('true')}, NULL, n_filled)) AS last_if_inside"
        ),
    )
    window = f"PARTITION BY {', '.join(file)} ORDER BY chunk"
    over_preceding = f"OVER ({window} {_PRECEDING_ROWS_FRAME})"
    over_file = (
        f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    resolved = _with_preceding_quote_state(chunks, window).selectExpr(
        "*",
        f"{_begins_in_quotes_sql('false')} AS starts_inside",
        f"nvl(sum(n_filled) {over_preceding}, 0) AS filled_before",
    )
    n_records = "sum(IF(starts_inside, n_if_inside, n_if_outside))"
    last_record_start = (
        "max(filled_before + IF(starts_inside, last_if_inside, last_if_outside))"
    )
    return resolved.selectExpr(
        *file,
        "chunk",
        "starts_inside",
        f"nvl({n_records} {over_preceding}, 0) AS n_before",
        f"{n_records} {over_file} AS n_in_file",
        f"""IF(last({_ends_in_quotes_sql('false')}) {over_file},
            {last_record_start} {over_file} - filled_before, NULL) AS unclosed_at""",
    )


def _with_preceding_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Add the cumulative quote state transition of the window's preceding rows (lines or chunks).

    A row ends inside quotes if it ``opens`` them from outside or ``stays_open`` from inside, so it
    preserves, flips or forces the state. ``flipped`` is the parity of the preceding flips, and
    ``forced`` is the initial state implied by the most recent forced state, if any.
    """
    over_preceding = f"OVER ({window} {_PRECEDING_ROWS_FRAME})"
    flipped = f"count_if(opens AND NOT stays_open) {over_preceding} % 2 = 1"
    forced = (
        f"last(IF(opens = stays_open, opens <> flipped, NULL), true) {over_preceding}"
    )
    return transitions.withColumn("flipped", F.expr(flipped)).withColumn(
        "forced", F.expr(forced)
    )


def _begins_in_quotes_sql(starts_inside: str) -> str:
    """Return SQL for whether a row begins inside quotes, given its window's initial state."""
    return f"(nvl(forced, {starts_inside}) <> flipped)"


def _ends_in_quotes_sql(starts_inside: str) -> str:
    return f"IF({_begins_in_quotes_sql(starts_inside)}, stays_open, opens)"

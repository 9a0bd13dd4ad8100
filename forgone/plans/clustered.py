"""Selective reads and updates of a clustered table by clustering key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.lookup import Lookup
from forgone.operators.deltas import filter_by_keys
from forgone.session import checkpoint_and_measure
from forgone.sources.layouts import KeyRanges
from forgone.sources.store import Release


def read_by_cluster_keys(
    release: Release, table_name: str, cluster_keys: Lookup | None
) -> DataFrame:
    """Read the rows whose clustering column matches ``cluster_keys``, or all rows if None.

    Files and pages that can't contain the keys are skipped. If the keys are too large to
    broadcast, rows pass through an approximate pre-filter and the few false positives are then
    removed, which avoids shuffling the rows.
    """
    if cluster_keys is None:
        return release.read(table_name)
    join_cols = cluster_keys.rows.columns
    candidates_df = cluster_keys.near(
        release.read_ranges(
            table_name, KeyRanges.covering(cluster_keys.rows, *join_cols)
        ),
        join_cols,
    )
    if cluster_keys.is_small:
        return filter_by_keys(candidates_df, cluster_keys)
    false_positives = Lookup.measure(
        candidates_df.select(join_cols)
        .distinct()
        .join(cluster_keys.rows, join_cols, "anti")
    )
    return false_positives.others(candidates_df, join_cols)


def replace_by_cluster_keys(
    release: Release,
    table_name: str,
    cluster_keys: Lookup | None,
    source_df: DataFrame,
    key_cols: Sequence[str],
    affected_keys: Lookup | None = None,
) -> DataFrame:
    """Replace the rows matching ``cluster_keys`` with ``source_df``, writing only changed rows.

    Existing rows are read with :func:`read_by_cluster_keys` and compared on ``key_cols``, a unique,
    non-null key, so a clustering key may have many rows. A row whose non-key columns are all null
    is treated as deleted. Returns the key of each changed row with its old (``was``) and new
    (``now``) values; ``was`` is null for inserts and ``now`` for rows absent from the source.

    If only rows matching ``affected_keys`` can have changed, pass it to limit the comparison.
    """
    target_df = read_by_cluster_keys(release, table_name, cluster_keys)
    if affected_keys:
        target_df, source_df = filter_by_keys(target_df, affected_keys), filter_by_keys(
            source_df, affected_keys
        )
    value_cols = target_df.drop(*key_cols).columns
    before_df, after_df = (
        df.select(*key_cols, F.struct(*value_cols).alias(side))
        for side, df in (("was", target_df), ("now", source_df))
    )
    diff_df = before_df.join(after_df, list(key_cols), "full").where("NOT was <=> now")
    changes_df, n_changes = checkpoint_and_measure(diff_df, F.expr("count(*)"))
    if n_changes:
        release.upsert(
            table_name,
            changes_df.select(*key_cols, "now.*").select(target_df.columns),
            key_cols,
        )
        release.withdraw_where(
            table_name, " AND ".join(f"{column} IS NULL" for column in value_cols)
        )
    return changes_df

"""Versioned storage for job output, published as atomic, numbered releases.

A job writes its tables to a new folder, ``<root>/v000001``, and commits by writing the manifest
``_release.json``. Readers use the latest folder that has a manifest, so an interrupted job has
no visible effect and is always safe to rerun. Files are never overwritten or deleted. A store
supports only one writer at a time.
"""

import hashlib
import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgone.distributed.ranking import first_per_key
from forgone.distributed.sieve import BloomFilter
from forgone.errors import WrongStoreError
from forgone.session import run_concurrently, scratch_dir
from forgone.sources.folder import Folder
from forgone.sources.layouts import KeyRanges, TableLayout

_log = logging.getLogger(__name__)

MAX_CHANGE_SETS = 8
"""A table is compacted once it accumulates more than this many appends or upserts."""

Rebuild = Callable[[], DataFrame]

_MANIFEST_FILE = "_release.json"
# Larger upserts may not be broadcast, in which case joining them would shuffle the whole table.
_FEW_CHANGED_BYTES = 2**20
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS,
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
}
# A nullValue that never occurs makes an empty CSV field read as null and a quoted one as ''.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": chr(0xFFFF)},
    "json": _TIMESTAMP_OPTIONS,
}


def _format_version(number: int) -> str:
    return f"v{number:06d}"


def _infer_format(name: str) -> str:
    return name.rpartition(".")[2] if name.endswith((".csv", ".json")) else "parquet"


def mask_table_name(name: str) -> str:
    """Return the name of the mask table, which holds the keys of superseded rows in ``name``."""
    return f"{name}_mask"


def patch_table_name(name: str) -> str:
    """Return the name of the patch table, which holds the replacements for masked rows."""
    return f"{name}_patch"


def _with_mask_and_patch_names(name: str) -> tuple[str, str, str]:
    return name, mask_table_name(name), patch_table_name(name)


@dataclass
class Release:
    """A set of tables that are published together, with the job's metadata in ``notes``.

    A table is stored as Parquet unless its name ends in ``.csv`` or ``.json``.
    """

    spark: SparkSession
    root: str
    version: str | None = None
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    @property
    def number(self) -> int:
        """The 1-based sequence number of this release, counting uncommitted releases too."""
        return int(self.version[1:])

    def path(self, name: str) -> str:
        """Return a path in this release for a non-table artifact, such as a model."""
        return f"{self.root}/{self.version}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, using the schema it was written with."""
        if name not in self:
            raise LookupError(f"No table {name!r} has been published in {self.root}")
        return self._current_rows(name)

    def read_ranges(self, name: str, key_ranges: KeyRanges) -> DataFrame:
        """Read a clustered table's rows that may fall in ``key_ranges``, skipping other files."""
        if [key_ranges.column] != list(self.layout(name).cluster_by[:1]):
            raise ValueError(f"{name} isn't clustered by {key_ranges.column}")
        return self._current_rows(name, key_ranges).where(key_ranges.condition())

    def _current_rows(
        self, name: str, key_ranges: KeyRanges | None = None
    ) -> DataFrame:
        entry = self.tables[name]
        folders = self._folders(name)
        if mask_table_name(name) in self:
            df = self._patched_rows(name)
        elif not entry["key"] or len(folders) == 1:
            df = self._scan(name, folders, key_ranges)
        elif self.layout(name).bucket_by:
            df = self._newest_in_buckets(name)
        else:
            df = self._changed_rows(name, key_ranges).unionByName(
                self._unchanged_rows(name, key_ranges)
            )
        if "withdrawn_where" in entry:
            df = df.where(f"NOT ({entry['withdrawn_where']})")
        if "withdrawn_unless_in" in entry:
            table, column = entry["withdrawn_unless_in"]
            df = df.join(self.read(table), column, "semi").select(df.columns)
        return df

    def layout(self, name: str) -> TableLayout:
        """Return a table's physical layout."""
        return TableLayout(**self.tables.get(name, {}).get("layout", {}))

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(map(Folder(self.spark, self.root).size, self._folders(name)))

    def partition_values(self, name: str) -> set[int]:
        """Return the partition values for which a table or its patch table has files."""
        entries = (
            self.tables[table]
            for table in (name, patch_table_name(name))
            if table in self
        )
        return set().union(
            *(values for entry in entries for values in entry["partitions"].values())
        )

    def partition_sizes(self, name: str, values: Collection[int]) -> Counter[int]:
        """Return the size in bytes of each given partition, or 0 if it doesn't exist."""
        root = Folder(self.spark, self.root)
        sizes = Counter()
        for folder in self._folders(name):
            for value, path in self._partitions(name, folder, root.location).items():
                if value in values:
                    sizes[value] += root.size(path)
        return sizes

    def paths(self) -> set[str]:
        """Return the data folders of all tables, listing partitioned tables by partition."""
        return {
            path
            for name in self.tables
            for folder in self._folders(name)
            for path in self._partitions(name, folder, self.root).values()
            or [f"{self.root}/{folder}"]
        }

    def withdraw_where(self, name: str, condition: str) -> None:
        """Soft-delete rows that match the SQL ``condition`` by filtering all subsequent reads."""
        self.tables[name]["withdrawn_where"] = condition

    def withdraw_unless_in(self, name: str, table: str, column: str) -> None:
        """Soft-delete rows whose ``column`` has no match in ``table`` on all subsequent reads.

        Update ``table`` before adding the rows that depend on it.
        """
        self.tables[name]["withdrawn_unless_in"] = [table, column]

    def alias(self, name: str, table: str) -> None:
        """Create ``name`` as a shallow clone of the current ``table``, without copying data."""
        self.discard(name)
        for target, source in zip(
            _with_mask_and_patch_names(name),
            _with_mask_and_patch_names(table),
            strict=True,
        ):
            if source == table or source in self:
                self.tables[target] = dict(self.tables[source])

    def discard(self, *names: str) -> None:
        """Drop tables from this release. Earlier releases are unaffected."""
        for name in names:
            for table in _with_mask_and_patch_names(name):
                self.tables.pop(table, None)

    def write(
        self,
        name: str,
        df: DataFrame,
        layout: TableLayout = TableLayout(),
        is_clustered: bool = False,
    ) -> None:
        """Create or replace a table with the contents of ``df``.

        Set ``is_clustered`` to skip the shuffle if ``df`` is already range-partitioned and sorted
        as the layout requires.
        """
        self._add_folder(name, df, earlier=[], layout=layout, is_clustered=is_clustered)
        self.discard(mask_table_name(name), patch_table_name(name))

    def replace_partitions(
        self, name: str, df: DataFrame, values: Collection[int]
    ) -> None:
        """Replace the given partitions with ``df``, without rewriting the others."""
        if not values:
            return
        self._write_partitions(name, df, values, self.layout(name))
        for table in (mask_table_name(name), patch_table_name(name)):
            self._drop_partitions(table, values)
            if not self._folders(table):
                self.discard(table)

    def patch_partitions(
        self, name: str, df: DataFrame, keys: DataFrame, values: Collection[int]
    ) -> None:
        """Replace rows matching ``keys`` with ``df`` in the given partitions, using merge-on-read.

        This supersedes earlier patches to those partitions. The keys across all partitions must be
        small enough to broadcast, which ``patches.refresh`` ensures.
        """
        layout = self.layout(name)
        patch = df.select(self._schema(name).names)
        mask = keys.repartition(layout.partition_by)
        run_concurrently(
            self.spark,
            partial(
                self._write_partitions, patch_table_name(name), patch, values, layout
            ),
            partial(
                self._write_partitions, mask_table_name(name), mask, values, layout
            ),
        )

    def _write_partitions(
        self, name: str, df: DataFrame, values: Collection[int], layout: TableLayout
    ) -> None:
        self._drop_partitions(name, values)
        filtered_df = df.where(F.col(layout.partition_by).isin(sorted(values)))
        self._add_folder(name, filtered_df, self._folders(name), layout=layout)

    def _drop_partitions(self, name: str, values: Collection[int]) -> None:
        if entry := self.tables.get(name):
            remaining = {
                folder: remaining_values
                for folder in entry["folders"]
                if (
                    remaining_values := [
                        v for v in entry["partitions"][folder] if v not in values
                    ]
                )
            }
            self.tables[name] = {
                **entry,
                "folders": list(remaining),
                "partitions": remaining,
            }

    def has_changes(self, name: str) -> bool:
        """Return whether a table has patches or upserts that must be merged on read."""
        has_upserts = self.tables[name]["key"] and len(self._folders(name)) > 1
        return bool(has_upserts) or mask_table_name(name) in self

    def merge_changes(self, name: str) -> None:
        """Merge patches or upserts into the base files. Unchanged partitions aren't rewritten."""
        if mask_table_name(name) in self:
            patched_partitions = set().union(
                *self.tables[mask_table_name(name)]["partitions"].values()
            )
            self.replace_partitions(name, self.read(name), patched_partitions)
        elif self.has_changes(name):
            self._add_folder(name, self.read(name), [], key=self.tables[name]["key"])

    def write_all(
        self,
        tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
        layouts: Mapping[str, TableLayout] | None = None,
    ) -> None:
        """Write independent tables concurrently. Pass a callable for any that is slow to build."""

        def write_table(name: str) -> None:
            table = tables[name]
            df = table if isinstance(table, DataFrame) else table()
            self.write(name, df, (layouts or {}).get(name, TableLayout()))

        run_concurrently(self.spark, *(partial(write_table, name) for name in tables))

    def append(self, name: str, df: DataFrame, rebuild: Rebuild | None = None) -> None:
        """Append rows to a table, creating it if it doesn't exist.

        If compaction rewrites the whole table, ``rebuild`` can supply a smaller replacement.
        """
        self._require_layout_for(name, key=())
        self._add_folder(name, df, self._folders(name))
        self._compact(name, rebuild)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert or replace rows by ``key``, writing only changed rows, in the table's layout."""
        self._require_layout_for(name, key)
        if self.layout(name).bucket_by:
            self._upsert_in_buckets(name, df, list(key))
        else:
            self._add_folder(name, df, self._folders(name), key=key)
            self._compact(name)

    def _require_layout_for(self, name: str, key: Sequence[str]) -> None:
        if not self.layout(name).survives_upserts_by(key):
            raise ValueError(f"Adding rows to {name} would break its sorted layout")
        if mask_table_name(name) in self:
            raise ValueError(
                f"The mask of {name} could hide added rows; merge its changes first"
            )

    def _upsert_in_buckets(self, name: str, df: DataFrame, key: list[str]) -> None:
        """Upsert into a single change set, bucketed like the base so that reads avoid a shuffle.

        Every upsert rewrites the change set, so it is merged into the base while relatively small.
        """
        (base, *changes), get_size = (
            self._folders(name),
            Folder(self.spark, self.root).size,
        )
        retained_folders = [base]
        if changes:
            existing_df = self._scan(name, changes)
            if sum(map(get_size, changes)) >= get_size(base) / MAX_CHANGE_SETS:
                existing_df = self.read(name)
                retained_folders = []
            df = df.unionByName(existing_df.join(df, key, "anti"))
        self._add_folder(name, df, retained_folders, key=key)

    def _compact(self, name: str, rebuild: Rebuild | None = None) -> None:
        (base, *changes), key = self._folders(name), self.tables[name]["key"]
        if len(changes) <= MAX_CHANGE_SETS:
            return
        # To bound write amplification, rewrite the base only once the changes reach half its size.
        get_size = Folder(self.spark, self.root).size
        if sum(map(get_size, changes)) >= get_size(base) / 2:
            df = rebuild() if rebuild else self.read(name)
            retained_folders = []
        else:
            df = self._changed_rows(name) if key else self._scan(name, changes)
            retained_folders = [base]
        self._add_folder(name, df, retained_folders, key=key, suffix="-compacted")

    def _changed_rows(
        self, name: str, key_ranges: KeyRanges | None = None
    ) -> DataFrame:
        """Return the latest row for each key upserted since the table's base was written."""
        change_sets = [
            self._scan(name, [folder], key_ranges) for folder in self._folders(name)[1:]
        ]
        if len(change_sets) == 1:
            return change_sets[0]
        numbered_dfs = (
            df.withColumn("_change_no", F.lit(i)) for i, df in enumerate(change_sets)
        )
        changes = reduce(DataFrame.unionByName, numbered_dfs)
        key = self.tables[name]["key"]
        return first_per_key(changes, key, [F.desc("_change_no")]).drop("_change_no")

    def _unchanged_rows(self, name: str, key_ranges: KeyRanges | None) -> DataFrame:
        """Return the base rows that haven't been replaced by an upsert."""
        folders = self._folders(name)
        key = self.tables[name]["key"]
        base = self._scan(name, folders[:1], key_ranges)
        changes = self._scan(name, folders[1:], key_ranges)
        if (
            sum(map(Folder(self.spark, self.root).size, folders[1:]))
            <= _FEW_CHANGED_BYTES
        ):
            return base.join(changes, key, "anti")
        return BloomFilter(changes.select(key)).others(base)

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def _folders(self, name: str) -> list[str]:
        return self.tables[name]["folders"] if name in self else []

    def _add_folder(
        self,
        name: str,
        df: DataFrame,
        earlier: Sequence[str],
        key: Sequence[str] = (),
        layout: TableLayout | None = None,
        suffix: str = "",
        is_clustered: bool = False,
    ) -> None:
        folder = f"{self.version}/{name}{suffix}"
        fmt = _infer_format(name)
        layout = layout or self.layout(name)
        target = Folder(self.spark, f"{self.root}/{folder}")
        writer = (
            layout.writer(df, is_clustered).format(fmt).options(**_WRITE_OPTIONS[fmt])
        )
        layout.save(self.spark, writer, target.location)
        entry = {
            **self.tables.get(name, {}),
            "folders": [*earlier, folder],
            "key": list(key),
            "schema": df.schema.jsonValue(),
            "layout": asdict(layout),
        }
        if layout.partition_by:
            values = [
                int(child.split("=")[1]) for child in target.names() if "=" in child
            ]
            entry["partitions"] = {f: entry["partitions"][f] for f in earlier} | {
                folder: values
            }
        if layout.bucket_by:
            entry["id"] = uuid.uuid4().hex
        if layout.cluster_by:
            written_df = self.spark.read.schema(df.schema).parquet(target.location)
            min_max_exprs = F.min(layout.cluster_by[0]), F.max(layout.cluster_by[0])
            file_stats = (
                written_df.groupBy("_metadata.file_name").agg(*min_max_exprs).collect()
            )
            retained_stats = [
                stats
                for stats in entry.get("files", [])
                if stats[0].rpartition("/")[0] in earlier
            ]
            entry["files"] = retained_stats + sorted(
                [f"{folder}/{file}", *bounds] for file, *bounds in file_stats
            )
        self.tables[name] = entry

    def _scan(
        self, name: str, folders: Sequence[str], key_ranges: KeyRanges | None = None
    ) -> DataFrame:
        schema = self._schema(name)
        fmt = _infer_format(name)

        def load_folder(folder: str) -> DataFrame:
            path = f"{self.root}/{folder}"
            reader = (
                self.spark.read.format(fmt).schema(schema).options(**_READ_OPTIONS[fmt])
            )
            partitions = list(self._partitions(name, folder, self.root).values())
            return (
                reader.load(partitions, basePath=path)
                if partitions
                else reader.load(path)
            )

        if key_ranges:
            files = (
                file
                for file, *bounds in self.tables[name]["files"]
                if key_ranges.overlap(*bounds)
            )
            paths = (
                f"{self.root}/{file}"
                for file in files
                if file.rpartition("/")[0] in folders
            )
            df = self.spark.read.schema(schema).parquet(*paths)
        elif self.layout(name).bucket_by:
            df = self._bucketed_table(name, schema, folders)
        else:
            df = reduce(DataFrame.unionByName, map(load_folder, folders))
        return df if df.columns == schema.names else df.selectExpr(*schema.names)

    def _partitions(self, name: str, folder: str, root: str) -> dict[int, str]:
        """Return the paths of a table's active partitions in ``folder``, by partition value."""
        values = self.tables[name].get("partitions", {}).get(folder, [])
        return {
            v: f"{root}/{folder}/{self.layout(name).partition_by}={v}" for v in values
        }

    def _bucketed_table(
        self, name: str, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        root = Folder(self.spark, self.root).location
        paths = [f"{root}/{folder}" for folder in folders]
        locations = {
            (v,): path
            for f in folders
            for v, path in self._partitions(name, f, root).items()
        }
        layout = self.layout(name)
        table = self._catalog_name(name, [*paths, *locations.values()])
        partition_cols = [layout.partition_by] if layout.partition_by else []
        return layout.read_buckets(
            self.spark, table, schema, paths[-1], partition_cols, locations
        )

    def _patched_rows(self, name: str) -> DataFrame:
        versions = self._versions(
            [table for table in (name, patch_table_name(name)) if table in self]
        )
        mask = self.read(mask_table_name(name))
        layout = self.layout(name)
        if key := layout.bucket_by:
            # Use between(): a second equi-join key would make Spark shuffle both sides on both keys.
            partition_col = layout.partition_by
            join_conditions = [
                versions[key] == mask[key],
                versions[partition_col].between(
                    mask[partition_col], mask[partition_col]
                ),
            ]
            hinted_mask = mask.hint("shuffle_hash")
        else:
            join_conditions = [versions[k] == mask[k] for k in mask.columns]
            hinted_mask = F.broadcast(mask)
        current_df = versions.join(
            hinted_mask, [versions.change_no == 0, *join_conditions], "anti"
        )
        return current_df.select(self._schema(name).names)

    def _versions(self, names: Sequence[str]) -> DataFrame:
        """Combine partitioned tables that share a layout, tagging each with a ``change_no``."""
        layout = self.layout(names[0])
        root = Folder(self.spark, self.root).location
        if not layout.bucket_by:
            dfs = (self._scan(name, self._folders(name)) for name in names)
            numbered_dfs = (
                df.withColumn("change_no", F.lit(i)) for i, df in enumerate(dfs)
            )
            return reduce(DataFrame.unionByName, numbered_dfs)
        locations = {
            (value, change_no): path
            for change_no, name in enumerate(names)
            for folder in self._folders(name)
            for value, path in self._partitions(name, folder, root).items()
        }
        table = self._catalog_name(names[0], list(locations.values()))
        schema = self._schema(names[0]).add("change_no", "integer")
        path = f"{root}/{self._folders(names[0])[-1]}"
        partition_cols = [layout.partition_by, "change_no"]
        return layout.read_buckets(
            self.spark, table, schema, path, partition_cols, locations
        )

    def _newest_in_buckets(self, name: str) -> DataFrame:
        """Return the latest row for each key of a bucketed table.

        The base and changes are read as partitions of one table, as a union would lose bucketing.
        """
        entry = self.tables[name]
        root = Folder(self.spark, self.root).location
        paths = [f"{root}/{folder}" for folder in entry["folders"]]
        schema = StructType.fromJson(entry["schema"]).add("change_no", "integer")
        locations = {(change_no,): path for change_no, path in enumerate(paths)}
        versions = self.layout(name).read_buckets(
            self.spark,
            self._catalog_name(name, paths),
            schema,
            paths[-1],
            ["change_no"],
            locations,
        )
        changes = self._scan(name, entry["folders"][1:])
        is_replaced = [
            versions.change_no == 0,
            *(versions[k] == changes[k] for k in entry["key"]),
        ]
        return versions.join(changes, is_replaced, "anti").drop("change_no")

    def _catalog_name(self, name: str, paths: Sequence[str]) -> str:
        """Return a catalog name unique to this table snapshot, so that entries never go stale."""
        snapshot_hash = hashlib.sha256(
            f"{self.tables[name]['id']} {paths}".encode()
        ).hexdigest()
        return f"forgone_{name}_{snapshot_hash[:16]}"


class Store:
    """A folder of releases. ``root`` defaults to a new folder in the shared scratch directory.

    A job that builds on earlier releases specifies their ``kind``. Reading a release of any other
    kind raises :class:`WrongStoreError`.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, kind: str | None = None
    ):
        self.spark = spark
        self.kind = kind
        self.root = str(root or scratch_dir(spark, "output")).rstrip("/")
        self._folder = Folder(spark, self.root)
        self._highest_seen = 0

    def child(self, name: str) -> "Store":
        """Return a separate store in a subfolder."""
        return Store(self.spark, f"{self.root}/{name}")

    def latest(self) -> Release:
        """Return the latest committed release, or an empty release if there is none."""
        return next(self.releases(), Release(self.spark, self.root))

    def releases(self) -> Iterator[Release]:
        """Yield the committed releases, newest first."""
        for version in map(_format_version, range(self._last_started(), 0, -1)):
            if self._folder.has(f"{version}/{_MANIFEST_FILE}"):
                manifest = json.loads(
                    self._folder.read_text(f"{version}/{_MANIFEST_FILE}")
                )
                if self.kind and manifest["notes"].get("kind") != self.kind:
                    raise WrongStoreError(
                        f"{self.root} holds something other than {self.kind}"
                    )
                yield Release(self.spark, self.root, version, **manifest)

    def superseded_paths(self, keep: int = 1) -> list[str]:
        """Return the table and partition paths not referenced by the latest ``keep`` releases.

        The store's owner is responsible for deleting them once no reader uses an older release.
        """
        paths = [release.paths() for release in self.releases()]
        return sorted(set().union(*paths[keep:]).difference(*paths[:keep]))

    @contextmanager
    def publish(self, carry_over: bool = False) -> Iterator[Release]:
        """Start a release and commit it only if the block exits without an exception.

        With ``carry_over``, it inherits the tables of the latest release without copying data.
        """
        version = _format_version(self._last_started() + 1)
        tables = self.latest().tables if carry_over else {}
        notes = {"kind": self.kind} if self.kind else {}
        release = Release(self.spark, self.root, version, tables, notes)
        yield release
        manifest = {"tables": release.tables, "notes": release.notes}
        self._folder.create_text(
            f"{version}/{_MANIFEST_FILE}", json.dumps(manifest, sort_keys=True)
        )
        _log.info(
            "Published %s/%s with %d tables", self.root, version, len(release.tables)
        )

    def _last_started(self) -> int:
        """Return the highest release number, committed or not. The folder is listed only once."""
        if not self._highest_seen:
            names = (
                name
                for name in self._folder.names()
                if re.fullmatch(r"v[0-9]{6,}", name)
            )
            self._highest_seen = max((int(name[1:]) for name in names), default=0)
        while self._folder.has(_format_version(self._highest_seen + 1)):
            self._highest_seen += 1
        return self._highest_seen

"""Build and write the warehouse star schema."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.distributed.codebook import DictionaryEncoder
from forgone.functions.money import TOTAL_TYPE, money_sum
from forgone.operators import checks, deltas, explorer, facts, marts
from forgone.operators.labels import get_label_map
from forgone.operators.prices import SERIES
from forgone.operators.shaping import union_all
from forgone.plans.ledger import Ledger
from forgone.plans.warehouse import (
    LEGAL_BASES_TABLE,
    CUBE_TABLE,
    GROUP_DIRECTORY,
    RELEASE_KIND,
    SUBTOTALS,
    TABLES,
    Warehouse,
    sector_rule_digests,
)
from forgone.session import run_concurrently
from forgone.sources.layouts import TableLayout
from forgone.sources.ledger_files import LAYOUTS
from forgone.sources.publisher import PublisherFiles
from forgone.sources.store import Release, Store

_BY_YEAR = TableLayout(partition_by="tax_year")
_BY_YEAR_AND_RECIPIENT = replace(_BY_YEAR, sort_by="entity_id")
_BY_YEAR_AND_GROUP = replace(_BY_YEAR, sort_by="group_id")
# One task sorts and aggregates a bucket's facts, which are many times larger in memory than on disk.
_STAGED_BYTES_PER_BUCKET = 16 * 2**20
_MIN_BUCKETS, _MAX_BUCKETS = 4, 2**15


def get_source_file_names(*tables: DataFrame) -> DataFrame:
    """Return the distinct source file names across ``tables``."""
    return union_all(df.select("file_name") for df in tables).distinct()


def _write_staging(raw: Ledger, release: Release, layout: str) -> None:
    """Write the staging and quarantine tables, plus summaries that let updates avoid a full scan.

    The long strings in the grouping columns are dictionary-encoded while the records are sorted.
    """
    stage = f"stage_{layout}"
    quarantine = f"quarantine_{layout}"
    staged_df, rejected_df = raw.sort_out(layout)
    subtotals, keys = SUBTOTALS[layout]
    release.write_all(
        {
            subtotals: facts.sum_and_count_by_year(staged_df, keys),
            quarantine: rejected_df,
        }
    )
    encoder = DictionaryEncoder.of(release.read(subtotals), keys)
    sorted_df = encoder.shorten(staged_df).sortWithinPartitions("tax_year", "entity_id")
    (n_records,) = release.read(subtotals).selectExpr("nvl(sum(n_records), 0)").first()
    release.write(
        stage,
        encoder.restore(sorted_df),
        _BY_YEAR_AND_RECIPIENT.sized_for(n_records),
        True,
    )
    release.write(
        f"loaded_{layout}",
        get_source_file_names(release.read(stage), release.read(quarantine)),
    )


def write_macro_tables(raw: Ledger, release: Release) -> None:
    """Write the annual price index and GDP tables."""
    annual_df = raw.annual_series.where("annual_value IS NOT NULL")
    release.write_all(
        {f"macro_{name}": annual_df.where(f"series_name = '{name}'") for name in SERIES}
    )


def side_input_digests(raw: Ledger, with_index: bool) -> dict[str, str]:
    """Return a content digest for each side input that the stored tables depend on."""
    inputs = {name: raw.table(name) for name in ("mechanism_rules", "macro_series")}
    inputs["section_names"] = get_label_map(raw.label_maps, "section_name")
    return deltas.compute_table_digests(inputs) | (
        sector_rule_digests(raw) if with_index else {}
    )


def _with_source_page_size(
    release: Release, source_table: str, layout: TableLayout
) -> TableLayout:
    """Return ``layout`` with the page size of ``source_table``.

    The same size works because a derived table has at most one row per source record.
    """
    return replace(layout, rows_per_page=release.layout(source_table).rows_per_page)


def _write_dimensions(stored: Warehouse, release: Release) -> None:
    staged_bytes = sum(release.size(f"stage_{layout}") for layout in LAYOUTS)
    n_buckets = min(
        max(staged_bytes // _STAGED_BYTES_PER_BUCKET, _MIN_BUCKETS), _MAX_BUCKETS
    )
    tables = {
        "dim_entity": lambda: stored.dim_entity,
        "dim_item": lambda: stored.dim_item,
        "dim_industry": stored.derive_industries,
    }
    bucketed = TableLayout(bucket_by="entity_key", n_buckets=n_buckets)
    release.write_all(
        tables,
        {"dim_entity": _with_source_page_size(release, "stage_totals", bucketed)},
    )


def _write_facts(stored: Warehouse, release: Release) -> None:
    """Write the fact tables and ``dim_group``, and check that the entity and item keys are dense.

    The facts are bucketed like ``dim_entity`` so that they join to it without a shuffle.
    """
    tables = {
        "fact_item_year": lambda: stored.fact_item_year,
        "fact_entity_year": stored.fact_entity_year,
    }
    bucketed = replace(release.layout("dim_entity"), partition_by="tax_year")
    layouts = {
        "fact_item_year": _with_source_page_size(release, "stage_detail", bucketed),
        "fact_entity_year": bucketed,
    }
    run_concurrently(
        stored.spark,
        partial(release.write_all, {**tables, "dim_group": stored.groups}, layouts),
        partial(checks.require_dense_key, stored.dim_entity, "entity_key"),
        partial(checks.require_dense_key, stored.dim_item, "item_key"),
    )


def derive_mart(stored: Warehouse, name: str) -> DataFrame:
    """Derive a mart, the cube or the legal bases table from the stored dimensions and facts."""
    entity_years = stored.entity_years
    label_maps = stored.label_maps
    amounts_by = stored.item_amounts
    return {
        "mart_group_year": lambda: marts.mart_group_year(entity_years, label_maps),
        "mart_year": lambda: marts.mart_year(
            stored.entity_year_sums, stored.annual_series
        ),
        "mart_section_year": lambda: marts.mart_section_year(entity_years, label_maps),
        "mart_state_year": lambda: marts.mart_state_year(entity_years),
        "mart_item_year": lambda: marts.mart_item_year(
            stored.fact_item_year, stored.dim_item
        ),
        "mart_mechanism_year": lambda: marts.mart_mechanism_year(
            amounts_by("mechanism")
        ),
        "mart_section_mechanism": lambda: marts.mart_section_mechanism(
            amounts_by("mechanism", "section_code"), label_maps
        ),
        CUBE_TABLE: lambda: explorer.aggregate_cube_cells(
            amounts_by(*explorer.CUBE_COLUMNS), F.expr("count(*) AS n_entities")
        ),
        LEGAL_BASES_TABLE: lambda: explorer.compute_legal_basis_totals(
            amounts_by("legal_basis")
        ).drop("first_year", "last_year"),
    }[name]()


def _write_marts(stored: Warehouse, release: Release) -> None:
    stored.keep("items")
    names = [
        *(name for name in reversed(TABLES) if name.startswith("mart_")),
        CUBE_TABLE,
        LEGAL_BASES_TABLE,
    ]
    tables = {name: partial(derive_mart, stored, name) for name in names}
    group_layout = _with_source_page_size(release, "stage_totals", _BY_YEAR_AND_GROUP)
    release.write_all(tables, {CUBE_TABLE: _BY_YEAR, "mart_group_year": group_layout})


def write_warehouse(raw: Ledger, release: Release, with_index: bool = False) -> None:
    """Write all warehouse tables, building each layer from the previous layer's stored output.

    Also writes a ``manifest`` table if the ledger was read from files.
    """
    digests, *_ = run_concurrently(
        raw.spark,
        partial(side_input_digests, raw, with_index),
        partial(write_macro_tables, raw, release),
        *(partial(_write_staging, raw, release, layout) for layout in LAYOUTS),
    )
    release.notes.update(kind=RELEASE_KIND, side_inputs=digests)
    for write_layer in (_write_dimensions, _write_facts, _write_marts):
        write_layer(Warehouse.beside(raw, release), release)
    if with_index:
        GROUP_DIRECTORY.write(release, Warehouse.beside(raw, release).group_directory())
    if raw.sources is not None:
        release.write("manifest", _build_manifest(raw.sources, release))


def build_warehouse_if_empty(
    store: Store, raw: Ledger, with_index: bool = False
) -> None:
    """Build a warehouse from ``raw`` unless the store already has a published release."""
    if not store.latest().version:
        with store.publish() as release:
            write_warehouse(raw, release, with_index)


def _build_manifest(sources_df: DataFrame, release: Release) -> DataFrame:
    """Build a manifest of staged and quarantined counts per source file, and totals per table."""
    records_df = union_all(
        release.read(f"{table}_{layout}").selectExpr(
            f"'{layout}' AS layout", "file_name", count_column
        )
        for layout in LAYOUTS
        for table, count_column in (("stage", "amount"), ("quarantine", "reason"))
    )
    file_totals_df = (
        union_all([records_df, sources_df])
        .groupBy(F.col("layout").alias("kind"), F.col("file_name").alias("name"))
        .agg(
            F.expr("count(amount) AS n_rows"),
            F.expr("count(reason) AS n_quarantined"),
            money_sum().alias("amount"),
            F.expr("array_join(sort_array(collect_list(sha256)), ' ') AS sha256"),
        )
    )
    table_totals_df = compute_table_totals(release).withColumnRenamed(
        "table_name", "name"
    )
    return union_all(
        [file_totals_df, table_totals_df.withColumn("kind", F.lit("table"))]
    )


def compute_table_totals(release: Release) -> DataFrame:
    """Return each stored table's row count and total amount, for reconciliation across layers."""

    def summarise_table(name: str) -> DataFrame:
        df = release.read(name)
        amount_columns = [
            column for column in df.columns if column in ("amount", "total_amount")
        ]
        amount = (
            money_sum(*amount_columns)
            if amount_columns
            else F.expr(f"CAST(NULL AS {TOTAL_TYPE})")
        )
        return df.agg(
            F.expr(f"'{name}' AS table_name"),
            F.expr("count(*) AS n_rows"),
            amount.alias("amount"),
        )

    return union_all(map(summarise_table, TABLES))


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    headings: Mapping[str, str] | None = None,
    with_index: bool = False,
) -> DataFrame:
    """Build and write the star schema from the raw ledgers, and register views for ``spark.sql``.

    If ``files_dir`` is set, the ledgers are read from the CSV files in that directory, and the
    ``manifest`` table accounts for every file and record. If the CSV columns aren't the ledger
    fields in order, ``headings`` maps each header to its field. ``with_index`` adds a group search
    index, which later updates maintain.
    """
    raw = Ledger(spark, data_dir)
    if files_dir:
        raw = raw.of_files(PublisherFiles(files_dir, headings))
    with Store(spark, out_dir).publish() as release:
        write_warehouse(raw, release, with_index)
    Warehouse(release, data_dir).register_views()
    return compute_table_totals(release)

"""Tables and lookups for the dashboard and the recipient explorer."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.defaults import LEDGER_YEARS, UNKNOWN
from forgone.distributed.codebook import DictionaryEncoder
from forgone.distributed.lookup import Lookup
from forgone.functions.codes import extract_group_id
from forgone.functions.money import TOTAL_TYPE, money_sum, round_to_whole_units
from forgone.functions.text import fold, fold_text
from forgone.operators.facts import sum_by_year
from forgone.operators.marts import aggregate_amounts_and_group_counts
from forgone.operators.prices import compute_real_totals, with_measures
from forgone.operators.shaping import explode_breakdowns, cross_join_all, union_all

CUBE_COLUMNS = ("item_key", "section_code", "state_code")
FACET_KEY = ("group_id", "facet", "facet_value")
GROUP_SEARCH_FIELDS = ("group_id", "group_name", "sector", "activity")

_YEAR_SPAN = ("min(tax_year) AS first_year", "max(tax_year) AS last_year")

DICTIONARIES = {
    "place": ("state_code", "city"),
    "sector": ("sector",),
    "activity": ("activity",),
    "evidence": ("rule", "source_url", "evidence"),
}
"""Attributes shared by many recipients, which are dictionary-encoded in the export."""


def aggregate_cube_cells(item_amounts: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the exact sum per year, item, section and state. Null states become ''."""
    return (
        item_amounts.fillna("", "state_code")
        .groupBy("tax_year", *CUBE_COLUMNS)
        .agg(money_sum().alias("amount"), *aggregates)
    )


def build_rounded_cube(item_amounts: DataFrame) -> DataFrame:
    """Round :func:`aggregate_cube_cells` to whole units. Rounding last avoids cumulative error."""
    return aggregate_cube_cells(item_amounts).withColumn(
        "amount", round_to_whole_units("amount")
    )


def compute_rounding_drift(grains: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact sum minus the sum of rounded cells, per grain and year."""
    cells = union_all(
        df.select(F.lit(grain).alias("grain"), "tax_year", "amount")
        for grain, df in grains.items()
    )
    return (
        cells.groupBy("grain", "tax_year")
        .agg(
            F.expr("count(*) AS n_cells"),
            money_sum().alias("exact_amount"),
            F.sum(round_to_whole_units("amount")).alias("rounded_amount"),
        )
        .withColumn(
            "drift", F.expr(f"CAST(exact_amount - rounded_amount AS {TOTAL_TYPE})")
        )
    )


def build_dataset_summary(
    industry_codes: DataFrame,
    entity_year_sums: DataFrame,
    classifications: DataFrame,
    dim_item: DataFrame,
    item_facts: DataFrame,
) -> DataFrame:
    """Return one row of exact dataset counts. ``industry_codes`` must contain every code."""
    return cross_join_all(
        classifications.selectExpr(
            "count(*) AS n_entities",
            "count(DISTINCT group_id) AS n_groups",
            "count(DISTINCT sector) AS n_sectors",
        ),
        industry_codes.selectExpr("count(DISTINCT industry_code) AS n_codes"),
        entity_year_sums.selectExpr(
            "count(*) AS n_entity_years",
            "min(tax_year) AS first_year",
            "max(tax_year) AS last_year",
        ),
        dim_item.selectExpr(
            "count(*) AS n_items",
            "count(DISTINCT legal_basis) AS n_legal_bases",
            "count(DISTINCT mechanism) AS n_mechanisms",
        ),
        item_facts.selectExpr("count(*) AS n_item_years"),
    ).selectExpr(
        "n_entities",
        "n_groups",
        "n_codes",
        "n_items",
        "n_entity_years",
        "n_item_years",
        "n_legal_bases",
        "n_mechanisms",
        "n_sectors",
        "first_year",
        "last_year",
    )


@dataclass(frozen=True)
class Slice:
    """A named set of dashboard filters. An omitted filter matches all rows."""

    name: str
    sections: Sequence[str] = ()
    kinds: Sequence[str] = ()
    first_year: int | None = None
    last_year: int | None = None
    include_partial_years: bool = False

    @property
    def columns(self) -> set[str]:
        """The item amount columns that the slice filters on, besides ``tax_year``."""
        filters = {"section_code": self.sections, "kind_short": self.kinds}
        return {name for name, values in filters.items() if values}

    def in_period(self) -> Column:
        """Return the year-range part of :meth:`condition`, used to prune stored years."""
        predicates = [F.lit(True)]
        if self.first_year is not None:
            predicates.append(F.col("tax_year") >= self.first_year)
        if self.last_year is not None:
            predicates.append(F.col("tax_year") <= self.last_year)
        return reduce(and_, predicates)

    def condition(self) -> Column:
        """Return a predicate that matches the item amounts in this slice."""
        predicates = [
            F.expr("true" if self.include_partial_years else "is_partial IS NOT TRUE")
        ]
        if self.sections:
            predicates.append(F.col("section_code").isin(*self.sections))
        if self.kinds:
            predicates.append(F.col("kind_short").isin(*self.kinds))
        return reduce(and_, predicates, self.in_period())


def compute_slice_measures(
    item_amounts: DataFrame,
    factors: DataFrame,
    annual: DataFrame,
    slices: Sequence[Slice],
) -> DataFrame:
    """Compute each slice's yearly nominal amount, real amount and percent of GDP in one pass.

    If the input has a ``group_id``, the result also includes an exact ``n_groups``.
    """
    slice_names = F.array_compact(
        F.array(*(F.when(s.condition(), s.name) for s in slices))
    )
    slice_rows = (
        item_amounts.where(reduce(or_, (s.in_period() for s in slices), F.lit(False)))
        .join(F.broadcast(factors), "tax_year", "left")
        .withColumn("slice_name", F.explode(slice_names))
    )
    if "group_id" in slice_rows.columns:
        sums = aggregate_amounts_and_group_counts(slice_rows, "slice_name", "tax_year")
    else:
        sums = sum_by_year(slice_rows, "slice_name")
    return with_measures(sums, factors, annual)


def search(df: DataFrame, terms: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return each row once per term found in any of ``columns``, with the term as ``search_text``.

    Terms are matched as literal substrings, ignoring case and accents.
    """
    term_array = F.array(
        *(
            F.struct(
                F.lit(term).alias("written"), F.lit(fold_text(term)).alias("folded")
            )
            for term in dict.fromkeys(terms)
        )
    ).cast("ARRAY<STRUCT<written: STRING, folded: STRING>>")

    def find_matching_terms(fields: Column) -> Column:
        return F.filter(
            term_array, lambda term: F.exists(fields, lambda f: f.contains(term.folded))
        )

    # Passing the fields to a lambda normalises them once per row instead of once per term.
    matches = F.transform(F.array(F.array(*map(fold, columns))), find_matching_terms)[0]
    return df.select(F.explode(matches.written).alias("search_text"), "*")


def compute_legal_basis_totals(item_amounts: DataFrame) -> DataFrame:
    """Compute the total amount, distinct establishment count and year span per legal basis.

    Stored facts are bucketed by ``entity_key``, so the distinct count does not shuffle them.
    """
    entity_col = "entity_key" if "entity_key" in item_amounts.columns else "entity_id"
    return (
        item_amounts.fillna(UNKNOWN, "legal_basis")
        .groupBy("legal_basis")
        .agg(
            money_sum().alias("amount"),
            F.expr(f"count(DISTINCT {entity_col}) AS n_entities"),
            *map(F.expr, _YEAR_SPAN),
        )
    )


def with_year_span(bases: DataFrame, basis_years: DataFrame) -> DataFrame:
    """Add each legal basis's first and last year, from any table with basis and year columns."""
    grouped = basis_years.fillna(UNKNOWN, "legal_basis").groupBy("legal_basis")
    return bases.join(grouped.agg(*map(F.expr, _YEAR_SPAN)), "legal_basis")


def group_detail(
    amounts: DataFrame,
    item_amounts: DataFrame,
    factors: DataFrame,
    group_ids: Sequence[str] = (),
    deal: Callable[[DataFrame], DataFrame] | None = None,
    bases: DataFrame | None = None,
) -> DataFrame:
    """Aggregate amounts by member, by year and by legal basis for ``group_ids`` (default: all).

    ``deal`` may partition the amounts by group, facet and value, so summing needs no extra shuffle.
    The most frequent ``legal_basis`` values in ``bases`` are dictionary-encoded for the shuffle.
    """
    facets = union_all(
        df.select(
            extract_group_id().alias("group_id"),
            "breakdown",
            "label",
            "tax_year",
            "amount",
        )
        for df in (
            explode_breakdowns(amounts, {"member": "entity_id", "year": "tax_year"}),
            explode_breakdowns(
                item_amounts, {"legal_basis": f"coalesce(legal_basis, '{UNKNOWN}')"}
            ),
        )
    ).withColumnsRenamed({"breakdown": "facet", "label": "facet_value"})
    if group_ids:
        facets = facets.where(F.col("group_id").isin(list(group_ids)))
    encoder = None
    if bases is not None:
        encoder = DictionaryEncoder.of(
            bases.selectExpr("legal_basis AS facet_value"), ["facet_value"]
        )
        facets = encoder.shorten(facets)
    if deal:
        facets = deal(facets)
    totals = compute_real_totals(
        facets, factors, facets.drop("tax_year", "amount").columns
    )
    return encoder.restore(totals) if encoder else totals


def dictionary(classifications: DataFrame, name: str) -> Lookup:
    """Build the lookup for one of the :data:`DICTIONARIES`, numbered in order as ``<name>_key``."""
    columns = DICTIONARIES[name]
    return Lookup.measure(classifications.selectExpr(*columns).distinct()).numbered(
        columns, f"{name}_key"
    )


def nest_series(
    fact: DataFrame,
    series_col: str,
    extra_keys: Sequence[str] = (),
    base_year: int = LEDGER_YEARS[0],
) -> DataFrame:
    """Serialize the sorted fact rows of each ``entity_key`` into one space-delimited string.

    Each entry is the year's offset from ``base_year``, the ``extra_keys`` and the amount in
    whole units. An entity has one entry per year and key, regardless of its source record count.
    """
    entry = F.array(
        F.expr(f"bigint(tax_year - {base_year})"),
        *map(F.expr, extra_keys),
        round_to_whole_units("amount"),
    )
    tokens = F.flatten(F.sort_array(F.collect_list(entry))).cast("array<string>")
    return fact.groupBy("entity_key").agg(F.array_join(tokens, " ").alias(series_col))


def unnest_series(
    recipients: DataFrame,
    series_col: str,
    extra_keys: Sequence[str] = (),
    base_year: int = LEDGER_YEARS[0],
) -> DataFrame:
    """Parse a :func:`nest_series` column into rows with ``entity_id`` and ``tax_year``."""
    fields = ["year_offset", *extra_keys, "amount"]
    entry_pattern = " ".join(["-?[0-9]+"] * len(fields))
    field_exprs = (
        f"bigint(split_part(entry, ' ', {i})) AS {field}"
        for i, field in enumerate(fields, 1)
    )
    explode_sql = (
        f"explode(regexp_extract_all({series_col}, '{entry_pattern}', 0)) AS entry"
    )
    return (
        recipients.selectExpr("entity_id", explode_sql)
        .selectExpr(
            "entity_id", *field_exprs, f"int(year_offset + {base_year}) AS tax_year"
        )
        .drop("year_offset")
    )


def build_recipient_table(
    dim_entity: DataFrame,
    classifications: DataFrame,
    dictionaries: Mapping[str, Lookup],
    fact_entity_year: DataFrame,
    fact_item_year: DataFrame,
) -> DataFrame:
    """Build one compact row per establishment, with dictionary keys and year and item series."""
    for name, lookup in dictionaries.items():
        classifications = lookup.attach(
            classifications, DICTIONARIES[name], [f"{name}_key"], "entity_id"
        )
    return (
        classifications.join(dim_entity.select("entity_id", "entity_key"), "entity_id")
        .join(nest_series(fact_entity_year, "year_series"), "entity_key")
        .join(
            nest_series(fact_item_year, "item_series", ["item_key"]),
            "entity_key",
            "left",
        )
        .selectExpr(
            "entity_key",
            "entity_id",
            "legal_name",
            "coalesce(nullif(trade_name, legal_name), '') AS trade_name",
            "industry_code",
            *(f"{name}_key" for name in dictionaries),
            "year_series",
            "coalesce(item_series, '') AS item_series",
        )
    )

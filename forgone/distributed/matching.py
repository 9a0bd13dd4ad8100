"""Priority-ordered substring matching against rule tables of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.distributed.lookup import Lookup

_PREFIX_LENGTH = 4
_N_SALTS = 256


def with_first_matching_rule(
    rows: DataFrame,
    text: Column,
    rules: DataFrame,
    needle: Column,
    priority: str,
    also: str = "true",
) -> DataFrame:
    """Add ``rule``, the matching rule with the lowest ``priority``, and ``n_matches`` to each row.

    A rule matches when its ``needle`` is a literal substring of the row's ``text`` and the SQL
    condition ``also`` is true. The condition can reference ``text``, ``needle``, the fields of
    ``rule`` and the row's columns. Rows must be distinct. Unmatched rows are kept with a null rule.

    A small enough rule table is sent to every task as a single array, which avoids shuffling rows.
    """
    lookup = Lookup.measure(rules)
    rule_structs = lookup.rows.select(
        F.struct(priority, *(c for c in rules.columns if c != priority)).alias("rule"),
        needle.alias("needle"),
    )
    match_fn = _match_by_rule_scan if lookup.is_small else _match_by_prefix_join
    return match_fn(rows, text, rule_structs, f"contains(text, needle) AND ({also})")


def _match_by_rule_scan(
    rows: DataFrame, text: Column, rules: DataFrame, matches: str
) -> DataFrame:
    ordered = rules.selectExpr(
        "sort_array(collect_list(struct(rule, needle))) AS listed"
    )
    ruleset = ordered.selectExpr(
        "struct(listed.rule AS rules, listed.needle AS needles)"
    ).scalar()
    evaluated = f"zip_with(book.rules, book.needles, (rule, needle) -> IF({matches}, rule, NULL))"
    # Bind the text to a lambda variable to evaluate it once per row instead of once per rule.
    matched_rules = (
        f"explode(transform(array(text), text -> array_compact({evaluated}))) AS hits"
    )
    return (
        rows.withColumns({"text": text, "book": ruleset})
        .selectExpr(*rows.columns, matched_rules)
        .selectExpr(*rows.columns, "get(hits, 0) AS rule", "size(hits) AS n_matches")
    )


def _match_by_prefix_join(
    rows: DataFrame, text: Column, rules: DataFrame, matches: str
) -> DataFrame:
    """Index rules by needle prefix and join them to the character n-grams of each text.

    Needles shorter than the prefix length are replicated across all salts, and each text joins
    on one salt.
    """
    salts = f"transform(sequence(0, {_N_SALTS - 1}), salt -> string(salt))"
    prefix = f"left(needle, {_PREFIX_LENGTH})"
    join_keys = f"IF(length(needle) < {_PREFIX_LENGTH}, {salts}, array({prefix}))"
    ngrams = (
        f"regexp_extract_all(coalesce(text, ''), '(?s)(?=(.{{{_PREFIX_LENGTH}}}))', 1)"
    )
    salt = f"string(pmod(hash(text), {_N_SALTS}))"
    indexed_rules = rules.selectExpr("*", f"explode({join_keys}) AS anchor")
    return (
        rows.withColumn("text", text)
        .selectExpr("*", f"explode(array_union(array({salt}), {ngrams})) AS fragment")
        .join(indexed_rules, F.expr(f"fragment = anchor AND {matches}"), "left")
        .where(f"needle IS NOT NULL OR length(fragment) < {_PREFIX_LENGTH}")
        .groupBy(*rows.columns)
        .agg(F.expr("min(rule) AS rule"), F.expr("int(count(needle)) AS n_matches"))
    )

"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier gives each document a posterior over the domains, and its tokens count
towards each domain in that proportion. Projected gradient descent then fits one sampling rate per
document, so that the expected token totals of the domains match their targets. Everything runs in
Spark SQL; the driver collects one aggregate per domain and step.
"""

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.distributed.skew import hint_no_broadcast
from forgone.llm.execution import releasing_shuffles, unique_column_name
from forgone.llm.word_tokens import sum_word_tokens
from forgone.session import checkpoint, checkpoint_and_measure

_log = logging.getLogger(__name__)

_MAX_WEIGHTS = 2**20
_SMOOTHING = 0.5
_STEPS_PER_CHECKPOINT = 4
_MIN_SIGNIFICANT_SHARE = 0.02


class ConvergenceError(RuntimeError):
    """Raised when the sampling rates neither meet the targets nor are provably optimal."""


def _extract_words() -> Column:
    return F.regexp_extract_all(F.col("text").cast("string"), F.lit("\\S+"), 0)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes on hashed words, with uniform priors.

    ``weights`` holds the log-likelihood of each ``feature`` in each of the ``domains``. It has at
    most 2**20 values regardless of corpus size, so it can be broadcast.
    """

    domains: Sequence[str]
    weights: DataFrame
    n_features: int

    @classmethod
    def fit(cls, labelled_docs: DataFrame, domains: Sequence[str]) -> Self:
        """Train on all rows of a DataFrame with ``text`` and ``domain`` columns.

        Rows with an unlisted or null domain are ignored, and domains with no words are dropped.
        """
        n_features = _MAX_WEIGHTS // max(len(domains), 1)
        count_exprs = [F.count_if(F.col("domain") == domain) for domain in domains]
        counts = checkpoint(
            labelled_docs.where(F.col("domain").isin(list(domains)))
            .select("domain", F.explode(_extract_words()).alias("word"))
            .groupBy(F.pmod(F.xxhash64("word"), F.lit(n_features)).alias("feature"))
            .agg(F.array(*count_exprs).alias("counts"))
        )
        domain_counts = [F.col("counts")[i] for i in range(len(domains))]
        n_seen, *totals = counts.agg(F.count("*"), *map(F.sum, domain_counts)).first()
        weights = {
            domain: F.log((count + _SMOOTHING) / (total + _SMOOTHING * n_seen))
            for domain, count, total in zip(domains, domain_counts, totals, strict=True)
            if total
        }
        weights_df = counts.select(
            "feature", _to_double_array(weights.values()).alias("weights")
        )
        return cls(list(weights), weights_df, n_features)

    def memberships(self, docs: DataFrame, tokens: str | None = None) -> DataFrame:
        """Return ``n_rows``, ``n_tokens`` and ``posteriors`` per ``doc_id`` and text ``version``.

        ``n_tokens`` comes from the column named by ``tokens`` and defaults to the word count.
        Words aren't independent, so plain naive Bayes is overconfident even on mixed-domain text.
        Dividing the log-likelihoods by the square root of the length keeps the posteriors soft.
        """
        domain_indices = range(len(self.domains))
        token_count = F.coalesce(F.col(tokens), F.lit(0)) if tokens else F.lit(None)
        versions = docs.select(
            "doc_id",
            F.xxhash64("text").alias("version"),
            token_count.cast("long").alias("given"),
            "text",
        )
        words = versions.select(
            "*", F.posexplode_outer(_extract_words()).alias("position", "word")
        )
        matches_feature = F.pmod(F.xxhash64("word"), F.lit(self.n_features)) == F.col(
            "feature"
        )
        sums = (
            words.join(
                F.broadcast(self.weights),
                matches_feature & F.col("word").isNotNull(),
                "left",
            )
            .groupBy("doc_id", "version")
            .agg(
                F.expr("count_if(nvl(position, 0) = 0) AS n_rows"),
                F.expr("count(word) AS n_words"),
                F.expr("max(given) AS given"),
                _to_double_array(
                    F.expr(f"nvl(sum(weights[{i}]), 0)") for i in domain_indices
                ).alias("sums"),
            )
        )
        scaled_logit = (
            "(total - array_max(sums)) / n_rows / sqrt(greatest(n_words / n_rows, 1))"
        )
        return (
            sums.withColumn("n_tokens", F.expr("nvl(given, n_words DIV n_rows)"))
            .withColumn(
                "odds", F.expr(f"transform(sums, total -> exp({scaled_logit}))")
            )
            .selectExpr(
                "doc_id",
                "version",
                "n_rows",
                "n_tokens",
                "transform(odds, x -> x / aggregate(odds, 0D, (a, b) -> a + b)) AS posteriors",
            )
        )


def mix_to_targets(
    docs: DataFrame,
    labelled_docs: DataFrame,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 5e-4,
    max_steps: int = 1000,
    seed: int = 0,
    tokens: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Assign each row of ``docs`` a sampling rate so that the mix matches the ``targets`` weights.

    ``labelled_docs`` holds training examples with ``text`` and ``domain`` columns. The weights are
    token proportions. Token counts come from the word-level tokenizer at ``tokenizer_path`` or the
    column named by ``tokens`` (null counts as 0), and default to word counts. Adds that count as
    ``n_tokens``, ``posteriors`` by domain, ``rate`` between 0 and ``max_rate``, and ``n_copies``:
    the rate after unbiased stochastic rounding, based on a hash of the document and ``seed``.

    ``total_tokens`` is the token budget. It defaults to the corpus size or, if ``max_rate`` makes
    that infeasible, the maximum that the scarcest domain allows. Fitting stops when every domain's
    error is within ``tolerance`` times that budget. If that proves infeasible, the rates are the
    least-squares fit and the added column ``on_target`` is false. Raises :class:`ConvergenceError`
    if neither outcome is reached within ``max_steps``.

    If a domain has no examples or is not the most likely domain of any document, its weight is
    redistributed to the others; if none remain, nothing is resampled. A null or empty text has no
    tokens and uniform posteriors. Duplicate rows all count towards the totals and get the same
    result, and a null id is treated like any other id.
    """
    if not targets or min(targets.values()) < 0 or max_rate <= 0:
        raise ValueError(
            "There must be targets, none of them negative, and a positive max_rate"
        )
    if tokens and tokenizer_path:
        raise ValueError("Give a column of token counts or a tokenizer, not both")
    top_domain_sql = (
        "IF(n_tokens > 0, array_position(posteriors, array_max(posteriors)) - 1, NULL)"
    )
    with releasing_shuffles(docs.sparkSession):
        classifier = DomainClassifier.fit(labelled_docs, list(targets))
        memberships = classifier.memberships(docs, tokens)
        if tokenizer_path:
            memberships = _with_token_counts(memberships, docs, tokenizer_path)
        memberships, top_domains = checkpoint_and_measure(
            memberships, F.expr(f"collect_set({top_domain_sql})")
        )
    weights = [
        targets[domain] * (i in top_domains)
        for i, domain in enumerate(classifier.domains)
    ]
    rates_df = _fit_rates(
        memberships, weights, total_tokens, max_rate, tolerance, max_steps
    )

    domains = F.array(*map(F.lit, classifier.domains)).cast("array<string>")
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "version", F.lit(seed)), 11) / 2.0**53
    )
    output_columns = {
        "n_tokens": F.col("n_tokens"),
        "posteriors": F.map_from_arrays(domains, "posteriors"),
        "rate": F.col("rate"),
        "n_copies": F.floor(F.col("rate") + uniform),
        "on_target": F.col("on_target"),
    }
    doc_key_col, key_col, result_col = (
        unique_column_name(docs, name) for name in ("own_key", "key", "result")
    )
    results = rates_df.select(
        F.struct("doc_id", "version").alias(key_col),
        F.struct(
            *(column.alias(name) for name, column in output_columns.items())
        ).alias(result_col),
    )
    return (
        docs.withColumn(
            doc_key_col, F.struct("doc_id", F.xxhash64("text").alias("version"))
        )
        .join(hint_no_broadcast(results), F.col(doc_key_col) == F.col(key_col))
        .withColumns({name: F.col(result_col)[name] for name in output_columns})
        .drop(doc_key_col, key_col, result_col)
    )


def _with_token_counts(
    memberships: DataFrame, docs: DataFrame, tokenizer_path: str
) -> DataFrame:
    """Replace ``n_tokens`` in ``memberships`` with counts from the tokenizer."""
    texts = docs.selectExpr("doc_id AS own_id", "xxhash64(text) AS own_version", "text")
    token_counts = sum_word_tokens(texts, ["own_id", "own_version"], tokenizer_path)
    return (
        memberships.drop("n_tokens")
        .join(
            hint_no_broadcast(token_counts),
            F.expr("doc_id <=> own_id AND version = own_version"),
        )
        .withColumn("n_tokens", F.expr("n_tokens DIV n_rows"))
        .select(memberships.columns)
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row from :func:`mix_to_targets` ``n_copies`` times, numbered by ``copy_no``."""
    sampled = mixed_docs.where("n_copies > 0")
    return sampled.withColumn("copy_no", F.expr("explode(sequence(1, n_copies))"))


def _fit_rates(
    memberships: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Add the ``rate`` that minimises the sum of (expected - target)**2 / available over domains.

    With documents weighted by token count, the Hessian of that loss is a stochastic matrix, so a
    step size of 1 is always safe. Nesterov momentum speeds up convergence when domains overlap.
    By duality, each gradient also gives a lower bound on the loss, used as a stopping criterion.
    """
    available = _sum_token_weighted(
        memberships, _expected_yield_by_domain(F.lit(1.0), len(weights))
    )
    if not sum(weights):
        return memberships.withColumns(
            {"rate": F.lit(min(1.0, max_rate)), "on_target": F.lit(False)}
        )
    shares = [weight / sum(weights) for weight in weights]
    initial_rate = None
    if total_tokens is None:
        total_tokens, initial_rate = _compute_max_feasible_mix(
            available, shares, max_rate, tolerance
        )
    if initial_rate is None:
        initial_rate = F.lit(min(total_tokens / sum(available), float(max_rate)))
    targets = [total_tokens * share for share in shares]
    scales = [max(n, 1) for n in available]

    rates_df = memberships.withColumns(
        {"rate": initial_rate, "last_rate": initial_rate}
    )
    totals = prev_totals = _sum_token_weighted(
        memberships, _expected_yield_by_domain(initial_rate, len(weights))
    )
    rate, best_bound = F.col("rate"), 0.0
    for step in range(max_steps + 1):
        on_target = _max_abs_difference(totals, targets) <= tolerance * total_tokens
        loss = sum(
            (a - b) ** 2 / scale
            for a, b, scale in zip(totals, targets, scales, strict=True)
        )
        gap_tokens = (math.sqrt(loss) - math.sqrt(best_bound)) * math.sqrt(sum(scales))
        if on_target or (best_bound > 0 and gap_tokens <= tolerance * total_tokens / 2):
            _log.info("Fitted the rates in %d steps", step)
            if not on_target:
                _log.warning(
                    "The mix has %s tokens per domain instead of %s", totals, targets
                )
            return rates_df.withColumn("on_target", F.lit(on_target)).drop("last_rate")
        momentum = step / (step + 3)
        residuals = [
            (current + momentum * (current - previous) - target) / scale
            for current, previous, target, scale in zip(
                totals, prev_totals, targets, scales, strict=True
            )
        ]
        gradient = sum(
            F.col("posteriors")[i] * residual for i, residual in enumerate(residuals)
        )
        updated_rate = rate + momentum * (rate - F.col("last_rate")) - gradient
        projected = F.greatest(
            F.least(updated_rate, F.lit(float(max_rate))), F.lit(0.0)
        )
        rates_df = rates_df.withColumns({"rate": projected, "last_rate": rate})
        if (step + 1) % _STEPS_PER_CHECKPOINT == 0:
            rates_df = checkpoint(rates_df)
        descent_per_token = max_rate * F.least(gradient, F.lit(0.0))
        prev_totals, (descent, *totals) = totals, _sum_token_weighted(
            rates_df,
            [descent_per_token, *_expected_yield_by_domain(rate, len(weights))],
        )
        duals = zip(residuals, targets, scales, strict=True)
        bound = 2 * descent - sum(
            residual * (2 * target + residual * scale)
            for residual, target, scale in duals
        )
        best_bound = max(best_bound, bound)
    raise ConvergenceError(
        f"After {max_steps} steps the mix has {prev_totals} instead of {targets}"
    )


def _compute_max_feasible_mix(
    available: Sequence[float],
    shares: Sequence[float],
    max_rate: float,
    tolerance: float,
) -> tuple[float, Column | None]:
    """Return the default token budget and, if a scarce domain limits it, the initial rates.

    All of that domain is needed, so documents with a significant share of it start at ``max_rate``.
    Gradient descent alone would converge very slowly for those that mostly belong to other domains.
    """
    limit, scarcest_idx = min(
        (max_rate * available[i] / share, i) for i, share in enumerate(shares) if share
    )
    if limit >= (1 - tolerance) * sum(available):
        return sum(available), None
    return limit, max_rate * F.least(
        F.col("posteriors")[scarcest_idx] / _MIN_SIGNIFICANT_SHARE, F.lit(1.0)
    )


def _expected_yield_by_domain(rate: Column, n_domains: int) -> list[Column]:
    """Return a token's expected contribution to each domain when sampled at ``rate``."""
    return [rate * F.col("posteriors")[i] for i in range(n_domains)]


def _sum_token_weighted(
    memberships: DataFrame, per_token: Sequence[Column]
) -> list[float]:
    sums = (F.sum(F.col("n_rows") * F.col("n_tokens") * value) for value in per_token)
    return [total or 0.0 for total in memberships.agg(F.count("*"), *sums).first()[1:]]


def _max_abs_difference(left: Sequence[float], right: Sequence[float]) -> float:
    return max(abs(a - b) for a, b in zip(left, right, strict=True))


def _to_double_array(values: Iterable[Column]) -> Column:
    return F.array(*values).cast("array<double>")

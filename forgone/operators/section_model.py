"""Predict the official section of establishments that have no usable industry code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.skew import salted_join
from forgone.functions.codes import NO_SECTION
from forgone.functions.money import deterministic_sum
from forgone.functions.text import fold
from forgone.operators.dimensions import with_section
from forgone.operators.shaping import share_of, union_all
from forgone.session import checkpoint

_BIAS_TOKEN = "*"
_EXAMPLES_PER_TASK = 2**15
_RESULT_COLUMNS = ("entity_id", "known_section", "split")


def build_section_examples(entities: DataFrame, detail: DataFrame) -> DataFrame:
    """Build one example per establishment with its known section, ``split`` and ``tokens``.

    Tokens come from its names and claimed benefits, never from its industry code or description.
    The train/test split is by group to avoid leakage, since group members share names.
    """
    benefits = (
        detail.select("entity_id", "benefit")
        .distinct()
        .groupBy("entity_id")
        .agg(F.expr("collect_list('benefit:' || benefit) AS benefits"))
    )
    split = """CASE WHEN known_section IS NULL THEN 'unlabelled'
                    WHEN right(group_id, 1) IN ('0', '1') THEN 'test'
                    ELSE 'train' END"""
    words = "regexp_extract_all(names, '[a-z]{3,}', 0)"
    tokens = f"array('{_BIAS_TOKEN}') || {words} || nvl(benefits, array())"
    return (
        with_section(entities)
        .join(benefits, "entity_id", "left")
        .withColumn("names", fold("concat_ws(' ', legal_name, trade_name)"))
        .selectExpr(
            "entity_id",
            "group_id",
            f"nullif(section_code, '{NO_SECTION}') AS known_section",
            f"{split} AS split",
            f"array_distinct({tokens}) AS tokens",
        )
    )


def fit_section_model(examples: DataFrame, prior_weight: float = 20.0) -> DataFrame:
    """Fit naive Bayes on the train split, returning each ``token`` with its section ``weights``.

    The vocabulary isn't pruned. Each token is smoothed with ``prior_weight`` pseudo-counts spread
    according to the section priors, so a name unique to one company has little effect, while a
    term used by a hundred companies is equally informative at any dataset size. Each group counts
    once. The bias token, present in every example, holds the log prior.
    """
    token_counts = checkpoint(
        examples.where("split = 'train'")
        .selectExpr("explode(tokens) AS token", "known_section AS section", "group_id")
        .groupBy("token", "section")
        .agg(F.expr("count(DISTINCT group_id) AS n"))
    )
    # One row per official section.
    section_counts = token_counts.where(F.col("token") == _BIAS_TOKEN)
    priors = section_counts.select("section", share_of("n").alias("prior"))
    weight_expr = (
        f"IF(token = '{_BIAS_TOKEN}', ln(prior), log1p(n / ({prior_weight} * prior)))"
    )
    return (
        token_counts.join(F.broadcast(priors), "section")
        .groupBy("token")
        .agg(
            F.expr(f"collect_list(struct(section, {weight_expr} AS weight)) AS weights")
        )
    )


def _join_token_weights(
    examples: DataFrame, model: DataFrame, n_common: int
) -> DataFrame:
    """Join each example's tokens to their model ``weights``, partitioned by ``entity_id``."""
    tokens = examples.selectExpr("entity_id", "explode(tokens) AS token")
    token_counts = tokens.groupBy("token").count().orderBy(F.desc("count"), "token")
    common_tokens = F.broadcast(
        checkpoint(token_counts.limit(n_common).select("token"))
    )
    common_weights = model.join(common_tokens, "token", "semi").withColumnRenamed(
        "weights", "shared"
    )
    rare_weights = salted_join(
        model, tokens.join(common_tokens, "token", "anti"), "token", "entity_id"
    )
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    return (
        union_all([rare_weights, tokens.join(common_tokens, "token", "semi")])
        # Set the count explicitly: Spark would use the shuffle size, which excludes most weights.
        .repartition(max(examples.count() // _EXAMPLES_PER_TASK, n_cores), "entity_id")
        .join(F.broadcast(common_weights), "token", "left")
        .selectExpr("entity_id", "nvl(weights, shared) AS weights")
    )


def predict_sections(
    examples: DataFrame, model: DataFrame, n_common: int = 2**15
) -> DataFrame:
    """Predict each example's most likely section and its probability, or nulls for an empty model.

    The ``n_common`` most frequent tokens have a weight for nearly every section. Their weights are
    broadcast, so only the sparse weights of the remaining tokens are shuffled.
    """
    normalizer = "aggregate(ranked, 0D, (total, other) -> total + exp(ranked[0].cost - other.cost))"
    predictions = (
        _join_token_weights(examples, model, n_common)
        .selectExpr("entity_id", "inline(weights)")
        .groupBy("entity_id", "section")
        .agg((-deterministic_sum("weight")).alias("cost"))
        .groupBy("entity_id")
        .agg(F.expr("sort_array(collect_list(struct(cost, section))) AS ranked"))
        .selectExpr(
            "entity_id",
            "ranked[0].section AS predicted_section",
            f"1 / {normalizer} confidence",
        )
    )
    return examples.select(*_RESULT_COLUMNS).join(predictions, "entity_id", "left")


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row comparing test accuracy with the train split's majority-class baseline."""
    majority_section = predictions.where("split = 'train'").select(
        F.mode("known_section", True)
    )
    return (
        predictions.where("split = 'test'")
        .withColumn("commonest", majority_section.scalar())
        .selectExpr(
            "count(*) AS n_test",
            "avg(int(predicted_section = known_section)) AS accuracy",
            "avg(int(commonest = known_section)) AS baseline_accuracy",
        )
    )

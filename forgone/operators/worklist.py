"""Prioritise company groups for manual research to reduce the unclassified amount."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.ranking import with_global_row_number, with_running_total
from forgone.functions.codes import is_valid_id
from forgone.functions.money import TOTAL_TYPE, money_sum, ratio
from forgone.functions.picks import max_by_with_tiebreak
from forgone.session import checkpoint_and_measure

_IS_UNCLASSIFIED = "method IN ('no_code', 'unmapped')"


def build_research_worklist(classified_df: DataFrame, target_share: float) -> DataFrame:
    """Rank the groups that an override could classify by their unclassified amount.

    ``remaining_amount`` is the amount still unclassified after resolving a group and all groups
    ranked above it. Groups are flagged ``is_needed`` until the unclassified amount is at most
    ``target_share`` of the total. Invalid ids can't be overridden, so their amounts always
    remain unclassified.
    """
    totals = F.struct(money_sum("total_amount"), money_sum("any_open_amount"))
    groups_df, (grand_total, unclassified_total) = checkpoint_and_measure(
        classified_df.withColumn("is_valid", is_valid_id())
        .groupBy("group_id")
        .agg(
            max_by_with_tiebreak("legal_name", "total_amount", "entity_id", True).alias(
                "group_name"
            ),
            F.expr(
                "IF(any(is_valid AND method = 'code'), 'conflict', 'no_evidence') AS reason"
            ),
            F.expr(f"count_if(is_valid AND {_IS_UNCLASSIFIED}) AS n_open"),
            money_sum("total_amount", f"is_valid AND {_IS_UNCLASSIFIED}").alias(
                "open_amount"
            ),
            money_sum("total_amount", _IS_UNCLASSIFIED).alias("any_open_amount"),
            money_sum("total_amount").alias("total_amount"),
        ),
        totals,
    )
    candidates_df = groups_df.where("n_open > 0").drop(
        "any_open_amount", "total_amount"
    )
    ranked_df = with_global_row_number(
        candidates_df, [F.desc("open_amount"), "group_id"], "rank_no"
    )
    target_cents = math.floor(100 * Fraction(grand_total) * Fraction(str(target_share)))
    is_above_target = f"100 * (remaining_amount + open_amount) > {target_cents}BD"
    return (
        with_running_total(ranked_df, "rank_no", "open_amount", "done_amount")
        .withColumn(
            "remaining_amount",
            F.expr(f"CAST({unclassified_total:f}BD - done_amount AS {TOTAL_TYPE})"),
        )
        .select(
            *ranked_df.columns,
            "remaining_amount",
            ratio("remaining_amount", f"{grand_total:f}BD").alias("remaining_share"),
            F.expr(f"open_amount > 0 AND {is_above_target} AS is_needed"),
        )
    )

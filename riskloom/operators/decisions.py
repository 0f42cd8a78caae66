"""Summaries of credit decisions, for applications with ``prob_default`` and ``decision`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from riskloom.functions import sql
from riskloom.session import materialize


def decision_kpis(decisions_df: DataFrame, label_col: str) -> DataFrame:
    """Compute the approval rate and decline precision (the share of declined applications that defaulted)."""
    count_exprs = sql.named_columns(
        total_scored="count(*)",
        n_declined="count_if(decision = 'DECLINE')",
        declined_defaults=f"count_if(decision = 'DECLINE' AND {sql.quote_identifier(label_col)} = 1)",
    )
    return decisions_df.agg(*count_exprs).selectExpr(
        "*",
        "try_divide(total_scored - n_declined, total_scored) AS approval_rate",
        "try_divide(declined_defaults, n_declined) AS decline_precision",
    )


def review_queue(decisions_df: DataFrame) -> DataFrame:
    """Sort by descending risk and add ``risk_rank``, with ``prob_default`` rounded to the three decimals displayed.

    Rounding leaves at most 1,001 distinct values, so ranks come from value counts instead of a window over all rows.
    """
    rounded_df = materialize(
        decisions_df.withColumn("prob_default", F.round("prob_default", 3))
    )
    rank_expr = "1 + sum(count) OVER (ORDER BY prob_default DESC) - count AS risk_rank"
    ranks_df = (
        rounded_df.groupBy("prob_default").count().selectExpr("prob_default", rank_expr)
    )
    ranked_df = rounded_df.join(broadcast(ranks_df), "prob_default", "left").withColumn(
        "_origin", spark_partition_id()
    )
    # Also sort by source partition ID to avoid skew: rows tied on rank can then span multiple partitions.
    return ranked_df.orderBy("risk_rank", "_origin").select(
        *sql.quote_identifiers(decisions_df.columns), "risk_rank"
    )

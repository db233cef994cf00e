"""Customer churn and lost revenue by plan, channel, reason or any other column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.bands import ordinal_encode
from holdfast.functions.measures import round_for_comparison, percent, total
from holdfast.operators.features import CHURNED
from holdfast.operators.frames import create_local_frame, with_shares
from holdfast.operators.ranking import with_ranks
from holdfast.sources.scratch import checkpoint

# Available plan tiers, in ascending order of price.
PLAN_TIERS = ("Starter", "Growth", "Business", "Enterprise")
DIMENSIONS = (
    "plan_tier",
    "billing_cycle",
    "acquisition_channel",
    "company_size",
    "engagement_band",
)


def churn_by(customers: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate customer counts, churn, and total and lost signup MRR by segment."""
    has_churned = F.col("status") == CHURNED
    return customers.groupBy(*group_cols).agg(
        F.count("*").alias("customers"),
        F.count_if(has_churned).alias("churned"),
        percent(F.count_if(has_churned), F.count("*")).alias("churn_pct"),
        total("mrr_at_signup").alias("total_mrr"),
        total("mrr_at_signup", where=has_churned).alias("mrr_lost"),
    )


def churn_by_plan(customers: DataFrame, tiers: Sequence[str] = PLAN_TIERS) -> DataFrame:
    """Return one row per listed tier, ranked by churn rate and by lost MRR.

    Unlisted tiers are omitted from the output but included in the loss share denominator. They
    are grouped together before aggregating, so the windows process at most len(tiers) + 1 rows.
    """
    tier_lookup = create_local_frame(
        customers.sparkSession,
        [(tier, tier_order) for tier_order, tier in enumerate(tiers, 1)],
        "plan_tier string, tier_order int",
    )
    tier_metrics = churn_by(
        customers.filter(F.isnotnull("plan_tier")),
        ordinal_encode("plan_tier", tiers).alias("tier_order"),
    )

    def rank_descending(metric: str) -> Column:
        rank = F.rank().over(
            Window.orderBy(F.desc_nulls_last(round_for_comparison(metric)))
        )
        return F.when(F.isnotnull(metric), rank)

    total_mrr_lost = F.sum("mrr_lost").over(Window.partitionBy())
    return (
        tier_lookup.join(tier_metrics, "tier_order", "full")
        .fillna(0, ["customers", "churned", "total_mrr", "mrr_lost"])
        .withColumn("share_of_all_losses", percent("mrr_lost", total_mrr_lost))
        .filter(F.isnotnull("plan_tier"))
        .select(
            "plan_tier",
            *tier_metrics.columns,
            "share_of_all_losses",
            rank_descending("churn_pct").alias("churn_rank"),
            rank_descending("mrr_lost").alias("loss_rank"),
        )
    )


def churn_by_segment(customers: DataFrame, column: str) -> DataFrame:
    """Compute churn for each value of a column, with its share of lost MRR and of all customers."""
    metrics = with_shares(
        churn_by(customers, column), {"share_of_customers": "customers"}
    )
    non_null = with_shares(
        metrics.filter(F.isnotnull(column)), {"share_of_all_losses": "mrr_lost"}
    )
    return non_null.select(
        *metrics.columns[:-1], "share_of_all_losses", "share_of_customers"
    )


def churn_by_dimension(
    accounts: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute churn for every segment of each dimension in a single pass over the accounts."""
    unpivoted = accounts.unpivot(
        ["status", "mrr_at_signup"], list(dimensions), "dimension", "segment"
    ).filter(F.isnotnull("segment"))
    metrics = checkpoint(churn_by(unpivoted, "dimension", "segment"))
    return with_shares(metrics, {"share_of_all_losses": "mrr_lost"}, within="dimension")


def segment_extremes(segment_metrics: DataFrame) -> DataFrame:
    """Find each dimension's segments with the highest churn, lowest churn and most lost MRR."""

    def first_by(sort_key: Column) -> Column:
        return F.min(
            F.struct(round_for_comparison(sort_key), "segment", "churn_pct", "mrr_lost")
        )

    extremes = segment_metrics.groupBy("dimension").agg(
        first_by(-F.col("churn_pct")).alias("worst"),
        first_by(F.col("churn_pct")).alias("best"),
        first_by(-F.col("mrr_lost")).alias("costliest"),
    )
    return extremes.selectExpr(
        "dimension",
        "worst.segment AS worst_segment",
        "worst.churn_pct AS worst_churn_pct",
        "best.segment AS best_segment",
        "best.churn_pct AS best_churn_pct",
        "worst.churn_pct - best.churn_pct AS gap_points",
        "costliest.segment AS costliest_segment",
        "costliest.mrr_lost AS costliest_mrr_lost",
        "worst.segment = costliest.segment AS same_segment",
    )


def channel_value(
    features: DataFrame, column: str = "acquisition_channel"
) -> DataFrame:
    """Aggregate customer value metrics by channel, ranked by churn and by lifetime value."""
    metrics = (
        features.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(
            F.count("*").alias("customers"),
            percent(F.sum("churn_flag"), F.count("*")).alias("churn_pct"),
            F.avg("mrr_at_signup").alias("avg_mrr"),
            F.avg("discount_pct").alias("avg_discount"),
            F.avg("lifetime_value").alias("avg_ltv"),
        )
    )
    rank_exprs = {
        "churn_rank": -round_for_comparison("churn_pct"),
        "ltv_rank_from_lowest": round_for_comparison("avg_ltv"),
        "ltv_rank_from_highest": -round_for_comparison("avg_ltv"),
    }
    return with_ranks(metrics, rank_exprs, key=column)


def churn_reasons(customers: DataFrame) -> DataFrame:
    """Aggregate churned customers and lost MRR by reason. Free text is grouped by exact match."""
    reasons = (
        customers.filter((F.col("status") == CHURNED) & F.isnotnull("churn_reason"))
        .groupBy("churn_reason")
        .agg(F.count("*").alias("customers"), total("mrr_at_signup").alias("mrr_lost"))
    )
    return with_shares(reasons, {"share_pct": "customers", "mrr_share_pct": "mrr_lost"})

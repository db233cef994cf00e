"""Survival analysis of customer churn.

Customers are first aggregated by tenure. All windows run over that histogram, which has at most
one row per group and tenure month. A customer that has not cancelled is right-censored: it is at
risk for as long as it was observed, and never counts as a cancellation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.measures import max_where, null_to_zero, percent, total
from holdfast.operators.frames import explode_records, alias_columns

OVERALL_SEGMENT = "all"
CURVE_DIMENSIONS = ("plan_tier", "billing_cycle", "acquisition_channel")
MILESTONE_MONTHS = (3, 6, 12)
EARLY_MONTHS = 3
# Inclusive range of tenure months in which annual contracts first come up for renewal.
RENEWAL_MONTHS = (12, 18)


def tenure_histogram(
    accounts: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Count customers and cancellations by group and tenure."""
    return accounts.groupBy(*group_columns, "tenure_months").agg(
        F.count("*").alias("customers"), F.sum("churn_flag").alias("churned")
    )


def life_table(histogram: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Return `at_risk`, `cancelled` and group `signups` per group and zero-based tenure month."""
    group_window = Window.partitionBy(*group_columns)
    tenure_window = group_window.orderBy("tenure_months")
    at_risk_window = tenure_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    intervals = histogram.withColumns(
        {
            "at_risk": F.sum("customers").over(at_risk_window),
            "signups": F.sum("customers").over(group_window),
            "_from": null_to_zero(F.lag("tenure_months").over(tenure_window)),
            "_to": F.col("tenure_months") - 1,
        }
    ).filter("tenure_months > 0")
    months = intervals.withColumn("tenure_month", F.explode(F.sequence("_from", "_to")))
    cancelled = F.when(
        F.col("tenure_month") == F.col("_to"), F.col("churned")
    ).otherwise(0)
    return months.select(
        *group_columns,
        "tenure_month",
        "at_risk",
        cancelled.alias("cancelled"),
        "signups",
    )


def survival_table(accounts: DataFrame) -> DataFrame:
    """Return customers at risk, cancellations and churn rate for each tenure month.

    `retention_pct` is a share of all signups, so recent signups bias it downward.
    Use `kaplan_meier_curves` for an estimate that corrects for this censoring.
    """
    return life_table(tenure_histogram(accounts)).select(
        "tenure_month",
        F.col("at_risk").alias("at_risk_subscribed"),
        F.col("cancelled").alias("cancelled_this_month"),
        percent("cancelled", "at_risk").alias("monthly_churn_pct"),
        percent("at_risk", "signups").alias("retention_pct"),
    )


def kaplan_meier_curves(
    accounts: DataFrame, dimensions: Sequence[str] = CURVE_DIMENSIONS
) -> DataFrame:
    """Estimate Kaplan-Meier survival overall and for each segment of the given dimensions."""
    group_columns = ["dimension", "segment"]
    exploded_segments = explode_records(
        [
            {"dimension": F.lit(OVERALL_SEGMENT), "segment": F.lit(OVERALL_SEGMENT)},
            *[{"dimension": F.lit(name), "segment": name} for name in dimensions],
        ]
    )
    segmented = accounts.select(
        exploded_segments, "tenure_months", "churn_flag"
    ).dropna(subset="segment")
    survival_rate = 1 - F.col("cancelled") / F.col("at_risk")
    survival = F.product(survival_rate).over(
        Window.partitionBy(*group_columns).orderBy("tenure_month")
    )
    table = life_table(tenure_histogram(segmented, group_columns), group_columns)
    return table.drop("signups").withColumn("survival_pct", survival * 100)


def summarise_milestones(survival: DataFrame) -> DataFrame:
    """Summarise a `survival_table` as one row of retention milestones and churn metrics."""
    month = F.col("tenure_month")
    hazard = F.col("monthly_churn_pct")
    cancellations = total("cancelled_this_month")
    early_cancellations = total("cancelled_this_month", where=month < EARLY_MONTHS)
    retention = {
        f"retention_{milestone}_pct": max_where("retention_pct", month == milestone)
        for milestone in MILESTONE_MONTHS
    }
    return survival.agg(
        *alias_columns(retention),
        max_where(hazard, month == 0).alias("first_month_churn_pct"),
        F.max(hazard).alias("peak_churn_pct"),
        F.min_by(month, F.struct(-hazard, month)).alias("peak_tenure_month"),
        cancellations.alias("cancellations"),
        percent(early_cancellations, cancellations).alias("early_share_pct"),
        max_where(hazard, month.between(*RENEWAL_MONTHS)).alias("renewal_peak_pct"),
    )


def survival_drops_by_window(survival: DataFrame, window_months: int = 3) -> DataFrame:
    """Compute the drop in survival over each `window_months` interval and flag the largest."""

    def drop_over_window(metric: str) -> Column:
        return F.col(metric) - F.lead(metric, window_months).over(
            Window.orderBy("tenure_month")
        )

    rank_window = Window.orderBy(F.desc("customers_dropped"), "start_month")
    return (
        survival.select(
            F.col("tenure_month").alias("start_month"),
            (F.col("tenure_month") + window_months).alias("end_month"),
            drop_over_window("at_risk_subscribed").alias("customers_dropped"),
            drop_over_window("retention_pct").alias("drop_points"),
        )
        .filter(
            (F.col("start_month") % window_months == 0)
            & F.isnotnull("customers_dropped")
        )
        .withColumn("is_worst", F.row_number().over(rank_window) == 1)
    )


def churn_timing(
    accounts: DataFrame, month_cutoffs: Sequence[int] = (3, 6)
) -> DataFrame:
    """Summarise churned customers in one row: share lost by each cutoff, and median tenure."""
    tenure = F.col("tenure_months")
    histogram = tenure_histogram(accounts.filter("churn_flag = 1")).withColumns(
        {
            "_so_far": F.sum("customers").over(Window.orderBy(tenure)),
            "_half": F.sum("customers").over(Window.partitionBy()) / 2,
        }
    )
    lower_median = F.min(F.when(F.col("_so_far") >= F.col("_half"), tenure))
    upper_median = F.min(F.when(F.col("_so_far") > F.col("_half"), tenure))
    churned = total("customers")
    shares = {
        f"within_{cutoff}_pct": percent(
            total("customers", where=tenure <= cutoff), churned
        )
        for cutoff in month_cutoffs
    }
    return histogram.agg(
        churned.alias("churned"),
        *alias_columns(shares),
        ((lower_median + upper_median) / 2).alias("median_tenure_months"),
    )

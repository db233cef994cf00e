"""Recurring revenue metrics: net revenue retention (NRR) and the monthly MRR bridge.

Churned customers stay in the cohort with zero revenue. Dropping them would hide churn.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import month_from_index, month_index
from holdfast.functions.display import NOT_AVAILABLE
from holdfast.functions.measures import is_true, max_where, null_to_zero, percent, total
from holdfast.joins import join_large
from holdfast.operators.features import latest_month
from holdfast.operators.frames import fill_missing_periods
from holdfast.sources.scratch import checkpoint

NRR_MONTHS = 12


def net_revenue_retention(activity: DataFrame, months: int = NRR_MONTHS) -> DataFrame:
    """Compute NRR for the latest month against the baseline `months` months earlier.

    Returns one row, or no rows if the baseline month has no activity.
    """
    month = F.col("month_start")
    end_month = latest_month(activity)
    is_end_month = F.col("_is_end")
    cohort = (
        activity.filter(month.isin(end_month, F.add_months(end_month, -months)))
        .withColumn("_is_end", month == end_month)
        .groupBy("customer_id")
        .agg(
            max_where(month, ~is_end_month).alias("start_month"),
            total("mrr", where=~is_end_month).alias("before"),
            max_where("mrr", is_end_month).alias("after"),
        )
        .filter(F.isnotnull("start_month"))
    )
    change = F.col("after") - F.col("before")
    start_mrr = total("before")
    return cohort.groupBy("start_month").agg(
        F.add_months("start_month", months).alias("end_month"),
        F.count("*").alias("base_customers"),
        F.count("after").alias("retained_customers"),
        start_mrr.alias("start_mrr"),
        total("after").alias("end_mrr"),
        percent(total("after"), start_mrr).alias("nrr_pct"),
        percent(total(change, where=change > 0), start_mrr).alias("expansion_pp"),
        percent(total(change, where=change < 0), start_mrr).alias("contraction_pp"),
        percent(total(change), start_mrr).alias("net_expansion_pp"),
        percent(total(-F.col("before"), where=F.isnull("after")), start_mrr).alias(
            "churn_pp"
        ),
    )


def nrr_by_month(
    customers: DataFrame,
    activity: DataFrame,
    segment_col: str,
    months: int = NRR_MONTHS,
) -> DataFrame:
    """Compute NRR by customer segment for each month with activity."""
    end_window = (
        Window.partitionBy("customer_id").orderBy("_month").rangeBetween(months, months)
    )
    mrr_pairs = activity.withColumn("_month", month_index("month_start")).select(
        "customer_id",
        "month_start",
        "mrr",
        F.max("mrr").over(end_window).alias("after"),
    )
    cohorts = checkpoint(
        join_large(
            mrr_pairs,
            customers.select("customer_id", segment_col),
            "customer_id",
            "left",
        )
        .groupBy(
            "month_start",
            F.coalesce(segment_col, F.lit(NOT_AVAILABLE)).alias(segment_col),
        )
        .agg(
            F.count("*").alias("base_customers"),
            F.count("after").alias("retained_customers"),
            total("mrr").alias("start_mrr"),
            total("after").alias("end_mrr"),
        )
    )
    months_with_activity = cohorts.select(F.col("month_start").alias("end_month"))
    return (
        cohorts.withColumn("end_month", F.add_months("month_start", months))
        .join(months_with_activity, "end_month", "left_semi")
        .select(
            "end_month",
            *cohorts.columns[1:],
            percent("end_mrr", "start_mrr").alias("nrr_pct")
        )
    )


def mrr_bridge(activity: DataFrame) -> DataFrame:
    """Split each calendar month's MRR change into new, returned, expansion, contraction and lost."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    month, mrr = F.col("month"), F.col("mrr")
    monthly_changes = activity.select(
        "customer_id",
        month_index("month_start").alias("month"),
        null_to_zero("mrr").alias("mrr"),
    ).withColumns(
        {
            "since_previous": month - F.lag(month).over(customer_window),
            "change": mrr - F.lag(mrr).over(customer_window),
            "continues": is_true(F.lead(month).over(customer_window) == month + 1),
        }
    )
    month_gap = F.col("since_previous")
    change = F.col("change")
    movements = monthly_changes.groupBy("month").agg(
        total(mrr, where=F.isnull(month_gap)).alias("new_mrr"),
        total(mrr, where=month_gap > 1).alias("returned_mrr"),
        total(change, where=(month_gap == 1) & (change > 0)).alias("expansion_mrr"),
        total(change, where=(month_gap == 1) & (change < 0)).alias("contraction_mrr"),
        total(-mrr, where=~F.col("continues")).alias("lost_next_month"),
        total(mrr).alias("closing_mrr"),
    )

    def lag_one_month(metric: str) -> Column:
        return null_to_zero(F.lag(metric).over(Window.orderBy("month")))

    return fill_missing_periods(movements, "month").select(
        month_from_index(month).alias("month_start"),
        lag_one_month("closing_mrr").alias("opening_mrr"),
        "new_mrr",
        "returned_mrr",
        "expansion_mrr",
        "contraction_mrr",
        lag_one_month("lost_next_month").alias("lost_mrr"),
        "closing_mrr",
    )

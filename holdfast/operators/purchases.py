"""Retention metrics for non-subscription businesses, computed from any table of purchases.

`purchases` has the columns `customer_id`, `day` and `amount`, as returned by `standardise`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import truncate_to_month, calendar_months_between
from holdfast.functions.measures import percent, total
from holdfast.functions.numbers import finite_or_zero
from holdfast.operators import trends
from holdfast.operators.features import ACTIVE, CHURNED, SILENT_MONTHS, latest_month
from holdfast.operators.frames import fill_missing_periods
from holdfast.sources.scratch import checkpoint


def standardise(
    df: DataFrame, customer_col: str, date_col: str, amount_col: str
) -> DataFrame:
    """Standardise purchases that have a customer and a date; null or non-finite amounts become 0."""
    return df.dropna(subset=[customer_col, date_col]).select(
        F.col(customer_col).alias("customer_id"),
        F.to_date(date_col).alias("day"),
        finite_or_zero(F.col(amount_col).cast("double")).alias("amount"),
    )


def monthly_activity(purchases: DataFrame) -> DataFrame:
    """Build an activity table for the trend, cohort and revenue operators, with spend as `mrr`."""
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    return (
        purchases.groupBy("customer_id", truncate_to_month("day").alias("month_start"))
        .agg(F.sum("amount").alias("mrr"), F.max("day").alias("last_day"))
        .withColumn("tenure_month", calendar_months_between("month_start", first_month))
    )


def infer_customers(
    activity: DataFrame,
    inactive_months: int = SILENT_MONTHS,
    until: Column | None = None,
) -> DataFrame:
    """Derive a customer table, inferring churn from inactivity as of `until` or the latest month."""
    activity_ranges = activity.groupBy("customer_id").agg(
        F.min("month_start").alias("signup_date"),
        F.min_by("mrr", "month_start").alias("mrr_at_signup"),
        F.max("month_start").alias("last_month"),
    )
    until = latest_month(activity) if until is None else until
    has_churned = calendar_months_between(until, "last_month") >= inactive_months
    return activity_ranges.select(
        "customer_id",
        "signup_date",
        "mrr_at_signup",
        F.when(has_churned, CHURNED).otherwise(ACTIVE).alias("status"),
        F.when(has_churned, F.add_months("last_month", 1)).alias("churn_date"),
    )


def monthly_trend(purchases: DataFrame) -> DataFrame:
    """Compute spend, buyers, and new and lapsed customers by month.

    A month `is_complete` unless the purchase data ends before its last day. An incomplete month
    has a null growth rate and does not count as a month of inactivity.
    """
    activity = checkpoint(monthly_activity(purchases).drop("tenure_month"))
    last_complete_month = activity.agg(
        F.add_months(truncate_to_month(F.max("last_day") + 1), -1)
    ).scalar()
    trend = trends.monthly_trend(
        infer_customers(activity, until=last_complete_month), activity
    )
    flagged_trend = trend.withColumn(
        "is_complete", F.col("month_start") <= last_complete_month
    )
    return flagged_trend.withColumn(
        "mom_growth_pct", F.when(F.col("is_complete"), F.col("mom_growth_pct"))
    )


def yearly_cohorts(purchases: DataFrame) -> DataFrame:
    """Compute customer and revenue retention by year of first purchase.

    A yearly grain suits customers who buy irregularly, where monthly retention is too noisy.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("year")
    customer_years = (
        purchases.groupBy("customer_id", F.year("day").alias("year"))
        .agg(F.sum("amount").alias("revenue"))
        .withColumns(
            {
                "cohort_year": F.first("year").over(customer_window),
                "bought_last_year": F.lag("year").over(customer_window)
                == F.col("year") - 1,
            }
        )
    )
    cohort_totals = customer_years.groupBy("cohort_year", "year").agg(
        F.count("*").alias("active_customers"),
        total("revenue").alias("revenue"),
        total("revenue", where=F.col("bought_last_year")).alias("repeat_revenue"),
    )
    cohort_window = Window.partitionBy("cohort_year").orderBy("year")
    cohort_size = F.first("active_customers").over(cohort_window)
    return fill_missing_periods(cohort_totals, "year", within=["cohort_year"]).select(
        "cohort_year",
        (F.col("year") - F.col("cohort_year")).alias("years_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
        percent("active_customers", cohort_size).alias("retention_pct"),
        percent("repeat_revenue", F.lag("revenue").over(cohort_window)).alias(
            "nrr_pct"
        ),
    )

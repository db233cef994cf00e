"""Per-customer features and the enriched fact table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.bands import bucketize
from holdfast.functions.dates import format_month
from holdfast.functions.measures import (
    THRESHOLD_DECIMALS,
    flag,
    mean_where,
    null_to_zero,
)
from holdfast.joins import join_large
from holdfast.operators.frames import alias_columns

ACTIVE = "Active"
CHURNED = "Churned"
ANNUAL = "Annual"
# For sources without a status, this many months of inactivity count as churn.
SILENT_MONTHS = 6

FINAL_WINDOW_MONTHS = 3
# Maps each final-window signal to the monthly column it averages.
FINAL_SIGNALS = {
    "final_adoption": "adoption_rate",
    "final_tickets": "support_tickets",
    "final_nps": "nps_score",
    "final_mrr": "mrr",
}

# Seat utilisation thresholds for the engagement bands. Values outside the outer edges get no band.
LOW_ADOPTION, MEDIUM_ADOPTION = 0.30, 0.45
ENGAGEMENT_EDGES = (-0.01, LOW_ADOPTION, MEDIUM_ADOPTION, 1.01)
ENGAGEMENT_BANDS = (
    None,
    "Low (<30% seats used)",
    "Medium (30-45%)",
    "High (>45%)",
    None,
)

SEGMENT_ATTRIBUTES = ("plan_tier", "region", "acquisition_channel", "billing_cycle")


def churn_flag() -> Column:
    """Return 1 if the status is `Churned`, and 0 for any other status or null."""
    return flag(F.col("status") == CHURNED)


def seat_estimate() -> Column:
    """Return seats at signup, falling back to current seats when null."""
    return F.coalesce("seats", "seats_current")


def latest_month(activity: DataFrame) -> Column:
    """Return the last month of the reporting period as a scalar subquery."""
    return activity.agg(F.max("month_start")).scalar()


def recency(month_col: str = "month_start") -> Column:
    """Rank each customer's monthly rows from latest (1) to earliest, ignoring gaps."""
    return F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc(month_col))
    )


def summarise_activity(
    activity: DataFrame,
    window_months: int = FINAL_WINDOW_MONTHS,
    signals: Mapping[str, str] = FINAL_SIGNALS,
) -> DataFrame:
    """Compute months active, last month, mean adoption and final-window means per customer."""
    in_window = F.col("_recency") <= window_months
    return (
        activity.withColumn("_recency", recency())
        .groupBy("customer_id")
        .agg(
            F.count("*").cast("int").alias("tenure_months_calc"),
            F.max("month_start").alias("last_month"),
            F.avg("adoption_rate").alias("avg_adoption"),
            *alias_columns(
                {
                    signal: mean_where(column, in_window)
                    for signal, column in signals.items()
                }
            ),
        )
    )


def with_tenure(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Add the churn flag and replace the unreliable reported tenure with the active month count.

    `activity` may contain duplicate months. Each task shuffles one set per customer, whose size is
    bounded by the number of calendar months.
    """
    active_months = F.size(F.collect_set("month_start")).alias("tenure_months_calc")
    return with_tenure_from_summary(
        customers, activity.groupBy("customer_id").agg(active_months)
    )


def with_tenure_from_summary(customers: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the `with_tenure` columns from a per-customer summary containing `tenure_months_calc`."""
    return join_large(customers, summary, "customer_id", "left").withColumns(
        {
            "tenure_months": null_to_zero("tenure_months_calc"),
            "churn_flag": churn_flag(),
        }
    )


def with_behaviour(
    customers: DataFrame, activity: DataFrame, window_months: int = FINAL_WINDOW_MONTHS
) -> DataFrame:
    """Add the `with_tenure` columns, mean adoption, engagement band and final-window signals."""
    adoption = F.round("avg_adoption", THRESHOLD_DECIMALS)
    accounts = with_tenure_from_summary(
        customers, summarise_activity(activity, window_months)
    )
    return accounts.withColumn(
        "engagement_band", bucketize(adoption, ENGAGEMENT_EDGES, ENGAGEMENT_BANDS)
    )


def with_lifetime_value(accounts: DataFrame) -> DataFrame:
    """Add `lifetime_value`: MRR at signup multiplied by tenure in months."""
    return accounts.withColumn(
        "lifetime_value", F.col("mrr_at_signup") * F.col("tenure_months")
    )


def customer_features(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Build the customer feature table with behaviour, cohort and unit economics columns."""
    return with_lifetime_value(with_behaviour(customers, activity)).select(
        *customers.columns,
        "tenure_months_calc",
        "churn_flag",
        format_month("signup_date").alias("signup_cohort"),
        seat_estimate().alias("seat_estimate"),
        flag(F.isnull("seats")).alias("is_seat_data_missing"),
        F.try_divide("mrr_at_signup", seat_estimate()).alias("arpu"),
        (F.col("mrr_at_signup") * 12).alias("arr"),
        "avg_adoption",
        "engagement_band",
        *FINAL_SIGNALS,
        "lifetime_value",
    )


def enrich_activity(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Left join customer segments onto monthly activity. Unmatched IDs get null segments."""
    attributes = customers.select(
        "customer_id",
        format_month("signup_date").alias("signup_cohort"),
        *SEGMENT_ATTRIBUTES,
        churn_flag().alias("churn_flag"),
    )
    return join_large(activity, attributes, "customer_id", "left").withColumns(
        {"month": format_month("month_start"), "arr_run_rate": F.col("mrr") * 12}
    )

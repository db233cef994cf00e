"""Segmentation queries: customer profiles, churn by segment and churn reasons."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import acquisition, describe, features, peers, segments, signals
from holdfast.operators.frames import round_numeric
from holdfast.plans.exports import Exports
from holdfast.plans.reporting import log_rows

KEY_MEASURES = (
    "mrr_at_signup",
    "seats",
    "discount_pct",
    "tenure_months",
    "nps_score",
    "lifetime_value",
    *signals.BEHAVIOUR_SIGNALS,
)
_LABEL_COLUMNS = (
    "plan_tier",
    "billing_cycle",
    "region",
    "acquisition_channel",
    "company_size",
)


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return count, mean, spread and exact quartiles of key measures, and log a rounded copy."""
    accounts = Exports(spark, folder).accounts(
        "mrr_at_signup", "seats", "discount_pct", "nps_score"
    )
    summary = describe.numeric_summary(
        features.with_lifetime_value(accounts), KEY_MEASURES
    )
    log_rows("summary", round_numeric(summary))
    return summary


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per value of each categorical column, including missing values."""
    accounts = Exports(spark, folder).accounts(*_LABEL_COLUMNS)
    return describe.category_counts(accounts, [*_LABEL_COLUMNS, "engagement_band"])


def churn_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer churn and revenue churn for each of the four plans."""
    customers = Exports(spark, folder).customers("plan_tier", "status", "mrr_at_signup")
    return segments.churn_by_plan(customers)


def churn_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return churn by acquisition channel, comparing share of churn with share of customers."""
    customers = Exports(spark, folder).customers(
        "acquisition_channel", "status", "mrr_at_signup"
    )
    return segments.churn_by_segment(customers, "acquisition_channel")


def channel_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return churn, deal size, discount and lifetime value by channel, with ranks."""
    accounts = Exports(spark, folder).tenures(
        "acquisition_channel", "mrr_at_signup", "discount_pct"
    )
    return segments.channel_value(features.with_lifetime_value(accounts))


def churn_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise reported churn reasons and the revenue lost to each."""
    customers = Exports(spark, folder).customers(
        "status", "churn_reason", "mrr_at_signup"
    )
    return segments.churn_reasons(customers)


def churn_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return churn by plan, billing cycle, channel, company size and engagement in one table."""
    return segments.churn_by_dimension(
        Exports(spark, folder).accounts("mrr_at_signup", *_LABEL_COLUMNS)
    )


def segment_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dimension's highest-churn, lowest-churn and highest-revenue-loss segments."""
    return segments.segment_extremes(churn_by_dimension(spark, folder))


def like_for_like_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each segment's churn with that of peers matched on tenure and other attributes."""
    return peers.like_for_like_churn(Exports(spark, folder).tenures(*peers.DIMENSIONS))


def onboarding_check_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return 90-day retention by channel and signup month."""
    exports = Exports(spark, folder)
    customers = exports.customers("signup_date", "acquisition_channel", "mrr_at_signup")
    return acquisition.onboarding_retention(customers, exports.activity("mrr"))

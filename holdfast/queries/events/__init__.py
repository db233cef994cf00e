"""Retention metrics derived from the product and billing event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import cleaning, events, features, onboarding, risk
from holdfast.plans.exports import Exports
from holdfast.sources.inputs import read_input, read_repartitioned
from holdfast.sources.schemas import ACTIVITY_EXPORT, EVENT_LOG
from holdfast.sources.scratch import checkpoint
from holdfast.sources.warehouse import Warehouse


def activity_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer-month fact table from the event log, without needing a monthly export."""
    activity = events.monthly_activity(read_repartitioned(spark, folder, EVENT_LOG))
    return Warehouse.temporary(spark).write("activity_from_events", activity)


def risk_scores_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Score the active accounts in the event log without waiting for a monthly export."""
    event_activity = events.monthly_activity(
        read_repartitioned(spark, folder, EVENT_LOG)
    )
    activity = event_activity.withColumn("mrr", F.col("mrr").cast("double"))
    customers = Exports(spark, folder).customers("status", "discount_pct")
    accounts = features.with_behaviour(customers, activity).filter("tenure_months > 0")
    return risk.score_and_band(risk.active_base(accounts))


def inactivity_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each account's lifecycle from its logins, treating six inactive months as churn."""
    return events.account_lifecycles(read_repartitioned(spark, folder, EVENT_LOG))


def onboarding_activation(spark: SparkSession, folder: str) -> DataFrame:
    """Report first login, seat usage and first support contact in logged accounts' first 90 days."""
    customers = Exports(spark, folder).customers(*onboarding.CUSTOMER_INPUTS)
    return onboarding.compute_activation_metrics(
        customers, read_input(spark, folder, EVENT_LOG)
    )


def recon_events_vs_export(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer-month measures that differ between the event log and the monthly export."""
    event_activity = checkpoint(
        events.monthly_activity(read_repartitioned(spark, folder, EVENT_LOG))
    )
    raw = Exports(spark, folder).spread_rows(ACTIVITY_EXPORT)
    export_activity = cleaning.clean_activity_for_accounts(
        raw, event_activity, events.SHARED_MEASURES
    )
    return events.find_activity_mismatches(event_activity, export_activity)


def approx_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active accounts and users by month, quarter, year and overall."""
    return events.estimated_active_counts(read_input(spark, folder, EVENT_LOG))

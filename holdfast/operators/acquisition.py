"""Customer acquisition quality metrics: new deal size and early retention."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import format_month, truncate_to_month
from holdfast.functions.measures import max_where, percent, percent_change, total
from holdfast.joins import join_large
from holdfast.operators.features import seat_estimate
from holdfast.operators.segments import PLAN_TIERS
from holdfast.sources.scratch import checkpoint

ENTRY_PLAN = PLAN_TIERS[0]
ONBOARDING_MONTHS = 3


@dataclass(frozen=True)
class SignupPeriods:
    """Early and late signup periods. `early_until` is exclusive; `late_from` is inclusive."""

    early_label: str = "H1 2023"
    early_until: date = date(2023, 7, 1)
    late_label: str = "H2 2024"
    late_from: date = date(2024, 7, 1)


def _deal_quality_by_period(
    customers: DataFrame, period_alias: str, period: Column
) -> DataFrame:
    entry_plan_count = F.count_if(F.col("plan_tier") == ENTRY_PLAN)
    return (
        customers.filter(F.isnotnull(period))
        .groupBy(period.alias(period_alias))
        .agg(
            F.count("*").alias("new_customers"),
            F.avg("mrr_at_signup").alias("avg_mrr_per_customer"),
            F.avg(seat_estimate()).alias("avg_seats"),
            percent(entry_plan_count, F.count("*")).alias("starter_share_pct"),
        )
    )


def deal_quality_by_cohort(customers: DataFrame) -> DataFrame:
    """Compute deal count, average deal size and plan mix for each monthly signup cohort."""
    return _deal_quality_by_period(
        customers, "signup_cohort", format_month("signup_date")
    )


def compare_signup_periods(
    customers: DataFrame, periods: SignupPeriods = SignupPeriods()
) -> DataFrame:
    """Compare deal metrics for the early and late periods, including the change in average MRR."""
    signup_date = F.col("signup_date")
    period = F.when(signup_date < periods.early_until, periods.early_label).when(
        signup_date >= periods.late_from, periods.late_label
    )
    is_early = F.col("period") == periods.early_label
    early_mrr = max_where("avg_mrr_per_customer", is_early).over(Window.partitionBy())
    change = F.when(~is_early, percent_change("avg_mrr_per_customer", early_mrr))
    return _deal_quality_by_period(customers, "period", period).withColumn(
        "mrr_change_pct", change
    )


def onboarding_retention(
    customers: DataFrame, activity: DataFrame, months: int = ONBOARDING_MONTHS
) -> DataFrame:
    """Compute customer and MRR retention `months` months after signup, by channel and cohort.

    Cohorts too recent to measure are excluded rather than counted as churned.
    """
    expected = customers.withColumn(
        "month_start", F.add_months(truncate_to_month("signup_date"), months)
    )
    active = activity.select(
        "customer_id", "month_start", "mrr", F.lit(True).alias("_present")
    )
    # The full join keeps unmatched activity rows so this aggregation also finds the latest month.
    aggregated = checkpoint(
        join_large(expected, active, ["customer_id", "month_start"], "full")
        .groupBy(
            "acquisition_channel", format_month("signup_date").alias("signup_cohort")
        )
        .agg(
            F.count("*").alias("customers"),
            F.count("_present").alias("retained"),
            percent(F.count("_present"), F.count("*")).alias("retained_pct"),
            total("mrr_at_signup").alias("mrr_won"),
            total("mrr").alias("mrr_kept"),
            F.max("month_start").alias("_check_month"),
            max_where("month_start", F.col("_present")).alias("_last_active"),
        )
    )
    retention = (
        aggregated.filter(
            F.col("_check_month") <= aggregated.agg(F.max("_last_active")).scalar()
        )
        .dropna(subset=["acquisition_channel", "signup_cohort"])
        .drop("_check_month", "_last_active")
    )
    cohorts = retention.groupBy("signup_cohort").agg(
        percent(F.sum("retained"), F.sum("customers")).alias("cohort_retained_pct")
    )
    return retention.join(cohorts, "signup_cohort").select(
        *retention.columns, "cohort_retained_pct"
    )

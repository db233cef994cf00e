"""Compare the behaviour of churned and active customers. Results show association, not causation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import calendar_months_between
from holdfast.functions.measures import percent_change
from holdfast.joins import join_large
from holdfast.operators.describe import numeric_summary
from holdfast.operators.features import churn_flag
from holdfast.operators.frames import explode_records, alias_columns

BEHAVIOUR_SIGNALS = ("final_adoption", "final_tickets", "final_nps")
WARNING_SIGNALS = (*BEHAVIOUR_SIGNALS, "discount_pct")


def compare_signals(
    accounts: DataFrame, signals: Sequence[str] = WARNING_SIGNALS
) -> DataFrame:
    """Compute each signal's mean for churned and active customers, and the difference."""
    has_churned = F.col("churn_flag") == 1

    def build_signal_stats(signal: str) -> dict:
        churned = F.when(has_churned, F.col(signal))
        active = F.when(~has_churned, F.col(signal))
        return {
            "signal": F.lit(signal),
            "churned_n": F.count(churned),
            "active_n": F.count(active),
            "churned_mean": F.avg(churned),
            "active_mean": F.avg(active),
        }

    return accounts.agg(explode_records(map(build_signal_stats, signals))).withColumns(
        {
            "difference": F.col("churned_mean") - F.col("active_mean"),
            "relative_pct": percent_change("churned_mean", "active_mean"),
        }
    )


def signal_distribution(
    accounts: DataFrame, signals: Sequence[str] = BEHAVIOUR_SIGNALS
) -> DataFrame:
    """Compute each signal's `numeric_summary` separately for active and churned customers."""
    signal_cols = {
        f"{signal}:{flag}": F.when(F.col("churn_flag") == flag, F.col(signal))
        for signal in signals
        for flag in (0, 1)
    }
    summary = numeric_summary(
        accounts.select(*alias_columns(signal_cols)), list(signal_cols)
    )
    return summary.select(
        F.substring_index("measure", ":", 1).alias("signal"),
        F.substring_index("measure", ":", -1).cast("int").alias("churn_flag"),
        *summary.columns[1:],
    )


def pre_churn_trajectory(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Average activity by churn flag and calendar months before a customer's last active month."""
    last_month = F.max("month_start").over(Window.partitionBy("customer_id"))
    churn_flags = customers.select("customer_id", churn_flag().alias("churn_flag"))
    monthly_activity = activity.drop("churn_flag").withColumn("last_month", last_month)
    months_before_last = calendar_months_between("last_month", "month_start").alias(
        "months_before_last"
    )
    return (
        join_large(monthly_activity, churn_flags, "customer_id")
        .groupBy("churn_flag", months_before_last)
        .agg(
            F.count("*").alias("customers"),
            F.avg("adoption_rate").alias("avg_adoption"),
            F.avg("support_tickets").alias("avg_tickets"),
            F.avg("nps_score").alias("avg_nps"),
            F.avg("seats").alias("avg_seats"),
            F.avg("mrr").alias("avg_mrr"),
        )
    )

"""Retention and revenue forecasts for the current customer base.

Accounts are first aggregated to counts by engagement level or tenure month, so the probability
calculations run on only a few rows.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.bands import bucketize
from holdfast.functions.measures import THRESHOLD_DECIMALS, total
from holdfast.joins import join_large
from holdfast.operators import features, survival
from holdfast.operators.frames import create_local_frame
from holdfast.sources.scratch import checkpoint

ENGAGEMENT_STATES = ("low", "medium", "high")
UNKNOWN = "unknown"
RETENTION_MONTHS = 12
LIFETIME_HORIZON = 24
RUNOFF_HORIZON = 12

_LIFETIME_SCHEMA = """
    state string, moves bigint, exit_pct double,
    accounts_now bigint, stay_12_pct double, expected_months double
"""


def count_engagement_transitions(activity: DataFrame) -> DataFrame:
    """Count month-to-month transitions from each engagement `state` to each `next_state`.

    A null `next_state` means the customer had no row in the following month. Rows in the latest
    month have no transition yet and are counted as `accounts_now` instead.
    """
    edges = (features.LOW_ADOPTION, features.MEDIUM_ADOPTION)
    level = bucketize(
        F.round("adoption_rate", THRESHOLD_DECIMALS), edges, ENGAGEMENT_STATES
    )
    state = F.coalesce(level, F.lit(UNKNOWN)).alias("state")
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    has_next_month = F.lead("month_start").over(customer_window) == F.add_months(
        "month_start", 1
    )
    monthly_counts = (
        activity.select("customer_id", "month_start", state)
        .withColumn(
            "next_state", F.when(has_next_month, F.lead("state").over(customer_window))
        )
        .groupBy("month_start", "state", "next_state")
        .count()
    )
    is_latest = F.col("month_start") == F.max("month_start").over(Window.partitionBy())
    return (
        monthly_counts.withColumn("is_latest", is_latest)
        .groupBy("state", "next_state")
        .agg(
            total("count", where=~F.col("is_latest")).alias("moves"),
            total("count", where=F.col("is_latest")).alias("accounts_now"),
        )
    )


def expected_lifetimes(activity: DataFrame) -> DataFrame:
    """Estimate account lifetime per engagement state, modelling transitions as a Markov chain."""
    transition_rows = count_engagement_transitions(activity).collect()
    states = sorted({row.state for row in transition_rows})
    n_states = len(states)
    counts = np.zeros((n_states, n_states + 1), dtype=np.int64)
    accounts_now = np.zeros(n_states, dtype=np.int64)
    for row in transition_rows:
        target_index = (
            n_states if row.next_state is None else states.index(row.next_state)
        )
        counts[states.index(row.state), target_index] = row.moves
        accounts_now[states.index(row.state)] += row.accounts_now

    state_totals = counts.sum(axis=1)
    probs = counts / np.maximum(state_totals, 1)[:, None]
    transition_matrix = probs[:, :n_states] + np.diag(state_totals == 0)
    survival_probs = np.array(
        [
            np.linalg.matrix_power(transition_matrix, months).sum(axis=1)
            for months in range(1, LIFETIME_HORIZON + 1)
        ]
    )
    rows = zip(
        states,
        state_totals.tolist(),
        [
            100 * prob if count else None
            for prob, count in zip(probs[:, n_states].tolist(), state_totals)
        ],
        accounts_now.tolist(),
        (100 * survival_probs[RETENTION_MONTHS - 1]).tolist(),
        survival_probs.sum(axis=0).tolist(),
    )
    return create_local_frame(activity.sparkSession, rows, _LIFETIME_SCHEMA)


def _active_base_by_tenure(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Build the tenure histogram with the `accounts` active in `this_month` and their `revenue`."""
    activity_summary = activity.groupBy("customer_id").agg(
        F.count("*").cast("int").alias("tenure_months"),
        F.max("month_start").alias("last_month"),
        F.max_by("mrr", "month_start").alias("last_mrr"),
    )
    # Keep unmatched IDs through the aggregation, since they may have the latest month.
    churn_flags = customers.select(
        "customer_id", features.churn_flag().alias("churn_flag")
    )
    grouped_df = (
        join_large(activity_summary, churn_flags, "customer_id", "left")
        .groupBy("tenure_months", "last_month", "churn_flag")
        .agg(F.count("*").alias("size"), F.sum("last_mrr").alias("last_mrr"))
        .withColumn("this_month", F.max("last_month").over(Window.partitionBy()))
        .filter(F.isnotnull("churn_flag"))
    )
    has_churned = F.col("churn_flag") == 1
    is_active = ~has_churned & (F.col("last_month") == F.col("this_month"))
    return grouped_df.groupBy("this_month", "tenure_months").agg(
        total("size").alias("customers"),
        total("size", where=has_churned).alias("churned"),
        total("size", where=is_active).alias("accounts"),
        total("last_mrr", where=is_active).alias("revenue"),
    )


def mrr_runoff(
    customers: DataFrame, activity: DataFrame, horizon: int = RUNOFF_HORIZON
) -> DataFrame:
    """Project the current accounts and MRR retained each month, using observed hazard rates.

    The overall hazard rate applies beyond the longest observed tenure.
    """
    histogram = checkpoint(_active_base_by_tenure(customers, activity))
    life_table = survival.life_table(histogram)
    hazards = life_table.select(
        "tenure_month", F.try_divide("cancelled", "at_risk").alias("hazard")
    )
    overall_hazard = life_table.agg(
        F.try_divide(F.sum("cancelled"), F.sum("at_risk"))
    ).scalar()

    cumulative_window = Window.partitionBy("tenure_months").orderBy("months_ahead")
    survival_curves = (
        histogram.filter("accounts > 0")
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("tenure_month", F.col("tenure_months") + F.col("months_ahead") - 2)
        .join(hazards, "tenure_month", "left")
        .withColumn("staying", 1 - F.coalesce("hazard", overall_hazard))
        .withColumn("still_there", F.product("staying").over(cumulative_window))
    )
    expected_mrr = F.sum(F.col("still_there") * F.col("revenue"))
    forecast_month = F.add_months("this_month", "months_ahead")
    return survival_curves.groupBy(
        "months_ahead", forecast_month.alias("month_start")
    ).agg(
        F.sum(F.col("still_there") * F.col("accounts")).alias("expected_customers"),
        expected_mrr.alias("expected_mrr"),
        (F.sum("revenue") - expected_mrr).alias("mrr_to_replace"),
    )

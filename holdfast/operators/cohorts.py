"""Retention by signup cohort.

A cell is observable once its cohort is old enough, whether or not any customers remain. A fully
churned cohort therefore shows 0 retention and is intentionally included in the averages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import (
    format_month,
    truncate_to_month,
    calendar_months_between,
)
from holdfast.functions.measures import is_true, max_where, percent
from holdfast.operators.frames import alias_columns, reindex, create_local_frame

MAX_TENURE = 24
KEY_MONTHS = (1, 3, 6, 12, 18)


def cohort_grid(
    customers: DataFrame, activity: DataFrame, max_tenure: int = MAX_TENURE
) -> DataFrame:
    """Compute retention per cohort and tenure month up to `max_tenure`, including empty cells."""
    tenure = F.col("tenure_month")
    activity_summary = activity.groupBy("customer_id").agg(
        F.collect_set(F.when(tenure.between(0, max_tenure), tenure)).alias("tenures"),
        F.max("month_start").alias("last_month"),
    )
    retained_counts = [
        F.count_if(F.array_contains("tenures", month))
        for month in range(max_tenure + 1)
    ]
    # Keep IDs without a cohort through the aggregation, since they may have the latest month.
    cohorts = (
        customers.join(activity_summary, "customer_id", "full")
        .groupBy(truncate_to_month("signup_date").alias("signup_month"))
        .agg(
            F.count("*").alias("cohort_size"),
            F.array(*retained_counts).alias("by_tenure"),
            F.max("last_month").alias("last_month"),
        )
        .withColumn("data_end", F.max("last_month").over(Window.partitionBy()))
        .filter(F.isnotnull("signup_month"))
    )
    cells = cohorts.select(
        "*", F.posexplode("by_tenure").alias("tenure_month", "retained")
    )
    is_observable = is_true(
        tenure <= calendar_months_between("data_end", "signup_month")
    )
    max_tenure_seen = max_where(tenure, F.col("retained") > 0).over(
        Window.partitionBy("signup_month")
    )
    return cells.select(
        format_month("signup_month").alias("cohort"),
        "tenure_month",
        "cohort_size",
        "retained",
        is_observable.alias("is_observable"),
        F.when(is_observable, percent("retained", "cohort_size")).alias(
            "retention_pct"
        ),
        max_tenure_seen.alias("max_tenure_seen"),
    )


def cohort_matrix(grid: DataFrame, max_tenure: int = MAX_TENURE) -> DataFrame:
    """Pivot the grid into a heat map with one row per cohort and columns `m0`, `m1`, ..."""
    months = range(max_tenure + 1)
    pivoted_df = (
        grid.groupBy("cohort").pivot("tenure_month", list(months)).max("retention_pct")
    )
    return pivoted_df.toDF("cohort", *[f"m{month}" for month in months])


def unpivot_cohort_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot a cohort matrix to long format, dropping null cells."""
    cells = matrix.unpivot(
        "cohort", matrix.columns[1:], "tenure_month", "retention_pct"
    )
    tenure = F.expr("CAST(substring(tenure_month, 2) AS INT)")
    return cells.filter(F.isnotnull("retention_pct")).withColumn("tenure_month", tenure)


def _aggregate_at_key_months(
    grid: DataFrame, months: Sequence[int], agg_exprs: dict[str, Column]
) -> DataFrame:
    months_df = create_local_frame(grid.sparkSession, zip(months), "tenure_month int")
    return (
        reindex(grid, months_df).groupBy("tenure_month").agg(*alias_columns(agg_exprs))
    )


def average_retention(grid: DataFrame, months: Sequence[int] = KEY_MONTHS) -> DataFrame:
    """Compute unweighted mean retention at each key month over cohorts old enough to reach it."""
    agg_exprs = {
        "cohorts_eligible": F.count_if("is_observable"),
        "avg_retention_pct": F.avg("retention_pct"),
    }
    return _aggregate_at_key_months(grid, months, agg_exprs)


def count_eligible_cohorts(
    grid: DataFrame, months: Sequence[int] = KEY_MONTHS
) -> DataFrame:
    """Count the cohorts old enough to reach each key month, and those with retained customers."""
    agg_exprs = {
        "by_calendar": F.count_if("is_observable"),
        "observed": F.count_if(F.col("retained") > 0),
    }
    return _aggregate_at_key_months(grid, months, agg_exprs)

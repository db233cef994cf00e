"""Descriptive statistics for numeric and categorical columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.display import NOT_AVAILABLE
from holdfast.functions.measures import THRESHOLD_DECIMALS, total
from holdfast.operators.frames import (
    explode_records,
    alias_columns,
    reindex,
    create_local_frame,
)
from holdfast.operators.quantiles import exact_quantiles
from holdfast.operators.ranking import with_position_in_group
from holdfast.sources.scratch import checkpoint

QUARTILES = (0.25, 0.5, 0.75)
_SUMMARY_SCHEMA = """
    measure string, n bigint, mean double, stddev double,
    minimum double, p25 double, median double, p75 double, maximum double
"""


def numeric_summary(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, range and exact quartiles per measure."""
    numeric_df = checkpoint(
        df.select(*[F.col(name).cast("double") for name in measures])
    )
    agg_funcs = (F.count, F.avg, F.stddev_samp, F.min, F.max)
    stats = numeric_df.agg(
        *alias_columns(
            {name: F.struct(*[func(name) for func in agg_funcs]) for name in measures}
        )
    ).first()
    counts = {name: stats[name][0] for name in measures}
    quartiles = exact_quantiles(numeric_df, measures, QUARTILES, counts)
    rows = [
        (name, n, mean, stddev, minimum, *quartiles[name], maximum)
        for name, (n, mean, stddev, minimum, maximum) in zip(measures, stats)
    ]
    return create_local_frame(df.sparkSession, rows, _SUMMARY_SCHEMA)


def category_counts(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count customers per column and label, ranked by descending count. Nulls count as `n/a`."""
    counts = (
        customers.unpivot([], list(columns), "column_name", "label")
        .groupBy(
            "column_name", F.coalesce("label", F.lit(NOT_AVAILABLE)).alias("label")
        )
        .agg(F.count("*").alias("customers"))
    )
    return with_position_in_group(
        counts, "column_name", [F.desc("customers"), "label"], "position"
    )


def value_ranges(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the min and max month, adoption, signup date and tenure, with row counts at each.

    A few extreme outliers suggest a data entry error. Each table is scanned once.
    """

    def compute_ranges(df: DataFrame, date_col: str, numeric_col: str) -> DataFrame:
        null_date = F.lit(None).cast("date")
        null_number = F.lit(None).cast("double")
        records = [
            {
                "column_name": F.lit(date_col),
                "date": F.col(date_col),
                "number": null_number,
            },
            {
                "column_name": F.lit(numeric_col),
                "date": null_date,
                "number": F.col(numeric_col).cast("double"),
            },
        ]
        sort_key = F.coalesce(
            F.unix_date("date"), F.round("number", THRESHOLD_DECIMALS)
        )
        return (
            df.select(explode_records(records))
            .groupBy("column_name", "date", sort_key.alias("level"))
            .agg(
                F.count("*").alias("rows"),
                F.min("number").alias("low"),
                F.max("number").alias("high"),
            )
            .groupBy("column_name")
            .agg(
                total("rows", where=F.isnotnull("level")).alias("filled"),
                total("rows", where=F.isnull("level")).alias("missing"),
                F.min("date").alias("min_date"),
                F.max("date").alias("max_date"),
                F.min("low").alias("min_number"),
                F.max("high").alias("max_number"),
                F.min_by("rows", "level").alias("rows_at_min"),
                F.max_by("rows", "level").alias("rows_at_max"),
            )
        )

    activity_cols = ("month_start", "adoption_rate")
    customer_cols = ("signup_date", "tenure_months")
    ranges_df = compute_ranges(activity, *activity_cols).union(
        compute_ranges(customers, *customer_cols)
    )
    names_df = create_local_frame(
        ranges_df.sparkSession, zip(activity_cols + customer_cols), "column_name string"
    )
    return reindex(
        ranges_df, names_df, zero=["filled", "missing", "rows_at_min", "rows_at_max"]
    )

"""Monthly metrics pre-aggregated for every segment combination, so dashboards only filter."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.display import NOT_AVAILABLE
from holdfast.functions.measures import total
from holdfast.operators.features import SEGMENT_ATTRIBUTES
from holdfast.operators.frames import alias_columns

ALL = "all"
MEAN_MEASURES = {
    "avg_adoption": "adoption_rate",
    "avg_tickets": "support_tickets",
    "avg_nps": "nps_score",
}


def build_cube(
    enriched_df: DataFrame, dimensions: Sequence[str] = SEGMENT_ATTRIBUTES
) -> DataFrame:
    """Build a cube with one row per month, grouping set and combination of dimension values.

    Rolled-up dimensions are labelled `all` and flagged in the `rolled_up` bitmask, with the first
    dimension as the most significant bit. Subtotals are computed from the finest-grain aggregates
    to avoid expanding the fact rows for each grouping set.
    """
    is_last_month = F.col("month_start") == F.max("month_start").over(
        Window.partitionBy("customer_id")
    )
    additive_measures = {
        "active_customers": F.count("*"),
        "mrr": total("mrr"),
        "new_customers": F.count_if(F.col("signup_cohort") == F.col("month")),
        "leaving_customers": F.count_if("is_leaving"),
        "leaving_mrr": total("mrr", where=F.col("is_leaving")),
    }
    mean_components = {
        name: F.struct(F.sum(column).alias("sum"), F.count(column).alias("count"))
        for name, column in MEAN_MEASURES.items()
    }
    base_aggregates = (
        enriched_df.withColumn("is_leaving", is_last_month & (F.col("churn_flag") == 1))
        .fillna(NOT_AVAILABLE, list(dimensions))
        .groupBy("month_start", *dimensions)
        .agg(*alias_columns(additive_measures | mean_components))
    )
    dimension_subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    means = {
        name: F.try_divide(F.sum(f"{name}.sum"), F.sum(f"{name}.count"))
        for name in MEAN_MEASURES
    }
    return (
        base_aggregates.groupingSets(
            [["month_start", *subset] for subset in dimension_subsets],
            "month_start",
            *dimensions,
        )
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *alias_columns({name: F.sum(name) for name in additive_measures} | means),
        )
        .fillna(ALL, list(dimensions))
        .select("month_start", "rolled_up", *dimensions, *additive_measures, *means)
    )

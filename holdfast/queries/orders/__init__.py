"""Retention analysis for an orders table with no subscription or status data."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import purchases
from holdfast.sources.inputs import read_input


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_input(spark, folder, "orders")
    return purchases.standardise(orders, "o_custkey", "o_orderdate", "o_totalprice")


def order_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer and revenue retention by year of first order."""
    return purchases.yearly_cohorts(_purchases(spark, folder))


def order_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly spend, buyers, and new and churned customers (six months since last order)."""
    return purchases.monthly_trend(_purchases(spark, folder))

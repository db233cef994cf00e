"""Queries that apply the update feeds to the cleaned tables and risk scores."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.clean_store import UpdatedTable
from holdfast.plans.exports import Exports
from holdfast.plans.history_store import HistoryStore
from holdfast.plans.refresh import MonthlyRefresh
from holdfast.sources.buckets import Buckets
from holdfast.sources.deliveries import Deliveries
from holdfast.sources.schemas import ACTIVITY_FEED, CUSTOMER_FEED
from holdfast.sources.scratch import create_scratch_dir


def _merged(
    table: UpdatedTable,
    initial_df: DataFrame,
    feed: Deliveries,
    num_buckets: int | None = None,
) -> DataFrame:
    table.load_once(initial_df, num_buckets)
    for batch in feed.batches():
        table.apply(batch)
    return table.with_history()


def customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the customer feed into the customer master in batches and return the result."""
    table = UpdatedTable.of_customers(spark, create_scratch_dir(spark, "customers"))
    feed = Deliveries.replay(spark, folder, CUSTOMER_FEED)
    return _merged(table, Exports(spark, folder).customers(), feed)


def activity_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the activity feed into the monthly fact table in batches and return the result."""
    table = UpdatedTable.of_activity(spark, create_scratch_dir(spark, "activity"))
    feed = Deliveries.replay(spark, folder, ACTIVITY_FEED)
    exports = Exports(spark, folder)
    buckets = Buckets.for_rows(spark, exports.raw_activity.count())
    return _merged(table, exports.activity(), feed, buckets.count)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each account's plan, billing, status and seat history, with upgrades and downgrades."""
    history = HistoryStore(spark, create_scratch_dir(spark, "history"))
    history.load_once(Exports(spark, folder))
    for batch in Deliveries.replay(spark, folder, CUSTOMER_FEED).batches():
        history.apply(batch)
    return history.publish()


def monthly_risk_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's risk band transition after applying both feeds."""
    refresh = MonthlyRefresh(spark, create_scratch_dir(spark, "refresh"))
    refresh.load_once(Exports(spark, folder))
    return refresh.run(folder)

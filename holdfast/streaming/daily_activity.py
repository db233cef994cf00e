"""Daily usage, ticket and billing metrics from the event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.measures import total
from holdfast.operators.events import (
    CHARGE,
    LOGIN,
    MONEY,
    TICKET,
    distinct_sketch,
    is_type,
)
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import EVENT_LOG
from holdfast.streaming.job import PeriodAggregationJob


class DailyActivity(PeriodAggregationJob):
    """Aggregates deduplicated events by event date. Active account counts are approximate.

    A duplicate can arrive at any time but has the same event date as the original, so
    deduplication only needs to scan that day's partition.
    """

    inputs = (EVENT_LOG,)
    table = "daily_activity"

    def __init__(self, spark: SparkSession, job_dir: str):
        state = KeyedTable(
            spark, f"{job_dir}/events", ["day", "event_id"], partition_by="day"
        )
        super().__init__(spark, job_dir, state)

    def transform(self, events_df: DataFrame) -> DataFrame:
        return events_df.filter(F.isnotnull("event_ts")).select(
            F.to_date("event_ts").alias("day"),
            "event_id",
            "event_type",
            "customer_id",
            "amount",
        )

    def prepare(self, empty_df: DataFrame) -> None:
        if not self.state.exists():
            self.state.create(empty_df)

    def remember(self, batch_df: DataFrame, batch_id: int) -> list[str]:
        return self.state.insert(batch_df)

    def summarise(self, state_df: DataFrame) -> DataFrame:
        return state_df.groupBy("day").agg(
            F.count("*").alias("events"),
            F.count_if(is_type(LOGIN)).alias("logins"),
            F.count_if(is_type(TICKET)).alias("tickets"),
            total("amount", where=is_type(CHARGE)).cast(MONEY).alias("billed"),
            F.hll_sketch_estimate(distinct_sketch("customer_id")).alias(
                "active_accounts"
            ),
        )

"""Compute per-account warning signals over the latest months from a raw monthly activity stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.measures import THRESHOLD_DECIMALS, is_true, mean_where
from holdfast.operators import cleaning, features
from holdfast.operators.dedup import DUPLICATE_COUNT_COLUMN
from holdfast.operators.frames import alias_columns
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import ACTIVITY_EXPORT
from holdfast.streaming.job import StreamJob

HISTORY_COLUMN = "history"


def _build_account_rows(monthly_activity: DataFrame) -> DataFrame:
    """One row per account, from its monthly rows as text; a month's smallest texts win.

    A month has at most a stored and a new version, so one sort both chooses and ranks them.
    """
    is_recent = F.col("recency") <= features.FINAL_WINDOW_MONTHS
    raw_columns = [
        name
        for name in monthly_activity.columns
        if name not in ("customer_id", "month")
    ]
    dedup_window = Window.partitionBy("customer_id").orderBy(
        F.desc("month"), *map(F.asc_nulls_last, raw_columns)
    )
    ranked = (
        monthly_activity.withColumn("_previous", F.lag("month").over(dedup_window))
        .filter(~F.equal_null("month", "_previous"))
        .withColumn("recency", features.recency("month"))
    )
    # Older months only count toward tenure, so null out their values to skip parsing them.
    masked = ranked.withColumns(
        {name: F.when(is_recent, F.col(name)) for name in raw_columns}
    )
    history_entry = F.struct(
        "month", F.when(is_recent, F.struct(*raw_columns)).alias("texts")
    )
    signals = {
        name: mean_where(column, is_recent)
        for name, column in features.FINAL_SIGNALS.items()
    }
    is_low_adoption = (
        F.round(signals["final_adoption"], THRESHOLD_DECIMALS) <= features.LOW_ADOPTION
    )
    return (
        cleaning.type_activity(masked.withColumn("entry", history_entry))
        .groupBy("customer_id")
        .agg(
            F.count("*").cast("int").alias("tenure_months"),
            F.max("month_start").alias("last_month"),
            *alias_columns(signals),
            is_true(is_low_adoption).alias("low_adoption"),
            F.collect_list("entry").alias(HISTORY_COLUMN),
        )
    )


def _update_account_state(accounts: DataFrame, new_activity: DataFrame) -> DataFrame:
    history = accounts.select("customer_id", F.inline(HISTORY_COLUMN))
    stored_activity = history.select("customer_id", "month", "texts.*")
    return _build_account_rows(stored_activity.unionByName(new_activity))


class FinalWindowSignals(StreamJob):
    """Maintain one row per account, with its state stored in a `history` column.

    The history lists every month seen, plus the raw string values for months in the final
    window, which are needed to deduplicate incoming rows. A month that has left the window
    can never re-enter it, so its raw values are dropped.
    """

    inputs = (ACTIVITY_EXPORT,)

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(
            spark, base_dir, KeyedTable(spark, f"{base_dir}/accounts", ["customer_id"])
        )

    def transform(self, raw_activity: DataFrame) -> DataFrame:
        return raw_activity

    def prepare(self, empty_batch: DataFrame) -> None:
        if not self.state.exists():
            self.state.create(_build_account_rows(self._arrivals(empty_batch)))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.state.merge(self._arrivals(batch), _update_account_state)

    def result(self) -> DataFrame:
        return self.state.read(without=[HISTORY_COLUMN])

    @staticmethod
    def _arrivals(batch: DataFrame) -> DataFrame:
        signal_columns = list(features.FINAL_SIGNALS.values())
        return cleaning.choose_activity_rows(batch, signal_columns).drop(
            DUPLICATE_COUNT_COLUMN
        )

"""Periods of login inactivity per account, from the event stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.operators.events import LOGIN, is_type
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import EVENT_LOG
from holdfast.streaming.job import StreamJob

INACTIVITY_THRESHOLD_DAYS = 30


class InactivitySpells(StreamJob):
    """Reports every login gap longer than `threshold_days`, including ongoing gaps.

    The state stores sessions (runs of logins with no such gap) rather than individual logins.
    A late login can extend or merge sessions, splitting or removing a gap. Each batch writes only
    the accounts it contains; ongoing gaps grow daily, so they are computed at read time.
    """

    inputs = (EVENT_LOG,)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        threshold_days: int = INACTIVITY_THRESHOLD_DAYS,
    ):
        super().__init__(
            spark, job_dir, KeyedTable(spark, f"{job_dir}/accounts", ["customer_id"])
        )
        self.silent_days = threshold_days

    def transform(self, events_df: DataFrame) -> DataFrame:
        day = F.to_date("event_ts")
        logins_df = events_df.filter(is_type(LOGIN)).dropna(
            subset=["customer_id", "event_ts"]
        )
        return logins_df.select(
            "customer_id", day.alias("first_day"), day.alias("last_day")
        )

    def prepare(self, empty_df: DataFrame) -> None:
        if not self.state.exists():
            self.state.create(self._joined_up(empty_df))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_sessions(accounts_df: DataFrame, logins_df: DataFrame) -> DataFrame:
            return self._joined_up(
                accounts_df.select("customer_id", F.inline("sessions")).union(logins_df)
            )

        # Logins are truncated to dates, so a hot account reduces to one row per day before the shuffle.
        self.state.merge(batch_df.distinct(), merge_sessions)

    def result(self) -> DataFrame:
        accounts_df = self.state.read()
        as_of_date = accounts_df.agg(F.max(F.array_max("sessions.last_day"))).scalar()

        def build_gap_after(session, index):
            returned_day = F.get("sessions", index + 1)["first_day"]
            return F.struct(
                session.last_day.alias("last_login_day"),
                returned_day.alias("returned_day"),
            )

        return (
            accounts_df.select(
                "customer_id", F.inline(F.transform("sessions", build_gap_after))
            )
            .withColumn(
                "silent_days",
                F.datediff(F.coalesce("returned_day", as_of_date), "last_login_day"),
            )
            .filter(F.col("silent_days") > self.silent_days)
        )

    def _joined_up(self, intervals_df: DataFrame) -> DataFrame:
        """Merge each account's overlapping or nearby login intervals into `sessions`."""
        window = Window.partitionBy("customer_id").orderBy("first_day", "last_day")
        prev_end = F.max("last_day").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        span = F.struct(
            F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
        )
        return (
            intervals_df.withColumn(
                "is_new", F.datediff("first_day", prev_end) > self.silent_days
            )
            .withColumn("session", F.count_if("is_new").over(window))
            .groupBy("customer_id", "session")
            .agg(span.alias("span"))
            .groupBy("customer_id")
            .agg(F.sort_array(F.collect_list("span")).alias("sessions"))
        )

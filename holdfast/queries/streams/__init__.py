"""Queries that run the streaming jobs to completion on a replay of the stored inputs."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.exports import Exports
from holdfast.sources.deliveries import Deliveries
from holdfast.sources.scratch import create_scratch_dir
from holdfast.streaming.daily_activity import DailyActivity
from holdfast.streaming.final_window import FinalWindowSignals
from holdfast.streaming.inactivity_spells import InactivitySpells
from holdfast.streaming.job import StreamJob
from holdfast.streaming.monthly_mrr import MonthlyMrr
from holdfast.streaming.quality_monitor import QualityMonitor


def _replay(job: StreamJob, folder: str) -> DataFrame:
    streams = [
        Deliveries.replay(job.spark, folder, table).stream() for table in job.inputs
    ]
    return job.catch_up(*streams)


def stream_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate usage, tickets and billing by day, deduplicating redelivered events."""
    return _replay(
        DailyActivity(spark, create_scratch_dir(spark, "daily-activity")), folder
    )


def stream_monthly_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """Return the MRR trend, restated for late-arriving rows and corrections."""
    published_activity = Exports(spark, folder).activity("mrr")
    return _replay(
        MonthlyMrr(spark, create_scratch_dir(spark, "monthly-mrr"), published_activity),
        folder,
    )


def stream_final_window_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's warning signals over its latest three months."""
    return _replay(
        FinalWindowSignals(spark, create_scratch_dir(spark, "final-window")), folder
    )


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Report data quality issues in both update feeds by export date."""
    return _replay(
        QualityMonitor(spark, create_scratch_dir(spark, "quality-monitor")), folder
    )


def stream_inactivity_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find every period of more than 30 days in which an account did not log in."""
    return _replay(
        InactivitySpells(spark, create_scratch_dir(spark, "inactivity-spells")), folder
    )

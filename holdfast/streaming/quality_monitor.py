"""Data quality audit of both update feeds, aggregated by export date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.measures import total
from holdfast.operators.cleaning import normalise_nulls
from holdfast.operators.dedup import DUPLICATE_COUNT_COLUMN, count_duplicates
from holdfast.operators.frames import explode_records, alias_columns, union_by_name
from holdfast.operators.quality import ACTIVITY_AUDIT, CUSTOMER_AUDIT, Audit
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import ACTIVITY_FEED, CUSTOMER_FEED
from holdfast.streaming.job import PeriodAggregationJob

AUDITS = (CUSTOMER_AUDIT, ACTIVITY_AUDIT)


def _flag_defects(feed: DataFrame, audit: Audit) -> DataFrame:
    return normalise_nulls(feed).select(
        F.lit(audit.area).alias("area"),
        "update_id",
        F.to_date("exported_at").alias("export_day"),
        *alias_columns({defect.issue: defect.test() for defect in audit.defects}),
    )


def _count_deliveries(batch_df: DataFrame, batch_id: int) -> DataFrame:
    return count_duplicates(batch_df).withColumn("batch", F.lit(batch_id).cast("long"))


class QualityMonitor(PeriodAggregationJob):
    """Counts each known defect per feed and day. A repeated `update_id` is a duplicate row.

    The state counts deliveries per update and batch to distinguish redeliveries from batch replays.
    """

    inputs = (CUSTOMER_FEED, ACTIVITY_FEED)
    table = "feed_issues"

    def __init__(self, spark: SparkSession, job_dir: str):
        keys = ["export_day", "area", "update_id", "batch"]
        super().__init__(
            spark,
            job_dir,
            KeyedTable(spark, f"{job_dir}/deliveries", keys, "export_day"),
        )

    def transform(
        self, customer_feed: DataFrame, activity_feed: DataFrame
    ) -> DataFrame:
        return union_by_name(map(_flag_defects, (customer_feed, activity_feed), AUDITS))

    def prepare(self, empty_df: DataFrame) -> None:
        if not self.state.exists():
            self.state.create(_count_deliveries(empty_df, 0))

    def remember(self, batch_df: DataFrame, batch_id: int) -> list[str]:
        return self.state.insert(_count_deliveries(batch_df, batch_id))

    def summarise(self, state_df: DataFrame) -> DataFrame:
        defects = [defect.issue for audit in AUDITS for defect in audit.defects]
        counts_df = state_df.groupBy("area", "export_day").agg(
            total(DUPLICATE_COUNT_COLUMN).alias("rows_received"),
            F.count_distinct("update_id").alias("updates"),
            *alias_columns(
                {
                    issue: total(DUPLICATE_COUNT_COLUMN, where=F.col(issue))
                    for issue in defects
                }
            ),
        )
        duplicate_count = F.col("rows_received") - F.col("updates")
        issues = explode_records(
            {
                "of_area": F.lit(audit.area),
                "issue": F.lit(issue),
                "rows_affected": count,
            }
            for audit in AUDITS
            for issue, count in [
                (audit.duplicate_issue, duplicate_count),
                *[(defect.issue, F.col(defect.issue)) for defect in audit.defects],
            ]
        )
        return (
            counts_df.select("area", "export_day", "rows_received", issues)
            .filter("area = of_area")
            .select("export_day", "issue", "rows_received", "rows_affected")
        )

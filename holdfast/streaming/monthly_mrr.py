"""The monthly recurring revenue (MRR) trend, restated as late data and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.measures import null_to_zero, total
from holdfast.operators import updates
from holdfast.plans.clean_store import UpdatedTable
from holdfast.sources.schemas import ACTIVITY_FEED
from holdfast.streaming.job import PeriodAggregationJob

PUBLISHED_MRR = "published_mrr"


class MonthlyMrr(PeriodAggregationJob):
    """Upserts the monthly feed into the `published` activity and recomputes the affected months."""

    inputs = (ACTIVITY_FEED,)
    table = "monthly_mrr"

    def __init__(self, spark: SparkSession, job_dir: str, published: DataFrame):
        self._published = published.select("customer_id", "month_start", "mrr")
        self._revenue = UpdatedTable.of_activity(spark, f"{job_dir}/revenue")
        super().__init__(spark, job_dir, self._revenue.table)

    def transform(self, activity_feed: DataFrame) -> DataFrame:
        return activity_feed.select(*updates.VERSION_COLUMNS, *self._published.columns)

    def prepare(self, empty_df: DataFrame) -> None:
        self._revenue.load_once(self._published)
        is_initial_version = self.state.versions.number() == 1
        if is_initial_version and not self.warehouse.is_finished(PUBLISHED_MRR):
            by_month = self.state.read().groupBy("month_start")
            self.warehouse.write(
                PUBLISHED_MRR, by_month.agg(F.sum("mrr").alias("published_mrr"))
            )

    def recover(self) -> None:
        """Fail if the published totals are lost, since they cannot be rebuilt from merged rows."""
        self.warehouse.read(PUBLISHED_MRR)
        super().recover()

    def remember(self, batch_df: DataFrame, batch_id: int) -> list[str]:
        return self._revenue.apply(batch_df)

    def summarise(self, state_df: DataFrame) -> DataFrame:
        monthly_df = state_df.groupBy("month_start").agg(
            total("mrr").alias("mrr"),
            F.count("*").alias("active_customers"),
            F.count_if(F.col("action") == updates.INSERTED).alias("rows_added"),
            F.count_if(F.col("action") == updates.UPDATED).alias("rows_replaced"),
        )
        return monthly_df.join(
            self.warehouse.read(PUBLISHED_MRR), "month_start", "left"
        ).select(
            "month_start",
            "mrr",
            "active_customers",
            null_to_zero("published_mrr").alias("published_mrr"),
            "rows_added",
            "rows_replaced",
        )

"""Base classes for streaming jobs, covering storage, startup and catch-up runs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.plans.reporting import log
from holdfast.session import SHUFFLE_PARTITIONS, set_defaults, get_shuffle_partitions
from holdfast.sources import files
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.warehouse import Warehouse


@contextmanager
def _default_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the shuffle partition count if unset; a query captures it at startup."""
    applied_keys = set_defaults(
        spark, {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one directory.

    Late data is never dropped, so state is retained indefinitely in the `state` table. Each batch
    reads only the partitions it affects, and executors hold no state between batches. On restart,
    Spark replays the last uncommitted batch, so `write_batch` must be idempotent.
    """

    # Input table names, in the order `transform` takes their streams.
    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, job_dir: str, state: KeyedTable):
        self.spark = spark
        self.folder = job_dir
        self.state = state

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def prepare(self, empty_df: DataFrame) -> None:
        """Create any missing tables before the first batch. `empty_df` has the batch schema."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of `transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last completed batch."""

    def recover(self) -> None:
        """Validate the job's tables before each start, failing if processed data has been lost."""
        self.state.read()

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger `interval`, it stops once caught up."""
        output_df = self.transform(*streams)
        checkpoint_dir = f"{self.folder}/progress"
        if not files.list_names(self.spark, f"{checkpoint_dir}/offsets"):
            self.prepare(self.spark.createDataFrame([], output_df.schema).limit(0))
        self.recover()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _default_shuffle_partitions(self.spark):
            writer = output_df.writeStream.foreachBatch(self.write_batch).trigger(
                **trigger
            )
            return writer.option("checkpointLocation", checkpoint_dir).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all pending input and return the result table."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


class PeriodAggregationJob(StreamJob):
    """Aggregates the state by period into `table`. Each batch recomputes the periods it affects."""

    table: str

    def __init__(self, spark: SparkSession, job_dir: str, state: KeyedTable):
        super().__init__(spark, job_dir, state)
        self.warehouse = Warehouse(spark, job_dir)

    @abstractmethod
    def remember(self, batch_df: DataFrame, batch_id: int) -> list[str]:
        """Apply a batch to the state table and return the affected periods."""

    @abstractmethod
    def summarise(self, state_df: DataFrame) -> DataFrame:
        """Aggregate state rows by period. The input must contain all rows of each period."""

    def recover(self) -> None:
        """Rebuild the result table from the state if it is missing or corrupt."""
        state_df = self.state.read()
        if not self.warehouse.is_finished(self.table):
            if self.warehouse.exists(self.table):
                log.warning(
                    "%s is damaged and is built again from the job's state", self.table
                )
            self.warehouse.write(self.table, self.summarise(state_df))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if periods := self.remember(batch_df, batch_id):
            unchanged_df = self.result().filter(~self.state.is_in(periods))
            updated_df = self.summarise(self.state.read(periods))
            self.warehouse.write(
                self.table, unchanged_df.unionByName(updated_df).hint("rebalance")
            )

    def result(self) -> DataFrame:
        return self.warehouse.read(self.table)

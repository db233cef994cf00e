"""Storage for the cleaned tables, updated incrementally from the update feeds."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import cleaning, updates
from holdfast.plans.concurrency import map_concurrently
from holdfast.sources import files
from holdfast.sources.inputs import read_input
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import ACTIVITY_FEED, CUSTOMER_FEED

FEEDS = {"customers": CUSTOMER_FEED, "activity": ACTIVITY_FEED}


class UpdatedTable:
    """A stored cleaned table and the function that deduplicates and cleans its update feed."""

    def __init__(
        self, table: KeyedTable, latest_updates: Callable[[DataFrame], DataFrame]
    ):
        self.table = table
        self._latest_updates = latest_updates

    @classmethod
    def of_customers(cls, spark: SparkSession, path: str) -> "UpdatedTable":
        """Return the hash-bucketed customer master table."""
        return cls(
            KeyedTable(spark, path, cleaning.CUSTOMER_KEY),
            updates.latest_customer_updates,
        )

    @classmethod
    def of_activity(cls, spark: SparkSession, path: str) -> "UpdatedTable":
        """Return the monthly fact table, partitioned so that only updated months are rewritten."""
        table = KeyedTable(
            spark,
            path,
            cleaning.ACTIVITY_KEY,
            partition_by="month_start",
            cluster_by="customer_id",
        )
        return cls(table, updates.latest_activity_updates)

    def load_once(self, cleaned: DataFrame, buckets: int | None = None) -> None:
        """Create the table from the cleaned main export if it does not exist."""
        if not self.table.exists():
            self.table.create(updates.as_initial_version(cleaned), buckets)

    def apply(self, feed: DataFrame) -> list[str]:
        """Upsert raw updates idempotently and return the affected partitions."""
        columns = [name for name in self.table.columns() if name != "action"]
        changes = self._latest_updates(feed).select(*columns)
        return self.table.merge(
            changes, partial(updates.apply_updates, keys=self.table.keys)
        )

    def with_history(self) -> DataFrame:
        """Return the current rows, each with its latest `update_id` and its `action`."""
        return self.table.read().drop("exported_at")

    def cleaned(self) -> DataFrame:
        """Return the current rows with the schema of the cleaned main export."""
        return self.table.read().drop(*updates.VERSION_COLUMNS, "action")


class CleanStore:
    """Manages the `customers` and `activity` tables in a folder. They need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = {
            "customers": UpdatedTable.of_customers(spark, f"{folder}/customers_clean"),
            "activity": UpdatedTable.of_activity(spark, f"{folder}/activity_clean"),
        }
        self._load_note = f"{folder}/_first_load.json"

    def is_loaded(self) -> bool:
        """Return whether the initial `load` has completed."""
        return files.exists(self.spark, self._load_note)

    def load(
        self,
        customers: DataFrame,
        activity: DataFrame,
        raw_count: int,
        buckets: int | None = None,
    ) -> None:
        """Store the cleaned main exports and record how many rows cleaning removed."""
        cleaned = {"customers": customers, "activity": activity}
        map_concurrently(
            self.spark,
            cleaned,
            lambda name: self.tables[name].load_once(cleaned[name], buckets),
        )
        files.write_json(
            self.spark, self._load_note, {"rows_removed": raw_count - self.count_rows()}
        )

    def apply_feeds(self, folder: str) -> None:
        """Merge both update feeds from an input folder."""
        feeds = {
            name: read_input(self.spark, folder, feed) for name, feed in FEEDS.items()
        }
        map_concurrently(
            self.spark, feeds, lambda name: self.tables[name].apply(feeds[name])
        )

    def cleaned(self) -> dict[str, DataFrame]:
        """Return the current rows of both tables, keyed by table name."""
        return {name: table.cleaned() for name, table in self.tables.items()}

    def count_rows(self) -> int:
        """Return the total row count across both tables."""
        return sum(df.count() for df in self.cleaned().values())

    def rows_removed(self) -> int:
        """Return the number of rows that cleaning removed from the main exports."""
        if not self.is_loaded():
            raise FileNotFoundError(
                f"{self._load_note} is missing; run the refresh again"
            )
        return files.read_json(self.spark, self._load_note)["rows_removed"]

    def fingerprint(self) -> str:
        """Return a fingerprint that changes with every merge into either table."""
        return " ".join(stored.table.fingerprint() for stored in self.tables.values())

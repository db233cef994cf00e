"""Storage for the customer master's history, updated incrementally from its update feed."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import history
from holdfast.plans.exports import Exports
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.warehouse import Warehouse

HISTORY = "customer_history"


class HistoryStore:
    """Stores every version, since a late-arriving update can turn a no-op version into a change."""

    def __init__(self, spark: SparkSession, folder: str):
        self.warehouse = Warehouse(spark, folder)
        self._versions = KeyedTable(
            spark, f"{folder}/customer_versions", history.VERSION_KEY
        )

    def load_once(self, exports: Exports) -> None:
        """Create the versions table from the cleaned customer master if it does not exist."""
        if not self._versions.exists():
            self._versions.create(
                history.initial_versions(exports.customers(*history.TRACKED_COLUMNS))
            )

    def apply(self, feed: DataFrame) -> None:
        """Merge a batch of raw updates, which may include late-arriving or duplicate records."""

        def merge_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return history.latest_version_per_export(existing.unionByName(incoming))

        self._versions.merge(history.feed_versions(feed), merge_versions)

    def publish(self) -> DataFrame:
        """Overwrite the history table with recomputed validity periods and return it."""
        return self.warehouse.write(HISTORY, history.periods(self._versions.read()))

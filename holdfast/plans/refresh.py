"""Monthly refresh: apply both update feeds and rescore active accounts."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import features, risk
from holdfast.plans.clean_store import FEEDS, CleanStore
from holdfast.plans.exports import Exports
from holdfast.plans.publish import FEATURES, RISK_SCORES
from holdfast.sources.inputs import fingerprint
from holdfast.sources.warehouse import Warehouse

PREVIOUS_SCORES = "previous_risk_scores"


class MonthlyRefresh:
    """Maintains a folder's cleaned tables and the features and risk scores derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, folder)
        self.store = CleanStore(spark, folder)

    def load_once(self, exports: Exports) -> None:
        """Load and score the main exports, skipping any steps that have already completed."""
        if not self.store.is_loaded():
            exports = exports.bucketed()
            cleaned = exports.customers(), exports.activity()
            self.store.load(*cleaned, exports.count_raw_rows(), exports.buckets.count)
        if not self.warehouse.is_finished(RISK_SCORES):
            self._score()

    def run(self, feed_folder: str) -> DataFrame:
        """Apply both feeds, overwrite features and scores, and return band transitions per account.

        The previous scores are snapshotted with the feed files' fingerprint, making the refresh
        idempotent: rerunning an interrupted or completed one gives the same tables and transitions.
        """
        feed_fingerprint = fingerprint(self.spark, feed_folder, FEEDS.values())
        if not self.warehouse.is_finished(PREVIOUS_SCORES, feed_fingerprint):
            previous_scores = self.warehouse.read(RISK_SCORES).select(
                "customer_id", "risk_score", "risk_band"
            )
            self.warehouse.write(
                PREVIOUS_SCORES, previous_scores, stamp=feed_fingerprint
            )
        self.store.apply_feeds(feed_folder)
        return risk.band_transitions(
            self.warehouse.read(PREVIOUS_SCORES), self._score()
        )

    def _score(self) -> DataFrame:
        accounts = self.warehouse.write(
            FEATURES, features.customer_features(**self.store.cleaned())
        )
        return self.warehouse.write(RISK_SCORES, risk.risk_scores(accounts))

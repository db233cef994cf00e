"""Month-end close: publish all tables atomically as a single release."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import cleaning, reconcile
from holdfast.operators.frames import union_with_label
from holdfast.plans.clean_store import FEEDS, CleanStore
from holdfast.plans.concurrency import map_concurrently
from holdfast.plans.exports import Exports, StoredFolder
from holdfast.plans.publish import ACTIVITY, FEATURES, AnalysisRun
from holdfast.plans.reporting import log
from holdfast.sources.buckets import Buckets
from holdfast.sources.inputs import fingerprint
from holdfast.sources.versions import VersionStore
from holdfast.sources.warehouse import Warehouse

# Values that differ by no more than this are treated as unchanged.
CHANGE_TOLERANCE = 0.005


class ReleaseStore:
    """Stores the cleaned tables in a folder, with a subfolder for each release built from them.

    A release is committed only after its last table is written. Committed releases are immutable.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._store = CleanStore(spark, folder)
        self._register = VersionStore(spark, f"{folder}/releases")

    def count(self) -> int:
        """Return the current release number, or 0 if there is none."""
        return self._register.number()

    def tables(self, version: int | None = None) -> Warehouse:
        """Return the warehouse for a release, defaulting to the current one."""
        release = self._register.current()["releases"][(version or 0) - 1]
        return Warehouse(self.spark, f"{self._register.folder}/{release['name']}")

    def start_once(self, exports: Exports) -> None:
        """Load the main exports and publish them as release 1, skipping completed steps."""
        if not self._store.is_loaded():
            exports = exports.bucketed()
            cleaned = exports.customers(), exports.activity()
            self._store.load(*cleaned, exports.count_raw_rows(), exports.buckets.count)
        if not self.count():
            self._publish([], feeds="")

    def close_month(self, feed_folder: str) -> DataFrame:
        """Apply both feeds, publish the next release, and return change counts per table.

        Rerunning with the same feed files completes an interrupted release without duplicating it.
        """
        feed_fingerprint = fingerprint(self.spark, feed_folder, FEEDS.values())
        previous_releases = self._register.current()["releases"]
        if previous_releases[-1]["feeds"] != feed_fingerprint:
            self._store.apply_feeds(feed_folder)
            self._publish(previous_releases, feed_fingerprint)
        return self.changes(self.count() - 1, self.count())

    def changes(self, old_version: int, new_version: int) -> DataFrame:
        """Diff two releases, counting rows and added, removed and changed keys per table."""
        old = self.tables(old_version)
        new = self.tables(new_version)
        buckets = new.buckets(ACTIVITY) or Buckets.for_rows(
            self.spark, new.read(ACTIVITY).count()
        )

        def diff_table(name: str) -> DataFrame:
            if name not in (ACTIVITY, FEATURES):
                old_df, new_df = old.read(name), new.read(name)
                return reconcile.count_changes(
                    old_df, new_df, new_df.columns[:1], CHANGE_TOLERANCE
                )
            old_df = old.read_bucketed(name, buckets)
            new_df = new.read_bucketed(name, buckets)
            keys = cleaning.ACTIVITY_KEY if name == ACTIVITY else cleaning.CUSTOMER_KEY
            return reconcile.count_changes(
                old_df, new_df, keys, CHANGE_TOLERANCE, buckets.key
            )

        table_names = self._register.current()["releases"][new_version - 1]["tables"]
        return union_with_label(
            map_concurrently(self.spark, table_names, diff_table), "table_name"
        )

    def _publish(self, previous_releases: list[dict], feeds: str) -> None:
        version = len(previous_releases) + 1
        name = f"{version:04}-{hashlib.sha256(feeds.encode()).hexdigest()[:8]}"
        self._register.claim()
        log.info("release %d: writing %s/%s", version, self._register.folder, name)
        warehouse = Warehouse(self.spark, f"{self._register.folder}/{name}")
        manifest = AnalysisRun(
            Exports(self.spark, StoredFolder(self.folder)), warehouse
        ).run()
        tables = [row.table_name for row in manifest.collect()]
        self._register.commit(
            {
                "releases": [
                    *previous_releases,
                    {"name": name, "feeds": feeds, "tables": tables},
                ]
            }
        )
        log.info("release %d is current", version)

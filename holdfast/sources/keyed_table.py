"""A Parquet table that supports batch upserts by key."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.joins import fits_broadcast, join_large, sift
from holdfast.session import get_shuffle_partitions
from holdfast.sources.buckets import Buckets
from holdfast.sources.scratch import checkpoint
from holdfast.sources.versions import VersionStore

BUCKET_COLUMN = "key_bucket"
# Number of delta parts (one per batch) that triggers compaction into a single part. The affected
# base partitions are rewritten only once the deltas reach COMPACTION_RATIO of their row count.
MOST_BATCHES = 16
COMPACTION_RATIO = 0.25

_SETTLED = "settled"
_ADDED = "added"
_CHANGED = "changed"
_AGE_COLUMN = "_age"

Resolver = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """A merge-on-read table: batches write deltas, and reads return the latest row per key.

    `partition_by` is a low-cardinality key column, such as a month. If omitted, rows are hash
    partitioned, with the bucket count defaulting to the creating session's shuffle partitions.
    Each batch reads only the partitions it affects and commits atomically.

    `cluster_by` is another key column. If set, each file in a partition holds one of its buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: str = BUCKET_COLUMN,
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.partition_by = partition_by
        self.cluster_by = cluster_by
        self.versions = VersionStore(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.number() > 0

    def create(self, rows: DataFrame, buckets: int | None = None) -> None:
        """Create the table from its initial rows. Raise if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self.versions.folder} is in use and is left alone")
        buckets = buckets or get_shuffle_partitions(self.spark)
        bucketed_df = self._placed(rows, buckets)
        manifest = {"schema": bucketed_df.schema.jsonValue(), "buckets": buckets}
        self._commit(manifest, [self._settle(manifest, bucketed_df)])

    def columns(self) -> list[str]:
        """Return the column names, excluding the internal bucket column."""
        schema = StructType.fromJson(self.versions.current()["schema"])
        return [name for name in schema.names if name != BUCKET_COLUMN]

    def clustering(self) -> Buckets | None:
        """Return the bucket spec for `cluster_by`, or None if the table is not clustered."""
        if not self.cluster_by:
            return None
        return Buckets(self.versions.current()["buckets"], self.cluster_by)

    def fingerprint(self) -> str:
        """Return an identifier unique to this table and its current version."""
        return self.versions.current()["parts"][-1]["name"]

    def is_in(self, partitions: Sequence[str]) -> Column:
        """Build a filter matching the partitions returned by `merge` or `insert`."""
        return self._is_in(self.versions.current(), partitions)

    def read(
        self, partitions: Sequence[str] | None = None, without: Sequence[str] = ()
    ) -> DataFrame:
        """Read the current rows of `partitions` (default: all), dropping the `without` columns."""
        return self._current(self.versions.current(), partitions, without).drop(
            BUCKET_COLUMN
        )

    def merge(self, changes_df: DataFrame, resolve: Resolver) -> list[str]:
        """Upsert a batch of changes and return the affected partitions.

        `resolve(current_df, changes_df)` receives the existing rows for the changed keys and
        returns the new row for every changed key. Replays are safe if `resolve` is idempotent.
        """
        return self._apply(changes_df, resolve, _CHANGED)

    def insert(self, rows: DataFrame) -> list[str]:
        """Insert one row per new key and return the partitions of all input rows."""

        def filter_new_keys(current_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return join_large(incoming_df, current_df, self.keys, "left_anti")

        return self._apply(rows.dropDuplicates(self.keys), filter_new_keys, _ADDED)

    def _apply(self, changes_df: DataFrame, resolve: Resolver, kind: str) -> list[str]:
        manifest = self.versions.current()
        changes_df = checkpoint(changes_df)
        # Cast to string because PySpark cannot pass a date with a mistyped year such as 0224.
        partition_col = F.col(self.partition_by).cast("string")
        affected_df = (
            self._placed(changes_df, manifest["buckets"])
            .select(partition_col)
            .distinct()
        )
        partitions = sorted(row[0] for row in affected_df.collect())
        if not partitions:
            return []

        changed_keys = changes_df.select(*self.keys)
        stored_df = self._load(manifest, manifest["parts"], partitions).drop(
            BUCKET_COLUMN
        )
        if fits_broadcast(changed_keys):
            matched_df = stored_df.join(F.broadcast(changed_keys), self.keys, "semi")
        else:
            candidates_df, _ = sift(stored_df, changed_keys)
            matched_df = join_large(candidates_df, changed_keys, self.keys, "semi")
        delta_df = self._placed(
            resolve(self._latest(matched_df), changes_df), manifest["buckets"]
        )
        parts = [*manifest["parts"], self._append(delta_df, kind, partitions)]
        self._commit(manifest, parts)
        if sum(part["kind"] != _SETTLED for part in parts) >= MOST_BATCHES:
            self._commit(manifest, self._compacted(manifest | {"parts": parts}))
        return partitions

    def _compacted(self, manifest: dict) -> list[dict]:
        """Compact the deltas and return the new parts. Unchanged partitions are not rewritten."""
        base_parts = [part for part in manifest["parts"] if part["kind"] == _SETTLED]
        delta_parts = manifest["parts"][len(base_parts) :]
        affected = sorted({name for part in delta_parts for name in part["partitions"]})
        delta_df = self._load(manifest, delta_parts)
        if all(part["kind"] == _ADDED for part in delta_parts):
            return [*base_parts, self._settle(manifest, delta_df.drop(_AGE_COLUMN))]
        if (
            delta_df.count()
            < COMPACTION_RATIO * self._load(manifest, base_parts, affected).count()
        ):
            return [
                *base_parts,
                self._append(self._latest(delta_df), _CHANGED, affected),
            ]

        def get_unaffected(part: dict) -> list[str]:
            return sorted(set(part["partitions"]) - set(affected))

        retained = [
            part | {"partitions": get_unaffected(part)}
            for part in base_parts
            if get_unaffected(part)
        ]
        return [*retained, self._settle(manifest, self._current(manifest, affected))]

    def _append(self, rows: DataFrame, kind: str, partitions: list[str]) -> dict:
        """Write an unpartitioned delta part, sorted by the partition column for data skipping."""
        part = self.versions.write_part(
            rows.sortWithinPartitions(self.partition_by).write
        )
        return part | {"kind": kind, "partitions": partitions}

    def _settle(self, manifest: dict, rows: DataFrame) -> dict:
        if self.cluster_by:
            shuffled_df = rows.repartition(manifest["buckets"], self.cluster_by)
        else:
            shuffled_df = rows.hint("rebalance", self.partition_by)
        writer = shuffled_df.write.option("compression", "zstd").partitionBy(
            self.partition_by
        )
        part = self.versions.write_part(writer)
        partitions = {
            path.partition("/")[0].partition("=")[2] for path in part["files"]
        }
        return part | {"kind": _SETTLED, "partitions": sorted(partitions)}

    def _commit(self, manifest: dict, parts: list[dict]) -> None:
        self.versions.commit(
            manifest | {"parts": parts}, [part["name"] for part in parts]
        )

    def _current(
        self,
        manifest: dict,
        partitions: Sequence[str] | None,
        without: Sequence[str] = (),
    ) -> DataFrame:
        upsert_parts = [part for part in manifest["parts"] if part["kind"] == _CHANGED]
        other_parts = [part for part in manifest["parts"] if part["kind"] != _CHANGED]
        base_df = self._load(manifest, other_parts, partitions).drop(
            _AGE_COLUMN, *without
        )
        if not upsert_parts:
            return base_df
        changes_df = self._load(manifest, upsert_parts, partitions).drop(*without)
        shuffled_df = self._latest(changes_df)
        changed_keys = changes_df.select(*self.keys)
        if fits_broadcast(changed_keys):
            unshuffled_df = base_df.join(F.broadcast(changed_keys), self.keys, "anti")
        else:
            candidates_df, unshuffled_df = sift(base_df, changed_keys)
            shuffled_df = shuffled_df.unionByName(
                join_large(candidates_df, changed_keys, self.keys, "anti")
            )
        if self.cluster_by:
            shuffled_df = shuffled_df.repartition(manifest["buckets"], self.cluster_by)
        return shuffled_df.unionByName(unshuffled_df)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_row = F.min_by(
            F.struct(*df.drop(_AGE_COLUMN).columns), _AGE_COLUMN
        ).alias("row")
        return df.groupBy(*self.keys).agg(latest_row).select("row.*")

    def _load(
        self, manifest: dict, parts: list[dict], partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Union the parts, tagging each row with its part's `_age` (0 for the last, newest part)."""
        schema = StructType.fromJson(manifest["schema"])
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        dfs = [
            self.spark.range(0)
            .select(*null_columns, F.lit(0).alias(_AGE_COLUMN))
            .limit(0)
        ]
        for age, part in enumerate(reversed(parts)):
            stored = part["partitions"]
            if selected := (
                stored if partitions is None else sorted(set(stored) & set(partitions))
            ):
                df = self.spark.read.schema(schema).parquet(self.versions.locate(part))
                dfs.append(
                    df.filter(self._is_in(manifest, selected)).withColumn(
                        _AGE_COLUMN, F.lit(age)
                    )
                )
        return reduce(lambda left, right: left.unionByName(right), dfs)

    def _is_in(self, manifest: dict, partitions: Sequence[str]) -> Column:
        dtype = StructType.fromJson(manifest["schema"])[
            self.partition_by
        ].dataType.simpleString()
        values = ", ".join(f"CAST('{name}' AS {dtype})" for name in partitions)
        return F.expr(f"{self.partition_by} IN ({values})" if partitions else "false")

    def _placed(self, rows: DataFrame, buckets: int) -> DataFrame:
        if self.partition_by != BUCKET_COLUMN:
            return rows
        return rows.withColumn(
            BUCKET_COLUMN, F.pmod(F.xxhash64(*self.keys), F.lit(buckets))
        )

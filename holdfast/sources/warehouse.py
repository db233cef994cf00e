"""A directory of published tables, each of which is replaced atomically."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.text import quoted
from holdfast.sources.buckets import Buckets, BucketWriter
from holdfast.sources.csv_text import CSV_OPTIONS
from holdfast.sources.scratch import create_scratch_dir
from holdfast.sources.versions import CorruptTableError, VersionStore

FORMATS = {"parquet": {"compression": "zstd"}, "csv": CSV_OPTIONS}


class Warehouse:
    """Writes named tables under one directory and reads them back with their original schemas.

    A table's manifest records its schema, its data files and a caller-defined lineage `stamp`
    identifying its inputs. Readers see the previous version until a new one is committed.
    """

    def __init__(
        self, spark: SparkSession, root_dir: str, file_format: str = "parquet"
    ):
        if file_format not in FORMATS:
            raise ValueError(f"the format must be one of {', '.join(FORMATS)}")
        self.spark = spark
        self.folder = root_dir
        self.file_format = file_format
        self._tables: dict[str, VersionStore] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse in shared scratch space that is removed when the application exits."""
        return cls(spark, create_scratch_dir(spark, "tables"))

    def path(self, name: str) -> str:
        """Return the directory containing the table's current data files."""
        return self._versions(name).locate(self._versions(name).current())

    def write(
        self,
        name: str,
        frame: DataFrame,
        partition_by: Sequence[str] = (),
        stamp: str = "",
        rebalance: bool = True,
    ) -> DataFrame:
        """Create or replace a table and read it back. `frame` may read from the same table.

        If `rebalance` is False, rows are not shuffled and each task writes one file per partition.
        """
        if partition_by and rebalance:
            # Rebalancing splits skewed partitions across tasks and coalesces small ones.
            frame = frame.hint("rebalance", *partition_by)
        writer = frame.write.format(self.file_format).options(
            **FORMATS[self.file_format]
        )
        part = self._versions(name).write_part(writer.partitionBy(*partition_by))
        manifest = {
            "format": self.file_format,
            "schema": frame.schema.jsonValue(),
            "stamp": stamp,
        }
        self._versions(name).commit(manifest | part, [part["name"]])
        return self._load(name, manifest | part)

    def read(self, name: str) -> DataFrame:
        """Read a table with its original column order and types. Raise if it is corrupt."""
        return self._load(name, self._versions(name).current())

    def write_bucketed(
        self,
        name: str,
        frame: DataFrame,
        buckets: Buckets,
        partition_by: Sequence[str],
        stamp: str = "",
        stats: Mapping[str, int] | None = None,
    ) -> None:
        """Write a partitioned table in which each file holds one bucket. Assumes no hot keys.

        Input with matching bucketing is not shuffled. `stats` are saved in the manifest as `notes`.
        """
        if buckets.count > 1:
            frame = frame.repartition(buckets.count, buckets.key)
        writer = frame.write.format(self.file_format).options(
            **FORMATS[self.file_format]
        )
        bucket_writer = BucketWriter(
            self.spark, writer.partitionBy(*partition_by), buckets
        )
        part = self._versions(name).write_part(bucket_writer)
        manifest = {
            "format": self.file_format,
            "schema": frame.schema.jsonValue(),
            "stamp": stamp,
        }
        manifest |= {"buckets": asdict(buckets), "notes": dict(stats or {})}
        self._versions(name).commit(manifest | part, [part["name"]])

    def notes(self, name: str) -> dict[str, int]:
        """Return the statistics recorded with the table's current version, if any."""
        return self._versions(name).current().get("notes", {})

    def buckets(self, name: str) -> Buckets | None:
        """Return the table's bucket spec, or None if it does not support bucketed reads."""
        return _get_buckets(self._versions(name).current())

    def read_bucketed(
        self, name: str, buckets: Buckets | None = None, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Read a table with its bucketing preserved, for joins or aggregations on the bucket key.

        If `buckets` differs from the stored spec, the selected columns are rebucketed first.
        """
        versions = self._versions(name)
        manifest = versions.current()
        stored_spec = _get_buckets(manifest)
        if stored_spec and buckets in (None, stored_spec):
            schema = StructType.fromJson(manifest["schema"])
            return stored_spec.read(
                self.spark, versions.locate(manifest), schema
            ).select(*columns)
        df = self._load(name, manifest).select(*columns)
        return buckets.regroup(df) if buckets else df

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self._versions(name).number() > 0

    def is_finished(self, name: str, stamp: str | None = None) -> bool:
        """Return whether the table is committed, is intact and matches `stamp`, if given."""
        try:
            manifest = self._versions(name).current()
            self._versions(name).locate(manifest)
        except (FileNotFoundError, CorruptTableError):
            return False
        return stamp in (None, manifest["stamp"])

    def _versions(self, name: str) -> VersionStore:
        return self._tables.setdefault(
            name, VersionStore(self.spark, f"{self.folder}/{name}")
        )

    def _load(self, name: str, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        reader = self.spark.read.format(manifest["format"]).options(
            **FORMATS[manifest["format"]]
        )
        df = reader.schema(schema).load(self._versions(name).locate(manifest))
        return df.selectExpr(*map(quoted, schema.names))


def _get_buckets(manifest: Mapping) -> Buckets | None:
    """Return the bucket spec, if any. CSV is excluded because every step would reparse it."""
    is_bucketed = "buckets" in manifest and manifest["format"] == "parquet"
    return Buckets(**manifest["buckets"]) if is_bucketed else None


def store(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialise a DataFrame as Parquet so later steps benefit from column pruning."""
    path = f"{create_scratch_dir(frame.sparkSession, 'table')}/rows"
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def store_with_metrics(
    frame: DataFrame, metrics: Mapping[str, Column], columns: Sequence[str] = ("*",)
) -> tuple[DataFrame, dict]:
    """Materialise the selected columns and compute aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = frame.observe(
        observation, *[expr.alias(name) for name, expr in metrics.items()]
    )
    stored_df = store(observed_df.select(*columns))
    metric_values = observation.get
    return stored_df, {name: metric_values[name] for name in metrics}

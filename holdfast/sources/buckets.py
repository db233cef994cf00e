"""Hash-bucketed tables, which Spark can join and group by key without a shuffle."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.text import quoted
from holdfast.sources import files
from holdfast.sources.scratch import create_scratch_dir

# Each bucket is processed by a single task.
FEWEST_BUCKET_ROWS = 50_000
MOST_BUCKET_ROWS = 1_000_000
OVERSIZED_BUCKET_ROWS = 3 * MOST_BUCKET_ROWS
MAX_FILES_PER_BUCKET = 64
# Control characters used as the field delimiter and null marker in packed rows.
_SEPARATOR, _NO_VALUE = "\x1f", "\x1e"


@dataclass(frozen=True)
class Buckets:
    """A hash bucketing spec for a key. Tables stored with the same `count` are co-partitioned."""

    count: int
    key: str = "customer_id"

    @classmethod
    def for_rows(cls, spark: SparkSession, row_count: int) -> "Buckets":
        """Size buckets for `row_count`, using a power of two so smaller counts divide larger ones."""
        parallelism = min(
            spark.sparkContext.defaultParallelism, row_count // FEWEST_BUCKET_ROWS
        )
        return cls(
            2 ** math.ceil(math.log2(max(1, parallelism, row_count / MOST_BUCKET_ROWS)))
        )

    def can_hold(self, stored_df: DataFrame) -> bool:
        """Return whether all buckets fit the row limit, which hot keys (even null) can exceed."""
        bucket_sizes = stored_df.groupBy(self._number()).count()
        return (
            bucket_sizes.agg(F.max("count")).first()[0] or 0
        ) <= OVERSIZED_BUCKET_ROWS

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame as one file per bucket. Assumes there are no hot keys."""
        return self._write(df.repartition(self.count, self.key))

    def store_texts(self, df: DataFrame) -> DataFrame:
        """Like `store` for string columns, but pack each row into one string for the shuffle.

        Each string takes at least sixteen bytes in a shuffle, however short it is. Rows that would
        not round-trip through the delimited string are shuffled as arrays instead.
        """
        column_names = [name for name in df.columns if name != self.key]
        string_cols = [F.col(quoted(name)) for name in column_names]
        concatenated = F.concat_ws(" ", *string_cols)
        has_reserved_chars = concatenated.contains(_SEPARATOR) | concatenated.contains(
            _NO_VALUE
        )
        is_packable = F.is_valid_utf8(concatenated) & ~has_reserved_chars
        packed_row = F.concat_ws(
            _SEPARATOR, *[F.coalesce(col, F.lit(_NO_VALUE)) for col in string_cols]
        )
        packed_df = df.select(
            self.key,
            F.when(is_packable, packed_row).alias("_line"),
            F.when(~is_packable, F.array(*string_cols)).alias("_values"),
        )
        shuffled_df = packed_df.repartition(self.count, self.key)
        parts, values = F.col("_parts"), F.col("_values")
        unpacked_cols = [
            F.coalesce(values[i], F.nullif(parts[i], F.lit(_NO_VALUE))).alias(name)
            for i, name in enumerate(column_names)
        ]
        unpacked_df = shuffled_df.withColumn(
            "_parts", F.split("_line", _SEPARATOR)
        ).select(self.key, *unpacked_cols)
        return self._write(unpacked_df.select(*map(quoted, df.columns)))

    def regroup(
        self, stored_df: DataFrame, clustered_in: "Buckets | None" = None
    ) -> DataFrame:
        """Rebucket a stored table, skipping the shuffle if each of its files spans few buckets.

        Checking this takes an extra scan, unless `clustered_in` already matches this spec.
        """
        if clustered_in != self:
            output_file_count = (
                stored_df.select(F.spark_partition_id(), self._number())
                .distinct()
                .count()
            )
            if output_file_count > MAX_FILES_PER_BUCKET * self.count:
                return self.store(stored_df)
        return self._write(stored_df)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read in place the Parquet files that a `BucketWriter` saved with this bucketing spec."""
        # Partitions are not declared, so Spark discovers them from the folders, not the catalog.
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE EXTERNAL TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({quoted(self.key)}) INTO {self.count} BUCKETS LOCATION :path",
                {"path": files.qualify_path(spark, path)},
            )
            return spark.table(table_name).selectExpr(*map(quoted, schema.names))

    def _number(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.count))

    def _write(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        path = f"{create_scratch_dir(spark, 'buckets')}/rows"
        writer = df.write.format("parquet").bucketBy(self.count, self.key)
        with _temporary_catalog_table(spark) as table_name:
            writer.saveAsTable(table_name, path=path, compression="zstd")
            return spark.table(table_name)


@dataclass(frozen=True)
class BucketWriter:
    """A writer adapter for bucketed output, which `DataFrameWriter.save` does not support."""

    spark: SparkSession
    writer: DataFrameWriter
    buckets: Buckets

    def save(self, path: str) -> None:
        """Write a new folder of regular data files, each with its bucket ID in the file name."""
        writer = self.writer.bucketBy(self.buckets.count, self.buckets.key)
        with _temporary_catalog_table(self.spark) as table_name:
            writer.saveAsTable(table_name, path=files.qualify_path(self.spark, path))


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Spark only buckets catalog tables. The files and DataFrames remain valid after the drop.
    Use absolute paths, as relative ones are resolved against the catalog's directory.
    """
    table_name = f"holdfast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

"""Read input tables, each stored as a `<table>.parquet` or `<table>.csv` file or folder."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.session import SPLIT_BYTES, tune_task_sizes, ensure_min_shuffle_partitions
from holdfast.sources import csv_text, files
from holdfast.sources.schemas import (
    ACTIVITY_COLUMNS,
    ACTIVITY_EXPORT,
    CUSTOMER_COLUMNS,
    CUSTOMER_EXPORT,
    SCHEMAS,
)

_REQUIRED_COLUMNS = {
    CUSTOMER_EXPORT: CUSTOMER_COLUMNS,
    ACTIVITY_EXPORT: ACTIVITY_COLUMNS,
}
_CSV_BYTES_PER_PARQUET_BYTE = 8
# Sorting more rows than this in one task takes nearly a gigabyte, which justifies a shuffle.
CROWDED_TASK_ROWS = 2_500_000
SPREAD_TASK_ROWS = 500_000
# Spark's default shuffle bypass-merge threshold. Above it, rows are first sorted in memory.
STREAMED_PARTITIONS = 200
# Shuffle adjacent rows in chunks to preserve compression and keep nearby duplicates co-located.
RUN_ROWS = 4096


def locate(spark: SparkSession, folder: str, table: str) -> str:
    """Return the path of an input table, raising `FileNotFoundError` if it is missing."""
    candidates = [f"{folder}/{table}.parquet", f"{folder}/{table}.csv"]
    for path in candidates:
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"input missing: expected {' or '.join(candidates)}")


def read_input(
    spark: SparkSession, folder: str, table: str, single_line: bool = False
) -> DataFrame:
    """Read an input table with its declared schema; types are never inferred from values."""
    path = locate(spark, folder, table)
    if table in SCHEMAS:
        tune_task_sizes(spark, _estimate_table_bytes(spark, path))
    if path.endswith(".csv") and table in _REQUIRED_COLUMNS:
        return _read_csv_export(spark, path, table, single_line)
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    if path.endswith(".csv"):
        return reader.options(**csv_text.CSV_OPTIONS).csv(path)
    return reader.parquet(path)


def spread(rows: DataFrame, folder: str, table: str) -> DataFrame:
    """Repartition a freshly read input table if a partition is too large to sort or hash.

    Spark cannot split a Parquet row group or a multi-line CSV file, and it packs small files into
    partitions by byte size. If either produces an oversized partition, rows are repartitioned by
    position, which avoids skew from hot keys. The partition count for downstream shuffles is also
    raised to suit the row count.
    """
    spark = rows.sparkSession
    if _estimate_table_bytes(spark, locate(spark, folder, table)) <= SPLIT_BYTES:
        return rows
    partition_sizes = rows.groupBy(F.spark_partition_id()).count()
    max_partition_rows, total_rows = partition_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    num_partitions = math.ceil((total_rows or 0) / SPREAD_TASK_ROWS)
    ensure_min_shuffle_partitions(spark, num_partitions)
    if (max_partition_rows or 0) <= CROWDED_TASK_ROWS:
        return rows
    if total_rows / STREAMED_PARTITIONS <= CROWDED_TASK_ROWS:
        num_partitions = min(num_partitions, STREAMED_PARTITIONS)
    chunk_id = F.expr(f"monotonically_increasing_id() DIV {RUN_ROWS}")
    return rows.repartition(num_partitions, chunk_id)


def read_repartitioned(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table and repartition it if needed (see `spread`)."""
    return spread(read_input(spark, folder, table), folder, table)


def _estimate_table_bytes(spark: SparkSession, path: str) -> int:
    """Estimate the table's size as Parquet, counting gzipped files at their on-disk size."""
    gzip_bytes = files.total_bytes(spark, f"{path}/*.gz")
    return gzip_bytes + _estimate_parquet_bytes(
        path, files.total_bytes(spark, path) - gzip_bytes
    )


def _estimate_parquet_bytes(path: str, size: int) -> int:
    return size // _CSV_BYTES_PER_PARQUET_BYTE if path.endswith(".csv") else size


def _read_csv_export(
    spark: SparkSession, path: str, table: str, single_line: bool
) -> DataFrame:
    """Read a CSV export, requiring all business columns. Helper columns are optional."""
    header = csv_text.read_header(spark, path) or SCHEMAS[table].names
    missing_columns = [name for name in _REQUIRED_COLUMNS[table] if name not in header]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return csv_text.read_text_table(spark, path, header, single_line)


def fingerprint(spark: SparkSession, folder: str, tables: Iterable[str]) -> str:
    """Return a fingerprint that changes when an input file is added, removed or rewritten."""
    paths = [locate(spark, folder, table) for table in tables]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]

"""Read and write CSV files as string columns, preserving every value exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import rows_per_file
from holdfast.sources.schemas import text_schema

# RFC 4180: quotes are doubled, backslashes are ordinary characters, values may span lines.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}
# Files without multi-line values are splittable. In this mode, a malformed record fails the read.
_SINGLE_LINE_OPTIONS = {"multiLine": "false", "mode": "FAILFAST"}
_COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or folder, reading only the header line."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def read_text_table(
    spark: SparkSession, path: str, columns: Sequence[str], single_line: bool = False
) -> DataFrame:
    """Read a CSV file or folder as strings, failing if a header does not match `columns`.

    Each file is read by one task, unless `single_line` declares that no value spans lines. Spark
    only detects a violation of this if all columns are read.
    """
    options = CSV_OPTIONS | (_SINGLE_LINE_OPTIONS if single_line else {})
    return spark.read.schema(text_schema(columns)).options(**options).csv(path)


def write_text_table(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a new folder of CSV files with headers, gzipped if `compressed` is set.

    Rows per file are capped because a multi-line CSV file cannot be split across tasks.
    """
    options = CSV_OPTIONS | (_COMPRESSION_OPTIONS if compressed else {})
    df.write.options(**options, maxRecordsPerFile=rows_per_file(df)).csv(path)

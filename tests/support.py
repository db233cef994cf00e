"""Helpers for building input tables and comparing results against DuckDB."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.queries import catalog
from holdfast.sources.schemas import SCHEMAS

ARROW_SCHEMAS = {
    **{table: to_arrow_schema(schema) for table, schema in SCHEMAS.items()},
    "orders": pa.schema(
        {
            "o_orderkey": pa.int64(),
            "o_custkey": pa.int64(),
            "o_totalprice": pa.float64(),
            "o_orderdate": pa.timestamp("us"),
        }
    ),
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table_name])


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for table_name in ARROW_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def expected_rows(
    query_name: str, folder: str, overrides: Mapping[str, str] | None = None
) -> list[dict]:
    """Run the named reference query in DuckDB and return its rows."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table_name in ARROW_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        result = connection.sql(catalog.expected_sql(query_name, overrides))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, converting timezone-aware timestamps to naive UTC."""

    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    rows = df.toArrow().to_pylist()
    return [{name: to_naive_utc(value) for name, value in row.items()} for row in rows]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted in column order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        # Scores are rounded to nine decimal places; summation order can change the last digit.
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return actual == expected


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that column names, column order and values match, ignoring row order."""
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> str:
        return str([value for name, value in row.items() if name not in float_columns])

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def month(year_month: str) -> date:
    """Parse a `yyyy-MM` string as the first day of that month."""
    return date.fromisoformat(f"{year_month}-01")


def get_data_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Map each data file under `folder` to its modification time in nanoseconds."""
    return {str(file): file.stat().st_mtime_ns for file in Path(folder).rglob("part-*")}

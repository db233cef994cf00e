"""DataFrame reshaping helpers shared across reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from holdfast.functions.measures import as_column, null_to_zero, percent


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimiser knows its size."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column | str]]) -> Column:
    """Return a generator column that explodes each input row into one row per record."""
    structs = [
        F.named_struct(
            *[arg for name, value in record.items() for arg in (F.lit(name), value)]
        )
        for record in records
    ]
    return F.inline(F.array(*structs))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that holds each one's mapping key."""
    return union_by_name(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each DataFrame in a single aggregation."""
    labelled_df = union_with_label(
        {name: df.select() for name, df in dfs.items()}, "frame"
    )
    counts = labelled_df.agg(*[F.count_if(F.col("frame") == name) for name in dfs])
    return dict(zip(dfs, counts.first()))


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row. Empty inputs yield nulls."""
    union_df = union_by_name(summaries)
    return union_df.agg(
        *alias_columns(
            {name: F.first(name, ignorenulls=True) for name in union_df.columns}
        )
    )


def reindex(df: DataFrame, index_df: DataFrame, zero: Sequence[str] = ()) -> DataFrame:
    """Left join `df` onto the keys of `index_df`, filling nulls in the `zero` columns with 0."""
    join_keys = [name for name in index_df.columns if name in df.columns]
    return index_df.join(df, join_keys, "left").withColumns(
        {name: null_to_zero(name) for name in zero}
    )


def with_shares(
    df: DataFrame, shares: Mapping[str, str], within: str | None = None
) -> DataFrame:
    """Add percent-of-total columns. `shares` maps output names to source columns.

    Totals are aggregated separately and joined back, so this scales to any number of rows.
    """
    totals = F.struct(
        *alias_columns({share: F.sum(column) for share, column in shares.items()})
    )
    if within is None:
        df = df.withColumn("_totals", df.agg(totals).scalar())
    else:
        df = df.join(df.groupBy(within).agg(totals.alias("_totals")), within)
    share_exprs = {
        share: percent(column, f"_totals.{share}") for share, column in shares.items()
    }
    return df.withColumns(share_exprs).drop("_totals")


def fill_missing_periods(
    df: DataFrame, period_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Fill gaps in a series of integer periods with zero-valued rows.

    Each group spans from its own first period to the last period of the whole table. The input is
    expected to be aggregated by calendar period and therefore small.
    """
    next_period = F.lead(period_col).over(
        Window.partitionBy(*within).orderBy(period_col)
    )
    end_period = F.coalesce(
        next_period - 1, F.max(period_col).over(Window.partitionBy())
    )
    exploded_df = df.withColumn("_until", end_period).select(
        "*", F.explode(F.sequence(period_col, "_until")).alias("_period")
    )
    is_original = F.col("_period") == F.col(period_col)
    value_cols = [
        name for name in df.columns if name != period_col and name not in within
    ]
    return exploded_df.select(
        *within,
        F.col("_period").alias(period_col),
        *alias_columns(
            {name: F.when(is_original, F.col(name)).otherwise(0) for name in value_cols}
        ),
    )


def round_numeric(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Round numeric columns for display, leaving other columns unchanged."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.withColumns({name: F.round(name, decimals) for name in numeric_cols})

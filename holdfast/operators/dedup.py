"""Deterministic deduplication by key, using a total order that is independent of input order.

Rows are selected with an aggregate rather than a window. Partial aggregation reduces each key to
one candidate per task before the shuffle, so heavily duplicated keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.text import quoted

DUPLICATE_COUNT_COLUMN = "_copies"

# This byte never occurs in UTF-8, so it sorts after every valid string.
_MAX_STRING_SENTINEL = "CAST(X'FF' AS STRING)"


def deduplicate_by_min_text(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the lexicographically smallest row per key. All non-key columns must be strings.

    Columns are compared left to right by code point, nulls last. The added `_copies` column
    holds the number of input rows for the key.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    sort_exprs = [
        f"coalesce({name}, {_MAX_STRING_SENTINEL}) AS {name}" for name in value_cols
    ]
    # Unpacking within the aggregate keeps the next stage's generated code small enough for the JIT.
    agg_exprs = [
        F.expr(
            f"IF(min(_row).{name} = {_MAX_STRING_SENTINEL}, NULL, min(_row).{name}) AS {name}"
        )
        for name in value_cols
    ]
    return (
        df.selectExpr(*map(quoted, keys), f"struct({', '.join(sort_exprs)}) AS _row")
        .groupBy(*keys)
        .agg(*agg_exprs, F.count("*").alias(DUPLICATE_COUNT_COLUMN))
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key, ordered by `version_cols`. Null versions sort as oldest."""
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*version_cols, *value_cols)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence count in `_copies`, treating nulls as equal."""
    return df.groupBy(*map(quoted, df.columns)).agg(
        F.count("*").alias(DUPLICATE_COUNT_COLUMN)
    )

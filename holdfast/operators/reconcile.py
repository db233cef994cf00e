"""Reconcile a published table with a recomputed one. Every check has a boolean `ok` column.

Full outer joins ensure that rows missing from either side are reported rather than skipped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.measures import round_for_comparison, is_true, max_where, total
from holdfast.operators.frames import explode_records, alias_columns, combine_summaries

# Allows for display rounding but still catches a count that is off by one customer.
COUNT_TOLERANCE = 0.51
MATCH = "match"


def outcome(published: Column, recomputed: Column, tolerance: Column | float) -> Column:
    """Return `match`, `mismatch`, `only_published` or `only_recomputed`. Two nulls match."""
    return (
        F.when(F.isnotnull(published) & F.isnull(recomputed), "only_published")
        .when(F.isnull(published) & F.isnotnull(recomputed), "only_recomputed")
        .when(
            round_for_comparison(F.abs(published - recomputed)) > tolerance, "mismatch"
        )
        .otherwise(MATCH)
    )


def with_outcome(pairs: DataFrame, tolerance: Column | float) -> DataFrame:
    """Add `outcome` and `ok` by comparing the `published` and `recomputed` columns."""
    compared = pairs.withColumn(
        "outcome", outcome(F.col("published"), F.col("recomputed"), tolerance)
    )
    return compared.withColumn("ok", F.col("outcome") == MATCH)


def compare(
    published: DataFrame,
    recomputed: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, float],
    ignore_case: bool = False,
) -> DataFrame:
    """Compare two tables using per-measure tolerances, returning one row per key and measure.

    Without join keys, both tables must have at most one row.
    """

    def prepare_for_join(df: DataFrame, struct_name: str) -> DataFrame:
        key_columns = alias_columns(
            {key: F.upper(key) if ignore_case else key for key in keys}
        )
        return df.select(*key_columns, F.struct(*tolerances).alias(struct_name))

    left = prepare_for_join(published, "_left")
    right = prepare_for_join(recomputed, "_right")
    joined = (
        left.join(right, list(keys), "full") if keys else combine_summaries(left, right)
    )
    pairs = explode_records(
        {
            "measure": F.lit(measure),
            "published": f"_left.{measure}",
            "recomputed": f"_right.{measure}",
            "_tolerance": F.lit(float(tolerance)),
        }
        for measure, tolerance in tolerances.items()
    )
    return with_outcome(joined.select(*keys, pairs), F.col("_tolerance")).drop(
        "_tolerance"
    )


def compare_series(
    published: DataFrame,
    recomputed: DataFrame,
    period_col: str,
    measure: str,
    tolerance: float,
) -> DataFrame:
    """Compare two monthly series by period, adding `total` and `months` summary rows."""

    def with_totals(series: DataFrame, side: str) -> DataFrame:
        agg_exprs = {"total": total(measure), "months": F.count("*").cast("double")}
        totals = explode_records(
            {"period": F.lit(name), side: expr} for name, expr in agg_exprs.items()
        )
        return series.agg(totals).union(series.select(period_col, measure))

    left = with_totals(published, "published")
    right = with_totals(recomputed, "recomputed")
    row_tolerance = F.when(F.col("period") == "months", COUNT_TOLERANCE).otherwise(
        float(tolerance)
    )
    return with_outcome(left.join(right, "period", "full"), row_tolerance)


def check_monotonicity(
    bands: DataFrame,
    band_col: str,
    low_band: str,
    high_band: str,
    increasing: Mapping[str, bool],
) -> DataFrame:
    """Check that each measure strictly increases or decreases as expected between two bands."""

    def build_check(measure: str) -> dict[str, Column]:
        low, high = (
            max_where(measure, F.col(band_col) == band)
            for band in (low_band, high_band)
        )
        smaller, larger = (low, high) if increasing[measure] else (high, low)
        return {
            "measure": F.lit(measure),
            "low_band": low,
            "high_band": high,
            "ok": is_true(round_for_comparison(smaller) < round_for_comparison(larger)),
        }

    return bands.agg(explode_records(map(build_check, increasing)))


def tally(checks: DataFrame, *group_cols: str) -> DataFrame:
    """Count total and failed checks, overall or per group."""
    return checks.groupBy(*group_cols).agg(
        F.count("*").alias("checks"), F.count_if(~F.col("ok")).alias("failed")
    )


def count_changes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    tolerance: float,
    bucketed_by: str | None = None,
) -> DataFrame:
    """Return one row counting each table version's rows and the added, removed and changed keys.

    Doubles may differ by up to `tolerance`; all other values use null-safe equality.
    `bucketed_by` names a key that both tables are bucketed by and that has few rows per value.
    """
    value_types = {name: dtype for name, dtype in after.dtypes if name not in keys}
    old, new = (
        df.select(*keys, F.struct(*value_types).alias(side)).alias(f"{side}_rows")
        for side, df in (("old", before), ("new", after))
    )

    def is_unchanged(name: str) -> Column:
        left = F.col("old")[name]
        right = F.col("new")[name]
        if value_types[name] != "double":
            return left.eqNullSafe(right)
        return left.eqNullSafe(right) | is_true(
            round_for_comparison(F.abs(left - right)) <= tolerance
        )

    def build_join_condition(key: str) -> Column:
        left = F.col(f"old_rows.{key}")
        right = F.col(f"new_rows.{key}")
        # Use `between` for non-bucket keys; an equality would make Spark reshuffle both tables.
        return (
            left == right if bucketed_by in (None, key) else left.between(right, right)
        )

    has_changes = F.array_contains(F.array(*map(is_unchanged, value_types)), False)
    return old.join(new, list(map(build_join_condition, keys)), "full").agg(
        F.count("old").alias("rows_before"),
        F.count("new").alias("rows_after"),
        F.count_if(F.isnull("old")).alias("added"),
        F.count_if(F.isnull("new")).alias("removed"),
        F.count_if(F.isnotnull("old") & F.isnotnull("new") & has_changes).alias(
            "changed"
        ),
    )

"""SCD Type 2 history of the account attributes that the customer master overwrites."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators import cleaning, updates
from holdfast.operators.dedup import keep_latest
from holdfast.operators.segments import PLAN_TIERS

TRACKED_COLUMNS = ("plan_tier", "billing_cycle", "status", "seats_current")
VERSION_KEY = ("customer_id", "exported_at")

_COLUMNS = (*VERSION_KEY, "update_id", *TRACKED_COLUMNS)


def initial_versions(customers: DataFrame) -> DataFrame:
    """Convert the cleaned customer master to undated versions that sort before all updates."""
    return updates.as_initial_version(customers).select(*_COLUMNS)


def latest_version_per_export(versions: DataFrame) -> DataFrame:
    """Deduplicate versions by customer and export, keeping the highest `update_id`."""
    return keep_latest(versions, VERSION_KEY, ["update_id"])


def feed_versions(feed: DataFrame) -> DataFrame:
    """Clean the raw update feed and return at most one version per customer and export."""
    stripped = cleaning.strip_text_columns(feed.select(*_COLUMNS)).filter(
        F.isnotnull("customer_id")
    )
    return cleaning.type_customers(latest_version_per_export(stripped))


def _as_utc(timestamp_col: str) -> Column:
    return F.concat(F.col(timestamp_col).cast("string"), F.lit("Z")).cast("timestamp")


def periods(versions: DataFrame) -> DataFrame:
    """Return one row per validity period in which a customer's tracked attributes are unchanged.

    Each customer has at most one version per export, which bounds the window partition size.
    """
    version_window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_first("exported_at")
    )
    state = F.struct(*TRACKED_COLUMNS)
    tier_rank = F.nullif(
        F.array_position(F.lit(list(PLAN_TIERS)), F.col("plan_tier")), F.lit(0)
    )
    tier_delta = tier_rank - F.lag(tier_rank).over(version_window)
    valid_to = F.lead(_as_utc("exported_at")).over(version_window)
    return (
        versions.withColumn(
            "is_change", ~state.eqNullSafe(F.lag(state).over(version_window))
        )
        .filter("is_change")
        .select(
            "customer_id",
            F.row_number().over(version_window).alias("period_number"),
            _as_utc("exported_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            F.isnull(valid_to).alias("is_current"),
            *TRACKED_COLUMNS,
            F.when(tier_delta > 0, "upgrade")
            .when(tier_delta < 0, "downgrade")
            .alias("plan_move"),
        )
    )

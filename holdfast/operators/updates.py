"""Upsert the update feeds into the cleaned tables.

Every stored row carries its source version, and the highest version takes precedence. The result
is therefore independent of arrival order, duplicate updates and batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators import cleaning
from holdfast.operators.dedup import keep_latest

VERSION_COLUMNS = ("exported_at", "update_id")
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def as_initial_version(cleaned: DataFrame) -> DataFrame:
    """Add `action` and a null version to main export rows, so any update supersedes them."""
    return cleaned.withColumns(
        {
            "exported_at": F.lit(None).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("bigint"),
            "action": F.lit(KEPT),
        }
    )


def latest_customer_updates(feed: DataFrame) -> DataFrame:
    """Return the latest update per customer, cleaned with the main export's rules."""
    keyed_rows = cleaning.strip_text_columns(feed).filter(F.isnotnull("customer_id"))
    return cleaning.type_customers(
        keep_latest(keyed_rows, cleaning.CUSTOMER_KEY, VERSION_COLUMNS)
    )


def latest_activity_updates(feed: DataFrame) -> DataFrame:
    """Return the latest update per customer and month, cleaned with the main export's rules."""
    keyed_rows = cleaning.keyed_activity_rows(feed)
    return cleaning.type_activity(
        keep_latest(keyed_rows, ["customer_id", "month"], VERSION_COLUMNS)
    )


def apply_updates(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `stored`, keeping the latest version of each key.

    `action` records whether the row was kept, updated or inserted since the main export.
    """
    versioned_row = F.struct(
        *VERSION_COLUMNS,
        *[c for c in stored.columns if c not in (*keys, *VERSION_COLUMNS, "action")]
    )
    latest = (
        stored.unionByName(updates.withColumn("action", F.lit(INSERTED)))
        .groupBy(*keys)
        .agg(
            F.max(versioned_row).alias("_row"),
            F.bool_and(F.col("action") == INSERTED).alias("_is_new"),
        )
    )
    action = (
        F.when(F.col("_is_new"), INSERTED)
        .when(F.isnull("_row.update_id"), KEPT)
        .otherwise(UPDATED)
    )
    return latest.select(*keys, "_row.*", action.alias("action")).select(
        *stored.columns
    )

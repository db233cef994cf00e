"""Names and explicit schemas of the input tables.

Export columns are deliberately read as strings: schema inference would hide the inconsistent
formats that the audit needs to count.
"""

from collections.abc import Sequence

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMER_EXPORT = "customers_raw"
ACTIVITY_EXPORT = "customer_monthly_raw"
CUSTOMER_FEED = "customer_updates"
ACTIVITY_FEED = "monthly_updates"
EVENT_LOG = "account_events"

# Business columns of the two exports, in source file order.
CUSTOMER_COLUMNS = (
    "customer_id",
    "signup_date",
    "plan_tier",
    "industry",
    "country",
    "region",
    "company_size",
    "seats",
    "billing_cycle",
    "acquisition_channel",
    "discount_pct",
    "mrr_at_signup",
    "status",
    "churn_date",
    "churn_reason",
    "tenure_months",
    "nps_score",
    "last_login_date",
    "seats_current",
)
ACTIVITY_COLUMNS = (
    "customer_id",
    "month_start",
    "month_number",
    "year",
    "tenure_month",
    "mrr",
    "seats",
    "active_users",
    "adoption_rate",
    "support_tickets",
    "nps_score",
    "is_active",
)


def text_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def _build_feed_schema(export_schema: StructType) -> StructType:
    version_fields = [
        StructField("update_id", LongType()),
        StructField("exported_at", TimestampNTZType()),
    ]
    return StructType(version_fields + export_schema.fields)


_CUSTOMER_SCHEMA = text_schema([*CUSTOMER_COLUMNS, "_source"])
_ACTIVITY_SCHEMA = text_schema(ACTIVITY_COLUMNS)
_EVENT_SCHEMA = (
    StructType()
    .add("event_id", LongType())
    .add("customer_id", StringType())
    .add("event_ts", TimestampNTZType())
    .add("received_ts", TimestampNTZType())
    .add("event_type", StringType())
    .add("user_id", LongType())
    .add("amount", DecimalType(12, 2))
    .add("seats", IntegerType())
    .add("score", IntegerType())
    .add("note", StringType())
)

SCHEMAS = {
    CUSTOMER_EXPORT: _CUSTOMER_SCHEMA,
    ACTIVITY_EXPORT: _ACTIVITY_SCHEMA,
    CUSTOMER_FEED: _build_feed_schema(_CUSTOMER_SCHEMA),
    ACTIVITY_FEED: _build_feed_schema(_ACTIVITY_SCHEMA),
    EVENT_LOG: _EVENT_SCHEMA,
}

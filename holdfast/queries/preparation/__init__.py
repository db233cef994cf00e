"""Ingest and clean the exports, and build the two analysis tables from them."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import cleaning, dashboard, describe, features, quality
from holdfast.operators.frames import union_with_label, alias_columns
from holdfast.plans.exports import ASSESSMENTS, Exports
from holdfast.plans.publish import ACTIVITY, FEATURES, PARTITION_COLUMNS
from holdfast.plans.quarantine_run import clean_with_quarantine
from holdfast.plans.reporting import log_rows
from holdfast.sources.schemas import ACTIVITY_EXPORT, CUSTOMER_EXPORT
from holdfast.sources.scratch import create_scratch_dir
from holdfast.sources.warehouse import Warehouse


def ingest_raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip both exports through CSV and profile the resulting string columns."""
    csv_exports = Exports(spark, folder).copy_as_csv(
        create_scratch_dir(spark, "exports")
    )
    tables = {
        name: cleaning.normalise_nulls(raw)
        for name, raw in csv_exports.raw_tables().items()
    }
    log_rows("customer preview", tables[CUSTOMER_EXPORT], limit=3)
    profiles = {
        name: quality.profile_text_columns(table) for name, table in tables.items()
    }
    return union_with_label(profiles, "table_name")


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed customer table, deduplicated by ID, and log what cleaning removed."""
    return Exports(spark, folder).clean_and_report(CUSTOMER_EXPORT)


def clean_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed fact table, deduplicated by customer-month, and log what was removed."""
    return Exports(spark, folder).clean_and_report(ACTIVITY_EXPORT)


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaning metrics per export: input, output and dropped rows, and nulled values."""
    exports, counts = Exports(spark, folder), {}
    for name, assess in ASSESSMENTS.items():
        df, _, measures = assess(exports.spread_rows(name))
        counts[name] = df.agg(*alias_columns(measures)).unpivot(
            [], None, "measure", "count"
        )
    return union_with_label(counts, "table_name")


def cleaning_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """List every row dropped and value nulled during cleaning, with its key and reason."""
    return clean_with_quarantine(Exports(spark, folder), Warehouse.temporary(spark))


def reporting_period_and_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reporting period and cleaned value ranges, with row counts at each bound."""
    exports = Exports(spark, folder)
    return describe.value_ranges(
        exports.tenures("signup_date"), exports.activity("adoption_rate")
    )


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build customer features: recomputed tenure, cohort, unit economics and recent behaviour."""
    exports = Exports(spark, folder)
    table = features.customer_features(exports.customers(), exports.signals())
    return Warehouse.temporary(spark).write(FEATURES, table)


def activity_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the monthly fact table with customer segments for dashboards."""
    table = Exports(spark, folder).enriched_activity()
    return Warehouse.temporary(spark).write(
        ACTIVITY, table, PARTITION_COLUMNS[ACTIVITY]
    )


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a monthly metrics cube by plan, region, channel and billing cycle, with subtotals."""
    enriched = Exports(spark, folder).enriched_activity(
        "mrr", *dashboard.MEAN_MEASURES.values()
    )
    return Warehouse.temporary(spark).write(
        "dashboard_cube", dashboard.build_cube(enriched)
    )

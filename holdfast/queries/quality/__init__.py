"""Data quality checks before and after cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import cleaning, integrity, quality
from holdfast.operators.frames import union_with_label
from holdfast.plans.exports import Exports
from holdfast.plans.reporting import log
from holdfast.sources.schemas import ACTIVITY_EXPORT, CUSTOMER_EXPORT
from holdfast.sources.scratch import checkpoint


def quality_issue_log(spark: SparkSession, folder: str) -> DataFrame:
    """List the twelve known issue types with their affected raw row counts and remediation."""
    exports = Exports(spark, folder)
    customers = exports.spread_rows(CUSTOMER_EXPORT)
    activity = exports.spread_rows(ACTIVITY_EXPORT)
    return quality.issue_log(customers, activity).drop("rows_examined")


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values in each raw column, overall and for active and churned customers."""
    tables = Exports(spark, folder).raw_tables()
    return union_with_label(
        {name: quality.profile_missing_values(raw) for name, raw in tables.items()},
        "table_name",
    )


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the exports and report whether their rows conflict."""
    exports = Exports(spark, folder)
    reports = {
        CUSTOMER_EXPORT: quality.find_duplicate_customer_keys(
            exports.spread_rows(CUSTOMER_EXPORT)
        ),
        ACTIVITY_EXPORT: quality.find_duplicate_activity_keys(
            exports.spread_rows(ACTIVITY_EXPORT)
        ),
    }
    return union_with_label(reports, "table_name")


def label_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile spelling variants in the raw label columns and count rows needing normalisation."""
    return quality.profile_labels(Exports(spark, folder).raw_customers)


def parse_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count parsed values and parse failures in each numeric and date column."""
    exports = Exports(spark, folder)
    reports = {
        CUSTOMER_EXPORT: quality.profile_parse_failures(
            exports.raw_customers, cleaning.CUSTOMER_PARSERS
        ),
        ACTIVITY_EXPORT: quality.profile_parse_failures(
            exports.raw_activity, cleaning.ACTIVITY_PARSERS
        ),
    }
    return union_with_label(reports, "table_name")


def business_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose status, churn date or tenure violates a business rule."""
    exports = Exports(spark, folder)
    customers = exports.customers("status", "churn_date", "tenure_months")
    return integrity.rule_violations(customers, exports.activity("month_start"))


def orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts present in only one of the two tables, with their booked revenue."""
    exports = Exports(spark, folder)
    matched = integrity.match_accounts(
        exports.customers("customer_id"), exports.activity("mrr")
    )
    accounts = checkpoint(matched)
    in_both = F.col("found_in") == "both"
    log.info("ids in both tables: %d", accounts.filter(in_both).count())
    return accounts.filter(~in_both)


def churn_date_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each churn date against the last active month and the reporting period."""
    exports = Exports(spark, folder)
    customers = exports.customers("status", "churn_date")
    checks = checkpoint(
        integrity.churn_date_crosscheck(customers, exports.activity("month_start"))
    )
    failures = checks.agg(
        F.count_if(~F.col("agrees")), F.count_if(~F.col("in_period"))
    ).first()
    if any(failures):
        log.warning(
            "churn dates: %d disagree with activity, %d are outside the period",
            *failures
        )
    return checks


def tenure_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose reported tenure differs from their number of active months."""
    exports = Exports(spark, folder)
    customers = exports.customers("tenure_months")
    activity = exports.activity("tenure_month")
    return integrity.tenure_mismatches(customers, activity)


def post_clean_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run seven integrity checks on the cleaned tables after writing and reading them back."""
    cleaned = Exports(spark, folder).cleaned_once()
    return integrity.post_clean_checks(cleaned.customers(), cleaned.activity())

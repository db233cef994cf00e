"""Data quality audits of the raw exports. Each computes all its metrics in a single table scan."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import format_month
from holdfast.functions.display import NOT_AVAILABLE
from holdfast.functions.measures import null_to_zero, percent, total
from holdfast.functions.numbers import parse_money, parse_number
from holdfast.operators import cleaning
from holdfast.operators.dedup import DUPLICATE_COUNT_COLUMN, count_duplicates
from holdfast.operators.features import ACTIVE, CHURNED
from holdfast.operators.frames import (
    explode_records,
    alias_columns,
    reindex,
    create_local_frame,
)
from holdfast.sources.scratch import checkpoint


@dataclass(frozen=True)
class Defect:
    """A row-level quality issue. `test` runs on raw strings, with null placeholders set to null."""

    issue: str
    test: Callable[[], Column]
    treatment: str


@dataclass(frozen=True)
class Audit:
    """The known data quality issues to check for in one export."""

    area: str
    duplicate_issue: str
    defects: Sequence[Defect]


DUPLICATE_TREATMENT = "One row is kept for each key"

CUSTOMER_AUDIT = Audit(
    "Customers",
    "duplicate_customer_rows",
    (
        Defect(
            "plan_tier_untidy",
            lambda: F.col("plan_tier") != F.initcap(F.trim("plan_tier")),
            "The label is stripped and capitalised",
        ),
        Defect(
            "mrr_not_numeric",
            lambda: F.isnull(parse_number(F.trim("mrr_at_signup"))),
            "Currency signs and separators are dropped; what is still no number becomes null",
        ),
        Defect(
            "seats_not_numeric",
            lambda: F.isnull(parse_number(F.trim("seats"))),
            "Becomes null; the seat estimate falls back on current seats",
        ),
        Defect(
            "churn_date_slashed",
            lambda: F.col("churn_date").contains("/"),
            "Read day first, then checked against the last active month",
        ),
        Defect(
            "active_without_reason",
            lambda: (F.col("status") == ACTIVE) & F.isnull("churn_reason"),
            "None needed: an active customer has no reason for leaving",
        ),
        Defect(
            "nps_missing",
            lambda: F.isnull("nps_score"),
            "Stays null and is skipped by means",
        ),
        Defect("last_login_missing", lambda: F.isnull("last_login_date"), "Stays null"),
        Defect(
            "negative_mrr",
            lambda: parse_money(F.col("mrr_at_signup")) < 0,
            "Becomes null, since no subscription has a negative price",
        ),
        Defect(
            "huge_seats",
            lambda: parse_number(F.trim("seats")) > cleaning.MAX_SEATS,
            "Becomes null as a typing error",
        ),
    ),
)
ACTIVITY_AUDIT = Audit(
    "Monthly activity",
    "duplicate_monthly_rows",
    (
        Defect(
            "adoption_as_percent",
            lambda: parse_number(F.trim("adoption_rate")) > 1,
            "Brought onto the 0-1 scale",
        ),
    ),
)


def audit_export(raw: DataFrame, audit: Audit) -> DataFrame:
    """Return the examined and affected raw row counts for each issue, including duplicates."""
    distinct_rows = count_duplicates(cleaning.normalise_nulls(raw))
    counts = distinct_rows.agg(
        total(DUPLICATE_COUNT_COLUMN).alias("rows_examined"),
        total(F.col(DUPLICATE_COUNT_COLUMN) - 1).alias(audit.duplicate_issue),
        *alias_columns(
            {
                defect.issue: total(DUPLICATE_COUNT_COLUMN, where=defect.test())
                for defect in audit.defects
            }
        ),
    )
    treatments = {audit.duplicate_issue: DUPLICATE_TREATMENT}
    treatments.update({defect.issue: defect.treatment for defect in audit.defects})
    return counts.select(
        explode_records(
            {
                "issue": F.lit(issue),
                "area": F.lit(audit.area),
                "rows_examined": "rows_examined",
                "rows_affected": issue,
                "treatment": F.lit(treatment),
            }
            for issue, treatment in treatments.items()
        )
    )


def issue_log(raw_customers: DataFrame, raw_activity: DataFrame) -> DataFrame:
    """Audit the customer and activity exports and union the results."""
    customer_issues = audit_export(raw_customers, CUSTOMER_AUDIT)
    return customer_issues.unionByName(audit_export(raw_activity, ACTIVITY_AUDIT))


def count_issue_kinds() -> int:
    """Return the number of issue types, which equals the row count of `issue_log`."""
    return sum(1 + len(audit.defects) for audit in (CUSTOMER_AUDIT, ACTIVITY_AUDIT))


def _aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per `column_name` with its aggregates, all computed in one pass."""
    records = [
        {"column_name": F.lit(name), **metrics} for name, metrics in aggregates.items()
    ]
    return df.agg(explode_records(records))


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile non-null counts and string lengths to detect data lost or altered during loading."""
    return _aggregate_per_column(
        df,
        {
            name: {
                "position": F.lit(position),
                "row_count": F.count("*"),
                "filled": F.count(name),
                "total_chars": total(F.length(name)),
                "max_chars": null_to_zero(F.max(F.length(name))),
            }
            for position, name in enumerate(df.columns, 1)
        },
    )


def profile_missing_values(raw: DataFrame) -> DataFrame:
    """Count missing values per column, with an active/churned breakdown if `status` is present."""
    has_status = "status" in raw.columns
    status = F.initcap(F.trim("status")) if has_status else F.lit(None).cast("string")
    by_status = (
        cleaning.normalise_nulls(raw)
        .groupBy(F.when(status.isin(ACTIVE, CHURNED), status).alias("_status"))
        .agg(
            F.count("*").alias("_rows"),
            *alias_columns({name: F.count_if(F.isnull(name)) for name in raw.columns}),
        )
    )

    def count_missing(status_label: str) -> Column:
        return F.when(
            F.lit(has_status), total("missing", where=F.col("_status") == status_label)
        )

    columns = create_local_frame(
        raw.sparkSession, zip(raw.columns), "column_name string"
    )
    counts = by_status.unpivot(
        ["_status", "_rows"], raw.columns, "column_name", "missing"
    )
    return (
        reindex(counts, columns)
        .groupBy("column_name")
        .agg(
            total("_rows").alias("row_count"),
            total("missing").alias("missing"),
            percent(F.sum("missing"), F.sum("_rows")).alias("missing_pct"),
            count_missing(ACTIVE).alias("missing_if_active"),
            count_missing(CHURNED).alias("missing_if_churned"),
        )
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur in multiple rows, and flag those whose rows conflict."""
    return (
        count_duplicates(df)
        .groupBy(*keys)
        .agg(
            F.sum(DUPLICATE_COUNT_COLUMN).alias("row_count"),
            F.count("*").alias("versions"),
        )
        .filter("row_count > 1")
        .withColumn("conflicting", F.col("versions") > 1)
    )


def find_duplicate_customer_keys(raw: DataFrame) -> DataFrame:
    """Run `find_duplicate_keys` on the customer export, using a placeholder for `month`."""
    stripped = cleaning.strip_text_columns(raw).filter(F.isnotnull("customer_id"))
    return find_duplicate_keys(
        stripped.withColumn("month", F.lit(NOT_AVAILABLE)), ["customer_id", "month"]
    )


def find_duplicate_activity_keys(raw: DataFrame) -> DataFrame:
    """Run `find_duplicate_keys` on the monthly activity export."""
    duplicates = find_duplicate_keys(
        cleaning.keyed_activity_rows(raw), ["customer_id", "month"]
    )
    return duplicates.withColumn("month", format_month("month"))


def profile_labels(raw_customers: DataFrame, max_examples: int = 8) -> DataFrame:
    """Profile each label column: distinct counts, example values and rows changed by cleaning."""
    rules = cleaning.CUSTOMER_LABEL_RULES
    column = F.col("column_name")
    stripped = F.trim("spelling")
    cleaned = F.coalesce(
        *[
            F.when(column == name, normalise(stripped))
            for name, normalise in rules.items()
        ]
    )
    is_alias = (column == "region") & F.initcap(stripped).isin(*cleaning.REGION_ALIASES)
    value_counts = (
        cleaning.normalise_nulls(raw_customers.select(*rules))
        .unpivot([], list(rules), "column_name", "spelling")
        .filter(F.isnotnull("spelling"))
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("rows"))
        .transform(checkpoint)
    )
    counts = value_counts.groupBy("column_name").agg(
        F.count("*").alias("distinct_values"),
        total("rows", where=F.col("spelling") != cleaned).alias("untidy_rows"),
        total("rows", where=is_alias).alias("alias_rows"),
        F.count_distinct(cleaned).alias("distinct_cleaned"),
    )
    # Spark applies a row-number limit in every task before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("column_name").orderBy("spelling")
    )
    example_values = (
        value_counts.withColumn("place", row_number)
        .filter(F.col("place") <= max_examples)
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list("spelling")).alias("first_values"))
    )
    columns = create_local_frame(
        raw_customers.sparkSession, zip(rules), "column_name string"
    )
    return reindex(
        counts.join(example_values, "column_name"), columns, zero=counts.columns[1:]
    ).select(
        "column_name",
        "distinct_values",
        F.coalesce("first_values", F.array()).alias("first_values"),
        "untidy_rows",
        "alias_rows",
        "distinct_cleaned",
    )


def profile_parse_failures(raw: DataFrame, parsers: cleaning.Rules) -> DataFrame:
    """Count parsed values, parse failures and format variants for each numeric and date column."""
    stripped = cleaning.strip_text_columns(raw.select(*parsers))
    with_parsed = stripped.withColumns(
        {f"{name}_parsed": parse(F.col(name)) for name, parse in parsers.items()}
    )
    null_count = F.lit(None).cast("bigint")

    def build_metrics(name: str) -> dict[str, Column]:
        text = F.col(name)
        parsed = F.col(f"{name}_parsed")
        is_rate = name == "adoption_rate"
        return {
            "filled": F.count(text),
            "parsed": F.count(parsed),
            "lost": F.count(text) - F.count(parsed),
            "with_slash": F.count_if(text.contains("/")),
            "with_dollar": F.count_if(text.startswith("$")),
            "percent_style": F.count_if(parsed > 1) if is_rate else null_count,
            "fraction_style": F.count_if(parsed <= 1) if is_rate else null_count,
        }

    return _aggregate_per_column(
        with_parsed, {name: build_metrics(name) for name in parsers}
    )

"""Clean the all-string raw exports into typed tables with one row per key.

Deduplication runs on the trimmed strings before casting, so only the retained rows are parsed.
Rows are compared column by column in schema order, so later columns never affect the value kept
for an earlier one. Callers can pass the columns they need to prune all subsequent columns.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import parse_date, parse_month, parse_timestamp
from holdfast.functions.measures import total
from holdfast.functions.numbers import (
    is_out_of_range,
    null_where,
    parse_int,
    parse_money,
    parse_number,
    rescale_percent,
)
from holdfast.functions.text import blank_to_null, map_labels, strip_to_null
from holdfast.joins import BROADCAST_LIMIT_BYTES, fits_broadcast, join_large
from holdfast.operators.dedup import DUPLICATE_COUNT_COLUMN, deduplicate_by_min_text
from holdfast.sources.schemas import ACTIVITY_COLUMNS, CUSTOMER_COLUMNS

Rules = Mapping[str, Callable[[Column], Column]]

CUSTOMER_KEY = ("customer_id",)
ACTIVITY_KEY = ("customer_id", "month_start")
# Helper column holding the cleaned ID. It is passed through unchanged so that Spark can skip the
# shuffle when the raw rows are bucketed by it.
STRIPPED_ID = "_stripped_customer_id"

# Seat counts above this limit are treated as data entry errors.
MAX_SEATS = 10_000
# Maps region aliases, after `initcap`, to their canonical names.
REGION_ALIASES = {"Emea": "Europe"}


def _normalise_region(text: Column) -> Column:
    return map_labels(F.initcap(text), REGION_ALIASES)


CUSTOMER_LABEL_RULES: Rules = {
    "plan_tier": F.initcap,
    "billing_cycle": F.initcap,
    "region": _normalise_region,
    "status": F.initcap,
    "company_size": F.upper,
}
CUSTOMER_PARSERS: Rules = {
    "signup_date": parse_date,
    "seats": parse_int,
    "discount_pct": parse_number,
    "mrr_at_signup": parse_money,
    "churn_date": parse_date,
    "tenure_months": parse_int,
    "nps_score": parse_number,
    "last_login_date": parse_timestamp,
    "seats_current": parse_int,
}
ACTIVITY_VALUE_PARSERS: Rules = {
    "month_number": parse_int,
    "year": parse_int,
    "tenure_month": parse_int,
    "mrr": parse_number,
    "seats": parse_int,
    "active_users": parse_int,
    "adoption_rate": parse_number,
    "support_tickets": parse_int,
    "nps_score": parse_number,
    "is_active": parse_int,
}
ACTIVITY_PARSERS: Rules = {"month_start": parse_date, **ACTIVITY_VALUE_PARSERS}


def drop_helper_columns(df: DataFrame, prefix: str = "_") -> DataFrame:
    """Drop the columns whose names start with `prefix`."""
    return df.drop(*[name for name in df.columns if name.startswith(prefix)])


def with_stripped_id(raw_df: DataFrame) -> DataFrame:
    """Add `STRIPPED_ID`, the normalised ID shared by all raw rows of a customer."""
    return raw_df.withColumn(STRIPPED_ID, strip_to_null("customer_id"))


def normalise_nulls(raw_df: DataFrame) -> DataFrame:
    """Replace null placeholders in string columns with null, leaving other values unchanged."""
    string_cols = [
        name
        for name, dtype in raw_df.dtypes
        if dtype == "string" and name != STRIPPED_ID
    ]
    return raw_df.withColumns({name: blank_to_null(name) for name in string_cols})


def strip_text_columns(raw_df: DataFrame) -> DataFrame:
    """Drop helper columns, trim all string columns and replace null placeholders with null."""
    business_df = drop_helper_columns(raw_df)
    string_cols = [name for name, dtype in business_df.dtypes if dtype == "string"]
    strip_exprs = {name: strip_to_null(name) for name in string_cols}
    if STRIPPED_ID in raw_df.columns:
        strip_exprs["customer_id"] = F.col(STRIPPED_ID)
        return drop_helper_columns(raw_df.withColumns(strip_exprs))
    return business_df.withColumns(strip_exprs)


@cache
def _cached_rule_expr(rule: Callable[[Column], Column], name: str) -> Column:
    """Build a rule's expression once per process, since each expression node costs a JVM call."""
    return rule(F.col(name))


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Apply each rule to its column, skipping columns that are not in the DataFrame."""
    target_cols = [name for name in df.columns if name in rules]
    return df.withColumns(
        {name: _cached_rule_expr(rules[name], name) for name in target_cols}
    )


def key_columns_first(key_cols: Sequence[str], columns: Sequence[str]) -> list[str]:
    """Return the key columns followed by the remaining columns, without duplicates."""
    return list(dict.fromkeys([*key_cols, *columns]))


def _required_column_prefix(
    columns: Sequence[str], required_cols: Sequence[str]
) -> Sequence[str]:
    """Return the columns up to and including the last required one."""
    return columns[: max(columns.index(name) for name in required_cols) + 1]


@cache
def impossible_values() -> Mapping[str, Column]:
    """Return per-column predicates that flag invalid values in the parsed customer master."""
    return {
        "mrr_at_signup": is_out_of_range(F.col("mrr_at_signup"), low=0),
        "seats": is_out_of_range(F.col("seats"), high=MAX_SEATS),
        "churn_date": F.col("churn_date") < F.col("signup_date"),
    }


def choose_customer_rows(
    raw_df: DataFrame,
    columns: Sequence[str] = CUSTOMER_COLUMNS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Each customer's row, still as text: the earliest signup wins, then the smallest texts.

    `carried` names further text columns, which come along and decide only between equal rows.
    """
    key_col, *value_cols = _required_column_prefix(
        CUSTOMER_COLUMNS, ["signup_date", *columns]
    )
    signup_day = (
        _cached_rule_expr(parse_date, "signup_date").cast("string").alias("_signup_day")
    )
    candidates = (
        strip_text_columns(raw_df)
        .filter(F.isnotnull(key_col))
        .select(key_col, signup_day, *value_cols, *carried)
    )
    return deduplicate_by_min_text(candidates, CUSTOMER_KEY).drop("_signup_day")


def _normalise_customers(parsed_df: DataFrame) -> DataFrame:
    checks = {
        name: check
        for name, check in impossible_values().items()
        if name in parsed_df.columns
    }
    validated_cols = {
        name: null_where(F.col(name), check) for name, check in checks.items()
    }
    return apply_rules(parsed_df.withColumns(validated_cols), CUSTOMER_LABEL_RULES)


def type_customers(texts: DataFrame) -> DataFrame:
    """Parse trimmed customer rows, normalise their labels and set invalid values to null."""
    return drop_helper_columns(
        _normalise_customers(apply_rules(texts, CUSTOMER_PARSERS))
    )


def clean_customers(
    raw_df: DataFrame, columns: Sequence[str] = CUSTOMER_COLUMNS
) -> DataFrame:
    """Return the key and `columns` of the cleaned customer master, dropping rows without an ID."""
    typed_df = type_customers(choose_customer_rows(raw_df, columns))
    return typed_df.select(*key_columns_first(CUSTOMER_KEY, columns))


def _month_key(raw_text: Column) -> Column:
    # The generator blocks predicate pushdown, so filters cannot make Spark parse the date again.
    return F.explode(F.array(parse_month(F.trim(raw_text))))


def keyed_activity_rows(raw_df: DataFrame) -> DataFrame:
    """Trim activity rows, add the parsed `month` and drop rows with a null ID or month."""
    stripped_df = strip_text_columns(
        raw_df.withColumn("month", _cached_rule_expr(_month_key, "month_start"))
    )
    return stripped_df.filter("customer_id IS NOT NULL AND month IS NOT NULL")


def activity_keys(raw_df: DataFrame) -> DataFrame:
    """Return `customer_id` and `month_start` for rows that have both, including duplicates."""
    keyed_df = keyed_activity_rows(raw_df.select(*ACTIVITY_KEY))
    return keyed_df.select("customer_id", F.col("month").alias("month_start"))


def choose_activity_rows(
    raw_df: DataFrame,
    columns: Sequence[str] = ACTIVITY_COLUMNS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """The row of each customer and `month`, still as text: the smallest texts win."""
    prefix_cols = _required_column_prefix(ACTIVITY_COLUMNS, [*ACTIVITY_KEY, *columns])
    pruned_df = raw_df.select(
        *prefix_cols, *carried, *{STRIPPED_ID}.intersection(raw_df.columns)
    )
    return deduplicate_by_min_text(
        keyed_activity_rows(pruned_df), ["customer_id", "month"]
    )


def _normalise_activity(parsed_df: DataFrame) -> DataFrame:
    rescaled_df = apply_rules(parsed_df, {"adoption_rate": rescale_percent})
    return rescaled_df.withColumn("month_start", F.col("month")).drop("month")


def type_activity(texts: DataFrame) -> DataFrame:
    """Parse keyed activity rows and rescale the adoption rate to 0-1."""
    return drop_helper_columns(
        _normalise_activity(apply_rules(texts, ACTIVITY_VALUE_PARSERS))
    )


def clean_activity(
    raw_df: DataFrame, columns: Sequence[str] = ACTIVITY_COLUMNS
) -> DataFrame:
    """Return the key and `columns` of the cleaned monthly fact table."""
    typed_df = type_activity(choose_activity_rows(raw_df, columns))
    return typed_df.select(*key_columns_first(ACTIVITY_KEY, columns))


def clean_activity_for_accounts(
    raw_df: DataFrame,
    accounts: DataFrame,
    columns: Sequence[str] = ACTIVITY_COLUMNS,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Run `clean_activity` for the IDs in `accounts`, a stored or checkpointed table.

    A small ID set is broadcast to filter the export as it is read. A large one is joined after
    cleaning, once deduplication has removed any key skew.
    """
    ids = accounts.select("customer_id").distinct()
    if not fits_broadcast(ids, broadcast_limit):
        return join_large(
            clean_activity(raw_df, columns), ids, "customer_id", "left_semi"
        )
    join_condition = F.trim("customer_id") == F.col("wanted_id")
    matched_df = raw_df.join(
        F.broadcast(ids.toDF("wanted_id")), join_condition, "left_semi"
    )
    return clean_activity(matched_df, columns)


def distinct_activity(raw_df: DataFrame) -> DataFrame:
    """Return typed activity without exact duplicates, keeping conflicting versions of a month."""
    return type_activity(keyed_activity_rows(raw_df).distinct())


class CleaningAssessment(NamedTuple):
    """Cleaned rows with helper columns, the output column names and data quality aggregates."""

    rows: DataFrame
    columns: Sequence[str]
    measures: dict[str, Column]


def _assess(
    deduped_df: DataFrame, parsers: Rules, checks: Mapping[str, Column], rows_in: int
) -> tuple[DataFrame, dict[str, Column]]:
    """Parse the deduplicated rows and return them with their data quality aggregates."""
    non_null_count = F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in parsers))
    parsed_df = apply_rules(
        deduped_df.withColumn("_filled", non_null_count), parsers
    ).withColumns(
        {"_unreadable": F.col("_filled") - non_null_count}
        | {f"_impossible_{name}": check for name, check in checks.items()}
    )
    invalid_counts = {
        f"impossible_{name}": F.count_if(f"_impossible_{name}") for name in checks
    }
    return parsed_df, {
        "rows_in": F.lit(rows_in).cast("long"),
        "missing_key": rows_in - total(DUPLICATE_COUNT_COLUMN),
        "repeats_removed": total(DUPLICATE_COUNT_COLUMN) - F.count("*"),
        "rows_out": F.count("*"),
        "unreadable_values": total("_unreadable"),
        "impossible_values": sum(invalid_counts.values(), F.lit(0).cast("long")),
        **invalid_counts,
    }


def assess_customers(raw_df: DataFrame) -> CleaningAssessment:
    """Clean rows as in `clean_customers`, with metrics for dropped rows and nulled values."""
    deduped_df = choose_customer_rows(raw_df)
    parsed_df, measures = _assess(
        deduped_df, CUSTOMER_PARSERS, impossible_values(), raw_df.count()
    )
    return CleaningAssessment(
        _normalise_customers(parsed_df), CUSTOMER_COLUMNS, measures
    )


def assess_activity(raw_df: DataFrame) -> CleaningAssessment:
    """Clean rows as in `clean_activity`, with metrics for dropped rows and nulled values."""
    parsed_df, measures = _assess(
        choose_activity_rows(raw_df), ACTIVITY_VALUE_PARSERS, {}, raw_df.count()
    )
    return CleaningAssessment(
        _normalise_activity(parsed_df), ACTIVITY_COLUMNS, measures
    )

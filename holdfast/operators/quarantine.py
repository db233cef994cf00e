"""Quarantine the rows dropped and values nulled during cleaning, each with a reason code."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import format_month, parse_month
from holdfast.functions.display import NOT_AVAILABLE
from holdfast.functions.text import strip_to_null
from holdfast.joins import fits_broadcast, join_large, sift
from holdfast.operators import cleaning
from holdfast.operators.dedup import DUPLICATE_COUNT_COLUMN
from holdfast.operators.frames import alias_columns
from holdfast.sources.schemas import ACTIVITY_COLUMNS, CUSTOMER_COLUMNS

# String row ID that distinguishes a raw row from its exact duplicates and is stable across reads.
ORIGIN = "origin"


@dataclass(frozen=True)
class QuarantineSpec:
    """The cleaning rules needed to identify one export's rejected rows and values."""

    columns: Sequence[str]
    choose_rows: Callable[..., DataFrame]
    type_rows: Callable[[DataFrame], DataFrame]
    parsers: cleaning.Rules
    checks: Callable[[], Mapping[str, Column]] = dict

    def _month(self) -> Column:
        if "month_start" not in self.columns:
            return F.lit(NOT_AVAILABLE)
        return format_month(parse_month(F.trim("month_start")))

    def _key(self) -> Column:
        return F.struct(
            strip_to_null("customer_id").alias("customer_id"),
            self._month().alias("month"),
        )

    def choose(self, raw: DataFrame) -> DataFrame:
        """Return the deduplicated rows as strings, with their `origin`.

        Materialize the result before passing it to the other methods.
        """
        return self.choose_rows(raw, carried=[ORIGIN])

    def cleaned(self, deduped: DataFrame) -> DataFrame:
        """Convert the deduplicated rows to the typed, cleaned table."""
        return self.type_rows(deduped).select(*self.columns)

    def dropped_rows(self, raw: DataFrame, deduped: DataFrame) -> DataFrame:
        """Return the dropped raw rows, unchanged, with a reason code.

        The reason is `missing_key`, `repeat` (a duplicate of the retained row) or `conflict`.
        Only duplicate keys are joined. If they can be broadcast, nothing is shuffled; otherwise
        only the rows that may have a duplicate key are.
        """
        raw_values = F.array(*map(strip_to_null, self.columns))
        retained = deduped.filter(F.col(DUPLICATE_COUNT_COLUMN) > 1).select(
            self._key().alias("_key"),
            raw_values.alias("_texts"),
            F.col(ORIGIN).alias("_winner"),
        )
        is_key_missing = F.isnull("_key.customer_id") | F.isnull("_key.month")
        reason = (
            F.when(is_key_missing, "missing_key")
            .when(F.isnull("_winner") | (F.col("_winner") == F.col(ORIGIN)), None)
            .when(F.col("_texts") == raw_values, "repeat")
            .otherwise("conflict")
        )
        keyed = raw.withColumn("_key", self._key())
        if fits_broadcast(retained):
            joined = keyed.join(F.broadcast(retained), "_key", "left")
        else:
            candidates, _ = sift(keyed.filter(~is_key_missing), retained.select("_key"))
            matched = join_large(candidates, retained, "_key")
            joined = matched.unionByName(
                keyed.filter(is_key_missing), allowMissingColumns=True
            )
        dropped = joined.withColumn("reason", reason).filter(F.isnotnull("reason"))
        return dropped.drop("_key", "_texts", "_winner")

    def lost_values(self, deduped: DataFrame) -> DataFrame:
        """Return the raw values in retained rows that are nulled as `unreadable` or `impossible`."""
        keyed = deduped.withColumns(
            {"_key": self._key(), "_texts": F.struct(*self.parsers)}
        )
        checks = self.checks()

        def build_rejection(name: str) -> Column:
            raw_value = F.col("_texts")[name]
            reason = F.when(F.isnotnull(raw_value) & F.isnull(name), "unreadable")
            reason = (
                reason.when(checks[name], "impossible") if name in checks else reason
            )
            return F.struct(
                *alias_columns(
                    {
                        "reason": reason,
                        "column_name": F.lit(name),
                        "lost_value": raw_value,
                    }
                )
            )

        rejections = F.inline(F.array(*map(build_rejection, self.parsers)))
        parsed = cleaning.apply_rules(keyed, self.parsers)
        return parsed.select("_key.*", rejections).filter(F.isnotnull("reason"))

    def summary(self, dropped_rows: DataFrame, lost_values: DataFrame) -> DataFrame:
        """Return dropped row counts by key and reason, plus one row per nulled value."""
        dropped_counts = (
            dropped_rows.select(self._key().alias("key"), "reason")
            .groupBy("key.customer_id", "key.month", "reason")
            .agg(F.count("*").alias("row_count"))
        )
        combined = dropped_counts.unionByName(
            lost_values.withColumn("row_count", F.lit(1)), True
        )
        label_cols = ["customer_id", "month", "reason", "column_name"]
        return combined.fillna(NOT_AVAILABLE, label_cols).select(
            *label_cols, "row_count", "lost_value"
        )


CUSTOMER_SPEC = QuarantineSpec(
    CUSTOMER_COLUMNS,
    cleaning.choose_customer_rows,
    cleaning.type_customers,
    cleaning.CUSTOMER_PARSERS,
    cleaning.impossible_values,
)
ACTIVITY_SPEC = QuarantineSpec(
    ACTIVITY_COLUMNS,
    cleaning.choose_activity_rows,
    cleaning.type_activity,
    cleaning.ACTIVITY_VALUE_PARSERS,
)

"""End-to-end analysis pipeline, from the two raw exports to the thirteen published tables.

CSV exports are parsed once. The monthly export is shuffled once to bucket it by customer, then
cleaned once to build `activity_enriched`, which is published with the same bucketing. Downstream
steps read only the columns they need from the published tables.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import __version__
from holdfast.operators import (
    cohorts,
    describe,
    features,
    integrity,
    kpis,
    quality,
    risk,
    segments,
    survival,
    trends,
)
from holdfast.operators.frames import count_rows, create_local_frame
from holdfast.plans.concurrency import map_concurrently, run_concurrently
from holdfast.plans.exports import Exports
from holdfast.plans.reporting import log, log_rows
from holdfast.sources.schemas import ACTIVITY_EXPORT, CUSTOMER_EXPORT
from holdfast.sources.warehouse import Warehouse

Builders = Mapping[str, Callable[[], DataFrame]]

FEATURES = "customer_features"
ACTIVITY = "activity_enriched"
RISK_SCORES = "risk_scores"
PARTITION_COLUMNS = {ACTIVITY: ["month_start"]}
# Sort expressions for reports that users open directly. Ties are broken by the first column.
SORT_ORDERS = {
    "churn_by_plan": "tier_order",
    "churn_by_channel": "-churn_pct",
    "channel_value": "churn_rank",
    "churn_reasons": "-customers",
    "cohort_retention_matrix": "cohort",
    "monthly_trend": "month_start",
    "survival_table": "tenure_month",
    "yearly_growth": "year",
    "risk_summary": "avg_score",
}
KEPT, BUILT = "kept", "built"

_CUSTOMER_ACTIVITY_COLUMNS = (
    "customer_id",
    "month_start",
    "tenure_month",
    *features.FINAL_SIGNALS.values(),
)
_RAW_ROWS = "raw_rows"
_LISTING_SCHEMA = "table_name string, action string, row_count bigint, column_count int"


class TableResult(NamedTuple):
    """The action taken on one table, and its size as read back from storage."""

    table_name: str
    action: str
    row_count: int
    column_count: int


class AnalysisRun:
    """A pipeline run over the two raw exports or their stored cleaned tables.

    With `resume`, tables that an earlier run completed from the same input files are reused. A
    table is rebuilt if it is incomplete, corrupt, or from a different input, format or release.
    """

    def __init__(self, exports: Exports, warehouse: Warehouse, resume: bool = False):
        self.spark = exports.spark
        self.exports = exports
        self.warehouse = warehouse
        self.resume = resume
        self._stamp = f"{__version__} {warehouse.file_format} {exports.fingerprint()}"
        self._by_customer: DataFrame | None = None

    def run(self) -> DataFrame:
        """Publish all tables and return a DataFrame with one `TableResult` row per table."""
        results = self.publish_cleaned_tables()
        report_results, _ = run_concurrently(
            self.spark, lambda: self._publish(self._reports()), self._log_ranges
        )
        results += report_results
        results += self._publish(self._summaries())
        return create_local_frame(self.spark, results, _LISTING_SCHEMA)

    def publish_cleaned_tables(self) -> list[TableResult]:
        """Audit, clean and validate the exports, and publish the two tables read downstream."""
        if self._is_kept(ACTIVITY) and self._is_kept(FEATURES):
            return self._list({ACTIVITY: KEPT, FEATURES: KEPT})
        self.exports = self.exports.bucketed()
        customers = (
            self._audit_and_clean() if self.exports.is_raw else self.exports.customers()
        )
        results = self._publish(
            {
                ACTIVITY: lambda: features.enrich_activity(
                    customers, self.exports.activity()
                )
            }
        )
        if self.exports.is_raw:
            row_counts = (
                self.exports.row_counts()[ACTIVITY_EXPORT],
                results[0].row_count,
            )
            log.info(
                "%s cleaned: rows_in=%d, rows_out=%d", ACTIVITY_EXPORT, *row_counts
            )
        activity = self.warehouse.read_bucketed(
            ACTIVITY, self.exports.buckets, _CUSTOMER_ACTIVITY_COLUMNS
        )
        self._by_customer = activity
        builders = {FEATURES: lambda: features.customer_features(customers, activity)}
        feature_results, _ = run_concurrently(
            self.spark,
            lambda: self._publish(builders),
            lambda: _warn_on_failed_checks(customers, activity),
        )
        return results + feature_results

    def _audit_and_clean(self) -> DataFrame:
        log_rows("audit", quality.issue_log(*self.exports.raw_tables().values()))
        return self.exports.buckets.regroup(
            self.exports.clean_and_report(CUSTOMER_EXPORT)
        )

    def _log_ranges(self) -> None:
        """Log value ranges, since one mistyped future month distorts every latest-month metric."""
        ranges = describe.value_ranges(
            self.warehouse.read(FEATURES), self.warehouse.read(ACTIVITY)
        )
        bounds = [
            f"coalesce(string({bound}_date), string({bound}_number))"
            for bound in ("min", "max")
        ]
        summary = ranges.selectExpr(
            "column_name", *bounds, "rows_at_min", "rows_at_max", "missing"
        )
        for name, *stats in summary.collect():
            title = "reporting period" if name == "month_start" else f"range of {name}"
            log.info(
                "%s: %s to %s, with %d and %d rows there and %d missing", title, *stats
            )

    def _reports(self) -> Builders:
        customers = self.warehouse.read(FEATURES)
        activity = self._by_customer or self.warehouse.read_bucketed(ACTIVITY)
        return {
            RISK_SCORES: lambda: risk.risk_scores(customers),
            "cohort_retention_matrix": lambda: cohorts.cohort_matrix(
                cohorts.cohort_grid(customers, activity)
            ),
            "monthly_trend": lambda: trends.monthly_trend(customers, activity),
            "channel_value": lambda: segments.channel_value(customers),
            "churn_by_plan": lambda: segments.churn_by_plan(customers),
            "churn_by_channel": lambda: segments.churn_by_segment(
                customers, "acquisition_channel"
            ),
            "churn_reasons": lambda: segments.churn_reasons(customers),
            "survival_table": lambda: survival.survival_table(customers),
            "yearly_growth": lambda: trends.yearly_growth(customers),
        }

    def _summaries(self) -> Builders:
        read = self.warehouse.read
        return {
            "risk_summary": lambda: risk.band_summary(read(RISK_SCORES)),
            "kpi_summary": lambda: kpis.summary(
                read(FEATURES),
                read("monthly_trend"),
                read("survival_table"),
                self._raw_rows(),
            ),
        }

    def _raw_rows(self) -> int:
        """Return the raw row count, preferring table metadata to avoid reparsing on restart."""
        stored_count = self.warehouse.notes(ACTIVITY).get(_RAW_ROWS)
        return self.exports.count_raw_rows() if stored_count is None else stored_count

    def _is_kept(self, name: str) -> bool:
        return self.resume and self.warehouse.is_finished(name, self._stamp)

    def _publish(self, builders: Builders) -> list[TableResult]:
        def publish_table(name: str) -> str:
            if self._is_kept(name):
                return KEPT
            self._write(name, builders[name]())
            return BUILT

        return self._list(map_concurrently(self.spark, builders, publish_table))

    def _write(self, name: str, df: DataFrame) -> None:
        if name in SORT_ORDERS:
            df = df.orderBy(F.expr(SORT_ORDERS[name]), df.columns[0])
        if partition_columns := PARTITION_COLUMNS.get(name):
            # Bucketing requires a sort, which a partitioned write performs anyway.
            buckets = self.exports.buckets
            metadata = {_RAW_ROWS: self.exports.count_raw_rows()}
            self.warehouse.write_bucketed(
                name, df, buckets, partition_columns, self._stamp, metadata
            )
        else:
            self.warehouse.write(name, df, stamp=self._stamp)

    def _list(self, actions: Mapping[str, str]) -> list[TableResult]:
        tables = map_concurrently(self.spark, actions, self.warehouse.read)
        results = [
            TableResult(name, actions[name], row_count, len(tables[name].columns))
            for name, row_count in count_rows(tables).items()
        ]
        for result in results:
            log.info("%s: %s, %d rows, %d columns", *result)
        return results


def _warn_on_failed_checks(customers: DataFrame, activity: DataFrame) -> None:
    """Log integrity check results. Failures only warn, since they must be fixed at the source."""
    for name, checked, violations, passed in integrity.post_clean_checks(
        customers, activity
    ).collect():
        log_fn = log.info if passed else log.warning
        log_fn("check %s: %d of %d at fault", name, violations, checked)


def run_analysis(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    resume: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Analyse the exports in `input_folder` and publish to `output_folder`; see `AnalysisRun`."""
    warehouse = Warehouse(spark, output_folder, file_format)
    return AnalysisRun(Exports(spark, input_folder), warehouse, resume).run()

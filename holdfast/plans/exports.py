"""Access to a folder's two raw exports and the tables derived directly from them."""

from collections.abc import Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import cleaning, cohorts, features, kpis, risk, survival, trends
from holdfast.operators.frames import count_rows
from holdfast.plans.clean_store import CleanStore
from holdfast.plans.concurrency import map_concurrently, run_concurrently
from holdfast.plans.reporting import format_metrics, log
from holdfast.sources import inputs
from holdfast.sources.buckets import Buckets
from holdfast.sources.csv_text import write_text_table
from holdfast.sources.schemas import (
    ACTIVITY_COLUMNS,
    ACTIVITY_EXPORT,
    CUSTOMER_COLUMNS,
    CUSTOMER_EXPORT,
)
from holdfast.sources.scratch import checkpoint
from holdfast.sources.warehouse import store, store_with_metrics

EXPORT_TABLES = (CUSTOMER_EXPORT, ACTIVITY_EXPORT)
ASSESSMENTS = {
    CUSTOMER_EXPORT: cleaning.assess_customers,
    ACTIVITY_EXPORT: cleaning.assess_activity,
}


class StoredFolder(str):
    """Path to a folder maintained by the monthly refresh, used in place of an input folder.

    Queries then read its cleaned tables, with all updates applied, instead of the raw exports.
    """


class Exports:
    """Provides report inputs, cleaning the raw files unless the folder is a `StoredFolder`.

    Methods that accept column names return the key plus those columns, and read only the data
    they need. They return all columns by default. Set `single_line` only if no CSV value contains
    a line break; this lets Spark split the files across tasks.
    """

    def __init__(self, spark: SparkSession, folder: str, single_line: bool = False):
        self.spark = spark
        self.folder = folder
        self._single_line = single_line
        self._store = (
            CleanStore(spark, folder) if isinstance(folder, StoredFolder) else None
        )
        self._cleaned = self._store.cleaned() if self._store else {}
        self._row_counts: dict[str, int] = {}
        self.buckets: Buckets | None = None

    @property
    def is_raw(self) -> bool:
        """Whether the raw exports are available."""
        return self._store is None

    @cached_property
    def raw_customers(self) -> DataFrame:
        """The raw customer export, with all columns as strings."""
        return self._read(CUSTOMER_EXPORT)

    @cached_property
    def raw_activity(self) -> DataFrame:
        """The raw monthly activity export, with all columns as strings."""
        return self._read(ACTIVITY_EXPORT)

    def _read(self, table: str) -> DataFrame:
        if not self.is_raw:
            raise FileNotFoundError(
                f"{table} is needed, but stored tables have no raw rows"
            )
        raw = inputs.read_input(self.spark, self.folder, table, self._single_line)
        # Verifying that every line is a complete record requires a scan of all columns.
        return self._parsed(table, raw) if self._single_line else raw

    def _parsed(self, table: str, raw: DataFrame) -> DataFrame:
        is_csv = inputs.locate(self.spark, self.folder, table).endswith(".csv")
        return store(raw, compression="zstd") if is_csv else raw

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return both raw exports, keyed by table name."""
        return {CUSTOMER_EXPORT: self.raw_customers, ACTIVITY_EXPORT: self.raw_activity}

    def spread_rows(self, table: str) -> DataFrame:
        """Return a raw export, partitioned for steps that sort or hash all rows in a task."""
        raw = self.raw_customers if table == CUSTOMER_EXPORT else self.raw_activity
        is_bucketed = cleaning.STRIPPED_ID in raw.columns
        return raw if is_bucketed else inputs.spread(raw, self.folder, table)

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each export or stored table, cached after the first call."""
        if not self._row_counts:
            self._row_counts = count_rows(
                self.raw_tables() if self.is_raw else self._cleaned
            )
        return self._row_counts

    def count_raw_rows(self) -> int:
        """Return the total row count of both tables before cleaning."""
        removed_count = self._store.rows_removed() if self._store else 0
        return sum(self.row_counts().values()) + removed_count

    def fingerprint(self) -> str:
        """Return a fingerprint of both tables' current contents, or raise if either is missing."""
        if self._store:
            return self._store.fingerprint()
        return inputs.fingerprint(self.spark, self.folder, EXPORT_TABLES)

    def copy_as_csv(self, folder: str, compressed: bool = False) -> "Exports":
        """Write both exports to another folder in the source systems' CSV format.

        If `compressed` is set, the files are gzipped.
        """
        tables = {f"{folder}/{name}.csv": df for name, df in self.raw_tables().items()}
        map_concurrently(
            self.spark,
            tables,
            lambda path: write_text_table(tables[path], path, compressed),
        )
        return Exports(self.spark, folder)

    def parsed_once(self) -> "Exports":
        """Materialise CSV exports as all-string Parquet to avoid reparsing on repeated reads."""
        if self.is_raw and not self._single_line and not self.buckets:
            raw = self.raw_tables()
            parsed = map_concurrently(
                self.spark, raw, lambda name: self._parsed(name, raw[name])
            )
            self.raw_customers, self.raw_activity = parsed.values()
        return self

    def bucketed(self) -> "Exports":
        """Return the exports bucketed by customer, for jobs with many per-customer steps.

        Auditing, cleaning and joining then need no further shuffle. The raw rows gain a helper
        column. An export with a skewed key is left unbucketed, to be reduced before its shuffle.
        """
        if self.buckets:
            return self
        exports = copy(self.parsed_once())
        tables = self.raw_tables() if self.is_raw else self._cleaned
        buckets = Buckets.for_rows(self.spark, max(exports.row_counts().values()))
        raw_buckets = Buckets(buckets.count, cleaning.STRIPPED_ID)

        def bucket_raw(name: str) -> DataFrame:
            keyed = cleaning.with_stripped_id(tables[name])
            return (
                raw_buckets.store_texts(keyed)
                if raw_buckets.can_hold(keyed)
                else tables[name]
            )

        def bucket_cleaned(name: str) -> DataFrame:
            clustering = (
                self._store.tables[name].table.clustering() if self._store else None
            )
            return buckets.regroup(self._cleaned[name], clustering)

        if self.is_raw:
            bucketed_tables = map_concurrently(self.spark, tables, bucket_raw)
            exports.raw_customers, exports.raw_activity = bucketed_tables.values()
        exports._cleaned = map_concurrently(self.spark, self._cleaned, bucket_cleaned)
        exports.buckets = buckets
        return exports

    def cleaned_once(
        self, customer_columns: Sequence[str] = (), activity_columns: Sequence[str] = ()
    ) -> "Exports":
        """Materialise both cleaned tables, or only the given columns, for repeated reads."""
        if not self._cleaned:
            cleaned = {
                "customers": self.customers(*customer_columns),
                "activity": self.activity(*activity_columns),
            }
            materialise = self.buckets.store if self.buckets else store
            self._cleaned = map_concurrently(
                self.spark, cleaned, lambda name: materialise(cleaned[name])
            )
        return self

    def clean_and_report(self, table: str) -> DataFrame:
        """Clean and materialise one export, logging counts of dropped rows and nulled values."""
        assessed, columns, metrics = ASSESSMENTS[table](self.spread_rows(table))
        cleaned, counts = store_with_metrics(assessed, metrics, columns)
        log.info("%s cleaned: %s", table, format_metrics(counts))
        return cleaned

    def customers(self, *columns: str) -> DataFrame:
        """Return the cleaned customer master."""
        projection = cleaning.key_columns_first(
            cleaning.CUSTOMER_KEY, columns or CUSTOMER_COLUMNS
        )
        if self._cleaned:
            return self._cleaned["customers"].select(*projection)
        return cleaning.clean_customers(self.spread_rows(CUSTOMER_EXPORT), projection)

    def activity(self, *columns: str) -> DataFrame:
        """Return the cleaned monthly fact table."""
        projection = cleaning.key_columns_first(
            cleaning.ACTIVITY_KEY, columns or ACTIVITY_COLUMNS
        )
        if self._cleaned:
            return self._cleaned["activity"].select(*projection)
        return cleaning.clean_activity(self.spread_rows(ACTIVITY_EXPORT), projection)

    def signals(self) -> DataFrame:
        """Return the monthly activity columns used to build behaviour features."""
        return self.activity(*features.FINAL_SIGNALS.values())

    def tenures(self, *columns: str) -> DataFrame:
        """Return status and the given customer columns, with churn flag and recomputed tenure."""
        activity = self._cleaned.get("activity") or cleaning.activity_keys(
            self.raw_activity
        )
        return features.with_tenure(self.customers("status", *columns), activity)

    def accounts(self, *columns: str) -> DataFrame:
        """Return status, the given customer columns, churn flag, tenure and behaviour features."""
        return features.with_behaviour(
            self.customers("status", *columns), self.signals()
        )

    def enriched_activity(self, *columns: str) -> DataFrame:
        """Return the monthly fact table enriched with customer segments."""
        customers = self.customers(
            "signup_date", "status", *features.SEGMENT_ATTRIBUTES
        )
        return features.enrich_activity(customers, self.activity(*columns))

    def monthly_trend(self) -> DataFrame:
        """Return revenue and customer counts by month."""
        customers = self.customers("signup_date", "status", "churn_date")
        return trends.monthly_trend(customers, self.activity("mrr"))

    def cohort_grid(self) -> DataFrame:
        """Return retention by signup cohort and tenure month."""
        return cohorts.cohort_grid(
            self.customers("signup_date"), self.activity("tenure_month")
        )

    def survival_table(self) -> DataFrame:
        """Return customers at risk and cancellations by tenure month."""
        return survival.survival_table(self.tenures())

    def active_base(self, *attributes: str) -> DataFrame:
        """Return active accounts with their risk signals and the given customer columns."""
        return risk.active_base(self.accounts("discount_pct", *attributes), attributes)

    def scored(self, *attributes: str) -> DataFrame:
        """Return `active_base` with risk score and band."""
        return risk.score_and_band(self.active_base(*attributes))

    def kpi_summary(self) -> DataFrame:
        """Return the sixteen headline KPIs."""
        customers, totals, raw_count = run_concurrently(
            self.spark,
            lambda: checkpoint(self.customers(*kpis.CUSTOMER_INPUTS)),
            lambda: checkpoint(kpis.activity_totals(self.activity("mrr"))),
            self.count_raw_rows,
        )
        accounts, monthly_revenue = kpis.build_kpi_inputs(customers, totals)
        trend = checkpoint(
            trends.monthly_trend_from_revenue(customers, monthly_revenue)
        )
        return kpis.summary(
            accounts, trend, survival.survival_table(accounts), raw_count
        )

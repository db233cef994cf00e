"""SQL interface to the analysis: four temporary views and the reports built on them.

This layer has its own conventions: upper-case labels, reported tenure, seats estimated from
revenue, and equal-sized risk bands. It shares cleaning and the risk scale with the published
tables, but implements the report logic independently so that reconciling the two is meaningful.

Each statement declares its required cleaned columns after `-- customers:` and `-- monthly:`.
"""

import re
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.measures import round_for_comparison
from holdfast.operators import risk
from holdfast.operators.ranking import with_ranks
from holdfast.plans.concurrency import map_concurrently
from holdfast.plans.exports import Exports
from holdfast.sources.schemas import CUSTOMER_COLUMNS
from holdfast.sources.scratch import checkpoint
from holdfast.sources.warehouse import Warehouse

CUSTOMER_VIEW = "v_customers_clean"
MONTHLY_VIEW = "v_monthly_clean"
NRR_VIEW = "v_nrr"
RISK_VIEW = "v_risk_bands"
VIEWS = (CUSTOMER_VIEW, MONTHLY_VIEW, NRR_VIEW, RISK_VIEW)

_FILES = resources.files(__name__)
REPORTS = tuple(
    sorted(file.name.removesuffix(".sql") for file in (_FILES / "reports").iterdir())
)


def _text(folder: str, name: str) -> str:
    return (_FILES / folder / f"{name}.sql").read_text(encoding="utf-8")


def _parse_required_columns(statement: str, table: str) -> list[str]:
    return re.findall(r"\w+", " ".join(re.findall(rf"(?m)^-- {table}:(.*)", statement)))


def _customer_view(customers: DataFrame) -> DataFrame:
    """Build the customer view. Pruned columns raise an error if a statement uses them."""
    pruned = [name for name in CUSTOMER_COLUMNS if name not in customers.columns]
    padded = customers.withColumns(
        {name: F.raise_error(f"{name} was not read") for name in pruned}
    )
    return customers.sparkSession.sql(_text("views", "customers"), customers=padded)


def _with_channel_ranks(channels: DataFrame) -> DataFrame:
    """Rank channels by churn and LTV, with 1 as the worst.

    Labels are free text, so their cardinality may be too high for an unpartitioned window.
    """
    ranks = {
        "churn_rank": -round_for_comparison("churn_pct"),
        "ltv_rank": round_for_comparison("avg_ltv"),
    }
    ranked = with_ranks(channels, ranks, key="acquisition_channel")
    return ranked.orderBy("churn_rank", "acquisition_channel")


class SqlLayer:
    """Builds views and reports over one pair of exports, reading only the required columns.

    No temporary views are registered, so results for different folders stay isolated.
    """

    def __init__(self, exports: Exports):
        self.exports = exports

    def view(self, name: str, statement: str = "") -> DataFrame:
        """Return one of `VIEWS`, optionally pruned to the columns that `statement` requires."""
        if name == CUSTOMER_VIEW:
            return _customer_view(
                self.exports.customers(*_parse_required_columns(statement, "customers"))
            )
        if name == MONTHLY_VIEW:
            return self.exports.activity(*_parse_required_columns(statement, "monthly"))
        if name == NRR_VIEW:
            return self.sql(_text("views", "net_revenue_retention"))
        if name == RISK_VIEW:
            return risk.with_equal_bands(
                risk.with_score(self.sql(_text("views", "risk_signals")))
            )
        raise ValueError(f"unknown view {name}; choose from {', '.join(VIEWS)}")

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement, binding the views it references as CTEs."""
        views = {
            name: self.view(name, statement) for name in VIEWS if name in statement
        }
        ctes = ", ".join(f"{name} AS (FROM {{{name}}})" for name in views)
        return self.exports.spark.sql(f"WITH {ctes} (\n{statement})", **views)

    def report(self, name: str) -> DataFrame:
        """Return one of `REPORTS`, sorted for display."""
        if name not in REPORTS:
            raise ValueError(f"unknown report {name}; choose from {', '.join(REPORTS)}")
        df = self.sql(_text("reports", name))
        return _with_channel_ranks(df) if name == "channel_value" else df


class PublishedSqlLayer(SqlLayer):
    """Creates or replaces all four temporary views and runs queries against them.

    The exports are cleaned once rather than per statement. `shared_reports` are also computed
    once and checkpointed, for callers that request them repeatedly.
    """

    def __init__(self, exports: Exports, shared_reports: Sequence[str] = ()):
        super().__init__(exports.cleaned_once())
        views = {name: SqlLayer(exports).view(name) for name in VIEWS}
        for name, view in views.items():
            view.createOrReplaceTempView(name)
        self._shared: dict[str, DataFrame] = {}
        for name in shared_reports:
            self._shared[name] = checkpoint(self.report(name))

    def view(self, name: str, statement: str = "") -> DataFrame:
        return self.exports.spark.table(name)

    def sql(self, statement: str) -> DataFrame:
        return self.exports.spark.sql(statement)

    def report(self, name: str) -> DataFrame:
        return self._shared[name] if name in self._shared else super().report(name)


def run(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Register the views, write every report, and return each view's row count and revenue."""
    layer = PublishedSqlLayer(exports)
    reports = map_concurrently(
        exports.spark,
        REPORTS,
        lambda name: warehouse.write(f"sql_{name}", layer.report(name)),
    )
    return reports["view_totals"]

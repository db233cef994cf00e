"""Export the published results as sorted CSV reports for spreadsheet users."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.bands import ordinal_encode
from holdfast.functions.measures import round_for_comparison
from holdfast.operators import kpis, risk
from holdfast.operators.frames import union_with_label
from holdfast.plans.concurrency import map_concurrently
from holdfast.plans.publish import RISK_SCORES
from holdfast.plans.reporting import log
from holdfast.sources.csv_text import read_text_table
from holdfast.sources.warehouse import Warehouse, store


def _report_sort_orders() -> dict[str, list[Column]]:
    """Return each report's leading sort keys; its first column is the final sort key."""
    return {
        "kpi_summary": [ordinal_encode(F.col("kpi"), [kpi.name for kpi in kpis.KPIS])],
        "monthly_trend": [],
        "yearly_growth": [],
        "cohort_retention_matrix": [],
        "survival_table": [],
        "churn_by_plan": [F.col("tier_order")],
        "churn_by_channel": [round_for_comparison("churn_pct")],
        "channel_value": [],
        "churn_reasons": [F.desc("customers")],
        "risk_summary": [ordinal_encode(F.col("risk_band"), risk.RISK_BANDS)],
        RISK_SCORES: [F.desc("risk_score")],
    }


def _record_positions(records: DataFrame) -> DataFrame:
    """Number each record by its position in its file plus the row count of preceding files."""
    file_window = Window.partitionBy("report").orderBy("file")
    preceding_rows = F.sum("rows").over(file_window) - F.col("rows")
    file_offsets = (
        records.groupBy("report", "file")
        .agg(F.count("*").alias("rows"), F.min("record").alias("first_record"))
        .select(
            "report",
            "file",
            (preceding_rows + 1 - F.col("first_record")).alias("shift"),
        )
    )
    # Broadcast the offsets (one row per file) to avoid sorting or shuffling the records.
    joined_df = records.join(F.broadcast(file_offsets), ["report", "file"])
    return joined_df.selectExpr("report", "record + shift AS position", "row_label")


def write_report_pack(warehouse: Warehouse, output_folder: str) -> DataFrame:
    """Write all reports, then read back each record's position and first column value.

    Large reports are written in parallel as multiple part files, ordered by file name.
    """
    spark = warehouse.spark
    sort_orders = _report_sort_orders()
    csv_warehouse = Warehouse(spark, output_folder, "csv")

    def write_report(name: str) -> DataFrame:
        table = warehouse.read(name)
        csv_warehouse.write(name, table.orderBy(*sort_orders[name], table.columns[0]))
        log.info("%s: written to %s", name, csv_warehouse.path(name))
        # Each file is read sequentially by a single task, so its records get consecutive IDs.
        return read_text_table(spark, csv_warehouse.path(name), table.columns).select(
            F.col("_metadata.file_name").alias("file"),
            F.monotonically_increasing_id().alias("record"),
            F.col(table.columns[0]).alias("row_label"),
        )

    return _record_positions(
        store(
            union_with_label(
                map_concurrently(spark, sort_orders, write_report), "report"
            )
        )
    )

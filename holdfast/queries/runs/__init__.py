"""End-to-end jobs exposed as queries."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.exports import Exports
from holdfast.plans.publish import AnalysisRun, run_analysis
from holdfast.plans.releases import ReleaseStore
from holdfast.plans.report_pack import write_report_pack
from holdfast.sources.scratch import create_scratch_dir
from holdfast.sources.warehouse import Warehouse


def retention_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis on CSV exports and list the thirteen output tables."""
    exports = Exports(spark, folder)
    csv_exports = exports.copy_as_csv(
        create_scratch_dir(spark, "exports"), compressed=True
    )
    return run_analysis(
        spark, csv_exports.folder, create_scratch_dir(spark, "published")
    ).drop("action")


def month_end_release_run(spark: SparkSession, folder: str) -> DataFrame:
    """Release the main exports, run the month-end close with both feeds and report the changes."""
    releases = ReleaseStore(spark, create_scratch_dir(spark, "releases"))
    releases.start_once(Exports(spark, folder))
    return releases.close_month(folder)


def report_pack_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the analysis, export it as ordered CSV reports and return their record counts."""
    warehouse = Warehouse.temporary(spark)
    AnalysisRun(Exports(spark, folder), warehouse).run()
    return write_report_pack(warehouse, create_scratch_dir(spark, "reports"))

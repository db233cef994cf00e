"""Command-line interface. Run with `python -m holdfast <command>` or through `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.frames import round_numeric
from holdfast.plans import findings, publish, reconciliation, sql_layer
from holdfast.plans.exports import Exports, StoredFolder
from holdfast.plans.history_store import HistoryStore
from holdfast.plans.quarantine_run import clean_with_quarantine
from holdfast.plans.refresh import MonthlyRefresh
from holdfast.plans.releases import ReleaseStore
from holdfast.plans.report_pack import write_report_pack
from holdfast.queries.catalog import all_queries
from holdfast.session import build_session
from holdfast.sources.deliveries import Deliveries
from holdfast.sources.inputs import read_input
from holdfast.sources.schemas import CUSTOMER_FEED
from holdfast.sources.versions import CorruptTableError
from holdfast.sources.warehouse import FORMATS, Warehouse
from holdfast.streaming.daily_activity import DailyActivity
from holdfast.streaming.final_window import FinalWindowSignals
from holdfast.streaming.inactivity_spells import InactivitySpells
from holdfast.streaming.monthly_mrr import MonthlyMrr
from holdfast.streaming.quality_monitor import QualityMonitor

DEFAULT_SHOW_ROWS = 50
STREAM_JOBS = {
    "daily_activity": DailyActivity,
    "monthly_mrr": MonthlyMrr,
    "final_window_signals": FinalWindowSignals,
    "quality_monitor": QualityMonitor,
    "inactivity_spells": InactivitySpells,
}


def _show_dataframe(df: DataFrame, rows: int = DEFAULT_SHOW_ROWS) -> None:
    round_numeric(df).show(rows, truncate=60)


def _resolve_input_dir(args: argparse.Namespace) -> str:
    return StoredFolder(args.input) if args.stored else args.input


def _load_exports(spark: SparkSession, args: argparse.Namespace) -> Exports:
    return Exports(spark, _resolve_input_dir(args), args.single_line)


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the exports and publish the thirteen analysis tables."""
    warehouse = Warehouse(spark, args.output, args.format)
    _show_dataframe(
        publish.AnalysisRun(_load_exports(spark, args), warehouse, args.resume).run()
    )


def _cmd_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the cleaned tables and quarantine each rejected row or value with its reason."""
    rejects_df = clean_with_quarantine(
        _load_exports(spark, args), Warehouse(spark, args.output)
    )
    _show_dataframe(
        rejects_df.groupBy("table_name", "reason").agg(F.sum("row_count").alias("rows"))
    )


def _cmd_pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the published tables as CSV reports in presentation order."""
    records = write_report_pack(Warehouse(spark, args.input), args.output)
    _show_dataframe(records.groupBy("report").agg(F.count("*").alias("records")))


def _cmd_release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply both update feeds and publish all tables as one release."""
    releases = ReleaseStore(spark, args.output)
    releases.start_once(_load_exports(spark, args))
    _show_dataframe(releases.close_month(args.feeds or args.input))


def _cmd_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the customer feed into the history of plans, billing cycles, statuses and seats."""
    history = HistoryStore(spark, args.output)
    history.load_once(_load_exports(spark, args))
    history.apply(read_input(spark, args.feeds or args.input, CUSTOMER_FEED))
    _show_dataframe(
        history.publish().groupBy("plan_move").agg(F.count("*").alias("periods"))
    )


def _cmd_path(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the directory containing a published table's current data files."""
    print(Warehouse(spark, args.input).path(args.table))


def _cmd_findings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute business findings from the published tables and write them to the same warehouse."""
    warehouse = Warehouse(spark, args.input, args.format)
    for question, answers in findings.publish_findings(warehouse).items():
        print(question)
        for answer in answers.values():
            _show_dataframe(answer, rows=10)


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the SQL views, then write all SQL reports or show the result of one statement."""
    exports = _load_exports(spark, args)
    if args.statement:
        _show_dataframe(sql_layer.PublishedSqlLayer(exports).sql(args.statement))
    else:
        _show_dataframe(
            sql_layer.run(exports, Warehouse(spark, args.output, args.format))
        )


def _cmd_reconcile(spark: SparkSession, args: argparse.Namespace) -> int:
    """Reconcile the published tables with the SQL layer; exit with status 1 if any check fails."""
    warehouse = Warehouse(spark, args.output, args.format)
    check_results = reconciliation.reconcile_layers(
        _load_exports(spark, args), warehouse
    )
    _show_dataframe(check_results)
    return 0 if check_results.filter("NOT passed").isEmpty() else 1


def _cmd_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply both update feeds to the stored clean tables and rescore the active accounts."""
    refresh = MonthlyRefresh(spark, args.output)
    refresh.load_once(_load_exports(spark, args))
    movements = refresh.warehouse.write(
        "risk_movements", refresh.run(args.feeds or args.input)
    )
    _show_dataframe(movements.groupBy("movement").agg(F.count("*").alias("accounts")))


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job that reads Parquet files from landing directories."""
    job_cls = STREAM_JOBS[args.job]
    extra_args = (
        [_load_exports(spark, args).activity("mrr")] if job_cls is MonthlyMrr else []
    )
    job = job_cls(spark, args.output, *extra_args)
    streams = [
        Deliveries.under(spark, args.input, table).stream() for table in job.inputs
    ]
    job.start(*streams, interval=args.every).awaitTermination()
    _show_dataframe(job.result())


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preview a query's result, and write it in full if an output directory is given."""
    result = all_queries()[args.name](spark, _resolve_input_dir(args))
    if args.output:
        result = Warehouse(spark, args.output, args.format).write(args.name, result)
    _show_dataframe(result)


def _list_queries() -> None:
    for name, query in sorted(all_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe the queries.")

    def add_command(
        name: str, handler: Callable, with_format: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, stored=False, single_line=False)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        # At WARN, Spark logs every unpartitioned window, even over small monthly aggregates.
        subparser.add_argument(
            "--spark-log-level", default="ERROR", help="for Spark's own messages"
        )
        if with_format:
            subparser.add_argument(
                "--format", choices=FORMATS, default="parquet", help="of the output"
            )
        return subparser

    run = add_command("run", _cmd_run)
    run.add_argument("--output", required=True, help="folder for the published tables")
    run.add_argument(
        "--resume", action="store_true", help="keep the tables that are finished"
    )

    add_command("findings", _cmd_findings)

    add_command("path", _cmd_path, with_format=False).add_argument(
        "table", help="name of a published table"
    )

    pack = add_command("pack", _cmd_pack, with_format=False)
    pack.add_argument("--output", required=True, help="folder for the reports")

    quarantine = add_command("quarantine", _cmd_quarantine, with_format=False)
    quarantine.add_argument("--output", required=True, help="folder for the six tables")

    sql = add_command("sql", _cmd_sql)
    sql_mode = sql.add_mutually_exclusive_group(required=True)
    sql_mode.add_argument("--output", help="folder for the reports")
    sql_mode.add_argument("--statement", help="SQL over the views")

    reconcile = add_command("reconcile", _cmd_reconcile)
    reconcile.add_argument(
        "--output", required=True, help="folder that `run` published to"
    )

    for name, handler in (
        ("refresh", _cmd_refresh),
        ("release", _cmd_release),
        ("history", _cmd_history),
    ):
        update = add_command(name, handler, with_format=False)
        update.add_argument(
            "--output", required=True, help="folder of the stored tables"
        )
        update.add_argument(
            "--feeds", help="folder of the feeds, if not the input folder"
        )

    stream = add_command("stream", _cmd_stream, with_format=False)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--output", required=True, help="folder for the job's progress and tables"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    query = add_command("query", _cmd_query)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="see `list`"
    )
    query.add_argument("--output", help="folder for the result")

    for subparser in (run, quarantine, sql, reconcile):
        single_line_help = "no CSV value spans lines, so that large files can be split"
        subparser.add_argument(
            "--single-line", action="store_true", help=single_line_help
        )
    for subparser in (sql, query):
        stored_help = "read the cleaned tables that `refresh` or `release` keeps in the input folder"
        subparser.add_argument("--stored", action="store_true", help=stored_help)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel(args.spark_log_level)
    try:
        return args.handler(spark, args) or 0
    except (FileNotFoundError, FileExistsError, CorruptTableError) as error:
        parser.error(str(error))

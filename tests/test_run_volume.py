"""Tests that full runs keep shuffle and write volumes low. All data is synthetic."""

import itertools
import re
from pathlib import Path
from unittest.mock import Mock

from pyspark.sql import functions as F

from holdfast.plans import report_pack
from holdfast.plans.exports import Exports
from holdfast.queries import runs
from holdfast.session import INITIAL_PARTITIONS, SHUFFLE_PARTITIONS
from holdfast.sources.buckets import Buckets
from holdfast.sources.inputs import read_input
from holdfast.sources.schemas import ACTIVITY_EXPORT
from holdfast.sources.warehouse import Warehouse
from tests import test_scale
from tests.support import get_data_file_mtimes, collect_sorted_tuples

plan_of = test_scale.plan_of
session = test_scale.session


def get_shuffle_inputs(plan: str) -> list[str]:
    """Return the child operator of each shuffle exchange in a physical plan."""
    return re.findall(r"\bExchange .*\n(.*)", plan)


def test_report_records_are_numbered_without_shuffling_them(
    spark, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "4")
    numeric_cols = dict.fromkeys(
        ["tier_order", "churn_pct", "customers", "risk_score"], F.lit(1)
    )
    df = session.range(11).withColumns(
        numeric_cols | dict.fromkeys(["kpi", "risk_band"], F.lit("x"))
    )
    warehouse = Warehouse(session, str(tmp_path / "published"))
    monkeypatch.setattr(
        warehouse, "read", lambda name: df.filter(F.lit(name != "churn_reasons"))
    )
    listing_df = report_pack.write_report_pack(warehouse, str(tmp_path / "pack"))
    listing_df.explain()
    shuffle_inputs = get_shuffle_inputs(capsys.readouterr().out)
    assert shuffle_inputs and all("HashAggregate" in node for node in shuffle_inputs)
    reports = sorted(set(report_pack._report_sort_orders()) - {"churn_reasons"})
    assert collect_sorted_tuples(listing_df) == [
        (name, n + 1, str(n)) for name in reports for n in range(11)
    ]


def test_bucketing_shuffles_raw_rows_as_serialized_lines(session, odd_folder, plan_of):
    shuffle_inputs = get_shuffle_inputs(
        plan_of(Exports(session, odd_folder).bucketed().raw_activity)
    )
    assert len(shuffle_inputs) == 2 and all(
        "AS _line" in node for node in shuffle_inputs
    )


def test_bucketing_round_trips_arbitrary_strings(session):
    # The last two values are deliberately malformed: neither is valid UTF-8 on its own.
    values = [
        None,
        b"",
        b" a,\n\0",
        b"\x1e",
        b"\x1f",
        "é\U0001f600".encode(),
        b"\xc3",
        b"\xa9",
    ]
    columns = ["`a.b`", "customer_id", "_line"]
    schema = ", ".join(f"{name} binary" for name in columns)
    raw_df = session.createDataFrame(list(itertools.product(values, repeat=3)), schema)
    string_df = raw_df.selectExpr(*[f"string({name}) AS {name}" for name in columns])
    bucketed_df = Buckets(2).store_texts(string_df)
    assert bucketed_df.dtypes == string_df.dtypes
    hex_exprs = [f"hex({name}) AS c{index}" for index, name in enumerate(columns)]
    assert collect_sorted_tuples(
        bucketed_df.selectExpr(*hex_exprs)
    ) == collect_sorted_tuples(raw_df.selectExpr(*hex_exprs))


def get_data_size_bytes(folder: Path | str) -> int:
    return sum(Path(file).stat().st_size for file in get_data_file_mtimes(folder))


def test_export_compression_reduces_size_and_preserves_rows(
    spark, odd_folder, tmp_path
):
    uncompressed = Exports(spark, odd_folder).copy_as_csv(f"{tmp_path}/plain")
    compressed = Exports(spark, odd_folder).copy_as_csv(
        f"{tmp_path}/packed", compressed=True
    )
    assert (
        get_data_size_bytes(compressed.folder)
        < get_data_size_bytes(uncompressed.folder) / 2
    )
    for name, parsed_df in compressed.parsed_once().raw_tables().items():
        assert collect_sorted_tuples(parsed_df) == collect_sorted_tuples(
            uncompressed.raw_tables()[name]
        )
        assert {file.split(".")[-2] for file in parsed_df.inputFiles()} == {"zstd"}


def test_initial_partition_count_accounts_for_compression(
    spark, odd_folder, tmp_path, monkeypatch
):
    single_partition_session = spark.newSession()
    single_partition_session.conf.set(SHUFFLE_PARTITIONS, "1")
    Exports(spark, odd_folder).copy_as_csv(str(tmp_path), compressed=True)
    size_bytes = get_data_size_bytes(tmp_path / f"{ACTIVITY_EXPORT}.csv")
    monkeypatch.setattr("holdfast.session.SPLIT_BYTES", size_bytes // 3 + 1)
    read_input(single_partition_session, str(tmp_path), ACTIVITY_EXPORT)
    assert single_partition_session.conf.get(INITIAL_PARTITIONS) == "3"


def test_analysis_receives_all_rows_as_compressed_csv(
    spark, odd_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(runs, "run_analysis", Mock())
    runs.retention_analysis_run(spark, odd_folder)
    analysis_input = Exports(spark, runs.run_analysis.call_args.args[1])
    uncompressed = Exports(spark, odd_folder).copy_as_csv(str(tmp_path))
    assert (
        0
        < get_data_size_bytes(analysis_input.folder.removeprefix("file:"))
        < get_data_size_bytes(uncompressed.folder) / 2
    )
    for name, raw_df in analysis_input.raw_tables().items():
        assert collect_sorted_tuples(raw_df) == collect_sorted_tuples(
            uncompressed.raw_tables()[name]
        )

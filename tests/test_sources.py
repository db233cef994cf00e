"""Tests for file I/O and table storage. Malformed strings and corrupt files are synthetic."""

import itertools
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from holdfast.operators.frames import create_local_frame
from holdfast.plans.exports import Exports
from holdfast.sources import csv_text, files, inputs, keyed_table, scratch
from holdfast.sources.deliveries import Deliveries
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import CUSTOMER_COLUMNS
from holdfast.sources.versions import RETAINED_VERSIONS, CorruptTableError
from holdfast.sources.warehouse import FORMATS, Warehouse
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    collect_rows,
    collect_sorted_tuples,
)


def test_csv_round_trips_special_character_combinations(spark, tmp_path):
    characters = ['"', "\\", ",", "\n", "\r", " ", "#", "\0", "é", "\U0001f600"]
    strings = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in itertools.product(characters, repeat=size)
    ]
    rows = [*zip(strings, reversed(strings)), (None, None), ("x" * 50_000, None)]
    df = create_local_frame(spark, rows, "first string, last string")
    csv_text.write_text_table(df.repartition(12), f"{tmp_path}/table")
    reloaded_df = csv_text.read_text_table(spark, f"{tmp_path}/table", df.columns)
    assert collect_sorted_tuples(reloaded_df) == collect_sorted_tuples(df)


def test_reads_csv_with_bom_crlf_and_no_helper_columns(spark, tmp_path):
    lines = [",".join(CUSTOMER_COLUMNS), "A-1" + "," * 18 + "007", ""]
    (tmp_path / "customers_raw.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    raw_df = inputs.read_input(spark, str(tmp_path), "customers_raw")
    assert collect_sorted_tuples(raw_df, "customer_id", "seats", "seats_current") == [
        ("A-1", None, "007")
    ]


def test_single_line_csv_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    lines = [f'{index:05},"a, ""quoted"" é"' for index in range(5000)]
    (tmp_path / "large.csv").write_text(
        "\n".join(["first,last", *lines]), encoding="utf-8"
    )
    multiline_df, single_line_df = (
        csv_text.read_text_table(
            session, f"{tmp_path}/large.csv", ["first", "last"], single_line
        )
        for single_line in (False, True)
    )
    partition_counts = [
        df.select(F.spark_partition_id()).distinct().count()
        for df in (multiline_df, single_line_df)
    ]
    assert partition_counts[0] == 1 and partition_counts[1] > 4
    assert collect_sorted_tuples(single_line_df) == collect_sorted_tuples(multiline_df)


@pytest.mark.parametrize(
    "record", ['A,"two\nlines"' + "," * 17, "A" + "," * 18 + '"two\nlines"']
)
def test_single_line_csv_rejects_embedded_newlines(spark, tmp_path, record):
    (tmp_path / "customers_raw.csv").write_text(
        "\n".join([",".join(CUSTOMER_COLUMNS), record])
    )
    assert Exports(spark, str(tmp_path)).customers("customer_id").count() == 1
    with pytest.raises(Exception, match="MALFORMED"):
        Exports(spark, str(tmp_path), single_line=True).customers("customer_id").count()


def test_errors_identify_missing_inputs_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="customers_raw.csv"):
        inputs.read_input(spark, str(tmp_path), "customers_raw")
    (tmp_path / "customers_raw.csv").write_text(",".join(CUSTOMER_COLUMNS[:-1]))
    with pytest.raises(ValueError, match="seats_current"):
        inputs.read_input(spark, str(tmp_path), "customers_raw")


def test_truncated_json_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "note.json").write_text('{"pending": tr')
    assert files.read_json(spark, f"{tmp_path}/note.json") == {}


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    scratch.get_shared_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("file_format", FORMATS)
@pytest.mark.parametrize("count", [0, 2])
def test_warehouse_round_trip_preserves_schema_and_rows(
    spark, tmp_path, file_format, count
):
    rows = [
        (
            date(2024, 1, 1),
            ' "a",\n\\',
            0.1 + 0.2,
            datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC),
        ),
        (date(2024, 2, 1), None, None, None),
    ]
    df = create_local_frame(
        spark, rows[:count], "day date, text string, x double, seen timestamp"
    )
    Warehouse(spark, str(tmp_path), file_format).write(
        "table", df, partition_by=["day"]
    )
    reloaded_df = Warehouse(spark, str(tmp_path)).read("table")
    assert reloaded_df.dtypes == df.dtypes and collect_sorted_tuples(
        reloaded_df
    ) == collect_sorted_tuples(df)


def test_is_finished_requires_intact_files_and_matching_stamp(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write("table", spark.range(10), stamp="monday")
    assert warehouse.is_finished("table", "monday")
    assert not warehouse.is_finished("table", "tuesday")
    Path(min(get_data_file_mtimes(tmp_path))).write_bytes(b"")
    assert not warehouse.is_finished("table")


def test_failed_overwrite_preserves_previous_version(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    failing_df = spark.range(10).filter(F.isnull(F.assert_true(F.col("id") < 9)))
    with pytest.raises(PySparkException):
        warehouse.write("table", failing_df)
    with pytest.raises(FileNotFoundError):
        warehouse.read("table")
    warehouse.write("table", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.write("table", failing_df)
    assert collect_sorted_tuples(warehouse.read("table")) == [(0,), (1,), (2,)]


def test_read_ignores_hidden_files_but_rejects_untracked_data_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write("table", spark.range(3))
    table_dir = Path(warehouse.path("table"))
    (table_dir / "_note").write_text("x")
    assert warehouse.is_finished("table") and warehouse.read("table").count() == 3
    (table_dir / "copy.parquet").write_bytes(
        Path(max(get_data_file_mtimes(table_dir))).read_bytes()
    )
    with pytest.raises(CorruptTableError):
        warehouse.read("table")


def test_writer_removes_only_its_own_old_versions(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).write("table", spark.range(1))
    previous_run_mtimes = get_data_file_mtimes(tmp_path)
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(RETAINED_VERSIONS + 2):
        warehouse.write("table", warehouse.read("table").selectExpr("id + 1 AS id"))
    assert collect_sorted_tuples(warehouse.read("table")) == [(RETAINED_VERSIONS + 2,)]
    assert len(list(tmp_path.glob("table/v*"))) == 1 + RETAINED_VERSIONS
    assert previous_run_mtimes.items() <= get_data_file_mtimes(tmp_path).items()


def test_unmanaged_directories_are_never_overwritten(spark, tmp_path):
    unmanaged_file = tmp_path / "data" / "precious.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path)).write("data", spark.range(1))
    with pytest.raises(FileExistsError):
        KeyedTable(spark, str(tmp_path), ["id"]).create(spark.range(1))
    assert unmanaged_file.read_text() == "keep"


def take_changes(current_df, changes_df):
    return changes_df


def values(spark, ids, value):
    return create_local_frame(
        spark, [(n % 4, n, value) for n in ids], "part int, id long, value string"
    )


def count_parquet_rows(paths) -> int:
    return sum(pq.read_metadata(path).num_rows for path in paths)


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.create(values(spark, [1, 2], "old"), buckets=1)
    monkeypatch.setattr(table.versions, "commit", Mock(side_effect=OSError("stopped")))
    with pytest.raises(OSError, match="stopped"):
        table.merge(values(spark, [2], "new"), take_changes)

    reopened = KeyedTable(spark, str(tmp_path), ["id"])
    assert collect_sorted_tuples(reopened.read(), "id", "value") == [
        (1, "old"),
        (2, "old"),
    ]
    reopened.merge(values(spark, [2, 3], "new"), take_changes)
    assert collect_sorted_tuples(reopened.read(), "id", "value") == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_merge_writes_only_updated_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.create(values(spark, range(4000), "old"), buckets=8)
    before = get_data_file_mtimes(tmp_path)
    table.merge(values(spark, range(0, 4000, 100), "new"), take_changes)
    after = get_data_file_mtimes(tmp_path)
    assert (
        before.items() <= after.items()
        and count_parquet_rows(after.keys() - before.keys()) == 40
    )
    assert collect_sorted_tuples(table.read().groupBy("value").count()) == [
        ("new", 40),
        ("old", 3960),
    ]


def test_compaction_keeps_latest_rows_and_skips_unchanged_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MOST_BATCHES", 2)
    table = KeyedTable(spark, str(tmp_path), ["part", "id"], partition_by="part")
    expected = dict.fromkeys(range(80), "first")
    table.create(values(spark, expected, "first"))
    batches = [[1, 81], [81, 82], [2], [2, 81], range(1, 80, 4), [85], [85, 5]]
    for batch_id, ids in enumerate(batches):
        incoming = dict.fromkeys(ids, str(batch_id))
        if batch_id in (0, 1, 5):
            table.insert(values(spark, [*ids, *ids], str(batch_id)))
            expected = incoming | expected
        else:
            table.merge(values(spark, ids, str(batch_id)), take_changes)
            expected |= incoming
        assert collect_sorted_tuples(table.read(), "id", "value") == sorted(
            expected.items()
        )
    assert len(table.versions.current()["parts"]) == 3
    assert (
        count_parquet_rows(
            path for path in get_data_file_mtimes(tmp_path) if "part=3" in path
        )
        == 20
    )


def test_replay_delivers_each_row_exactly_once(spark, odd_folder, tmp_path):
    updates_df = inputs.read_input(spark, odd_folder, "monthly_updates")
    multi_file_dir = tmp_path / "many files"
    updates_df.repartition(7).write.parquet(f"{multi_file_dir}/monthly_updates.parquet")
    for input_dir in (odd_folder, str(multi_file_dir)):
        replay = Deliveries.replay(spark, input_dir, "monthly_updates", batches=3)
        batches = [collect_rows(batch_df) for batch_df in replay.batches()]
        assert len(batches) == 3
        assert_same_rows(sum(batches, []), collect_rows(updates_df))
    assert replay.path.startswith(str(multi_file_dir))

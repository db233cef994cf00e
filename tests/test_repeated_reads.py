"""Check that long-running jobs avoid redundant counts, scans and copies. All data is synthetic."""

import os
from datetime import date

import pytest

from holdfast.operators.frames import create_local_frame
from holdfast.plans import reconciliation, sql_layer
from holdfast.plans.exports import Exports, StoredFolder
from holdfast.plans.publish import ACTIVITY, FEATURES, AnalysisRun
from holdfast.plans.releases import ReleaseStore
from holdfast.sources.buckets import Buckets
from holdfast.sources.warehouse import Warehouse
from tests import test_shuffle_volume
from tests.support import get_data_file_mtimes, collect_sorted_tuples, write_inputs
from tests.test_updates import update

session = test_shuffle_volume.session
shuffles_of = test_shuffle_volume.shuffles_of

SCHEMA = "customer_id string, month_start date, note string"
ROWS = [
    (None, date(2024, 1, 1), "no id"),
    ("", None, None),
    *[("A", date(2024, 1, 1), "twice")] * 2,
    *[(f"B{i}", date(2024, 1 + i % 2, 1), 'a,"\n') for i in range(8)],
]


def write_dirty_inputs(folder) -> str:
    """Write exports with duplicates, missing keys and an orphan ID, plus one update per export."""
    customer = {"customer_id": "A", "signup_date": "2024-01-05", "plan_tier": "Growth"}
    january_row = {
        "customer_id": "A",
        "month_start": "2024-01-01",
        "tenure_month": "0",
        "mrr": "10",
    }
    orphan_row = {"customer_id": "stray", "month_start": "2024-03-01"}
    return write_inputs(
        folder,
        customers_raw=[customer, customer, {"customer_id": "B"}, {"country": "X"}],
        customer_monthly_raw=[january_row, january_row, orphan_row, {"mrr": "1"}],
        customer_updates=[update(1, 1, customer_id="C")],
        monthly_updates=[update(1, 1, **january_row | {"mrr": "20"})],
    )


@pytest.fixture
def jobs_of(spark):
    """Return a function that counts the Spark jobs triggered by a callable."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()

    def count_jobs(func) -> int:
        jobs_before = scheduler.numTotalJobs()
        func()
        return scheduler.numTotalJobs() - jobs_before

    return count_jobs


def test_release_diff_reads_activity_in_place_without_shuffle(
    session, tmp_path, shuffles_of, jobs_of
):
    input_folder = write_dirty_inputs(tmp_path / "in")
    releases = ReleaseStore(session, str(tmp_path / "books"))
    releases.start_once(Exports(session, input_folder))
    changes = releases.close_month(input_folder)
    activity_diff, features_diff = (
        changes.filter(changes.table_name == name) for name in (ACTIVITY, FEATURES)
    )
    assert [releases.folder in file for file in activity_diff.inputFiles()] == [
        True
    ] * 4
    assert shuffles_of(activity_diff) == []
    assert collect_sorted_tuples(activity_diff) == [(ACTIVITY, 2, 2, 0, 0, 1)]
    assert collect_sorted_tuples(features_diff) == [(FEATURES, 2, 3, 1, 0, 1)]

    stored_exports = Exports(session, StoredFolder(releases.folder)).bucketed()
    assert (
        jobs_of(stored_exports.count_raw_rows) == 0
        and stored_exports.count_raw_rows() == 9
    )


def test_bucketed_exports_are_not_recounted(session, tmp_path, empty_folder, jobs_of):
    for folder, expected_count in (
        (write_dirty_inputs(tmp_path), 8),
        (empty_folder, 0),
    ):
        exports = Exports(session, folder).bucketed()
        assert (
            jobs_of(exports.count_raw_rows) == 0
            and exports.count_raw_rows() == expected_count
        )


def test_regroup_runs_one_job_when_bucket_counts_match(session, jobs_of):
    bucketed = Buckets(2).store(create_local_frame(session, ROWS, SCHEMA))
    assert jobs_of(lambda: Buckets(2).regroup(bucketed, clustered_in=Buckets(2))) == 1
    assert jobs_of(lambda: Buckets(4).regroup(bucketed, clustered_in=Buckets(2))) > 1


def test_bucketed_table_is_read_in_place(session, tmp_path, shuffles_of):
    folder = tmp_path / "it's 100% here"
    warehouse = Warehouse(session, os.path.relpath(folder))
    warehouse.write_bucketed(
        "t", create_local_frame(session, ROWS, SCHEMA), Buckets(2), ["month_start"]
    )
    file_mtimes = get_data_file_mtimes(folder)
    table = warehouse.read_bucketed("t", Buckets(2))
    assert shuffles_of(table.groupBy("customer_id").count()) == []
    assert (
        collect_sorted_tuples(table)
        == collect_sorted_tuples(warehouse.read("t"))
        == ROWS
    )
    assert set(map(os.path.basename, table.inputFiles())) == set(
        map(os.path.basename, file_mtimes)
    )
    assert get_data_file_mtimes(folder) == file_mtimes
    assert not session.catalog.listTables(pattern="holdfast_*")


@pytest.mark.parametrize("file_format, count", [("parquet", 4), ("csv", 2)])
def test_table_is_copied_for_csv_or_bucket_count_mismatch(
    session, tmp_path, shuffles_of, file_format, count
):
    warehouse = Warehouse(session, str(tmp_path), file_format)
    df = create_local_frame(session, ROWS, SCHEMA)
    warehouse.write_bucketed("t", df, Buckets(2), ["month_start"])
    table = warehouse.read_bucketed("t", Buckets(count))
    assert not any(warehouse.folder in file for file in table.inputFiles())
    assert shuffles_of(table.groupBy("customer_id").count()) == []
    assert collect_sorted_tuples(table) == collect_sorted_tuples(
        warehouse.write("plain", df, ["month_start"])
    )


def test_empty_bucketed_table_preserves_schema(session, tmp_path):
    warehouse = Warehouse(session, str(tmp_path))
    empty_df = session.createDataFrame([], SCHEMA)
    warehouse.write_bucketed("t", empty_df, Buckets(2), ["month_start"])
    table = warehouse.read_bucketed("t", Buckets(2))
    assert table.dtypes == empty_df.dtypes and collect_sorted_tuples(table) == []


@pytest.fixture(scope="module")
def layer(spark, tmp_path_factory):
    exports = Exports(
        spark.newSession(), write_dirty_inputs(tmp_path_factory.mktemp("untidy"))
    )
    return sql_layer.PublishedSqlLayer(
        exports.bucketed(), shared_reports=["revenue_at_risk"]
    )


def test_cohort_retention_scans_activity_once(layer, capsys):
    report = layer.report("cohort_retention")
    report.explain()
    assert capsys.readouterr().out.count("month_start:date") == 1
    # Only the orphan ID has a March row, which extends the observation window through March.
    assert collect_sorted_tuples(report) == [
        ("2024-01", 0, 1, 1, 100.0),
        ("2024-01", 1, 1, 0, 0.0),
        ("2024-01", 2, 1, 0, 0.0),
    ]


def test_shared_report_is_not_recomputed(layer, shuffles_of):
    assert shuffles_of(layer.report("revenue_at_risk")) == []
    assert shuffles_of(layer.report("churn_by_plan"))


def test_post_clean_checks_join_reported_tenure_once(layer, tmp_path):
    customers = layer.exports.customers()
    features = Warehouse(customers.sparkSession, str(tmp_path)).write(
        FEATURES, customers.union(customers)
    )
    checks = reconciliation.check_clean_tables(
        features, layer.exports.activity(), layer
    )
    assert not set(checks.inputFiles()) & set(features.inputFiles())
    assert collect_sorted_tuples(
        checks.filter("NOT ok"), "check_name", "checked", "violations"
    ) == [
        ("duplicate_customer_ids", 4, 2),
        ("orphan_activity_ids", 2, 1),
        ("tenure_differs", 4, 4),
    ]


def test_check_groups_are_aggregated_together_and_empty_group_passes(session, jobs_of):
    outcomes = {"mixed": [True, False, False, None], "empty": [], "sound": [True]}
    results = {
        name: session.createDataFrame(list(zip(ok_flags)), "ok boolean")
        for name, ok_flags in outcomes.items()
    }
    assert jobs_of(lambda: reconciliation._summarise_check_groups(results)) == 2
    assert reconciliation._summarise_check_groups(results) == [
        ("mixed", 4, 2, False),
        ("empty", 0, 0, True),
        ("sound", 1, 0, True),
    ]


def test_raw_rows_are_counted_when_metadata_has_no_count(session, tmp_path):
    exports = Exports(session, write_dirty_inputs(tmp_path / "in"))
    resumed_run = AnalysisRun(
        exports, Warehouse(session, f"{tmp_path}/out"), resume=True
    )
    resumed_run.warehouse.write(
        ACTIVITY, create_local_frame(session, ROWS, SCHEMA), stamp=resumed_run._stamp
    )
    assert resumed_run._raw_rows() == 8


def test_reused_tables_are_counted_in_single_aggregation(session, tmp_path, jobs_of):
    exports = Exports(session, write_dirty_inputs(tmp_path / "in"))
    resumed_run = AnalysisRun(
        exports, Warehouse(session, f"{tmp_path}/out"), resume=True
    )
    df = create_local_frame(session, [*ROWS, (None, None, None)], SCHEMA)
    resumed_run.warehouse.write(ACTIVITY, df, stamp=resumed_run._stamp)
    resumed_run.warehouse.write(
        FEATURES, df.drop("note").limit(0), stamp=resumed_run._stamp
    )
    assert resumed_run.publish_cleaned_tables() == [
        (ACTIVITY, "kept", 13, 3),
        (FEATURES, "kept", 0, 2),
    ]
    assert jobs_of(resumed_run.publish_cleaned_tables) == 2

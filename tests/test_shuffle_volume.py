"""Tests that long-running jobs avoid shuffling monthly activity rows. All data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from holdfast.joins import sift
from holdfast.operators import cleaning, quarantine, reconcile
from holdfast.plans import sql_layer
from holdfast.plans.exports import Exports
from holdfast.plans.publish import ACTIVITY, FEATURES, AnalysisRun
from holdfast.plans.refresh import MonthlyRefresh
from holdfast.sources import buckets, keyed_table
from holdfast.sources.buckets import Buckets
from holdfast.streaming import final_window
from tests.support import collect_sorted_tuples


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with auto-broadcast disabled and the bucket count fixed at two."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(Buckets, "for_rows", lambda spark, rows: Buckets(2))
    return session


@pytest.fixture
def shuffles_of(capsys):
    """Return a helper that lists the first key of each hash exchange in a DataFrame's plan."""

    def get_first_shuffle_keys(df) -> list[str]:
        df.explain()
        return re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)

    return get_first_shuffle_keys


def test_bucket_count_scales_to_keep_bucket_size_bounded(spark):
    assert Buckets.for_rows(spark, 0).count == 1
    for row_count in (10**9, 6 * 10**9):
        rows_per_bucket = row_count / Buckets.for_rows(spark, row_count).count
        assert (
            buckets.MOST_BUCKET_ROWS / 2 < rows_per_bucket <= buckets.MOST_BUCKET_ROWS
        )


def test_bucketed_releases_are_compared_without_a_shuffle(session, shuffles_of):
    before = [("A", 1, 1.0), ("A", 2, 1.0), ("A", 3, None), ("B", 1, 1.0)]
    after = [
        ("A", 1, 1.004),
        ("A", 2, 2.0),
        ("A", 3, None),
        ("A", 4, 1.0),
        ("C", 1, 1.0),
    ]
    tables = [
        Buckets(2).regroup(
            session.createDataFrame(rows, "customer_id string, m int, mrr double")
        )
        for rows in (before, after)
    ]
    changes_df = reconcile.count_changes(
        *tables, ["customer_id", "m"], 0.005, "customer_id"
    )
    assert shuffles_of(changes_df) == []
    assert collect_sorted_tuples(changes_df) == [(4, 5, 2, 1, 1)]
    assert not session.catalog.listTables(pattern="holdfast_*")


def test_join_prefilter_keeps_all_matches_with_few_false_positives(
    session, shuffles_of
):
    df = session.range(10_000).selectExpr("nullif(id, 1) AS id")
    candidates_df, unmatched_df = sift(
        df, session.range(0, 10_000, 20).selectExpr("int(id) AS id")
    )
    candidate_ids = [row.id for row in candidates_df.collect()]
    assert set(range(0, 10_000, 20)) <= set(candidate_ids) and len(candidate_ids) < 800
    assert len(candidate_ids) + unmatched_df.count() == 10_000
    assert "id" not in shuffles_of(unmatched_df)


def test_bucketing_avoids_customer_shuffle_in_deduplication_and_sql_reports(
    session, odd_folder, shuffles_of
):
    unbucketed = Exports(session, odd_folder)
    bucketed = unbucketed.bucketed().cleaned_once()
    distinct_df = cleaning.distinct_activity(bucketed.raw_activity)
    assert shuffles_of(distinct_df) == []
    assert collect_sorted_tuples(distinct_df) == collect_sorted_tuples(
        cleaning.distinct_activity(unbucketed.raw_activity)
    )
    for report in ("survival_curve", "cohort_retention"):
        assert "customer_id" not in shuffles_of(
            sql_layer.SqlLayer(bucketed).report(report)
        )


@pytest.fixture
def sifted(monkeypatch):
    """Force the non-broadcast path and record the rows each prefilter excludes from its join."""
    unmatched_dfs = []

    def sift_spy(df, keys_df):
        candidates_df, unmatched_df = sift(df, keys_df)
        unmatched_dfs.append(unmatched_df)
        return candidates_df, unmatched_df

    for module in (keyed_table, quarantine):
        monkeypatch.setattr(module, "fits_broadcast", lambda keys_df: False)
        monkeypatch.setattr(module, "sift", sift_spy)
    return unmatched_dfs


def test_account_state_update_shuffles_once(session, shuffles_of):
    string_columns = (
        "month_start",
        "mrr",
        "adoption_rate",
        "support_tickets",
        "nps_score",
    )

    def make_monthly_df(mrr_expr: str):
        df = session.range(5).selectExpr(
            "'A' AS customer_id", "make_date(2024, id + 1, 1) month"
        )
        null_padded_df = df.withColumns(
            dict.fromkeys(string_columns, F.lit(None).cast("string"))
        )
        return null_padded_df.withColumn("mrr", F.expr(mrr_expr))

    state_df = final_window._build_account_rows(
        make_monthly_df("'20'")
    ).localCheckpoint()
    updates_df = make_monthly_df(
        "CASE month(month) WHEN 5 THEN '110' WHEN 4 THEN '3' END"
    )
    accounts_df = final_window._update_account_state(state_df, updates_df)
    assert shuffles_of(accounts_df) == ["customer_id"]
    assert collect_sorted_tuples(accounts_df, "tenure_months", "final_mrr") == [
        (5, 50.0)
    ]


def test_refresh_writes_one_file_per_bucket_per_month(session, odd_folder, tmp_path):
    MonthlyRefresh(session, str(tmp_path)).load_once(Exports(session, odd_folder))
    stored_df = session.read.parquet(
        *map(str, tmp_path.glob("activity_clean/*/month_start=*"))
    )
    file_buckets_df = stored_df.select(
        "_metadata.file_path", F.pmod(F.hash("customer_id"), F.lit(2))
    )
    assert file_buckets_df.distinct().count() == len(stored_df.inputFiles())

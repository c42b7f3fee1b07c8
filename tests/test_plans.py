"""Plan shapes: filters and column pruning reach the scan, no Python runs per row, no
Cartesian products, and stored partitions are pruned on read-back."""

import re

import pytest
from starloom.plans import activity, listening
from starloom.queries import listening as L
from starloom.queries import retail as R
from starloom.streaming.live_sessions import session_parts
from tests.compare import data_dir
from tests.fixtures import catalog_frame, log_frame

REPORTS = ["fact_songplays", "dim_users_history", "user_sessions", "listening_sessions_by_gap", "top_artists", "match_rate_by_month",
           "churned_users", "sales_summary_matched", "sales_summary_outer", "orders_orphans"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian_product(spark, name):
    df = getattr(L, name, None) or getattr(R, name)
    text = plan(df(spark, data_dir("sf0.01")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text, forbidden


def test_play_filter_and_pruning_reach_the_scan(spark):
    text = plan(L.dim_users(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in text
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "userAgent" not in read_schema and "firstName" in read_schema


@pytest.mark.parametrize("report", [activity.churned_users, session_parts])
def test_repeated_plays_are_found_without_moving_whole_rows(spark, report):
    text = plan(report(spark.read.parquet(f"{data_dir('sf0.01')}/play_log.parquet")))
    assert "userAgent" in text and not re.search(r"keys=\[[^\]]*userAgent", text)


def test_fact_in_sql_moves_whole_rows_once(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(listening.fact_songplays_sql(log_frame(spark), catalog_frame(spark)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", text)
    assert dealt and not any("gent" in keys or "artist" in keys for keys in dealt), dealt

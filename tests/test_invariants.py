"""Properties that hold on any input: results do not depend on how the input is partitioned,
and the two sales summaries agree where nothing is repeated, unmatched or missing."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import activity, listening, retail
from tests.compare import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("report", ["fact", "history", "sessions", "current", "top_songs"])
def test_results_do_not_depend_on_input_partitioning(spark, report):
    folder = data_dir("sf0.01")
    log = spark.read.parquet(f"{folder}/play_log.parquet")
    catalog = spark.read.parquet(f"{folder}/song_catalog.parquet")
    build = {
        "fact": lambda lg: listening.fact_songplays(lg, catalog),
        "history": activity.dim_users_history,
        "sessions": activity.user_sessions,
        "current": activity.dim_users_current,
        "top_songs": lambda lg: activity.top_songs_monthly(listening.fact_songplays(lg, catalog)),
    }[report]
    shuffled = log.repartition(13, F.rand(seed=5))
    assert rows(build(log)) == rows(build(shuffled))


def test_summaries_agree_on_clean_inputs(spark):
    folder = data_dir("sf0.01")
    t = {n: spark.read.parquet(f"{folder}/{n}.parquet")
         for n in ("customer_lo", "customer_ny", "salesman_lo", "salesman_ny", "retail_orders")}
    c_lo, c_ny = t["customer_lo"].distinct(), t["customer_ny"].distinct()
    c_ny = c_ny.join(c_lo.select("customer_id"), "customer_id", "left_anti")     # no id in both shards
    c_ny = c_ny.join(c_ny.groupBy("customer_id").count().where("count > 1"), "customer_id", "left_anti")
    s_lo = t["salesman_lo"]
    s_ny = t["salesman_ny"].join(s_lo.select("salesman_id"), "salesman_id", "left_anti")
    customers = c_lo.select("customer_id").union(c_ny.select("customer_id"))
    salesmen = s_lo.select("salesman_id").union(s_ny.select("salesman_id"))
    orders = (t["retail_orders"].distinct().where(F.col("purch_amt").isNotNull())
              .join(customers, "customer_id", "left_semi").join(salesmen, "salesman_id", "left_semi")
              .select("ord_no", "purch_amt", "ord_date", "customer_id", "salesman_id"))
    c_lo = c_lo.join(orders.select("customer_id"), "customer_id", "left_semi").select(t["customer_lo"].columns)
    c_ny = c_ny.join(orders.select("customer_id"), "customer_id", "left_semi").select(t["customer_ny"].columns)
    matched = {(r.name, r.city): float(r.total_purch_amt)
               for r in retail.sales_summary_matched(c_lo, c_ny, orders, s_lo, s_ny).collect()}
    outer = {(r.name, r.city): round(r.tot_purch_amt, 2)
             for r in retail.sales_summary_outer(c_lo, c_ny, orders, s_lo, s_ny).collect()}
    assert matched and matched == outer

"""Streaming loads on files that arrive in waves, with a restart between waves."""

import json
import os

from pyspark.sql import functions as F
from starloom.plans import listening, retail
from starloom.streaming.sales_summary import read_sales_summary, start_sales_summary
from tests.fixtures import LOG, catalog_frame, log_frame, retail_frames

# A late row: delivered in the last day file but dated in 2018.
WAVES = [LOG[:2], LOG[2:4], LOG[4:] + [(1546214400000, "NextSong", "7", "free", "Ay", "One", 200.5)]]


def write_day_file(root, name, rows, spark):
    df = log_frame(spark, rows)
    os.makedirs(f"{root}/log-data", exist_ok=True)
    with open(f"{root}/log-data/{name}", "w") as f:
        for row in df.collect():
            f.write(json.dumps({k: v for k, v in row.asDict().items() if v is not None and k != "file_path"}) + "\n")


def expected_fact(spark):
    all_rows = [r for wave in WAVES for r in wave]
    return sorted(map(tuple, listening.fact_songplays(log_frame(spark, all_rows), catalog_frame(spark)).collect()),
                  key=str)


def test_sales_summary_stream_equals_the_batch_summary(spark, scratch):
    c_lo, c_ny, orders, s_lo, s_ny = retail_frames(spark)
    customers = retail.merge_customers(c_lo, c_ny, False)
    salesmen = retail.merge_salesmen(s_lo, s_ny, False)
    state = f"{scratch}/state"
    batches = [orders.where(F.col("ord_no") <= 2), orders.where(F.col("ord_no").between(3, 5)),
               orders.where(F.col("ord_no") > 5)]
    for i, batch in enumerate(batches):
        batch.write.parquet(f"{scratch}/orders/batch={i}")
        for q in start_sales_summary(spark, f"{scratch}/orders", customers, salesmen, state):
            q.awaitTermination()
        got = {(r.name, r.city): round(r.tot_purch_amt, 2)
               for r in read_sales_summary(spark, state, customers).collect()}
        so_far = orders.where(F.col("ord_no") <= {0: 2, 1: 5, 2: 7}[i])
        want = {(r.name, r.city): round(r.tot_purch_amt, 2)
                for r in retail.sales_summary_outer(c_lo, c_ny, so_far, s_lo, s_ny).collect()}
        assert got == want

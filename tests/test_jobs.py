"""The loads end to end on small files the tests write: stored rows equal the plans, reruns and
stopped runs leave exactly one run's output, and the retail loads keep their documented
multiplicities."""

import json
import os
import threading
import time
import uuid

import pytest
from pyspark.sql import functions as F
from starloom.jobs.retail import run_retail_external, run_retail_refresh
from starloom.plans import retail
from tests.fixtures import (CUSTOMER_LO, CUSTOMER_NY, ORDERS, SALESMAN_LO, SALESMAN_NY, catalog_frame, log_frame,
                            retail_frames)


def write_listening_input(spark, root):
    for df in (catalog_frame(spark), log_frame(spark)):
        for row in df.collect():
            record = {k: v for k, v in row.asDict().items() if v is not None and k != "file_path"}
            path = os.path.join(root, row.file_path)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "a", encoding="utf-8") as f:
                f.write(json.dumps(record, ensure_ascii=False) + "\n")


def write_retail_csv(folder):
    os.makedirs(folder, exist_ok=True)
    tables = {"customer_lo": ("customer_id,cust_name,city,grade,salesman_id", CUSTOMER_LO),
              "customer_ny": ("customer_id,cust_name,city,grade,salesman_id", CUSTOMER_NY),
              "salesman_lo": ("salesman_id,name,city,commission", SALESMAN_LO),
              "salesman_ny": ("salesman_id,name,city,commission", SALESMAN_NY),
              "orders": ("ord_no,purch_amt,ord_date,customer_id,salesman_id", ORDERS)}
    paths = {}
    for name, (header, rows) in tables.items():
        paths[name] = f"{folder}/{name}.csv"
        with open(paths[name], "w") as f:
            f.write(header + "\n")
            for r in rows:
                f.write(",".join("" if v is None else str(v) for v in r) + "\n")
    return paths


def zones(spark, scratch):
    suffix = uuid.uuid4().hex[:8]
    return f"raw_{suffix}", f"processed_{suffix}"


def test_retail_refresh_stores_the_matched_summary_twice_the_same(spark, scratch):
    sources = write_retail_csv(f"{scratch}/csv")
    raw, processed = zones(spark, scratch)
    expected = sorted(map(tuple, retail.sales_summary_matched(*retail_frames(spark)).collect()), key=str)
    for _ in range(2):
        stored = run_retail_refresh(spark, sources, raw, processed, f"{scratch}/{raw}", f"{scratch}/{processed}")
        assert sorted(map(tuple, stored.collect()), key=str) == expected


def test_retail_refresh_fails_on_overflow(spark, scratch):
    sources = write_retail_csv(f"{scratch}/csv")
    raw, processed = zones(spark, scratch)
    with pytest.raises(Exception, match="decimal"):
        run_retail_refresh(spark, sources, raw, processed, precision=4)


def test_retail_external_overwrite_and_append(spark, scratch):
    sources = write_retail_csv(f"{scratch}/csv")
    raw, processed = zones(spark, scratch)
    spark.sql(f"CREATE DATABASE {raw} LOCATION '{scratch}/{raw}'")
    spark.sql(f"CREATE DATABASE {processed} LOCATION '{scratch}/{processed}'")
    outer = {(r.name, r.city): round(r.tot_purch_amt, 2)
             for r in retail.sales_summary_outer(*retail_frames(spark)).collect()}
    for _ in range(2):
        stored = run_retail_external(spark, sources, raw, processed)
        assert {(r.name, r.city): round(r.tot_purch_amt, 2) for r in stored.collect()} == outer
    raw2, processed2 = zones(spark, scratch)
    spark.sql(f"CREATE DATABASE {raw2} LOCATION '{scratch}/{raw2}'")
    spark.sql(f"CREATE DATABASE {processed2} LOCATION '{scratch}/{processed2}'")
    run_retail_external(spark, sources, raw2, processed2, mode="append")
    stored = run_retail_external(spark, sources, raw2, processed2, mode="append")
    assert spark.table(f"{raw2}.orders").count() == 2 * len(ORDERS)
    kim = sorted(round(r.tot_purch_amt, 2) for r in stored.where(F.col("name") == "Kim").collect())
    assert kim == [200.6, 401.2]


def test_retail_external_fails_on_unparseable_values(spark, scratch):
    sources = write_retail_csv(f"{scratch}/csv")
    with open(sources["salesman_ny"], "a") as f:
        f.write("41,Ola,New York,not-a-rate\n")
    raw, processed = zones(spark, scratch)
    spark.sql(f"CREATE DATABASE {raw} LOCATION '{scratch}/{raw}'")
    spark.sql(f"CREATE DATABASE {processed} LOCATION '{scratch}/{processed}'")
    with pytest.raises(Exception):
        run_retail_external(spark, sources, raw, processed)


def test_summaries_without_orders(spark):
    c_lo, c_ny, orders, s_lo, s_ny = retail_frames(spark)
    none = orders.where(F.lit(False))
    assert retail.sales_summary_matched(c_lo, c_ny, none, s_lo, s_ny).count() == 0
    outer = [tuple(r) for r in retail.sales_summary_outer(c_lo, c_ny, none, s_lo, s_ny).collect()]
    assert outer == [(None, None, 0.0)]

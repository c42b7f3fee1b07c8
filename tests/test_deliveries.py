"""CSV deliveries, damaged extracts and erased users. All rows, names and damage are made up."""

import csv
import glob

import pytest

from starloom import schemas
from starloom.jobs.retail import run_retail_quarantine
from starloom.plans.listening import dim_users, fact_songplays
from starloom.sinks.csv_files import read_csv_files, write_csv_files
from tests.fixtures import CUSTOMER_LO, CUSTOMER_NY, ORDERS, SALESMAN_LO, SALESMAN_NY

ODD_TEXTS = ["", None, '"', '""', 'a "b", c', "a,b", "\\", '\\"', "a\\", " lead", "trail ", " ", "\t", "two\nlines", "\n",
             "cr\rhere", "crlf\r\nhere", "\r", "é ü 日本 \U0001f3b5", "NULL", "null", "#note", "'", "x" * 50_000]


def test_csv_files_bring_every_value_back(spark, scratch):
    rows = [(i, text, other) for i, text in enumerate(ODD_TEXTS) for other in ("end", None, "")]
    rows += [(None, None, None), rows[3]]
    df = spark.createDataFrame(rows, "id bigint, text string, other string")
    for _ in range(2):
        write_csv_files(df, f"{scratch}/out", rows_per_file=20)
    back = read_csv_files(spark, f"{scratch}/out", df.schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
    outside = []
    for path in glob.glob(f"{scratch}/out/*.csv"):
        with open(path, encoding="utf-8", newline="") as file:
            header, *lines = csv.reader(file)
        assert header == ["id", "text", "other"]
        outside += lines
    assert sorted(outside) == sorted([["" if v is None else str(v) for v in row] for row in rows])


def test_damaged_lines_are_set_aside(spark, scratch):
    extracts = {"customer_lo": (schemas.CUSTOMER, CUSTOMER_LO + [(5, 'Q "R",\nS', "", 1, "n/a"), (6, "Short")]),
                "customer_ny": (schemas.CUSTOMER, CUSTOMER_NY), "salesman_lo": (schemas.SALESMAN, SALESMAN_LO),
                "salesman_ny": (schemas.SALESMAN, [(*SALESMAN_NY[0][:3], "n/a"), *SALESMAN_NY[1:]]),
                "orders": (schemas.ORDER, ORDERS + [(8, 1.0, "2019-02-31", 1, 10)])}
    sources = {name: f"{scratch}/{name}.csv" for name in extracts}
    for name, (schema, rows) in extracts.items():
        with open(sources[name], "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([schema.fieldNames(), *rows])
    for _ in range(2):
        summary = run_retail_quarantine(spark, sources, "quarantine_raw", "quarantine_out").collect()
    # Salesman 20 is rejected, so the order credited to them drops out.
    assert {(r.name, r.city): float(r.total_purch_amt or 0) for r in summary} == {
        ("Kim", "London"): 150.35, ("Max", "New York"): 5.5, ("Lee", "London"): 0}
    rejected = {(r.table_name, r.file_name, r.line) for r in spark.table("quarantine_raw.rejected_lines").collect()}
    assert rejected == {("customer_lo", "customer_lo.csv", '5,"Q ""R"",\nS",,1,n/a'), ("customer_lo", "customer_lo.csv", "6,Short"),
                        ("salesman_ny", "salesman_ny.csv", "20,Max,New York,n/a"), ("orders", "orders.csv", "8,1.0,2019-02-31,1,10")}
    assert spark.table("quarantine_raw.rejected_lines").count() == 4
    assert spark.table("quarantine_raw.orders").count() == len(ORDERS)

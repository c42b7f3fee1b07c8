"""Readers of JSON-lines folders, CSV extracts and landed files, on files the tests write."""

import json
import os
import uuid

import pytest

from starloom import schemas
from starloom.sources.csv_extracts import csv_view, load_csv_table, register_csv_table
from starloom.sources.landing import land_files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _song(song_id, **extra):
    return json.dumps({"song_id": song_id, "num_songs": 1, "title": f" {song_id} ", "duration": 1.5, **extra},
                      ensure_ascii=False) + "\n"


def test_csv_view_keeps_blanks_and_repeats(spark, scratch):
    path = f"{scratch}/c.csv"
    _write(path, "customer_id,cust_name,city,grade,salesman_id\n1,Ann, London ,,10\n1,Ann, London ,,10\n")
    rows = csv_view(spark, path, f"v_{uuid.uuid4().hex[:6]}").collect()
    assert [(r.customer_id, r.city, r.grade) for r in rows] == [(1, " London ", None)] * 2


def test_external_table_binds_by_position_and_fails_on_bad_values(spark, scratch):
    good, bad = f"{scratch}/good/s.csv", f"{scratch}/bad/s.csv"
    _write(good, "col1,col2,col3,col4\n10,Kim,London,0.15\n")
    _write(bad, "col1,col2,col3,col4\n10,Kim,London,high\n")
    zone = f"z_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {zone} LOCATION '{scratch}/{zone}'")
    assert [tuple(r) for r in register_csv_table(spark, f"{zone}.s", f"{scratch}/good", schemas.SALESMAN).collect()] \
        == [(10, "Kim", "London", 0.15)]
    with pytest.raises(Exception):
        register_csv_table(spark, f"{zone}.b", f"{scratch}/bad", schemas.SALESMAN).collect()
    assert os.path.exists(good)  # registered in place, nothing copied or removed


def test_load_csv_table_overwrites_or_appends(spark, scratch):
    path = f"{scratch}/o.csv"
    _write(path, "ord_no,purch_amt\n1,2.5\n1,2.5\n")
    zone = f"z_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {zone} LOCATION '{scratch}/{zone}'")
    spark.createDataFrame([(9, 9.0)], "ord_no int, purch_amt double").write.saveAsTable(f"{zone}.orders")
    assert load_csv_table(spark, path, f"{zone}.orders").count() == 2
    assert load_csv_table(spark, path, f"{zone}.orders", "append").count() == 4


def test_land_files_takes_one_feed_and_names_sources(spark, scratch):
    _write(f"{scratch}/landing/customer_lo.csv", "customer_id,cust_name,city,grade,salesman_id\n1,Ann,London,100,10\n")
    _write(f"{scratch}/landing/sub/customer_ny.csv", "customer_id,cust_name,city,grade,salesman_id\n2,Bob,NY,,11\n")
    _write(f"{scratch}/landing/salesman_lo.csv", "salesman_id,name,city,commission\n10,Kim,London,0.1\n")
    _write(f"{scratch}/landing/source/dummy_2019-07-01.csv", "")
    rows = land_files(spark, f"{scratch}/landing", "customer_*.csv", f"{scratch}/working", schemas.CUSTOMER)
    assert sorted((r.customer_id, r.source_file) for r in rows.collect()) == \
        [(1, "customer_lo.csv"), (2, "customer_ny.csv")]


def test_line_breaks_in_quoted_fields(spark, scratch):
    """An extract made up for the test, with a line break, a comma and quotes inside names."""
    import uuid
    from starloom import schemas
    from starloom.sources.csv_extracts import load_csv_table, read_csv_inferred, register_csv_table
    from starloom.sources.landing import land_files
    rows = [(1, "Ann\nSmith", "a, \"b\"", 0.1), (2, "Bob", "London", 0.2)]
    path = f"{scratch}/salesman.csv"
    with open(path, "w") as file:
        file.write('salesman_id,name,city,commission\n1,"Ann\nSmith","a, ""b""",0.1\n2,Bob,London,0.2\n')
    table = f"t_{uuid.uuid4().hex[:8]}"
    read = [read_csv_inferred(spark, path), load_csv_table(spark, path, f"{table}_managed"),
            register_csv_table(spark, table, path, schemas.SALESMAN),
            land_files(spark, scratch, "salesman*.csv", f"{scratch}/landed").drop("source_file")]
    assert [sorted(map(tuple, df.collect())) for df in read] == [rows] * 4


def test_no_table_is_left_over_a_bad_file(spark, scratch):
    import uuid
    import pytest
    from starloom import schemas
    from starloom.sources.csv_extracts import register_csv_table
    with open(f"{scratch}/bad.csv", "w") as file:
        file.write("salesman_id,name,city,commission\n1,Ann,London,none\n")
    table = f"t_{uuid.uuid4().hex[:8]}"
    with pytest.raises(Exception):
        register_csv_table(spark, table, f"{scratch}/bad.csv", schemas.SALESMAN)
    assert not spark.catalog.tableExists(table)

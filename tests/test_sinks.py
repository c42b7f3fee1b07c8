"""Dataset and catalog-table writers: replacement, partition merges, upserts and typed inserts."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from starloom import schemas
from starloom.sinks.catalog_tables import (create_table_if_absent, create_typed_table, create_zone,
                                           insert_by_position, replace_table, reset_zones)
from starloom.sinks.rewrites import upsert_latest


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                path = os.path.join(root, n)
                out[os.path.relpath(path, folder)] = os.stat(path).st_mtime_ns
    return out


def test_upsert_keeps_latest_per_key_and_other_keys(spark, scratch):
    path = f"{scratch}/users"
    schema = schemas.schema_of(("user_id", schemas.STR), ("level", schemas.STR), ("last_ts", schemas.LONG))
    how = (path, schema, "user_id", ["last_ts", "level"])
    # The first rows are stored by another writer.
    spark.createDataFrame([("a", "free", 5), ("b", "free", 5)], schema).write.parquet(path)
    batch = spark.createDataFrame([("a", "paid", 9), ("a", "free", 9), ("b", "paid", 1), ("c", None, 2)], schema)
    for _ in range(2):
        upsert_latest(batch, *how)
        got = sorted(map(tuple, spark.read.parquet(path).collect()))
        assert got == [("a", "paid", 9), ("b", "free", 5), ("c", None, 2)]


@pytest.fixture()
def zone(spark, scratch):
    name = f"z_{uuid.uuid4().hex[:8]}"
    create_zone(spark, name, f"{scratch}/{name}")
    return name


def test_replace_table_twice_never_doubles(spark, zone):
    df = spark.createDataFrame([(1, "a"), (1, "a")], "id long, v string")
    replace_table(df, f"{zone}.t")
    assert replace_table(df, f"{zone}.t").count() == 2


def test_create_if_absent_leaves_existing_table(spark, zone):
    create_table_if_absent(spark.createDataFrame([(1,), (2,)], "id long"), f"{zone}.t")
    assert create_table_if_absent(spark.createDataFrame([(3,)], "id long"), f"{zone}.t").count() == 2


def test_insert_by_position_casts_and_fails_on_overflow(spark, zone, scratch):
    table = f"{zone}.summary"
    create_typed_table(spark, table, schemas.MATCHED_SUMMARY, f"{scratch}/summary")
    rows = spark.createDataFrame([("Kim", "London", 150.345)], "sales_name string, sales_city string, total double")
    stored = insert_by_position(rows, table).collect()
    assert [tuple(r) for r in stored] == [("Kim", "London", __import__("decimal").Decimal("150.35"))]
    with pytest.raises(Exception, match="decimal"):
        insert_by_position(rows.withColumn("total", F.lit(1.0e8)), table)


def test_reset_zones_tolerates_absent_zones_and_empties_present_ones(spark, scratch):
    name = f"z_{uuid.uuid4().hex[:8]}"
    reset_zones(spark, {name: f"{scratch}/{name}"})
    spark.createDataFrame([(1,)], "id long").write.saveAsTable(f"{name}.t")
    reset_zones(spark, {name: f"{scratch}/{name}"})
    assert [t.name for t in spark.catalog.listTables(name) if not t.isTemporary] == []

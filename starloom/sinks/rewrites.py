"""Datasets rewritten from their own rows, such that a run stopped at any point loses none.

The new rows are written whole to a folder beside the dataset and marked complete before the dataset is
replaced. If the run is stopped while the dataset is incomplete, :func:`finish_rewrite` replaces it from
there. Marks are files of their own and stay, so a folder half removed is never taken for a complete one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import remove_own_folder
from starloom.sinks.datasets import try_read_dataset, write_dataset
from starloom.sinks.versions import file_system

COMPLETE, APPLIED = ".complete", ".applied"


def _mark(spark: SparkSession, path: str) -> None:
    fs, make = file_system(spark, path)
    fs.create(make(path), False).close()


def _replace(spark: SparkSession, staged: str, path: str, partition_by: list[str]) -> None:
    write_dataset(spark.read.parquet(staged), path, partition_by)
    _mark(spark, staged + APPLIED)


def rewrite_dataset(rows: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Replace the dataset at ``path`` with ``rows``, which may be read from it."""
    spark = rows.sparkSession
    staged = f"{path}.rewrites/{uuid.uuid4().hex}"
    rows.write.parquet(staged)
    _mark(spark, staged + COMPLETE)
    _replace(spark, staged, path, partition_by)
    remove_own_folder(spark, staged)


def finish_rewrite(spark: SparkSession, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Finish a rewrite of the dataset at ``path`` that was stopped, if there is one. Call it before
    reading a dataset in order to rewrite it."""
    folder = f"{path}.rewrites"
    fs, make = file_system(spark, folder)
    if not fs.exists(make(folder)):
        return
    names = {status.getPath().getName() for status in fs.listStatus(make(folder))}
    for name in sorted(n.removesuffix(COMPLETE) for n in names if n.endswith(COMPLETE)):
        if name + APPLIED not in names:
            staged = f"{folder}/{name}"
            _replace(spark, staged, path, partition_by)
            spark.createDataFrame([], spark.read.parquet(staged).schema).write.mode("overwrite").parquet(staged)


def upsert_latest(new_rows: DataFrame, path: str, schema: T.StructType, key: str, version: list[str]) -> None:
    """Upsert ``new_rows`` into the dataset at ``path``, which holds one row for each ``key``: the row with
    the greatest ``version`` tuple (compared left to right, NULL lowest) wins, whether stored or new.

    The dataset is rewritten as a whole, so this is for dimensions, which are small beside the events
    that change them. Running a batch again changes nothing.
    """
    spark = new_rows.sparkSession
    finish_rewrite(spark, path)
    stored = try_read_dataset(spark, path, schema)
    rows = new_rows.select(schema.fieldNames())
    others = [c for c in schema.fieldNames() if c != key and c not in version]
    merged = (rows if stored is None else stored.unionByName(rows)).groupBy(key).agg(
        F.max(F.struct(*version, *others)).alias("best"))
    rewrite_dataset(merged.select(*(c if c == key else f"best.{c}" for c in schema.fieldNames())), path)

"""Parquet tables stored one per file or folder under a common root.

Reading through ``spark.read.parquet`` keeps column pruning and filter pushdown: only the
columns a plan uses are decoded, and row-group statistics skip data a filter excludes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

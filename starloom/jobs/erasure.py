"""Erase users from the stored log, users and songplays datasets.

Each dataset that holds rows of erased users is replaced as a whole, so no file keeps such a row. The
log, which names the users to erase, comes last. A run that is stopped at any point, also while a dataset
is being replaced, is finished by running it again: all other rows are still there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas
from starloom.session import cut_lineage
from starloom.sinks.datasets import read_dataset
from starloom.sinks.rewrites import finish_rewrite, rewrite_dataset

CANCELLED = "Cancellation Confirmation"
#: Ids of erased users that are sent to every task, so that the rows of the datasets stay where they are read.
BROADCAST_USERS = 2_000_000


def cancelled_users(log: DataFrame) -> DataFrame:
    """The ids of logged-in users with a confirmed cancellation, as ``erased_id``."""
    return (log.where((F.col("page") == CANCELLED) & (F.col("userId") != ""))
            .select(F.col("userId").alias("erased_id")).distinct())


def _erase(spark: SparkSession, path: str, schema: T.StructType, user_column: str, erased: DataFrame,
           partition_by: list[str]) -> tuple[int, int]:
    """Rows removed from the dataset and rows left in it."""
    stored = read_dataset(spark, path, schema)
    is_erased = stored[user_column] == erased["erased_id"]
    removed = stored.join(erased, is_erased, "left_semi").count()
    if removed:
        rewrite_dataset(stored.join(erased, is_erased, "left_anti"), path, partition_by)
    return removed, read_dataset(spark, path, schema).count()


def erase_cancelled_users(spark: SparkSession, log_path: str, users_path: str, songplays_path: str) -> DataFrame:
    """Remove every row of users who cancelled from the three datasets. Returns ``table_name,
    rows_removed, rows_left`` for ``log``, ``users`` and ``songplays``; a second run removes nothing."""
    for path, partition_by in ((log_path, []), (users_path, []), (songplays_path, ["year", "month"])):
        finish_rewrite(spark, path, partition_by)
    log = spark.read.parquet(log_path)
    erased = cut_lineage(cancelled_users(log))
    if erased.count() <= BROADCAST_USERS:
        erased = F.broadcast(erased)
    counts = {
        "songplays": _erase(spark, songplays_path, schemas.SONGPLAYS, "user_id", erased, ["year", "month"]),
        "users": _erase(spark, users_path, schemas.USERS, "user_id", erased, []),
        "log": _erase(spark, log_path, log.schema, "userId", erased, []),
    }
    return spark.createDataFrame([(name, *rows) for name, rows in counts.items()],
                                 "table_name string, rows_removed bigint, rows_left bigint")

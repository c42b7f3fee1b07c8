"""Move quarantined log rows whose right values are certain to the clean log, and add their plays to the
stored songplays.

The log is stored in versions (see :mod:`starloom.sinks.versions`). Each holds the clean rows added by it and
all rows in quarantine after it, so a repair writes only rows that were in quarantine, and a row changes sides
in one step. A run that was stopped, or is repeated, adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.incremental import add_log_increment
from starloom.plans.quality import MIN_EPOCH_MS, quarantine_reason, write_log_split
from starloom.sinks.versions import new_version, publish, published_versions


def store_log(log: DataFrame, root: str) -> None:
    """Store the ``log`` split into clean and quarantined rows."""
    version = new_version(log.sparkSession, root)
    write_log_split(log, f"{version}/clean", f"{version}/quarantine")
    publish(log.sparkSession, version)


def read_clean_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(*(f"{version}/clean" for version in published_versions(spark, root)))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rows still in quarantine with their original values and the ``reason``."""
    return spark.read.parquet(f"{published_versions(spark, root)[-1]}/quarantine")


def repaired(rows: DataFrame) -> DataFrame:
    """``rows`` with times in seconds turned into milliseconds and misspelt plays spelt ``NextSong``."""
    play = F.lower(F.trim("page")) == "nextsong"
    return rows.withColumns({
        "ts": F.when(F.col("ts") < MIN_EPOCH_MS, F.col("ts") * 1000).otherwise(F.col("ts")),
        "page": F.when(play, "NextSong").otherwise(F.col("page"))})


def repair_log(spark: SparkSession, root: str, catalog: DataFrame, songplays_path: str) -> int:
    """Repair the quarantine of the log at ``root`` and bring the songplays up to date. Returns how many
    rows became clean; the others stay in quarantine as they were."""
    held = read_quarantine(spark, root)
    original = F.struct(*held.columns).alias("original")
    tried = repaired(held.select("*", original)).withColumn("left", quarantine_reason())
    fixed = tried.where("left IS NULL").drop("left", "original", "reason")
    moved = fixed.count()
    if moved:
        version = new_version(spark, root)
        fixed.write.parquet(f"{version}/clean")
        tried.where("left IS NOT NULL").select("original.*").write.parquet(f"{version}/quarantine")
        publish(spark, version)
    # Also those of an earlier run that was stopped before this step; stored plays are not added again.
    recovered = [f"{version}/clean" for version in published_versions(spark, root)[1:]]
    if recovered:
        add_log_increment(spark.read.parquet(*recovered), catalog, songplays_path)
    return moved

"""Sessions by inactivity gap in each key's time-ordered events, without a per-key window over
all events.

A session starts at an event more than ``gap_ms`` after the key's previous event. As in
:mod:`starloom.operators.runs`, events are cut into time buckets per key: a window per
(key, bucket) finds the gaps inside each bucket and carries the bucket's last time and count on
its first row; a window per key then runs over those first rows and the in-bucket gap rows only,
linking each bucket to the previous one and finding each session's end and size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def gap_sessions(events: DataFrame, key: str, ts: str, gap_ms: int, bucket_ms: int = HOUR_MS,
                 weight: str | None = None) -> DataFrame:
    """One row per session: ``key``, ``session_start`` and ``session_end`` (first and last
    event time) and ``n`` (events). ``events`` must have no NULL ``key`` or ``ts``; with
    ``weight``, each row stands for that many events and rows must be unique in (key, ts)."""
    grouped = (events.select(key, ts, F.col(weight).alias("_n")) if weight
               else events.groupBy(key, ts).agg(F.count(F.lit(1)).alias("_n")))
    grouped = grouped.withColumn("_bucket", F.floor(F.col(ts) / F.lit(bucket_ms)))

    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    candidates = (grouped.select(
        key, ts,
        F.lag(ts).over(in_bucket).alias("_prev"),
        (F.row_number().over(in_bucket) == 1).alias("_first"),
        F.coalesce(F.sum("_n").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before_in_bucket"),
        F.sum("_n").over(bucket).alias("_bucket_count"),
        F.max(ts).over(bucket).alias("_bucket_last"))
        .where(F.col("_first") | (F.col(ts) - F.col("_prev") > gap_ms)))

    per_key = Window.partitionBy(key).orderBy(ts)
    earlier = per_key.rowsBetween(Window.unboundedPreceding, -1)
    through = per_key.rowsBetween(Window.unboundedPreceding, 0)
    whole = per_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_count = F.when(F.col("_first"), F.col("_bucket_count"))
    first_last = F.when(F.col("_first"), F.col("_bucket_last"))
    linked = candidates.select(
        key, ts,
        # The event just before this candidate: inside its bucket, or the previous bucket's last.
        F.when(F.col("_first"), F.last(first_last, ignorenulls=True).over(earlier))
        .otherwise(F.col("_prev")).alias("_before_ts"),
        (F.sum(first_count).over(through) - F.col("_bucket_count") + F.col("_before_in_bucket")).alias("_pos"),
        F.sum(first_count).over(whole).alias("_key_total"),
        F.max(first_last).over(whole).alias("_key_last"))
    flagged = linked.withColumn(
        "_start", F.col("_before_ts").isNull() | (F.col(ts) - F.col("_before_ts") > gap_ms))
    return flagged.where("_start").select(
        key, F.col(ts).alias("session_start"),
        F.coalesce(F.lead("_before_ts").over(per_key), F.col("_key_last")).alias("session_end"),
        (F.coalesce(F.lead("_pos").over(per_key), F.col("_key_total")) - F.col("_pos")).alias("n"))

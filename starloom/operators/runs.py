"""Maximal runs of equal values in each key's ordered sequence (gaps and islands).

Used for subscription-level periods: per user, order the plays by time and cut a new period
wherever the level changes. A window partitioned by user would send each user's whole history
to one task, and one user may hold a large share of all rows. Here each key's sequence is cut
into time buckets:

1. a window per (key, bucket) finds the changes inside the bucket and carries the bucket's
   element count and last value on its first row;
2. only those first rows and the in-bucket change rows -- about one row per active bucket plus
   one per change -- go through a window per key, which links each bucket to the previous one,
   decides which candidates start a run; a last window over the starts alone gives each run's
   end and length.

No join is needed, and no step sees more than one bucket of raw elements per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def value_runs(events: DataFrame, key: str, ts: str, value: str,
               bucket_ms: int = HOUR_MS, weight: str | None = None) -> DataFrame:
    """One row per maximal run of equal ``value`` in each ``key``'s sequence of ``events``.

    The sequence is ordered by ``ts`` then ``value`` ascending; ``events`` holds one row per
    element (pass distinct rows when identical rows should count once) and must have no NULL
    ``key`` or ``ts``. Output columns: ``key``, ``value``, ``valid_from`` (ts of the run's first
    element), ``valid_to`` (valid_from of the key's next run, NULL for the last) and ``n`` (the
    number of elements in the run). With ``weight``, each row of ``events`` stands for that
    many elements and rows must be unique in (key, ts, value).
    """
    # Elements equal in (key, ts, value) are adjacent in the order: weigh them instead.
    grouped = (events.select(key, ts, value, F.col(weight).alias("_n")) if weight
               else events.groupBy(key, ts, value).agg(F.count(F.lit(1)).alias("_n")))
    grouped = grouped.withColumn("_bucket", F.floor(F.col(ts) / F.lit(bucket_ms)))

    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts, value)
    # Whole-bucket aggregates share the ordered spec (full frame); each stage below is one
    # select, so Spark evaluates its window functions in a single Window operator.
    bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    candidates = (grouped.select(
        key, ts, value, "_n",
        F.lag(value).over(in_bucket).alias("_prev"),
        (F.row_number().over(in_bucket) == 1).alias("_first"),
        F.coalesce(F.sum("_n").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before_in_bucket"),
        F.sum("_n").over(bucket).alias("_bucket_count"),
        F.max(F.struct(ts, value)).over(bucket)[value].alias("_bucket_last"))
        .where(F.col("_first") | ~F.col("_prev").eqNullSafe(F.col(value))))

    per_key = Window.partitionBy(key).orderBy(ts, value)
    earlier = per_key.rowsBetween(Window.unboundedPreceding, -1)
    through = per_key.rowsBetween(Window.unboundedPreceding, 0)
    whole = per_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_count = F.when(F.col("_first"), F.col("_bucket_count"))
    linked = candidates.select(
        key, ts, value, "_first",
        (F.count(first_count).over(earlier) > 0).alias("_has_prev_bucket"),
        F.last(F.when(F.col("_first"), F.col("_bucket_last")), ignorenulls=True).over(earlier)
        .alias("_prev_bucket_last"),
        # Elements of all buckets up to and including this row's, minus this bucket's own,
        # plus those before the row inside its bucket.
        (F.sum(first_count).over(through) - F.col("_bucket_count") + F.col("_before_in_bucket")).alias("_pos"),
        F.sum(first_count).over(whole).alias("_key_total"))
    starts_at = F.when(F.col("_first"), ~F.col("_has_prev_bucket")
                       | ~F.col("_prev_bucket_last").eqNullSafe(F.col(value))).otherwise(True)
    flagged = linked.withColumn("_start", starts_at)
    starts = flagged.where("_start")
    return starts.select(
        key, value, F.col(ts).alias("valid_from"), F.lead(ts).over(per_key).alias("valid_to"),
        (F.coalesce(F.lead("_pos").over(per_key), F.col("_key_total")) - F.col("_pos")).alias("n"))

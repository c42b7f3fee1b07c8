"""As-of joins: the state in force at the time of each event.

A join on the key alone compares every event of a key with all of its states, and one key may hold a
large share of all events. Here each key's timeline is cut into buckets. A window over one row per
key and bucket finds the state that each bucket begins with; a window per key and bucket then passes
states on to the events behind them. Events are shuffled once and never multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def join_latest(events: DataFrame, states: DataFrame, key: str, ts: str, since: str,
                ties: dict[str, str] | None = None, bucket_ms: int = DAY_MS) -> DataFrame:
    """``events`` with the columns of the last of ``states`` that began at or before the event.

    Both tables have ``key``; ``ts`` is the time of an event and ``since`` that at which a state
    begins, in the same unit. ``ties`` maps columns of events to columns of states that say what comes
    first at the same time. Of states that still begin together, the one with the greatest values in
    column order counts. Events without such a state, or with a NULL key or time, have NULLs. Every event
    stays, repeated ones included. Other column names of the two tables must differ.
    """
    ties = ties or {}
    values = [since, *ties.values(), *(c for c in states.columns if c not in (key, since, *ties.values()))]
    no_state, no_event = (F.lit(None).cast(t.schema) for t in (states.select(values), events))
    timed = F.col(key).isNotNull() & F.col(ts).isNotNull()

    def tie(columns) -> F.Column:
        return F.struct(F.lit(0).alias("_0"), *(F.col(c).alias(f"_{i}") for i, c in enumerate(columns, 1)))

    asked = events.where(timed).select(
        F.col(key).alias("_key"), F.col(ts).alias("_at"), tie(ties).alias("_tie"), F.lit(True).alias("_asks"),
        no_state.alias("_state"), F.struct(*events.columns).alias("_event"))
    known = states.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_at"), tie(ties.values()).alias("_tie"), F.lit(False).alias("_asks"),
        F.struct(*values).alias("_state"), no_event.alias("_event"))
    rows = asked.union(known).withColumn("_bucket", F.floor(F.col("_at") / bucket_ms))

    # The state a bucket begins with comes before all else in it, as its tie is NULL.
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begun = (rows.groupBy("_key", "_bucket").agg(F.max("_state").alias("_last"))
             .withColumn("_state", F.last("_last", ignorenulls=True).over(earlier)).where("_state IS NOT NULL")
             .select("_key", (F.col("_bucket") * bucket_ms).alias("_at"), F.lit(None).alias("_tie"), F.lit(False).alias("_asks"),
                     "_state", no_event.alias("_event"), "_bucket"))
    so_far = (Window.partitionBy("_key", "_bucket").orderBy("_at", "_tie", "_asks", "_state")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (rows.union(begun).withColumn("_state", F.last("_state", ignorenulls=True).over(so_far))
             .where("_asks").select("_event.*", *(F.col("_state")[c].alias(c) for c in values)))
    return found.union(events.where(~timed).select("*", *(no_state[c].alias(c) for c in values)))

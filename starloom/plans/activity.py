"""Listening activity reports over the event log and the songplays fact.

All aggregations here are algebraic (counts, sums, min/max, ``max`` of a struct for
"latest row" picks, HyperLogLog sketches, quantile sketches), so Spark combines them map-side
before the shuffle and a user who produces a large share of all events costs no more than a
partial aggregate per task. Exact distinct counts are planned by Spark as a two-level
aggregation keyed by (group, value), which spreads a hot group over many tasks. The
order-dependent reports -- level periods and gap sessions -- use the bucketed operators of
:mod:`starloom.operators.runs` and :mod:`starloom.operators.sessions`, and level conversions
order only the (few) periods of each user; top-k reports use :mod:`starloom.operators.ranking`.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.time import utc_date, utc_hour, year_month
from starloom.operators.asof import join_latest
from starloom.operators.dedup import distinct_row_counts, row_hash
from starloom.operators.matching import catalog_keys
from starloom.operators.ranking import top_k_with_ties
from starloom.operators.runs import value_runs
from starloom.operators.sessions import HOUR_MS, gap_sessions
from starloom.plans.listening import known_user_plays, plays

#: Makes estimates of distinct listeners err by about 0.8%.
LISTENER_SKETCH_BITS = 14
CANCEL_PAGE = "Cancellation Confirmation"


def _known_rows(log: DataFrame) -> DataFrame:
    """Log rows of any page with a timestamp and a non-empty user id."""
    return log.where(F.col("ts").isNotNull() & F.col("userId").isNotNull() & (F.col("userId") != ""))


def user_play_counts(log: DataFrame) -> DataFrame:
    """Per user: plays, distinct (artist, song) pairs with both set, first and last play."""
    return (known_user_plays(log).groupBy(F.col("userId").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.countDistinct("artist", "song").alias("distinct_songs"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def user_sessions(log: DataFrame) -> DataFrame:
    """One row per session over distinct log rows: user, first and last event time, duration,
    events and plays. Distinct rows are counted per (session, user, ts, item, page) without a
    full-row shuffle (see :mod:`starloom.operators.dedup`)."""
    keys = ["sessionId", "userId", "ts", "itemInSession", "page"]
    rows = distinct_row_counts(log, keys)
    return (rows.groupBy(F.col("sessionId").alias("session_id"))
            .agg(F.max("userId").alias("user_id"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"), F.sum("n").alias("events"),
                 F.coalesce(F.sum(F.when(F.col("page") == "NextSong", F.col("n"))), F.lit(0)).alias("plays"))
            .withColumn("duration_ms", F.col("last_ts") - F.col("first_ts"))
            .select("session_id", "user_id", "first_ts", "last_ts", "duration_ms", "events", "plays"))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC day: distinct users, distinct sessions and events, over all pages."""
    return (_known_rows(log).groupBy(utc_date("ts").alias("day"))
            .agg(F.countDistinct("userId").alias("users"), F.countDistinct("sessionId").alias("sessions"),
                 F.count(F.lit(1)).alias("events")))


def distinct_listeners_monthly_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listeners per UTC month (HyperLogLog++, relative error ``rsd``)."""
    ym = year_month("ts")
    return (known_user_plays(log).groupBy(ym["year"].alias("year"), ym["month"].alias("month"))
            .agg(F.approx_count_distinct("userId", rsd).cast("double").alias("listeners")))


def song_length_quantiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per level: play count and approximate median and 95th percentile of the played length."""
    q = F.percentile_approx("length", [0.5, 0.95], accuracy)
    return (plays(log).where(F.col("length").isNotNull()).groupBy("level")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("level", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def listening_cohorts(log: DataFrame) -> DataFrame:
    """Users per (first-play month, months since) who played in that later month."""
    p = known_user_plays(log)
    ym = year_month("ts")
    first = (p.groupBy("userId").agg(F.min("ts").alias("_first"))
             .select("userId", year_month("_first")["year"].alias("cohort_year"),
                     year_month("_first")["month"].alias("cohort_month")))
    active = p.select("userId", ym["year"].alias("year"), ym["month"].alias("month")).distinct()
    months_since = ((F.col("year") - F.col("cohort_year")) * 12 + F.col("month") - F.col("cohort_month"))
    return (active.join(first, "userId")
            .groupBy("cohort_year", "cohort_month", months_since.cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("users")))


def churned_users(log: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation: first cancellation time and the number of distinct
    play rows before it."""
    rows = _known_rows(log)
    cancels = (rows.where(F.col("page") == CANCEL_PAGE)
               .groupBy("userId").agg(F.min("ts").alias("cancel_ts")))
    # Plays are told apart by their hashes, so a busy user's whole rows never meet in one task.
    before = (rows.where(F.col("page") == "NextSong").select("userId", "ts", row_hash(rows).alias("_row"))
              .join(cancels, "userId")
              .where(F.col("ts") < F.col("cancel_ts"))
              .select("userId", "_row").distinct()
              .groupBy("userId").agg(F.count(F.lit(1)).alias("_plays")))
    return (cancels.join(before, "userId", "left")
            .select(F.col("userId").alias("user_id"), "cancel_ts",
                    F.coalesce("_plays", F.lit(0)).cast("long").alias("plays_before")))


def dim_users_current(log: DataFrame) -> DataFrame:
    """One row per user with the level and profile of the latest play; ties on the latest
    timestamp go to the greatest (level, first, last, gender), NULL lowest."""
    latest = F.max(F.struct("ts", "level", "firstName", "lastName", "gender")).alias("_latest")
    return (known_user_plays(log).groupBy("userId").agg(latest)
            .select(F.col("userId").alias("user_id"),
                    F.col("_latest.firstName").alias("first_name"),
                    F.col("_latest.lastName").alias("last_name"),
                    F.col("_latest.gender").alias("gender"),
                    F.col("_latest.level").alias("level"),
                    F.col("_latest.ts").alias("last_ts")))


def dim_users_history(log: DataFrame) -> DataFrame:
    """Subscription-level periods per user: maximal runs of plays with one level, ordered by
    time then level; identical rows count once."""
    elements = distinct_row_counts(known_user_plays(log), ["userId", "ts", "level"])
    runs = value_runs(elements, "userId", "ts", "level", weight="n")
    return runs.select(F.col("userId").alias("user_id"), "level", "valid_from", "valid_to",
                       F.col("n").alias("plays"))


def songplays_user_periods(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each row of the songplays fact with the one period of its user's level ``history`` in force at
    its time, as ``period_level``, ``period_from`` and ``period_to``. Rows without a user have none."""
    periods = history.select("user_id", F.col("valid_from").alias("period_from"), F.col("level").alias("period_level"),
                             F.col("valid_to").alias("period_to"))
    return (join_latest(fact, periods, "user_id", "ts", "period_from")
            .select(*fact.columns, "period_level", "period_from", "period_to"))


UPGRADE_PAGE = "Submit Upgrade"
EVENT_ORDER = ("ts", "sessionId", "itemInSession", "page", "level")


def upgrade_paths(log: DataFrame) -> DataFrame:
    """The pages from a free play to the user's next submitted upgrade, with no other play in between:
    ``path`` (pages joined by `` > ``), how often it was taken and by how many users.

    Distinct log rows of a known user are ordered by time, session, item, page and level. Each page view
    is given the play before it, so no task sees more of a user than one day and one path.
    """
    rows = _known_rows(log)
    play_order = {c: f"play_{c}" for c in EVENT_ORDER}
    plays_ = rows.where(F.col("page") == "NextSong").select("userId", *(F.col(c).alias(p) for c, p in play_order.items())).distinct()
    views = rows.where(F.col("page") != "NextSong").distinct().select("userId", *EVENT_ORDER)
    views = (join_latest(views, plays_, "userId", "ts", "play_ts", {c: p for c, p in play_order.items() if c != "ts"})
             .where(F.col("play_level") == "free").withColumn("at", F.struct(*EVENT_ORDER)))
    after = ["userId", *play_order.values()]
    ends = views.where(F.col("page") == UPGRADE_PAGE).groupBy(*after).agg(F.min("at").alias("end"))
    same_play = reduce(operator.and_, (F.col(f"v.{c}").eqNullSafe(F.col(f"e.{c}")) for c in after))
    steps = views.alias("v").join(ends.alias("e"), same_play).where("at <= end").select("v.*", "end")
    # Rows that equal the submission in order but not in other columns are submissions after it.
    pages = F.array_sort(F.collect_list(F.when(F.col("at") < F.col("end"), F.col("at"))))
    path = F.concat_ws(" > ", F.lit("NextSong"), F.transform(pages, lambda at: at["page"]), F.lit(UPGRADE_PAGE))
    return (steps.groupBy(*after).agg(path.alias("path")).groupBy("path")
            .agg(F.count(F.lit(1)).alias("upgrades"), F.countDistinct("userId").alias("users")))


def store_daily_listeners(log: DataFrame, path: str) -> None:
    """Store one summary of the distinct listeners of each UTC day (``day, listeners``), replacing all."""
    (known_user_plays(log).groupBy(utc_date("ts").alias("day"))
     .agg(F.hll_sketch_agg("userId", F.lit(LISTENER_SKETCH_BITS)).alias("listeners")).write.mode("overwrite").parquet(path))


def listeners_between(days: DataFrame, first_day: str, last_day: str) -> float:
    """Approximate distinct listeners from ``first_day`` to ``last_day``, from stored summaries alone."""
    found = days.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return float(found.agg(F.hll_sketch_estimate(F.hll_union_agg("listeners"))).first()[0] or 0)


def rolling_listeners(days: DataFrame, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """For each day with plays, the approximate distinct listeners of the last 7 and 30 calendar days, as
    ``listeners_7d`` and ``listeners_30d``. Each stored summary is merged into the days it counts for."""
    ago = F.explode(F.sequence(F.lit(0), F.lit(max(lengths) - 1)))
    merged = (days.select("day", "listeners", ago.alias("ago")).withColumn("day", F.date_add("day", F.col("ago")))
              .groupBy("day").agg(
                  F.count_if(F.col("ago") == 0).alias("_own"),
                  *(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("listeners")))).cast("double")
                    .alias(f"listeners_{n}d") for n in lengths)))
    return merged.where("_own > 0").drop("_own")


def level_conversions(history: DataFrame) -> DataFrame:
    """Upgrades (paid after free) and downgrades (free after paid) per UTC month of the change."""
    prev = F.lag("level").over(Window.partitionBy("user_id").orderBy("valid_from", "level"))
    changes = (history.withColumn("_prev", prev)
               .withColumn("_up", (F.col("_prev") == "free") & (F.col("level") == "paid"))
               .withColumn("_down", (F.col("_prev") == "paid") & (F.col("level") == "free"))
               .where(F.col("_up") | F.col("_down")))
    ym = year_month("valid_from")
    return (changes.groupBy(ym["year"].alias("year"), ym["month"].alias("month"))
            .agg(F.count(F.when(F.col("_up"), 1)).alias("upgrades"),
                 F.count(F.when(F.col("_down"), 1)).alias("downgrades")))


# Reports over the songplays fact ---------------------------------------------------------------

def hourly_activity(fact: DataFrame) -> DataFrame:
    """Fact rows and distinct listeners per (UTC day of week, Sunday 1, and hour)."""
    return (fact.groupBy(F.dayofweek(utc_date("ts")).alias("weekday"), utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")))


def plays_by_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy("year", "month", "level").agg(F.count(F.lit(1)).alias("plays"))


def top_songs_monthly(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs of each month, ties included."""
    counts = fact.groupBy("year", "month", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    return top_k_with_ties(counts, ["year", "month"], "plays", k).select(
        "year", "month", "song_id", "plays", "rank")


def top_artists(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most played artists overall with their distinct listeners, ties included."""
    counts = (fact.groupBy("artist_id")
              .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")))
    return top_k_with_ties(counts, [], "plays", k).select("artist_id", "plays", "listeners", "rank")


# Catalog coverage ------------------------------------------------------------------------------

def unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played (artist, song, length) triples with no exact catalog match, and their play counts.

    Plays are counted per triple before the anti-join, so only one row per distinct triple meets
    the catalog.
    """
    counts = plays(log).groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("plays"))
    return counts.join(catalog_keys(catalog), ["artist", "song", "length"], "left_anti")


def match_rate_by_month(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC month: plays, plays with at least one exact catalog match, and their ratio."""
    ym = year_month("ts")
    counts = (plays(log).where(F.col("ts").isNotNull())
              .groupBy(ym["year"].alias("year"), ym["month"].alias("month"), "artist", "song", "length")
              .agg(F.count(F.lit(1)).alias("_n")))
    keys = catalog_keys(catalog).withColumn("_hit", F.lit(True))
    return (counts.join(keys, ["artist", "song", "length"], "left")
            .groupBy("year", "month")
            .agg(F.sum("_n").alias("plays"), F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0))
                 .alias("matched"))
            .withColumn("rate", F.col("matched") / F.col("plays")))


def daily_plays_by_level(log: DataFrame) -> DataFrame:
    """Plays per UTC day and subscription level, with distinct listeners (known users only)."""
    return (known_user_plays(log).groupBy(utc_date("ts").alias("day"), "level")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("userId").alias("listeners")))


SESSION_GAP_MS = 30 * 60 * 1000


def listening_sessions_by_gap(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each user's plays cut into sessions at more than ``gap_ms`` (default 30 minutes) without
    a play; identical rows count once. One row per session: user_id, session_start and
    session_end (first and last play time) and plays."""
    elements = distinct_row_counts(known_user_plays(log), ["userId", "ts"])
    return (gap_sessions(elements, "userId", "ts", gap_ms, weight="n")
            .select(F.col("userId").alias("user_id"), "session_start", "session_end", F.col("n").alias("plays")))


def session_id_agreement(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per app session id: the gap sessions its plays fall in, and the app ids these hold.

    Both are 1 where the app's session and one gap session are the same. Plays find their gap
    session by user and hour, since a session has few hours without a play. Only ids that span
    several gap sessions are joined with the other ids of those sessions; all others take the
    session's count.
    """
    heard = known_user_plays(log).select(F.col("sessionId").alias("session_id"), "userId", "ts").distinct()
    hours = F.sequence(F.floor(F.col("session_start") / HOUR_MS), F.floor(F.col("session_end") / HOUR_MS))
    gaps = (gap_sessions(heard, "userId", "ts", gap_ms)
            .select("userId", "session_start", "session_end", F.explode(hours).alias("hour")))
    held = (heard.withColumn("hour", F.floor(F.col("ts") / HOUR_MS)).join(gaps, ["userId", "hour"])
            .where(F.col("ts").between(F.col("session_start"), F.col("session_end")))
            .select("session_id", "userId", "session_start").distinct())
    in_gap = held.groupBy("userId", "session_start").agg(F.count("*").alias("ids"))
    spans = (held.join(in_gap, ["userId", "session_start"]).groupBy("session_id")
             .agg(F.count("*").alias("gap_sessions"), F.max("ids").alias("ids")))
    several = held.join(spans.where("gap_sessions > 1").select("session_id"), "session_id")
    together = (several.join(held.withColumnRenamed("session_id", "other"), ["userId", "session_start"])
                .groupBy("session_id").agg(F.countDistinct("other").alias("app_sessions")))
    return (spans.join(together, "session_id", "left")
            .select("session_id", "gap_sessions", F.coalesce("app_sessions", "ids").alias("app_sessions")))


def related_artists(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artists most often played in the same sessions as each artist.

    Each session gives every pair of its distinct artists once, so the work grows with the
    square of the artists in a session, not with its plays.
    """
    heard = fact.where(F.col("artist_id").isNotNull()).select("session_id", "artist_id").distinct()
    pairs = (heard.join(heard.withColumnRenamed("artist_id", "related_id"), "session_id")
             .where(F.col("artist_id") < F.col("related_id"))
             .groupBy("artist_id", "related_id").agg(F.count("*").alias("sessions")))
    both = F.explode(F.array(F.struct("artist_id", "related_id"),
                             F.struct(F.col("related_id").alias("artist_id"), F.col("artist_id").alias("related_id"))))
    order = Window.partitionBy("artist_id").orderBy(F.desc("sessions"), "related_id")
    return (pairs.select(both.alias("pair"), "sessions").select("pair.*", "sessions")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))

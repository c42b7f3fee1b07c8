"""Data-quality checks: log validation with quarantine, and conflicting catalog records."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.operators.components import connected_components
from starloom.operators.matching import CATALOG_KEYS
from starloom.operators.spelling import join_misspelt
from starloom.plans.activity import unmatched_plays

# Epoch values below this are seconds, not milliseconds (1e11 ms is 1973-03-03).
MIN_EPOCH_MS = 100_000_000_000


def quarantine_reason(page: str = "page") -> F.Column:
    """The first rule a log row breaks, or NULL for a clean row:

    * ``null_ts``: no timestamp;
    * ``ts_not_ms``: the timestamp is in seconds;
    * ``page_spelling``: a play spelled other than ``NextSong`` (case or blanks);
    * ``play_missing_song``: a play without artist, song or length.
    """
    p = F.col(page)
    return (F.when(F.col("ts").isNull(), F.lit("null_ts"))
            .when(F.col("ts") < MIN_EPOCH_MS, F.lit("ts_not_ms"))
            .when((p != "NextSong") & (F.lower(F.trim(p)) == "nextsong"), F.lit("page_spelling"))
            .when((p == "NextSong") & (F.col("artist").isNull() | F.col("song").isNull()
                                       | F.col("length").isNull()), F.lit("play_missing_song")))


def split_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with a ``reason`` column). Every row lands in
    exactly one side."""
    tagged = log.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return clean, quarantined


def write_log_split(log: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean log and the quarantine (with reasons) as Parquet, replacing both.

    Each destination is one scan of the log filtered by the rule; nothing is cached, so a lost
    executor only recomputes its own scan tasks."""
    clean, quarantined = split_log(log)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Song ids whose records disagree on (title, artist_id, year, duration): number of distinct
    sets and of records."""
    sets = (catalog.groupBy("song_id", "title", "artist_id", "year", "duration")
            .agg(F.count(F.lit(1)).alias("_records")))
    return (sets.groupBy("song_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_records").alias("records"))
            .where(F.col("versions") >= 2))


def artist_conflicts(catalog: DataFrame) -> DataFrame:
    """Artist ids whose records disagree on name, location or coordinates."""
    sets = catalog.select("artist_id", "artist_name", "artist_location", "artist_latitude",
                          "artist_longitude").distinct()
    return (sets.groupBy("artist_id").agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2))


def catalog_gap_causes(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Why plays miss the catalog, per cause: plays and distinct (artist, song, length) triples.

    Causes, first that applies: ``missing_fields`` (artist, song or length NULL),
    ``length_drift`` (a catalog record has exactly this artist and title but another or no
    duration),
    ``name_variant`` (a record matches after trimming and lower-casing artist and title),
    ``song_absent`` (nothing close). Plays are counted per triple before any join, and the
    catalog side is reduced to distinct name pairs.
    """
    plays = log.where(F.col("page") == "NextSong")
    counts = plays.groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("_plays"))
    exact = catalog.select(F.col("artist_name").alias("artist"), F.col("title").alias("song"),
                           F.col("duration").alias("length")).dropna().distinct()
    unmatched = counts.join(exact, ["artist", "song", "length"], "left_anti")
    names = (catalog.select(F.col("artist_name").alias("artist"), F.col("title").alias("song"))
             .dropna().distinct().withColumn("_same_names", F.lit(True)))

    def folded(c):
        return F.lower(F.trim(F.col(c)))

    variants = (catalog.select(folded("artist_name").alias("_fa"), folded("title").alias("_fs"))
                .dropna().distinct().withColumn("_variant", F.lit(True)))
    flagged = (unmatched.join(names, ["artist", "song"], "left")
               .join(variants, (folded("artist") == F.col("_fa")) & (folded("song") == F.col("_fs")), "left"))
    cause = (F.when(F.col("artist").isNull() | F.col("song").isNull() | F.col("length").isNull(),
                    F.lit("missing_fields"))
             .when(F.col("_same_names"), F.lit("length_drift"))
             .when(F.col("_variant"), F.lit("name_variant"))
             .otherwise(F.lit("song_absent")))
    return (flagged.groupBy(cause.alias("cause"))
            .agg(F.sum("_plays").alias("plays"), F.count(F.lit(1)).alias("triples")))


def late_arrivals_by_day(log: DataFrame) -> DataFrame:
    """Per day file: rows, rows dated (UTC) before the file's day, and the most days late.

    The file's day is read from its name (``log-data/YYYY-MM-DD-events.json``). Rows without a
    timestamp or with one in seconds are not judged, nor are files without a date in their name.
    """
    from starloom.functions.time import utc_date
    file_day = F.try_to_date(F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})", 1))
    judged = F.col("ts").isNotNull() & (F.col("ts") >= MIN_EPOCH_MS)
    days_late = F.when(judged, F.datediff(file_day, utc_date("ts")))
    return (log.groupBy("file_path", file_day.alias("file_day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(days_late > 0, 1)).alias("late_rows"),
                 F.max(F.when(days_late > 0, days_late)).alias("max_days_late")))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """``text`` in Unicode normalisation form C."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def unicode_variant_matches(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays without an exact catalog match that match once composed and decomposed accents are
    equal: texts as logged, the song's id and the plays. Only distinct texts are normalised."""
    songs = (catalog.select("artist_name", "title", "duration", "song_id").dropna().distinct()
             .select(composed("artist_name").alias("same_artist"), composed("title").alias("same_song"),
                     F.col("duration").alias("length"), "song_id").distinct())
    missed = (unmatched_plays(log, catalog).dropna()
              .withColumns({"same_artist": composed("artist"), "same_song": composed("song")}))
    return (missed.join(songs, ["same_artist", "same_song", "length"])
            .select("artist", "song", "length", "song_id", "plays"))


def misspelt_song_matches(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played names (artist and song) that the catalog lacks, with each catalog name at most two typing
    errors away, their ``distance`` and the plays. Plays are counted per name before the join."""
    known = (catalog.select(F.col("artist_name").alias("catalog_artist"), F.col("title").alias("catalog_title"))
             .dropna().distinct())
    names = (log.where(F.col("page") == "NextSong").select("artist", "song").dropna()
             .groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays")))
    unknown = names.join(known, (F.col("artist") == F.col("catalog_artist")) & (F.col("song") == F.col("catalog_title")), "left_anti")
    return (join_misspelt(unknown, known, ("artist", "song"), ("catalog_artist", "catalog_title"))
            .select("artist", "song", "catalog_artist", "catalog_title", "distance", "plays"))


def song_master_ids(catalog: DataFrame) -> DataFrame:
    """For each song id the least id of its group, and the group's size. Ids belong together when
    records of them agree exactly in artist, title and duration, also over further ids."""
    records = catalog.select("song_id", *CATALOG_KEYS).dropna().distinct()
    first = records.groupBy(*CATALOG_KEYS).agg(F.min("song_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    links = records.join(first, list(CATALOG_KEYS)).select("a", F.col("song_id").alias("b"))
    masters = (catalog.select("song_id").distinct()
               .join(connected_components(links).withColumnRenamed("node", "song_id"), "song_id", "left")
               .select("song_id", F.coalesce("component", "song_id").alias("master_id")))
    sizes = masters.groupBy("master_id").agg(F.count("*").alias("ids"))
    return masters.join(sizes, "master_id").select("song_id", "master_id", "ids")


def star_join_audit(fact: DataFrame, dimensions: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """What a join of ``fact`` to each dimension by id would lose or repeat.

    ``dimensions`` maps a name to a table and its id column, which ``fact`` has too. The fact is read
    once: its rows and those of all dimensions are counted per (dimension, id) in one aggregation.
    """
    def ids(name: str, column: str) -> F.Column:
        return F.struct(F.lit(name).alias("table_name"), F.col(column).cast("string").alias("id"))

    no, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    counted = (fact.select(F.explode(F.array(*(ids(name, c) for name, (_, c) in dimensions.items()))).alias("key"))
               .select("key.*", one.alias("facts"), no.alias("matches")))
    for name, (table, column) in dimensions.items():
        held = table.where(F.col(column).isNotNull()).select(ids(name, column).alias("key"))
        counted = counted.union(held.select("key.*", no, one))
    # One empty entry each, so that every dimension is listed.
    names = fact.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, dimensions))), F.lit(None).cast("string"), no, no)
    facts, matches = F.col("facts"), F.col("matches")
    return (counted.union(names).groupBy("table_name", "id").agg(F.sum("facts").alias("facts"), F.sum("matches").alias("matches"))
            .groupBy("table_name")
            .agg(F.sum(facts).alias("fact_rows"), F.sum(F.when(matches == 0, facts).otherwise(0)).alias("unmatched"),
                 F.sum(F.when(matches > 1, facts).otherwise(0)).alias("repeated"), F.sum(facts * matches).alias("joined_rows")))

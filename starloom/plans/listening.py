"""The listening star schema: songs, artists, users and time dimensions and the songplays fact.

Inputs are the song catalog (one record per song file) and the app's event log. A *play* is a
log row whose ``page`` is exactly ``NextSong``; other spellings and NULL pages are not plays.

Dimensions keep every distinct attribute set, not one row per id: a user seen as both ``free``
and ``paid`` has two rows, an artist with two locations has two, and empty or NULL ids stay.
The fact matches plays to catalog songs exactly on artist, title and length (see
:mod:`starloom.operators.matching`) and keeps each distinct fact row once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.time import calendar_parts, year_month
from starloom.operators.matching import CATALOG_KEYS, PLAY_KEYS, SONG_HASH, match_plays, with_song_hash

PLAY_PAGE = "NextSong"
AAA_PREFIX = "song-data/A/A/A/"

FACT_COLUMNS = ["ts", "year", "month", "user_id", "level", "song_id", "artist_id", "session_id",
                "artist_location", "user_agent"]


def plays(log: DataFrame) -> DataFrame:
    """Log rows that are song plays: ``page = 'NextSong'`` exactly (case and blanks matter)."""
    return log.where(F.col("page") == PLAY_PAGE)


def known_user_plays(log: DataFrame) -> DataFrame:
    """Plays with a timestamp and a non-empty user id."""
    return plays(log).where(F.col("ts").isNotNull() & F.col("userId").isNotNull() & (F.col("userId") != ""))


def catalog_subtree(catalog: DataFrame, prefix: str = AAA_PREFIX) -> DataFrame:
    """Catalog records read from one subfolder, by their source file path."""
    return catalog.where(F.col("file_path").startswith(prefix))


def song_columns(catalog: DataFrame) -> DataFrame:
    return catalog.select("song_id", "title", "artist_id", "year", "duration")


def dim_songs(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) sets of the catalog."""
    return song_columns(catalog).distinct()


def artist_columns(catalog: DataFrame) -> DataFrame:
    return catalog.select("artist_id", F.col("artist_name").alias("name"),
                          F.col("artist_location").alias("location"),
                          F.col("artist_latitude").alias("latitude"),
                          F.col("artist_longitude").alias("longitude"))


def dim_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist attribute sets of the catalog."""
    return artist_columns(catalog).distinct()


def user_columns(log: DataFrame) -> DataFrame:
    return log.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                      F.col("lastName").alias("last_name"), "gender", "level")


def dim_users(log: DataFrame) -> DataFrame:
    """Distinct user attribute sets seen in plays."""
    return user_columns(plays(log)).distinct()


def with_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    """``df`` with start_time and the UTC calendar parts of ``ts`` appended."""
    return df.withColumns(calendar_parts(ts))


def dim_time(log: DataFrame) -> DataFrame:
    """One row per distinct play timestamp (a NULL ts gives one all-NULL row) with its UTC
    start_time text and calendar parts. Only the timestamp is shuffled; the parts are derived
    after de-duplication."""
    return with_calendar(plays(log).select("ts").distinct())


def play_calendar(log: DataFrame) -> DataFrame:
    """Every play (repeats kept) with start_time and calendar parts."""
    return with_calendar(plays(log).select("ts"))


def join_composite_key(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (play, catalog row) pair matching exactly on artist, title and length."""
    p = plays(log).select("ts", "userId", "sessionId", "itemInSession", "level", "userAgent",
                          "artist", "song", "length")
    c = catalog.select("song_id", "artist_id", "artist_location", "artist_name", "title", "duration")
    return match_plays(p, c).select("ts", "userId", "sessionId", "itemInSession", "level",
                                    "userAgent", "song_id", "artist_id", "artist_location")


def distinct_fact_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The fact columns of every match (plays with any ts), each distinct row once."""
    return (join_composite_key(log, catalog)
            .select("ts", F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
                    F.col("sessionId").alias("session_id"), "artist_location",
                    F.col("userAgent").alias("user_agent"))
            .distinct())


def fact_songplays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct plays matched exactly to catalog songs, with the UTC year and month of ``ts``.

    Year and month are derived from ``ts`` in place rather than by joining the time dimension:
    the dimension holds exactly these values per ts, and the join would shuffle every play a
    second time. Plays without a timestamp are dropped, as that join would drop them.
    """
    p = (plays(log).where(F.col("ts").isNotNull())
         .select("ts", "userId", "level", "sessionId", "userAgent", "artist", "song", "length"))
    c = with_song_hash(catalog, CATALOG_KEYS).select("song_id", "artist_id", "artist_location", *SONG_HASH)
    return (match_plays(p, c)
            .select("ts", F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
                    F.col("sessionId").alias("session_id"), "artist_location",
                    F.col("userAgent").alias("user_agent"))
            .distinct()
            .withColumns(year_month("ts"))
            .select(FACT_COLUMNS))


def join_time_dimension(log: DataFrame, time: DataFrame) -> DataFrame:
    """Each play with a timestamp (repeats kept) joined on ts to the time dimension."""
    p = plays(log).where(F.col("ts").isNotNull()).select(
        "ts", F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"))
    return p.join(time.select("ts", "year", "month"), "ts", "inner")


# The time dimension comes last: the rows are then dealt out by ts, which also brings equal rows together.
FACT_SQL = """
WITH heard AS (
    SELECT ts, userId, level, sessionId, userAgent, song_id, artist_id, artist_location
    FROM {plays} JOIN {songs} USING ({same_song})
)
SELECT DISTINCT ts, year, month, userId AS user_id, level, song_id, artist_id,
       sessionId AS session_id, artist_location, userAgent AS user_agent
FROM heard JOIN {time} USING (ts)
"""


def fact_songplays_sql(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The songplays fact as one SQL statement over session views of the plays, the catalog and
    the time dimension. View names are unique per call, so concurrent callers do not collide."""
    spark = log.sparkSession
    suffix = uuid.uuid4().hex[:10]
    names = {"plays": f"plays_{suffix}", "songs": f"songs_{suffix}", "time": f"time_{suffix}"}
    with_song_hash(plays(log), PLAY_KEYS).createOrReplaceTempView(names["plays"])
    with_song_hash(catalog, CATALOG_KEYS).createOrReplaceTempView(names["songs"])
    dim_time(log).createOrReplaceTempView(names["time"])
    return spark.sql(FACT_SQL.format(**names, same_song=", ".join(SONG_HASH)))

"""Listening reports over ``song_catalog`` and ``play_log`` in a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.functions.time import calendar_parts, millis_to_seconds
from starloom.jobs.log_repair import read_clean_log, repair_log, store_log
from starloom.operators.dedup import distinct_rows
from starloom.plans import activity, listening, quality
from starloom.session import scratch_path
from starloom.sinks.csv_files import read_csv_files, write_csv_files
from starloom.sinks.datasets import read_dataset, write_dataset
from starloom.sources.tables import read_table


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "play_log")


def _catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "song_catalog")


def _fact(spark: SparkSession, tables: str) -> DataFrame:
    return listening.fact_songplays(_log(spark, tables), _catalog(spark, tables))


# Star schema ----------------------------------------------------------------------------------

def dim_songs(spark: SparkSession, tables: str) -> DataFrame:
    return listening.dim_songs(_catalog(spark, tables))


def dim_artists(spark: SparkSession, tables: str) -> DataFrame:
    return listening.dim_artists(_catalog(spark, tables))


def dim_users(spark: SparkSession, tables: str) -> DataFrame:
    return listening.dim_users(_log(spark, tables))


def dim_time(spark: SparkSession, tables: str) -> DataFrame:
    return listening.dim_time(_log(spark, tables))


def fact_songplays(spark: SparkSession, tables: str) -> DataFrame:
    return _fact(spark, tables)


def job_songplays_csv(spark: SparkSession, tables: str) -> DataFrame:
    """The fact delivered as standard CSV files in a new folder, as loaded back from them."""
    path = scratch_path(spark, "songplays-csv")
    write_csv_files(_fact(spark, tables).select(schemas.SONGPLAYS.fieldNames()), path)
    return read_csv_files(spark, path, schemas.SONGPLAYS)


def fact_songplays_aaa(spark: SparkSession, tables: str) -> DataFrame:
    """The fact matched only against catalog records of the A/A/A subfolder."""
    return listening.fact_songplays(_log(spark, tables),
                                    listening.catalog_subtree(_catalog(spark, tables)))


def sql_over_views(spark: SparkSession, tables: str) -> DataFrame:
    return listening.fact_songplays_sql(_log(spark, tables), _catalog(spark, tables))


# Operators on plays ---------------------------------------------------------------------------

def project(spark: SparkSession, tables: str) -> DataFrame:
    return listening.song_columns(_catalog(spark, tables))


def project_rename(spark: SparkSession, tables: str) -> DataFrame:
    return listening.user_columns(_log(spark, tables))


def derive_columns(spark: SparkSession, tables: str) -> DataFrame:
    return listening.play_calendar(_log(spark, tables))


def filter_equals(spark: SparkSession, tables: str) -> DataFrame:
    return listening.plays(_log(spark, tables))


def dedup_rows(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_rows(_log(spark, tables))


def join_composite_key(spark: SparkSession, tables: str) -> DataFrame:
    return listening.join_composite_key(_log(spark, tables), _catalog(spark, tables))


def select_distinct(spark: SparkSession, tables: str) -> DataFrame:
    return listening.distinct_fact_rows(_log(spark, tables), _catalog(spark, tables))


def join_time_dimension(spark: SparkSession, tables: str) -> DataFrame:
    log = _log(spark, tables)
    return listening.join_time_dimension(log, listening.dim_time(log))


# Time functions: one row per distinct ts of the whole log -------------------------------------

def _distinct_ts(spark: SparkSession, tables: str) -> DataFrame:
    return _log(spark, tables).select("ts").distinct()


def millis_to_seconds_query(spark: SparkSession, tables: str) -> DataFrame:
    return _distinct_ts(spark, tables).select("ts", millis_to_seconds("ts").alias("ts_seconds"))


def _calendar_part(name: str):
    def query(spark: SparkSession, tables: str) -> DataFrame:
        return _distinct_ts(spark, tables).select("ts", calendar_parts("ts")[name].alias(name))
    query.__name__ = f"{name}_query"
    query.__doc__ = f"Distinct log timestamps with their UTC ``{name}``."
    return query


epoch_to_string = _calendar_part("start_time")
date_year = _calendar_part("year")
date_month = _calendar_part("month")
date_week = _calendar_part("week")
date_weekday = _calendar_part("weekday")
date_day = _calendar_part("day")
date_hour = _calendar_part("hour")


# Activity reports -----------------------------------------------------------------------------

def user_play_counts(spark: SparkSession, tables: str) -> DataFrame:
    return activity.user_play_counts(_log(spark, tables))


def user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return activity.user_sessions(_log(spark, tables))


def daily_active_users(spark: SparkSession, tables: str) -> DataFrame:
    return activity.daily_active_users(_log(spark, tables))


def distinct_listeners_monthly_approx(spark: SparkSession, tables: str) -> DataFrame:
    return activity.distinct_listeners_monthly_approx(_log(spark, tables))


def song_length_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    return activity.song_length_quantiles_approx(_log(spark, tables))


def listening_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    return activity.listening_cohorts(_log(spark, tables))


def churned_users(spark: SparkSession, tables: str) -> DataFrame:
    return activity.churned_users(_log(spark, tables))


def dim_users_current(spark: SparkSession, tables: str) -> DataFrame:
    return activity.dim_users_current(_log(spark, tables))


def dim_users_history(spark: SparkSession, tables: str) -> DataFrame:
    return activity.dim_users_history(_log(spark, tables))


def songplays_user_periods(spark: SparkSession, tables: str) -> DataFrame:
    """The songplays fact with the level period of its user in force at each play."""
    return activity.songplays_user_periods(_fact(spark, tables), dim_users_history(spark, tables))


def upgrade_paths(spark: SparkSession, tables: str) -> DataFrame:
    return activity.upgrade_paths(_log(spark, tables))


def rolling_listeners_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Listeners of the last 7 and 30 days, from summaries of each day stored in a new folder."""
    path = scratch_path(spark, "daily-listeners")
    activity.store_daily_listeners(_log(spark, tables), path)
    return activity.rolling_listeners(spark.read.parquet(path))


def level_conversions(spark: SparkSession, tables: str) -> DataFrame:
    return activity.level_conversions(activity.dim_users_history(_log(spark, tables)))


def hourly_activity(spark: SparkSession, tables: str) -> DataFrame:
    return activity.hourly_activity(_fact(spark, tables))


def plays_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return activity.plays_by_month(_fact(spark, tables))


def top_songs_monthly(spark: SparkSession, tables: str) -> DataFrame:
    return activity.top_songs_monthly(_fact(spark, tables))


def top_artists(spark: SparkSession, tables: str) -> DataFrame:
    return activity.top_artists(_fact(spark, tables))


def unmatched_plays(spark: SparkSession, tables: str) -> DataFrame:
    return activity.unmatched_plays(_log(spark, tables), _catalog(spark, tables))


def match_rate_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return activity.match_rate_by_month(_log(spark, tables), _catalog(spark, tables))


# Data quality ---------------------------------------------------------------------------------

def catalog_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return quality.catalog_conflicts(_catalog(spark, tables))


def artist_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return quality.artist_conflicts(_catalog(spark, tables))


def churn_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    from starloom.plans.churn import score_churn_risk
    return score_churn_risk(_log(spark, tables))


def log_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the log: write the clean rows and the quarantined rows (with reason) to a new
    folder in the session's workspace, and return the stored quarantine."""
    from starloom.session import scratch_path
    out = scratch_path(spark, "log-quarantine")
    quality.write_log_split(_log(spark, tables), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def job_log_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Store the log split into clean and quarantined rows, with the songplays of the clean ones, then
    repair the quarantine. Returns the songplays as stored afterwards."""
    root, catalog = scratch_path(spark, "log-repair"), _catalog(spark, tables)
    store_log(_log(spark, tables), f"{root}/log")
    write_dataset(listening.fact_songplays(read_clean_log(spark, f"{root}/log"), catalog), f"{root}/songplays", ["year", "month"])
    repair_log(spark, f"{root}/log", catalog, f"{root}/songplays")
    return read_dataset(spark, f"{root}/songplays", schemas.SONGPLAYS)


def daily_plays_by_level(spark: SparkSession, tables: str) -> DataFrame:
    return activity.daily_plays_by_level(_log(spark, tables))


def catalog_gap_causes(spark: SparkSession, tables: str) -> DataFrame:
    return quality.catalog_gap_causes(_log(spark, tables), _catalog(spark, tables))


def late_arrivals_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return quality.late_arrivals_by_day(_log(spark, tables))


def listening_sessions_by_gap(spark: SparkSession, tables: str) -> DataFrame:
    return activity.listening_sessions_by_gap(_log(spark, tables))


def session_id_agreement(spark: SparkSession, tables: str) -> DataFrame:
    return activity.session_id_agreement(_log(spark, tables))


def related_artists(spark: SparkSession, tables: str) -> DataFrame:
    return activity.related_artists(_fact(spark, tables))


def unicode_variant_matches(spark: SparkSession, tables: str) -> DataFrame:
    return quality.unicode_variant_matches(_log(spark, tables), _catalog(spark, tables))


def song_master_ids(spark: SparkSession, tables: str) -> DataFrame:
    return quality.song_master_ids(_catalog(spark, tables))


def star_join_audit(spark: SparkSession, tables: str) -> DataFrame:
    """The songplays fact against its four dimensions."""
    log, catalog = _log(spark, tables), _catalog(spark, tables)
    return quality.star_join_audit(listening.fact_songplays(log, catalog), {
        "songs": (listening.dim_songs(catalog), "song_id"), "artists": (listening.dim_artists(catalog), "artist_id"),
        "users": (listening.dim_users(log), "user_id"), "time": (listening.dim_time(log), "ts")})

"""Listening sessions kept current while day files of the event log arrive.

A play belongs to the session of its user's plays that are at most 30 minutes apart, however late it
arrives: it may lengthen a session, join two or open one. Each micro-batch therefore stores only the
parts of sessions that its own plays form, in a folder of its own. :func:`read_live_sessions` joins parts
that lie within the gap of each other. So a batch costs no more than its plays, a batch repeated after a
failure replaces its own folder, and open sessions survive a restart as stored rows, not in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom import schemas
from starloom.operators.dedup import distinct_row_counts
from starloom.operators.sessions import gap_sessions
from starloom.plans.listening import known_user_plays
from starloom.streaming.log_ingest import KEEP_FILES_FOR

GAP_MS = 1_800_000
PARTS = "user_id string, start_ts bigint, end_ts bigint, plays bigint"


def session_parts(log: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """The sessions that the plays of ``log`` form by themselves; identical rows count once."""
    plays = distinct_row_counts(known_user_plays(log), ["userId", "ts"], "plays_then")
    parts = gap_sessions(plays, "userId", "ts", gap_ms, weight="plays_then")
    return parts.select(F.col("userId").alias("user_id"), F.col("session_start").alias("start_ts"),
                        F.col("session_end").alias("end_ts"), F.col("n").alias("plays"))


def join_parts(parts: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Whole sessions: parts of a user that overlap or lie within ``gap_ms`` of each other."""
    by_start = Window.partitionBy("user_id").orderBy("start_ts", "end_ts")
    reached = F.max("end_ts").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_ts") - F.col("reached") > gap_ms, F.lit(True))
    return (parts.withColumn("reached", reached)
            .withColumn("session", F.count_if(opens).over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "session")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("plays").alias("plays"))
            .drop("session"))


def start_live_sessions(spark: SparkSession, log_folder: str, store: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None,
                        processing_time: str = "1 minute") -> StreamingQuery:
    """Start keeping sessions of the JSON-lines day files in ``log_folder``; parts go to ``store``.
    The other arguments are those of :func:`starloom.streaming.log_ingest.start_log_ingest`."""
    reader = spark.readStream.schema(schemas.LOG_EVENT).option("maxFileAge", KEEP_FILES_FOR)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A row repeated in another file is another delivery of its own.
    log = reader.json(log_folder).withColumn("file_name", F.col("_metadata.file_name"))

    def add(batch: DataFrame, batch_id: int) -> None:
        session_parts(batch).write.mode("overwrite").parquet(f"{store}/batch={batch_id}")

    writer = log.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_live_sessions(spark: SparkSession, store: str) -> DataFrame:
    """``user_id, start_ts, end_ts, plays`` of every session so far."""
    return join_parts(spark.read.schema(PARTS).parquet(store).select("user_id", "start_ts", "end_ts", "plays"))

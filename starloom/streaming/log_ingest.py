"""Keep the songplays fact current while day files of the event log arrive.

The file source remembers in its checkpoint which files it has processed, so a restarted query
reads only files that arrived since. Each micro-batch matches its plays to the static catalog
and merges them into the stored fact with :func:`starloom.sinks.datasets.merge_partitions`,
which reads only the year-month partitions that receive rows and adds those that are not
stored yet. A batch replayed after a failure therefore adds nothing twice, and late rows land
in their own month whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom import schemas
from starloom.jobs.incremental import add_log_increment

KEEP_FILES_FOR = "36500d"


def start_log_ingest(spark: SparkSession, log_folder: str, catalog: DataFrame, fact_path: str,
                     checkpoint: str, available_now: bool = True,
                     files_per_batch: int | None = None,
                     processing_time: str = "1 minute") -> StreamingQuery:
    """Start the ingest of the JSON-lines day files in ``log_folder``.

    ``available_now`` processes what has arrived and stops (scheduled runs); otherwise the
    query keeps polling every ``processing_time``. ``files_per_batch`` bounds a micro-batch.
    """
    # The file source skips files much older than the newest one it has seen (7 days by
    # default); late day files must never be skipped, so that window is widened.
    reader = spark.readStream.schema(schemas.LOG_EVENT).option("maxFileAge", KEEP_FILES_FOR)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    log = reader.json(log_folder)

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_log_increment(batch, catalog, fact_path)

    writer = log.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()

"""Ingest of landed files into working storage.

Landed feeds arrive as files in a landing folder (possibly in subfolders), next to marker files
and other feeds. One ingest takes the files of one feed by a file-name pattern -- so a marker
such as ``dummy_2019-07-01.csv`` never matches ``customer_*.csv`` -- and writes their rows as
Parquet with the name of the file each row came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.csv_extracts import CSV_OPTIONS


def land_files(spark: SparkSession, landing: str, pattern: str, dest: str,
               schema: T.StructType | None = None, fmt: str = "csv") -> DataFrame:
    """Read every file below ``landing`` whose name matches ``pattern``, add ``source_file``
    (the file name without folders), replace ``dest`` with the rows and return them as stored."""
    reader = spark.read.format(fmt).option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    rows = reader.load(landing).withColumn("source_file", F.col("_metadata.file_name"))
    rows.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)

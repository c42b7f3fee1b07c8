"""Standard CSV files for tools outside Spark, and the way back without a changed value.

UTF-8 with a header line in each file. A field with a comma, double quote or line break is quoted
and its double quotes are doubled; a backslash is an ordinary character. NULL is an empty field,
empty text is ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.sources.csv_extracts import exact_reader

#: A file with line breaks inside fields is read by one task, so files are kept to this many rows.
ROWS_PER_FILE = 1_000_000


def write_csv_files(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace the folder ``path`` by CSV files with the rows of ``df``."""
    (df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
     .options(header="true", escape='"', nullValue="", emptyValue='""', lineSep="\n", encoding="UTF-8",
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(path))


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of CSV files in this format; a value that does not parse fails the read."""
    return exact_reader(spark).schema(schema).option("mode", "FAILFAST").csv(path)

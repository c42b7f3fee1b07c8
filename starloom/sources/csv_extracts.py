"""CSV extracts with a header row, read three ways.

* :func:`read_csv_inferred` / :func:`csv_view` -- column names from the header and types
  inferred from the data (an extra pass over the file);
* :func:`register_csv_table` -- a catalog table over the file in place, under a declared
  schema: the header row is skipped and columns bind by position, whatever the header says;
  a value that does not parse under its declared type fails the read;
* :func:`load_csv_table` -- a managed Parquet table loaded from the file with inferred types,
  replacing or appending to what the table held;
* :func:`read_csv_with_rejects` -- rows under a declared schema together with the lines that do
  not fit it.

Fields follow the usual rules of CSV: a quoted field may hold commas and line breaks, and a doubled
quote in it stands for one. Leading and trailing blanks in values are kept as written. As a line break
may belong to a field, a file can't be split: one task reads each file, so a large extract should come
as a folder of several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.options(inferSchema="true", **CSV_OPTIONS).csv(path))


def csv_view(spark: SparkSession, path: str, view: str) -> DataFrame:
    """Expose the extract as the temporary view ``view`` and return it."""
    read_csv_inferred(spark, path).createOrReplaceTempView(view)
    return spark.table(view)


def register_csv_table(spark: SparkSession, table: str, path: str, schema: T.StructType,
                       fail_on_bad_value: bool = True) -> DataFrame:
    """Register ``table`` over the CSV file(s) at ``path`` without copying them.

    An existing definition of ``table`` is dropped first; for a table over external files that
    removes only the definition, never the files. With ``fail_on_bad_value``, a value that does
    not parse makes the registration fail, whatever column it is in, and leaves no table behind.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    options = CSV_OPTIONS | ({"mode": "FAILFAST"} if fail_on_bad_value else {})
    registered = spark.catalog.createTable(table, path=path, source="csv", schema=schema, **options)
    if fail_on_bad_value:
        # Queries parse only the columns they use, so every column is parsed once here.
        try:
            registered.write.format("noop").mode("overwrite").save()
        except Exception:
            spark.sql(f"DROP TABLE {table}")
            raise
    return registered


def load_csv_table(spark: SparkSession, path: str, table: str, mode: str = "overwrite") -> DataFrame:
    """Load the extract into the managed Parquet table ``table`` (``mode``: ``overwrite``,
    ``append``, ``ignore`` or ``error``) and return the table."""
    read_csv_inferred(spark, path).write.mode(mode).format("parquet").saveAsTable(table)
    return spark.table(table)


def exact_reader(spark: SparkSession) -> DataFrameReader:
    """A CSV reader that keeps line breaks inside quoted fields exactly as written and tells NULL (an
    empty field) from empty text (``""``)."""
    # Empty fields are NULL under any null text; this one can't be mistaken for a value.
    return spark.read.options(lineSep="\n", nullValue="\0NULL\0", emptyValue="", **CSV_OPTIONS)


def read_csv_with_rejects(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All lines of the extract with the columns of ``schema``, ``rejected_line`` and ``file_name``.

    A line with a value that does not parse, or with too few or too many fields, is rejected as a
    whole: ``rejected_line`` holds its text, which is NULL for good lines. Store the result before
    filtering it, since a query on the file parses only the columns it uses.
    """
    with_rejects = T.StructType([*schema.fields, T.StructField("rejected_line", T.StringType())])
    return (exact_reader(spark).schema(with_rejects)
            .options(mode="PERMISSIVE", columnNameOfCorruptRecord="rejected_line").csv(path)
            .withColumn("file_name", F.col("_metadata.file_name")))

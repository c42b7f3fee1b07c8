"""Catalog tables organised in zones (databases): raw loads and processed results.

All table names are qualified (``zone.table``), so a load never depends on the session's
current database and same-named tables in different zones never mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.functions.numeric import to_decimal_checked
from starloom.schemas import ddl


def reset_zones(spark: SparkSession, zones: dict[str, str | None]) -> None:
    """Empty the named zones with all their tables, creating them if absent.

    ``zones`` maps each zone name to its storage folder (``None`` for the warehouse default).
    Only the zones named are touched; an absent zone is simply created.
    """
    for zone, location in zones.items():
        spark.sql(f"DROP DATABASE IF EXISTS {zone} CASCADE")
        create_zone(spark, zone, location)


def create_zone(spark: SparkSession, zone: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {zone}{where}")


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Drop ``table`` if present and recreate it as Parquet from ``df``; reruns replace, never add."""
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")
    df.write.format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def create_table_if_absent(df: DataFrame, table: str) -> DataFrame:
    """Create ``table`` as Parquet from ``df`` only when it does not exist; otherwise leave it."""
    df.write.mode("ignore").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def create_typed_table(spark: SparkSession, table: str, schema: T.StructType,
                       location: str | None = None, replace: bool = True) -> DataFrame:
    """Create an empty Parquet table with a declared schema, at ``location`` if given.

    With ``replace`` an existing definition is dropped first. A table at an explicit location
    keeps its files when dropped, so writers to it should overwrite (see :func:`insert_by_position`).
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(schema)}) USING parquet{where}")
    return spark.table(table)


def insert_by_position(df: DataFrame, table: str, overwrite: bool = False) -> DataFrame:
    """Insert ``df`` into ``table`` binding columns by position, cast to the table's types.

    A value that does not fit a decimal column fails the insert, whatever the session's ANSI
    and store-assignment settings.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{table} has {len(target.fields)} columns, the result {len(df.columns)}")
    cast = []
    for src, field in zip(df.columns, target.fields):
        col = df[f"`{src}`"]
        if isinstance(field.dataType, T.DecimalType):
            col = to_decimal_checked(col, field.dataType.precision, field.dataType.scale)
        cast.append(col.cast(field.dataType).alias(field.name))
    df.select(cast).write.insertInto(table, overwrite=overwrite)
    return spark.table(table)

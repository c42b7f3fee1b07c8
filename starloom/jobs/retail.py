"""The retail loads: five CSV extracts to raw tables and a stored sales summary.

Two summaries exist side by side, as the two reports differ (see :mod:`starloom.plans.retail`):

* :func:`run_retail_refresh` -- the daily refresh: resets the raw and processed zones, loads
  every extract with inferred types into a raw Parquet table, creates the typed summary table
  (``decimal(10,2)`` totals) at its own location and inserts the matched summary by position,
  sorted by name. A total that does not fit fails the load.
* :func:`run_retail_external` -- registers the customer and salesman extracts in place as tables
  with declared schemas (bad values fail the load), loads the orders into a managed table with
  inferred types, and fills the outer summary table. ``mode="append"`` appends orders and
  summary rows on every run, as the original schedule does; the default replaces them.

:func:`run_retail_quarantine` stores the matched summary although some lines are damaged, and sets
those lines aside.

``sources`` maps each raw table name (``customer_lo``, ``customer_ny``, ``salesman_lo``,
``salesman_ny``, ``orders``) to its CSV path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.plans import retail
from starloom.session import remove_own_folder, scratch_path
from starloom.sinks.catalog_tables import (create_table_if_absent, create_typed_table, create_zone,
                                           insert_by_position, replace_table, reset_zones)
from starloom.sources.csv_extracts import (load_csv_table, read_csv_inferred, read_csv_with_rejects,
                                           register_csv_table)

SHARD_TABLES = ("customer_lo", "customer_ny", "salesman_lo", "salesman_ny")
MATCHED_TABLE = "retail_summary"
OUTER_TABLE = "result_summary"
REJECTED_TABLE = "rejected_lines"
DECLARED = {"customer_lo": schemas.CUSTOMER, "customer_ny": schemas.CUSTOMER,
            "salesman_lo": schemas.SALESMAN, "salesman_ny": schemas.SALESMAN}


def _summary_inputs(spark: SparkSession, raw_zone: str) -> tuple[DataFrame, ...]:
    t = {name: spark.table(f"{raw_zone}.{name}") for name in SHARD_TABLES + ("orders",)}
    return t["customer_lo"], t["customer_ny"], t["orders"], t["salesman_lo"], t["salesman_ny"]


def run_retail_refresh(spark: SparkSession, sources: dict[str, str], raw_zone: str,
                       processed_zone: str, raw_location: str | None = None,
                       processed_location: str | None = None, precision: int = 10) -> DataFrame:
    """Reset both zones, load the five extracts, store the matched summary; returns the table."""
    reset_zones(spark, {raw_zone: raw_location, processed_zone: processed_location})
    for name in SHARD_TABLES:
        replace_table(read_csv_inferred(spark, sources[name]), f"{raw_zone}.{name}")
    create_table_if_absent(read_csv_inferred(spark, sources["orders"]), f"{raw_zone}.orders")

    table = f"{processed_zone}.{MATCHED_TABLE}"
    location = f"{processed_location.rstrip('/')}/{MATCHED_TABLE}" if processed_location else None
    create_typed_table(spark, table, schemas.MATCHED_SUMMARY, location)
    summary = retail.sales_summary_matched(*_summary_inputs(spark, raw_zone), precision=precision)
    # The table may sit on files a dropped definition left behind: overwrite, never add.
    return insert_by_position(summary, table, overwrite=True)


def run_retail_external(spark: SparkSession, sources: dict[str, str], raw_zone: str,
                        processed_zone: str, mode: str = "overwrite",
                        validate: bool = True) -> DataFrame:
    """Register the shards in place, load orders, fill the outer summary; returns the table."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    create_zone(spark, raw_zone)
    create_zone(spark, processed_zone)
    for name, schema in DECLARED.items():
        register_csv_table(spark, f"{raw_zone}.{name}", sources[name], schema, fail_on_bad_value=validate)
    load_csv_table(spark, sources["orders"], f"{raw_zone}.orders", mode)

    table = f"{processed_zone}.{OUTER_TABLE}"
    create_typed_table(spark, table, schemas.OUTER_SUMMARY, replace=False)
    summary = retail.sales_summary_outer(*_summary_inputs(spark, raw_zone))
    return insert_by_position(summary, table, overwrite=(mode == "overwrite"))


def run_retail_quarantine(spark: SparkSession, sources: dict[str, str], raw_zone: str,
                          processed_zone: str) -> DataFrame:
    """Load the good lines of the five extracts into raw tables and store the matched summary over
    them; returns the summary table.

    Lines that do not fit their extract's declared schema go to the table ``rejected_lines`` of the
    raw zone (``table_name, file_name, line``), so loaded rows and rejected lines add up to the
    lines of each file. All tables are replaced on every run.
    """
    create_zone(spark, raw_zone)
    create_zone(spark, processed_zone)
    stage = scratch_path(spark, "retail-lines")
    try:
        rejected = []
        for name, schema in {**DECLARED, "orders": schemas.ORDER}.items():
            read_csv_with_rejects(spark, sources[name], schema).write.parquet(f"{stage}/{name}")
            lines = spark.read.parquet(f"{stage}/{name}")
            replace_table(lines.where("rejected_line IS NULL").select(schema.fieldNames()), f"{raw_zone}.{name}")
            rejected.append(lines.where("rejected_line IS NOT NULL")
                            .selectExpr(f"'{name}' AS table_name", "file_name", "rejected_line AS line"))
        replace_table(reduce(DataFrame.union, rejected), f"{raw_zone}.{REJECTED_TABLE}")
    finally:
        remove_own_folder(spark, stage)
    table = f"{processed_zone}.{MATCHED_TABLE}"
    create_typed_table(spark, table, schemas.MATCHED_SUMMARY)
    return insert_by_position(retail.sales_summary_matched(*_summary_inputs(spark, raw_zone)), table, overwrite=True)

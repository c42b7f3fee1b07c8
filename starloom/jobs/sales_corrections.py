"""Keep the stored matched sales summary right when orders already counted change.

A ledger holds what orders add to each salesman's total: first one row per total, then, for every
changed order, what it no longer adds and what it adds instead. The summary is the sum of the ledger, so a
batch costs no more than its own orders, and the orders counted before are never read again as a whole.
Changes are recognised by their order number; those already in the ledger are skipped, so a batch
delivered again, or repeated after a failure, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numeric import round_half_up, to_decimal_checked
from starloom.plans.retail import merge_customers, merge_salesmen
from starloom.session import cut_lineage
from starloom.sinks.datasets import write_dataset

#: ``amount`` is exact, so that what was added can be taken away again without a trace.
LEDGER = "ord_no bigint, name string, city string, amount decimal(38,6), amounts bigint, orders bigint"


class SalesLedger:
    """The ledger and the summary stored below ``path``, for fixed customer and salesman extracts."""

    def __init__(self, spark: SparkSession, path: str, customer_lo: DataFrame, customer_ny: DataFrame,
                 salesman_lo: DataFrame, salesman_ny: DataFrame):
        self.spark, self.ledger, self.stored_summary = spark, f"{path}/ledger", f"{path}/summary"
        self.customers = (merge_customers(customer_lo, customer_ny, True).groupBy("customer_id")
                          .agg(F.count(F.lit(1)).alias("customer_rows")))
        self.salesmen = (merge_salesmen(salesman_lo, salesman_ny, True).groupBy("salesman_id", "name", "city")
                         .agg(F.count(F.lit(1)).alias("salesman_rows")))

    def _effects(self, orders: DataFrame, key: F.Column, sign: int = 1) -> DataFrame:
        """What ``orders`` add to each total, or take from it, per ``key``."""
        pairs = (orders.groupBy(key.cast("bigint").alias("ord_no"), "customer_id", "salesman_id")
                 .agg(F.sum(F.col("purch_amt").cast("decimal(28,6)")).alias("amount"), F.count("purch_amt").alias("amounts"),
                      F.count(F.lit(1)).alias("orders")))
        rows = F.col("customer_rows") * F.col("salesman_rows") * sign
        return (pairs.join(self.customers, "customer_id").join(self.salesmen, "salesman_id").groupBy("ord_no", "name", "city")
                .agg(F.sum(F.coalesce("amount", F.lit(0)) * rows).cast("decimal(38,6)").alias("amount"),
                     F.sum(F.col("amounts") * rows).alias("amounts"), F.sum(F.col("orders") * rows).alias("orders")))

    def start(self, orders: DataFrame) -> None:
        """Store ledger and summary anew from all ``orders``."""
        write_dataset(self._effects(orders, F.lit(None)), self.ledger)
        self._store_summary()

    def apply(self, orders: DataFrame, changes: DataFrame) -> None:
        """Apply ``changes(ord_no, cancelled, purch_amt, salesman_id)``, at most one for an order ever, to
        the ``orders`` as they were at the start. The last two columns are the new values."""
        ledger = self.spark.read.schema(LEDGER).parquet(self.ledger)
        new = cut_lineage(changes.join(ledger.where("ord_no IS NOT NULL").select("ord_no"), "ord_no", "left_anti").distinct())
        before = orders.join(new.select("ord_no"), "ord_no")
        after = (orders.drop("purch_amt", "salesman_id").join(new.where("NOT cancelled"), "ord_no"))
        effects = (self._effects(before, F.col("ord_no"), -1).unionByName(self._effects(after, F.col("ord_no")))
                   .groupBy("ord_no", "name", "city")
                   .agg(F.sum("amount").cast("decimal(38,6)").alias("amount"), F.sum("amounts").alias("amounts"),
                        F.sum("orders").alias("orders")))
        effects.write.mode("append").parquet(self.ledger)
        self._store_summary()

    def _store_summary(self) -> None:
        totals = (self.spark.read.schema(LEDGER).parquet(self.ledger).groupBy("name", "city")
                  .agg(F.sum("amount").alias("amount"), F.sum("amounts").alias("amounts"), F.sum("orders").alias("orders"))
                  .where("orders > 0"))
        total = F.when(F.col("amounts") > 0, F.col("amount").cast("double"))
        write_dataset(totals.select("name", "city", to_decimal_checked(round_half_up(total), 10, 2).alias("total_purch_amt")),
                      self.stored_summary)

    def summary(self) -> DataFrame:
        """The stored summary: ``name, city, total_purch_amt``."""
        return self.spark.read.parquet(self.stored_summary)

"""Keep the outer sales summary current while order lines arrive as a stream.

Customers and salesmen are static extracts; order lines arrive in files. Two streaming queries
share one state folder:

* ``totals`` -- each order line joined (stream-static) to the number of customer rows carrying
  its customer id and, left outer, to the salesman rows of its credited id, summed per salesman
  (name, city) with NULL amounts as 0. Spark's state store keeps the running sums across
  micro-batches and restarts; every batch rewrites the totals table (one row per group, so it
  stays small).
* ``ordering customers`` -- the distinct customer ids seen in orders (streaming
  de-duplication), appended exactly once through the file sink.

:func:`read_sales_summary` combines them: the totals, plus a (NULL, NULL) group of 0 for customer
rows without any order so far -- exactly the outer summary over the orders received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom import schemas
from starloom.functions.numeric import coalesce_zero
from starloom.streaming.log_ingest import KEEP_FILES_FOR


def _customer_copies(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_copies"))


def start_sales_summary(spark: SparkSession, orders_folder: str, customers: DataFrame,
                        salesmen: DataFrame, state_root: str, available_now: bool = True,
                        fmt: str = "parquet") -> list[StreamingQuery]:
    """Start both queries over the order files in ``orders_folder``; ``customers`` and
    ``salesmen`` are all rows of both shards of each (repeats kept)."""
    orders = (spark.readStream.schema(schemas.ORDER).format(fmt)
              .option("maxFileAge", KEEP_FILES_FOR).load(orders_folder))
    copies = _customer_copies(customers)
    sales = salesmen.select("salesman_id", "name", "city")
    totals = (orders.join(copies, "customer_id")
              .join(sales, "salesman_id", "left")
              .groupBy("name", "city")
              .agg(F.sum(coalesce_zero(F.col("purch_amt")) * F.col("_copies")).alias("tot_purch_amt")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_root}/totals")

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")

    q1 = trigger(totals.writeStream.outputMode("complete").foreachBatch(publish)
                 .option("checkpointLocation", f"{state_root}/_checkpoints/totals")).start()
    seen = orders.where(F.col("customer_id").isNotNull()).select("customer_id").dropDuplicates()
    q2 = trigger(seen.writeStream.format("parquet").outputMode("append")
                 .option("path", f"{state_root}/ordering_customers")
                 .option("checkpointLocation", f"{state_root}/_checkpoints/ordering_customers")).start()
    return [q1, q2]


def read_sales_summary(spark: SparkSession, state_root: str, customers: DataFrame) -> DataFrame:
    """The outer summary over all orders processed so far."""
    totals = spark.read.schema(schemas.OUTER_SUMMARY).parquet(f"{state_root}/totals")
    seen = spark.read.schema("customer_id long").parquet(f"{state_root}/ordering_customers")
    without_orders = (_customer_copies(customers).join(seen, "customer_id", "left_anti")
                      .select(F.lit(None).cast("string").alias("name"),
                              F.lit(None).cast("string").alias("city"),
                              F.lit(0.0).alias("tot_purch_amt")))
    return (totals.unionByName(without_orders)
            .groupBy("name", "city").agg(F.sum("tot_purch_amt").alias("tot_purch_amt")))

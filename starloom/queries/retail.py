"""Retail reports over ``customer_lo``, ``customer_ny``, ``salesman_lo``, ``salesman_ny`` and
``retail_orders`` in a tables folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numeric import coalesce_zero
from starloom.plans import retail
from starloom.sources.tables import read_table

SHARDS = ("customer_lo", "customer_ny", "salesman_lo", "salesman_ny")


def _tables(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    names = SHARDS + ("retail_orders",)
    return {n: read_table(spark, tables, n) for n in names}


def _summary_inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, ...]:
    t = _tables(spark, tables)
    return t["customer_lo"], t["customer_ny"], t["retail_orders"], t["salesman_lo"], t["salesman_ny"]


def sales_summary_matched(spark: SparkSession, tables: str) -> DataFrame:
    return retail.sales_summary_matched(*_summary_inputs(spark, tables))


def sales_summary_outer(spark: SparkSession, tables: str) -> DataFrame:
    return retail.sales_summary_outer(*_summary_inputs(spark, tables))


def _matched_unsorted(spark: SparkSession, tables: str) -> DataFrame:
    return retail.sales_summary_matched(*_summary_inputs(spark, tables), sort=False)


def sort_ascending(spark: SparkSession, tables: str) -> DataFrame:
    return retail.sort_by_name(_matched_unsorted(spark, tables))


def sales_summary_diff(spark: SparkSession, tables: str) -> DataFrame:
    return retail.sales_summary_diff(_matched_unsorted(spark, tables), sales_summary_outer(spark, tables))


def top_salesmen_by_city(spark: SparkSession, tables: str) -> DataFrame:
    return retail.top_salesmen_by_city(_matched_unsorted(spark, tables))


def join_inner_chain(spark: SparkSession, tables: str) -> DataFrame:
    t = _tables(spark, tables)
    return retail.join_inner_chain(retail.merge_customers(t["customer_lo"], t["customer_ny"], True),
                                   t["retail_orders"],
                                   retail.merge_salesmen(t["salesman_lo"], t["salesman_ny"], True))


def join_left_chain(spark: SparkSession, tables: str) -> DataFrame:
    t = _tables(spark, tables)
    return retail.join_left_chain(retail.merge_customers(t["customer_lo"], t["customer_ny"], False),
                                  t["retail_orders"],
                                  retail.merge_salesmen(t["salesman_lo"], t["salesman_ny"], False))


MATCHED_SUMMARY_CTE = """
WITH sold AS (
    SELECT customer_id, salesman_id, sum(purch_amt) AS amount FROM {orders} GROUP BY customer_id, salesman_id
),
buyers AS (
    SELECT customer_id, count(*) AS customer_rows
    FROM (TABLE {customer_lo} UNION TABLE {customer_ny}) GROUP BY customer_id
),
sellers AS (TABLE {salesman_lo} UNION TABLE {salesman_ny})
SELECT name AS sales_name, city AS sales_city, round(sum(amount * customer_rows), 2) AS total_purchase
FROM sold JOIN buyers USING (customer_id) JOIN sellers USING (salesman_id)
GROUP BY name, city
"""


def matched_summary_cte(customer_lo: DataFrame, customer_ny: DataFrame, orders: DataFrame,
                        salesman_lo: DataFrame, salesman_ny: DataFrame) -> DataFrame:
    """The unsorted, untyped matched summary (sales_name, sales_city, total_purchase) composed
    from named sub-results in one SQL statement over session views."""
    spark = orders.sparkSession
    suffix = uuid.uuid4().hex[:10]
    frames = {"customer_lo": customer_lo, "customer_ny": customer_ny, "orders": orders,
              "salesman_lo": salesman_lo, "salesman_ny": salesman_ny}
    names = {}
    for key, frame in frames.items():
        names[key] = f"{key}_{suffix}"
        frame.createOrReplaceTempView(names[key])
    return spark.sql(MATCHED_SUMMARY_CTE.format(**names))


def cte_subquery(spark: SparkSession, tables: str) -> DataFrame:
    return matched_summary_cte(*_summary_inputs(spark, tables))


def union_distinct(spark: SparkSession, tables: str) -> DataFrame:
    t = _tables(spark, tables)
    return retail.merge_customers(t["customer_lo"], t["customer_ny"], True)


def union_all(spark: SparkSession, tables: str) -> DataFrame:
    t = _tables(spark, tables)
    return retail.merge_salesmen(t["salesman_lo"], t["salesman_ny"], False)


def group_sum(spark: SparkSession, tables: str) -> DataFrame:
    return retail.amount_per_customer(read_table(spark, tables, "retail_orders"))


def group_sum_null_as_zero(spark: SparkSession, tables: str) -> DataFrame:
    return retail.amount_per_salesman_null_as_zero(read_table(spark, tables, "retail_orders"))


def round_half_up(spark: SparkSession, tables: str) -> DataFrame:
    return retail.rounded_amount_per_customer(read_table(spark, tables, "retail_orders"))


def cast_decimal(spark: SparkSession, tables: str) -> DataFrame:
    return retail.stored_amount_per_customer(read_table(spark, tables, "retail_orders"))


def coalesce_zero_query(spark: SparkSession, tables: str) -> DataFrame:
    orders = read_table(spark, tables, "retail_orders")
    return orders.select("ord_no", coalesce_zero(F.col("purch_amt")).alias("amt"))


def customer_totals(spark: SparkSession, tables: str) -> DataFrame:
    t = _tables(spark, tables)
    return retail.customer_totals(t["customer_lo"], t["customer_ny"], t["retail_orders"])


def sales_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return retail.sales_by_month(read_table(spark, tables, "retail_orders"))


def salesman_commission(spark: SparkSession, tables: str) -> DataFrame:
    t = _tables(spark, tables)
    return retail.salesman_commission(t["salesman_lo"], t["salesman_ny"], t["retail_orders"])


def orders_orphans(spark: SparkSession, tables: str) -> DataFrame:
    t = _tables(spark, tables)
    return retail.orders_orphans(t["customer_lo"], t["customer_ny"], t["salesman_lo"],
                                 t["salesman_ny"], t["retail_orders"])


def customer_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    t = _tables(spark, tables)
    return retail.customer_conflicts(t["customer_lo"], t["customer_ny"])


def order_credit_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    t = _tables(spark, tables)
    return retail.order_credit_mismatch(t["customer_lo"], t["customer_ny"], t["retail_orders"])


def sales_double_counting(spark: SparkSession, tables: str) -> DataFrame:
    t = _tables(spark, tables)
    return retail.sales_double_counting(t["customer_lo"], t["customer_ny"], t["retail_orders"], t["salesman_lo"], t["salesman_ny"])

"""Retail sales summaries over two regional shards of customers and salesmen.

The inputs are a London and a New York shard of customers and of salesmen, with the same
layout, and one orders extract. Two summaries per salesman (name, city) are kept side by side
because they answer differently:

* the *matched* summary de-duplicates each entity's shards (``UNION``), keeps only orders whose
  customer and credited salesman are both known (inner joins), sums with NULLs skipped, rounds
  to cents and stores ``decimal(10,2)`` sorted by name;
* the *outer* summary concatenates the shards (``UNION ALL``), keeps every customer row (left
  joins), gathers customers without orders and orders without a known salesman in a
  (NULL, NULL) group, and sums unrounded with NULL amounts as 0.

Totals belong to the salesman credited on the order, grouped by that salesman's name and city;
namesakes in one city merge. A customer id with two different rows matches its orders twice.

For scale, the summaries do not join order lines: orders are first aggregated per
(customer_id, salesman_id) -- a map-side partial aggregation that also absorbs salesmen who take
a large share of all orders -- and each pair's subtotal is weighted by how many customer rows
share its id. The row-level join chains are still available as ``join_inner_chain`` and
``join_left_chain``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.numeric import coalesce_zero, round_half_up, to_decimal_checked
from starloom.operators.ordering import with_sort_position
from starloom.operators.ranking import top_k_with_ties
from starloom.operators.sets import union_by_position

CHAIN_COLUMNS = ["customer_id", "cust_name", "cust_city", "grade", "cust_salesman_id", "ord_no",
                 "purch_amt", "ord_date", "order_salesman_id", "name", "sales_city", "commission"]


# Shards ---------------------------------------------------------------------------------------

def merge_customers(lo: DataFrame, ny: DataFrame, distinct: bool) -> DataFrame:
    """Both customer shards by position; ``distinct`` drops rows identical in all columns."""
    return union_by_position([lo, ny], schemas.CUSTOMER, distinct=distinct)


def merge_salesmen(lo: DataFrame, ny: DataFrame, distinct: bool) -> DataFrame:
    return union_by_position([lo, ny], schemas.SALESMAN, distinct=distinct)


# Row-level join chains ------------------------------------------------------------------------

def _chain(customers: DataFrame, orders: DataFrame, salesmen: DataFrame, how: str) -> DataFrame:
    c = customers.select("customer_id", "cust_name", F.col("city").alias("cust_city"), "grade",
                         F.col("salesman_id").alias("cust_salesman_id"))
    o = orders.select("ord_no", "purch_amt", "ord_date", F.col("customer_id").alias("_o_customer"),
                      F.col("salesman_id").alias("order_salesman_id"))
    s = salesmen.select(F.col("salesman_id").alias("_s_salesman"), "name",
                        F.col("city").alias("sales_city"), "commission")
    return (c.join(o, c["customer_id"] == o["_o_customer"], how)
            .join(s, F.col("order_salesman_id") == s["_s_salesman"], how)
            .select(CHAIN_COLUMNS))


def join_inner_chain(customers: DataFrame, orders: DataFrame, salesmen: DataFrame) -> DataFrame:
    """Customers to orders on customer_id, then to salesmen on the order's salesman_id; only full
    matches. The customer's own salesman_id plays no part."""
    return _chain(customers, orders, salesmen, "inner")


def join_left_chain(customers: DataFrame, orders: DataFrame, salesmen: DataFrame) -> DataFrame:
    """As :func:`join_inner_chain`, keeping customers without orders and orders without a known
    salesman (NULL columns on the missing side)."""
    return _chain(customers, orders, salesmen, "left")


# Summaries ------------------------------------------------------------------------------------

def _pair_totals(orders: DataFrame) -> DataFrame:
    """Per (customer_id, salesman_id): the NULL-skipping sum and the NULL-as-zero sum of amounts."""
    return (orders.groupBy("customer_id", "salesman_id")
            .agg(F.sum("purch_amt").alias("_amt"),
                 F.sum(coalesce_zero(F.col("purch_amt"))).alias("_amt0")))


def _copies(customers: DataFrame) -> DataFrame:
    """How many customer rows carry each customer_id."""
    return customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_copies"))


def matched_totals(customers: DataFrame, orders: DataFrame, salesmen: DataFrame) -> DataFrame:
    """Unrounded sum of purch_amt per salesman (name, city) over the inner join chain
    (NULL amounts skipped; NULL when every amount of the group is NULL)."""
    pairs = _pair_totals(orders).join(_copies(customers), "customer_id")
    sales = salesmen.select("salesman_id", "name", "city")
    return (pairs.join(sales, "salesman_id")
            .groupBy("name", "city")
            .agg(F.sum(F.col("_amt") * F.col("_copies")).alias("total")))


def sales_summary_matched(customer_lo: DataFrame, customer_ny: DataFrame, orders: DataFrame,
                          salesman_lo: DataFrame, salesman_ny: DataFrame,
                          precision: int = 10, sort: bool = True) -> DataFrame:
    """Rounded sales per salesman (name, city) over fully matched orders, shards de-duplicated,
    as ``decimal(precision, 2)``, sorted by name (NULL first) unless ``sort`` is off (for
    reports that build on it). A total that does not fit the decimal fails the query."""
    totals = matched_totals(merge_customers(customer_lo, customer_ny, True), orders,
                            merge_salesmen(salesman_lo, salesman_ny, True))
    summary = totals.select("name", "city",
                            to_decimal_checked(round_half_up(F.col("total")), precision, 2)
                            .alias("total_purch_amt"))
    return summary.orderBy(F.col("name").asc_nulls_first()) if sort else summary


def sales_summary_outer(customer_lo: DataFrame, customer_ny: DataFrame, orders: DataFrame,
                        salesman_lo: DataFrame, salesman_ny: DataFrame) -> DataFrame:
    """Unrounded sales per salesman (name, city) over all customer rows, NULL amounts as 0.

    Customers without orders and orders whose salesman is unknown or NULL land in the
    (NULL, NULL) group; orders whose customer is in no shard are absent. Rows repeated across
    shards count each time.
    """
    customers = merge_customers(customer_lo, customer_ny, False)
    salesmen = merge_salesmen(salesman_lo, salesman_ny, False).select("salesman_id", "name", "city")
    # Left joins from the customers: a customer id without orders keeps one row with NULL
    # salesman and amount, which lands in the (NULL, NULL) group with 0. Summing per salesman before
    # the second join leaves one row for all of them, however many there are.
    per_salesman = (_copies(customers).join(_pair_totals(orders), "customer_id", "left").groupBy("salesman_id")
                    .agg(F.sum(coalesce_zero(F.col("_amt0")) * F.col("_copies")).alias("_total")))
    return (per_salesman.join(salesmen, "salesman_id", "left")
            .groupBy("name", "city").agg(F.sum("_total").alias("tot_purch_amt")))


def sort_by_name(summary: DataFrame) -> DataFrame:
    """The matched summary with ``pos``, its 1-based position by name ascending, NULL first."""
    return with_sort_position(summary, [F.col("name").asc_nulls_first()], "pos")


def sales_summary_diff(matched: DataFrame, outer: DataFrame) -> DataFrame:
    """Full outer pairing of the two summaries on (name, city), NULL equal to NULL."""
    m = matched.select(F.col("name").alias("m_name"), F.col("city").alias("m_city"),
                       F.col("total_purch_amt").alias("matched_total"), F.lit(True).alias("m_present"))
    o = outer.select(F.col("name").alias("o_name"), F.col("city").alias("o_city"),
                     F.col("tot_purch_amt").alias("outer_total"))
    pair = m.join(o, m["m_name"].eqNullSafe(o["o_name"]) & m["m_city"].eqNullSafe(o["o_city"]), "full")
    present = F.col("m_present").isNotNull()
    return pair.select(
        F.when(present, F.col("m_name")).otherwise(F.col("o_name")).alias("name"),
        F.when(present, F.col("m_city")).otherwise(F.col("o_city")).alias("city"),
        "matched_total", "outer_total",
        (F.col("outer_total") - F.col("matched_total").cast("double")).alias("diff"))


def top_salesmen_by_city(matched: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling salesman names per city (ties included) by matched total."""
    ranked = top_k_with_ties(matched.select("city", "name", "total_purch_amt"), ["city"],
                             "total_purch_amt", k)
    return ranked.select("city", "name", "total_purch_amt", "rank")


def salesman_commission(salesman_lo: DataFrame, salesman_ny: DataFrame, orders: DataFrame) -> DataFrame:
    """Per distinct salesman row: credited sales (NULL amounts skipped, 0 when none) and the
    commission earned, rounded to cents (NULL when the rate is NULL)."""
    sales = (orders.where(F.col("salesman_id").isNotNull())
             .groupBy("salesman_id").agg(F.sum("purch_amt").alias("_sales")))
    return (merge_salesmen(salesman_lo, salesman_ny, True)
            .join(sales, "salesman_id", "left")
            .withColumn("sales", coalesce_zero(F.col("_sales")))
            .withColumn("commission_amt", round_half_up(F.col("commission") * F.col("sales")))
            .select("salesman_id", "name", "city", "commission", "sales", "commission_amt"))


def sales_double_counting(customer_lo: DataFrame, customer_ny: DataFrame, orders: DataFrame,
                          salesman_lo: DataFrame, salesman_ny: DataFrame) -> DataFrame:
    """How much of each matched total comes from counting an order more than once.

    Per salesman (name, city): the distinct orders, those counted repeatedly, and the sum of amounts as
    reported and with each order counted once (NULL amounts skipped; NULL without any amount). An order
    repeats when the extract lists it twice or when its customer or salesman has several differing rows.
    Identical order lines and the rows of a customer or salesman are counted before the joins, and each
    order is summed up before its salesman is, so a salesman with very many orders is spread over tasks.
    """
    lines = orders.groupBy("ord_no", "customer_id", "salesman_id", "purch_amt").agg(F.count(F.lit(1)).alias("_lines"))
    credited = (merge_salesmen(salesman_lo, salesman_ny, True).groupBy("salesman_id", "name", "city")
                .agg(F.count(F.lit(1)).alias("_listed")))
    per_order = (lines.join(_copies(merge_customers(customer_lo, customer_ny, True)), "customer_id")
                 .join(credited, "salesman_id").withColumn("_rows", F.col("_lines") * F.col("_copies") * F.col("_listed"))
                 .groupBy("name", "city", "ord_no")
                 .agg(F.sum("_rows").alias("_rows"), F.sum(F.col("purch_amt") * F.col("_rows")).alias("_reported"),
                      F.max("purch_amt").alias("_once")))
    return (per_order.groupBy("name", "city")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_rows") > 1).alias("repeated"),
                 F.sum("_reported").alias("reported_amt"), F.sum("_once").alias("once_amt")))


# Order reports --------------------------------------------------------------------------------

def customer_totals(customer_lo: DataFrame, customer_ny: DataFrame, orders: DataFrame) -> DataFrame:
    """Per distinct customer id of both shards: order lines, amount and first and last date."""
    ids = merge_customers(customer_lo, customer_ny, False).select("customer_id").distinct()
    per_customer = (orders.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("purch_amt").alias("total_amt"),
                         F.min("ord_date").alias("first_order"), F.max("ord_date").alias("last_order")))
    return (ids.join(per_customer, "customer_id", "left")
            .select("customer_id", F.coalesce("orders", F.lit(0)).alias("orders"),
                    "total_amt", "first_order", "last_order"))


def sales_by_month(orders: DataFrame) -> DataFrame:
    """Order lines, sales and distinct buying customers per calendar month of the order date."""
    return (orders.groupBy(F.year("ord_date").alias("year"), F.month("ord_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("purch_amt").alias("total_amt"),
                 F.countDistinct("customer_id").alias("customers")))


def amount_per_customer(orders: DataFrame) -> DataFrame:
    """Sum of purch_amt (NULLs skipped, NULL when all are NULL) and line count per customer_id;
    NULL customer_id is one group."""
    return (orders.groupBy("customer_id")
            .agg(F.sum("purch_amt").alias("total_amt"), F.count(F.lit(1)).alias("order_rows")))


def amount_per_salesman_null_as_zero(orders: DataFrame) -> DataFrame:
    return orders.groupBy("salesman_id").agg(F.sum(coalesce_zero(F.col("purch_amt"))).alias("total_amt"))


def rounded_amount_per_customer(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("customer_id")
            .agg(round_half_up(F.sum("purch_amt")).alias("total_amt")))


def stored_amount_per_customer(orders: DataFrame, precision: int = 10) -> DataFrame:
    """Per-customer rounded totals as ``decimal(precision, 2)``, failing on overflow."""
    return (rounded_amount_per_customer(orders)
            .select("customer_id", to_decimal_checked(F.col("total_amt"), precision, 2).alias("total_amt")))


def orders_orphans(customer_lo: DataFrame, customer_ny: DataFrame, salesman_lo: DataFrame,
                   salesman_ny: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines that cannot be attributed: customer NULL or in neither shard
    (``no_customer``), else salesman NULL or in neither shard (``no_salesman``).

    The checks run on the distinct (customer_id, salesman_id) pairs of the orders, a narrow
    map-side aggregate; the order lines are then joined once, null-safely, to the failing pairs.
    """
    known_customers = (merge_customers(customer_lo, customer_ny, False)
                       .select(F.col("customer_id").alias("_known_customer")).distinct())
    known_salesmen = (merge_salesmen(salesman_lo, salesman_ny, False)
                      .select(F.col("salesman_id").alias("_known_salesman")).distinct())
    pairs = orders.select(F.col("customer_id").alias("_c"), F.col("salesman_id").alias("_s")).distinct()
    reason = (F.when(F.col("_known_customer").isNull(), F.lit("no_customer"))
              .when(F.col("_known_salesman").isNull(), F.lit("no_salesman")))
    failing = (pairs
               .join(known_customers, pairs["_c"] == known_customers["_known_customer"], "left")
               .join(known_salesmen, pairs["_s"] == known_salesmen["_known_salesman"], "left")
               .withColumn("reason", reason).where(F.col("reason").isNotNull())
               .select("_c", "_s", "reason"))
    match = orders["customer_id"].eqNullSafe(failing["_c"]) & orders["salesman_id"].eqNullSafe(failing["_s"])
    return (orders.join(failing, match, "inner")
            .select("ord_no", "purch_amt", "ord_date", "customer_id", "salesman_id", "reason"))


def customer_conflicts(customer_lo: DataFrame, customer_ny: DataFrame) -> DataFrame:
    """Customer ids with at least two distinct rows across both shards: how many distinct rows
    and how many distinct non-NULL cities (compared exactly)."""
    rows = merge_customers(customer_lo, customer_ny, True)
    return (rows.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.countDistinct("city").alias("cities"))
            .where(F.col("versions") >= 2))


def order_credit_mismatch(customer_lo: DataFrame, customer_ny: DataFrame, orders: DataFrame) -> DataFrame:
    """Per credited salesman_id: order lines of known customers, and how many of them are
    credited to a salesman that is not the account salesman of any of the customer's rows.

    The summaries credit the order's salesman, not the customer's; this report shows how often
    the two disagree. Orders are counted per (customer_id, salesman_id) before the join.
    """
    accounts = (merge_customers(customer_lo, customer_ny, False)
                .select("customer_id", F.col("salesman_id").alias("_account")).distinct())
    known = accounts.select("customer_id").distinct()
    pairs = (orders.where(F.col("salesman_id").isNotNull())
             .groupBy("customer_id", "salesman_id").agg(F.count(F.lit(1)).alias("_lines"))
             .join(known, "customer_id"))
    matches = accounts.select("customer_id", F.col("_account").alias("salesman_id"), F.lit(True).alias("_own"))
    flagged = pairs.join(matches, ["customer_id", "salesman_id"], "left")
    return (flagged.groupBy("salesman_id")
            .agg(F.sum("_lines").alias("order_lines"),
                 F.coalesce(F.sum(F.when(F.col("_own").isNull(), F.col("_lines"))), F.lit(0)).alias("mismatched"))
            .withColumn("mismatch_share", F.col("mismatched") / F.col("order_lines")))

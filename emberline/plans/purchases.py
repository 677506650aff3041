"""Spend per customer and per order.

Amounts are single-precision floats as entered; each is widened to double before
summing and the total is rounded to cents only after the sum, so rounding never
accumulates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.columns import round_half_up
from emberline.operators.relational import top_k
from emberline.session import durable
from emberline.sources.tables import load_table

def _total():
    """Sum of the amounts widened to double, rounded half-up to cents."""
    return round_half_up(F.sum(F.col("amount").cast("double")), 2)


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Total spent per customer, rounded to cents after summing, ordered by id."""
    return purchases.groupBy("customer_id").agg(_total().alias("total_spent")).orderBy("customer_id")


CUSTOMER_SPEND_SQL = """
SELECT customer_id, round(sum(CAST(amount AS DOUBLE)), 2) AS total_spent
FROM purchases GROUP BY customer_id ORDER BY customer_id
"""


def customer_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend(load_table(spark, data_dir, "purchases"))


def top_customers(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest non-NULL total, ties by id."""
    totals = purchases.groupBy("customer_id").agg(_total().alias("total_spent")).where(F.col("total_spent").isNotNull())
    return top_k(totals, "total_spent", k, tie_break=["customer_id"])


TOP_CUSTOMERS_SQL = """
SELECT customer_id, round(sum(CAST(amount AS DOUBLE)), 2) AS total_spent
FROM purchases GROUP BY customer_id HAVING total_spent IS NOT NULL
ORDER BY total_spent DESC, customer_id LIMIT 10
"""


def top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers(load_table(spark, data_dir, "purchases"))


def order_totals(purchases: DataFrame) -> DataFrame:
    """Per order: its customer, number of lines and total amount."""
    return purchases.groupBy("order_id").agg(
        F.first("customer_id", ignorenulls=True).alias("customer_id"),
        F.count(F.lit(1)).alias("lines"),
        _total().alias("total"),
    )


ORDER_TOTALS_SQL = """
SELECT order_id, any_value(customer_id) AS customer_id, count(*) AS lines,
       round(sum(CAST(amount AS DOUBLE)), 2) AS total
FROM purchases GROUP BY order_id
"""


def order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_totals(load_table(spark, data_dir, "purchases"))


def customer_value_classes(purchases: DataFrame) -> DataFrame:
    """Customers ranked by total spend, with the share of revenue that they and all before them
    bring, and a class: 'A' for those who bring the first 80 %, 'B' for the next 15 %, else 'C'.

    Only totals above zero are revenue. Totals are dealt by range, so ranks and running
    sums are counted within each range and shifted by what the ranges before it hold; only
    those sums, one row per range, meet in one place.
    """
    order = [F.desc_nulls_last("total_spent"), F.asc("customer_id")]
    totals = purchases.groupBy("customer_id").agg(_total().alias("total_spent"))
    ranged = durable(totals.repartitionByRange(*order))
    cents = F.when(F.col("total_spent") > 0, F.round(F.col("total_spent") * 100).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    rows = ranged.select("*", cents.alias("_cents"), F.spark_partition_id().alias("_range"))
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum("_cents").alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
        F.sum("_sum").over(everything).alias("_revenue"),
    )
    within = Window.partitionBy("_range").orderBy(*order)
    upto = F.col("_sum_before") + F.sum("_cents").over(within.rowsBetween(Window.unboundedPreceding, 0))
    ranked = rows.join(F.broadcast(offsets), "_range").select(
        "customer_id", "total_spent", (F.col("_n_before") + F.row_number().over(within)).alias("rank"), upto.alias("_upto"), "_cents", "_revenue"
    )
    before = 100 * (F.col("_upto") - F.col("_cents"))
    return ranked.select(
        "customer_id",
        "total_spent",
        "rank",
        F.when(F.col("_revenue") > 0, F.col("_upto") / F.col("_revenue")).alias("revenue_share"),
        F.when(before < 80 * F.col("_revenue"), "A").when(before < 95 * F.col("_revenue"), "B").otherwise("C").alias("value_class"),
    )


CUSTOMER_VALUE_CLASSES_SQL = """
WITH t AS (SELECT customer_id, round(sum(CAST(amount AS DOUBLE)), 2) AS total_spent FROM purchases GROUP BY customer_id),
c AS (SELECT *, CAST(round(greatest(coalesce(total_spent, 0), 0) * 100) AS BIGINT) AS cents FROM t),
r AS (SELECT *, row_number() OVER w AS rank, sum(cents) OVER (w ROWS UNBOUNDED PRECEDING) AS upto, sum(cents) OVER () AS revenue
      FROM c WINDOW w AS (ORDER BY total_spent DESC NULLS LAST, customer_id))
SELECT customer_id, total_spent, rank, CASE WHEN revenue > 0 THEN CAST(upto AS DOUBLE) / CAST(revenue AS DOUBLE) END AS revenue_share,
       CASE WHEN 100 * (upto - cents) < 80 * revenue THEN 'A' WHEN 100 * (upto - cents) < 95 * revenue THEN 'B' ELSE 'C' END AS value_class
FROM r
"""


def customer_value_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_value_classes(load_table(spark, data_dir, "purchases"))

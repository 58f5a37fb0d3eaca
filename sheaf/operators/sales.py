"""Shop and regional sales: customer totals, country roll-ups, top customers, region sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.text import month_key


def customer_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``cust_id, country, total``: one row per customer, 0 without orders.

    Orders are summed per customer before the join (a hot customer becomes one row), and
    orders of unknown customers fall out of the left join.
    """
    sums = orders.where(F.col("amount").isNotNull()).groupBy("cust_id").agg(F.sum("amount").alias("total"))
    joined = customers.select("cust_id", "country").join(sums, "cust_id", "left")
    return joined.select(
        "cust_id", "country", F.coalesce("total", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total")
    )


def country_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``country, customers, total`` per exact country text (null is a group)."""
    return customer_totals(customers, orders).groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total").cast("decimal(38,2)").alias("total")
    )


def top_customers(customers: DataFrame, orders: DataFrame, k: int = 3) -> DataFrame:
    """``country, rank, cust_id, total`` for the ``k`` largest customers of each country.

    ``row_number() <= k`` is planned as a partial group limit before the shuffle, so a
    country holding most customers still sends only ``k`` rows per task.
    """
    t = customer_totals(customers, orders).where(F.col("country").isNotNull())
    w = Window.partitionBy("country").orderBy(F.desc("total"), F.asc("cust_id"))
    return (
        t.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country", F.col("rank").cast("int").alias("rank"), "cust_id", "total")
    )


def quantity_by_region(sales: DataFrame) -> DataFrame:
    """``region, quantity``: summed quantity per exact region text."""
    rows = sales.where(F.col("region").isNotNull() & F.col("quantity").isNotNull())
    return rows.groupBy("region").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def region_monthly_revenue(sales: DataFrame) -> DataFrame:
    """``region, month, quantity, revenue`` with revenue the exact sum of quantity times price."""
    rows = sales.where(
        F.col("region").isNotNull() & F.col("sale_date").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull()
    )
    return rows.groupBy("region", month_key(F.col("sale_date")).alias("month")).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast("decimal(38,3)").alias("revenue"),
    )


def sales_subtotals(sales: DataFrame) -> DataFrame:
    """``region, month, level, quantity, revenue``: sales per region and month, with all subtotals.

    ``level`` tells what a row adds up: ``region_month``, ``region`` (all months), ``month`` (all
    regions) or ``total``. All four come from one pass; rows that lack a value are left out as in
    :func:`region_monthly_revenue`.
    """
    months = region_monthly_revenue(sales)
    level = F.element_at(F.array(*map(F.lit, ("region_month", "region", "month", "total"))), F.grouping_id().cast("int") + 1)
    # Months are few, so the subtotals are made from them rather than from the sales.
    return months.cube("region", "month").agg(
        level.alias("level"), F.sum("quantity").alias("quantity"), F.sum("revenue").cast("decimal(38,3)").alias("revenue")
    )


def order_count_histogram(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``orders, customers``: how many customers placed each number of orders (0 included).

    Refund rows count as orders; orders of unknown customers are left out.
    """
    per = orders.groupBy("cust_id").agg(F.count(F.lit(1)).alias("n"))
    joined = customers.select("cust_id").join(per, "cust_id", "left")
    return joined.groupBy(F.coalesce("n", F.lit(0)).cast("bigint").alias("orders")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def repeat_customer_share(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``country, customers, repeat_customers, repeat_share`` per exact country text.

    A repeat customer has more than one order row; refunds count as orders and customers
    without orders count in ``customers``. Orders are counted per customer before the join.
    """
    per = orders.groupBy("cust_id").agg(F.count(F.lit(1)).alias("n"))
    joined = customers.select("cust_id", "country").join(per, "cust_id", "left")
    return (
        joined.groupBy("country")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") > 1).alias("repeat_customers"))
        .withColumn("repeat_share", F.col("repeat_customers").cast("double") / F.col("customers"))
    )

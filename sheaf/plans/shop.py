"""Shop and regional sales reports and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from sheaf.operators import sales
from sheaf.sources.jdbc import read_table, write_table
from sheaf.sources.lines import read_tagged, write_key_value
from sheaf.sources.tables import table

CUSTOMER_SCHEMA = StructType([StructField("cust_id", LongType()), StructField("country", StringType())])
ORDER_SCHEMA = StructType([StructField("cust_id", LongType()), StructField("amount", DecimalType(18, 2))])


def _shop(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, d, "shop_customers"), table(spark, d, "shop_orders")


def customer_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer with country and total sales (0 without orders)."""
    return sales.customer_totals(*_shop(spark, tables_dir))


CUSTOMER_TOTALS_SQL = """
SELECT c.cust_id, c.country, CAST(COALESCE(o.total, 0) AS DECIMAL(28,2)) AS total
FROM shop_customers c
LEFT JOIN (SELECT cust_id, SUM(amount) AS total FROM shop_orders WHERE amount IS NOT NULL GROUP BY cust_id) o
  ON o.cust_id = c.cust_id
"""


def country_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales and customer count per country."""
    return sales.country_totals(*_shop(spark, tables_dir))


COUNTRY_TOTALS_SQL = f"""
SELECT country, CAST(COUNT(*) AS BIGINT) AS customers, CAST(SUM(total) AS DECIMAL(38,2)) AS total
FROM ({CUSTOMER_TOTALS_SQL}) t GROUP BY country
"""


def top_customers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three customers with the largest sales in each country."""
    return sales.top_customers(*_shop(spark, tables_dir))


TOP_CUSTOMERS_SQL = f"""
SELECT country, CAST(rank AS INTEGER) AS rank, cust_id, total FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total DESC, cust_id) AS rank
  FROM ({CUSTOMER_TOTALS_SQL}) t WHERE country IS NOT NULL) r
WHERE rank <= 3
"""


def region_quantity_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity per exact region text, as a publish run writes it."""
    return sales.quantity_by_region(table(spark, tables_dir, "region_sales").select("region", "quantity"))


REGION_QUANTITY_SQL = """
SELECT region, CAST(SUM(quantity) AS BIGINT) AS quantity FROM region_sales
WHERE region IS NOT NULL AND quantity IS NOT NULL GROUP BY region
"""


def region_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and revenue per region and month."""
    return sales.region_monthly_revenue(table(spark, tables_dir, "region_sales"))


REGION_MONTHLY_REVENUE_SQL = """
SELECT region, strftime(sale_date, '%Y-%m') AS month, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(quantity * price) AS DECIMAL(38,3)) AS revenue
FROM region_sales
WHERE region IS NOT NULL AND sale_date IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2
"""


def sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and revenue per region and month, per region, per month and in all."""
    return sales.sales_subtotals(table(spark, tables_dir, "region_sales"))


SALES_SUBTOTALS_SQL = f"""
SELECT region, month, ['region_month', 'region', 'month', 'total'][grouping(region, month) + 1] AS level,
       CAST(SUM(quantity) AS BIGINT) AS quantity, CAST(SUM(revenue) AS DECIMAL(38,3)) AS revenue
FROM ({REGION_MONTHLY_REVENUE_SQL}) m GROUP BY CUBE (region, month)
"""


# ---- jobs with paths ---------------------------------------------------------------

def run_customer_totals(spark: SparkSession, customers_path: str, orders_path: str, output_path: str, sep: str = ",") -> None:
    """Read both headerless inputs tagged by origin; write ``country<TAB>total``, one line per customer."""
    from pyspark.sql import functions as F

    tagged = read_tagged(spark, {"customer": customers_path, "order": orders_path}, sep)
    customers = tagged.where(F.col("tag") == "customer").select(
        F.col("key").cast("bigint").alias("cust_id"), F.col("value").alias("country")
    )
    orders = tagged.where(F.col("tag") == "order").select(
        F.col("key").cast("bigint").alias("cust_id"), F.col("value").cast("decimal(18,2)").alias("amount")
    )
    write_key_value(sales.customer_totals(customers, orders), output_path, "country", "total")


def run_region_quantity(
    spark: SparkSession, url: str, properties: dict, source_table: str = "region_sales",
    output_path: str | None = None, partition_column: str = "sale_id",
) -> DataFrame:
    """Scan the sales table in parallel, total quantity per region, then publish.

    With ``output_path`` the result is written as ``region<TAB>quantity`` lines (replacing
    earlier output); otherwise it is appended to table ``results`` (a rerun adds it again).
    """
    src = read_table(spark, url, source_table, ["region", "quantity", partition_column], properties, partition_column)
    result = sales.quantity_by_region(src)
    if output_path:
        write_key_value(result, output_path, "region", "quantity")
    else:
        write_table(result, url, "results", properties, mode="append", column_types="region VARCHAR(64)")
    return result


def customer_order_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers placed each number of orders, zero included."""
    return sales.order_count_histogram(*_shop(spark, tables_dir))


CUSTOMER_ORDER_HISTOGRAM_SQL = """
SELECT CAST(COALESCE(o.n, 0) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS customers
FROM shop_customers c LEFT JOIN (SELECT cust_id, COUNT(*) AS n FROM shop_orders GROUP BY cust_id) o
  ON o.cust_id = c.cust_id
GROUP BY 1
"""


def repeat_customer_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers with more than one order in each country."""
    return sales.repeat_customer_share(*_shop(spark, tables_dir))


REPEAT_CUSTOMER_SHARE_SQL = """
SELECT c.country, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(count_if(COALESCE(o.n, 0) > 1) AS BIGINT) AS repeat_customers,
       CAST(count_if(COALESCE(o.n, 0) > 1) AS DOUBLE) / COUNT(*) AS repeat_share
FROM shop_customers c LEFT JOIN (SELECT cust_id, COUNT(*) AS n FROM shop_orders GROUP BY cust_id) o
  ON o.cust_id = c.cust_id
GROUP BY c.country
"""

"""Which products are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.latest import latest_per_key
from sluice.plans.sales import LINE_KEY, LINE_ORDER
from sluice.session import read_table, scratch_root, use_utc

#: Two blocks of an order's products meet in one group of the join.
BLOCK_ITEMS = 1_000

RESELLER_PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH current_lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sales_order_number, sales_order_line_number
      ORDER BY loaded_at DESC, sales_amount DESC, order_quantity DESC, product_key DESC) AS rn
    FROM reseller_sales) WHERE rn = 1),
item AS (SELECT DISTINCT sales_order_number AS o, product_key AS p FROM current_lines WHERE order_quantity > 0),
bought AS (SELECT p, count(*) AS orders FROM item GROUP BY 1)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders_together, any_value(a.orders) AS orders_a,
       any_value(b.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT o) FROM item)::DOUBLE / (any_value(a.orders)::DOUBLE * any_value(b.orders)) AS lift
FROM item x JOIN item y ON x.o = y.o AND x.p < y.p JOIN bought a ON a.p = x.p JOIN bought b ON b.p = y.p
GROUP BY 1, 2
"""


def pairs_in_baskets(items: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """How many baskets hold each pair of items: ``item_a`` < ``item_b``, ``together``.

    ``items`` has distinct rows of ``basket`` and ``item``. A basket with more
    than ``block_items`` items is cut into blocks by item, and each pair of
    blocks is joined on its own, so the pairs of a huge basket spread over many
    tasks. Counts combine in each task before they are shuffled.
    """
    sizes = items.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("blocks"))
    placed = items.join(sizes, "basket").withColumn("block", F.pmod(F.xxhash64("item"), "blocks").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "basket", "item", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    a, b = (met.select("basket", "low", "high", F.col("item").alias(f"item_{x}"), F.col("block").alias(f"block_{x}")) for x in "ab")
    # Two items of one block meet in all its groups, but count in that of the block with itself.
    return (
        a.join(b, ["basket", "low", "high"]).where("item_a < item_b and (block_a != block_b or low = high)")
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))
    )


def reseller_products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in the same order, over current lines with a positive
    quantity. A lift above 1 means more often than if products were independent."""
    use_utc(spark)
    scratch_root(spark)
    sales = read_table(spark, source_dir, "reseller_sales").select(*LINE_KEY, *LINE_ORDER, "product_key")
    items = (
        latest_per_key(sales, LINE_KEY, [*LINE_ORDER, "product_key"]).where("order_quantity > 0 and product_key is not null")
        .select(F.col("sales_order_number").alias("basket"), F.col("product_key").alias("item")).distinct().checkpoint()
    )
    orders = items.select("basket").distinct().count()
    bought = items.groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    a, b = (bought.select(F.col("item").alias(f"item_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab")
    lift = F.col("together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs_in_baskets(items).join(a, "item_a").join(b, "item_b").select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("together").alias("orders_together"), "orders_a", "orders_b", lift.alias("lift"),
    )

"""Market basket analysis: co-occurrence and combined profit of product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from marginloom.functions.money import from_cents
from marginloom.operators.relational import join_lookup, join_large_tables
from marginloom.sources.scratch import checkpoint

_LARGE_BASKET_THRESHOLD = 100


def compute_basket_affinity(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per co-purchased product pair, given `item_economics` built from deduplicated tables.

    `lift` is observed co-occurrence divided by that expected under independence. `pair_profit` is the pair's
    profit before ads in orders containing both. A product counts once per basket regardless of its line count.
    Pairs are aggregated map-side, so each task shuffles only one row per pair.
    """
    baskets = (
        items.groupBy("order_id", "product_id")
        .agg(F.sum("profit_before_ads_cents").alias("profit"))
        .groupBy("order_id")
        .agg(sort_array(collect_list(struct("product_id", "profit"))).alias("basket"))
    )
    position = col("place")
    item_a = col("first")
    item_b = col("second")
    # Self-pairs give each product's basket count, and those at position 0 sum to the total basket count.
    pairs = checkpoint(
        _explode_baskets(
            join_large_tables(
                baskets, orders.select("order_id").distinct(), ["order_id"]
            )
        )
        .select(
            position,
            item_a,
            explode(F.slice("basket", position + 1, size("basket"))).alias("second"),
        )
        .groupBy(
            item_a["product_id"].alias("product_a"),
            item_b["product_id"].alias("product_b"),
        )
        .agg(
            count("*").alias("orders_together"),
            count_if(position == 0).alias("opened"),
            from_cents(F.sum(item_a["profit"] + item_b["profit"])).alias("pair_profit"),
        )
    )
    self_pairs = pairs.where("product_a = product_b")
    pairs = pairs.where("product_a != product_b")
    for side in "ab":
        counts = self_pairs.select("product_a", "orders_together").toDF(
            f"product_{side}", f"orders_{side}"
        )
        pairs = join_lookup(pairs, counts, [f"product_{side}"])
    total_baskets = self_pairs.agg(F.sum("opened")).scalar()
    lift = col("orders_together") / col("orders_a") * total_baskets / col("orders_b")
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
        "pair_profit",
    )


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode baskets into items (`first`) and positions (`place`), salting large baskets to avoid skew."""
    num_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    is_small_basket = size("basket") <= _LARGE_BASKET_THRESHOLD
    exploded_items = posexplode("basket").alias("place", "first")
    large_basket_items = (
        baskets.where(~is_small_basket)
        .withColumn("task", explode(sequence(lit(0), lit(num_partitions - 1))))
        .repartitionById(num_partitions, "task")
        .select("task", "basket", exploded_items)
        .where(col("place") % num_partitions == col("task"))
    )
    return (
        baskets.where(is_small_basket)
        .select("basket", exploded_items)
        .union(large_basket_items.drop("task"))
    )

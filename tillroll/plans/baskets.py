"""Products that are bought together, as association rules over orders."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _in_frequent_pairs(orders: DataFrame, least: int) -> DataFrame:
    """``orders`` with only the products that share at least ``least`` orders with another one.

    Every two products of a rule share that many orders, so no rule changes. The search
    keeps all orders in trees, and most products of a large catalogue are in no rule.
    """
    one, other = (F.explode("items").alias(c) for c in ("a", "b"))
    pairs = (orders.where(F.size("items") > 1).select("items", one).select("a", other).where("a < b")
             .groupBy("a", "b").count().where(F.col("count") >= least))
    found = pairs.select(F.explode(F.array("a", "b")).alias("item")).agg(F.collect_set("item").alias("found"))
    return orders.crossJoin(F.broadcast(found)).select(F.array_intersect("items", "found").alias("items"))


def basket_rules(sales: DataFrame, min_support: float = 0.0005, min_confidence: float = 0.05) -> DataFrame:
    """Rules ``antecedent -> consequent`` with their ``orders, confidence, lift``.

    An order is its set of distinct products; lines without an order number or a
    product don't count. ``antecedent`` is any set of products, in ascending order. A
    rule is returned if its products share at least ``min_support`` of all orders and
    at least ``min_confidence`` of the orders with the antecedent also hold the
    consequent. Both bounds are compared as exact fractions.
    """
    orders = (sales.where("order_number IS NOT NULL AND product_key IS NOT NULL")
              .groupBy("order_number").agg(F.collect_set("product_key").alias("items")).select("items"))
    total = orders.count()
    support, confidence = Fraction(str(min_support)), Fraction(str(min_confidence))
    orders = _in_frequent_pairs(orders, -(-support.numerator * total // support.denominator))
    # The search gets slightly lower bounds, so that rounding never costs a rule.
    search = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=min_confidence * (1 - 1e-9))
    return (search.fit(orders).associationRules
            .withColumn("orders", F.round(F.col("support") * total).cast("long"))
            .withColumn("of", F.round(F.col("orders") / F.col("confidence")).cast("long"))
            .where((F.col("orders") * support.denominator >= support.numerator * total)
                   & (F.col("orders") * confidence.denominator >= F.col("of") * confidence.numerator))
            .select(F.sort_array("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
                    "orders", (F.col("orders") / F.col("of")).alias("confidence"), "lift"))

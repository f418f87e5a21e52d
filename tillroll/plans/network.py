"""How central each product is in the network of joint purchases.

Two products are linked if an order holds both, as strongly as there are such orders.
Every product passes its score on along its links (PageRank), so a product is central
if it is bought together with other central products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import fits_broadcast
from tillroll.session import shared_dir

#: Rounds between two looks at how far the scores still move.
ROUNDS_TOGETHER = 4


def joint_purchases(sales: DataFrame) -> DataFrame:
    """``product_key, partner, orders``: in how many orders both occur.

    Each product also meets itself, so none is missing. An order is its set of products.
    The table grows with the square of the catalogue and not with the sales.
    """
    return (sales.where("order_number IS NOT NULL AND product_key IS NOT NULL")
            .groupBy("order_number").agg(F.collect_set("product_key").alias("items"))
            .select(F.explode("items").alias("product_key"), "items")
            .select("product_key", F.explode("items").alias("partner"))
            .groupBy("product_key", "partner").agg(F.count("*").alias("orders")))


def central_products(sales: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``product_key, partners, centrality`` for each product that an order holds.

    ``partners`` counts the products linked to it. The scores sum to 1, and each is within
    the share ``tolerance`` of the exact solution. A product without links passes its score
    to all products alike.
    """
    shared_dir(sales.sparkSession)  # where checkpoints go
    own = F.col("product_key") == F.col("partner")
    pairs = joint_purchases(sales).withColumn("weight", F.when(own, 0).otherwise(F.col("orders"))).drop("orders").checkpoint()
    totals = pairs.groupBy("product_key").agg((F.count("*") - 1).alias("partners"), F.sum("weight").alias("total")).checkpoint()
    count, alone, total = totals.agg(F.count("*"), F.count_if(F.col("partners") == 0), F.sum("total")).first()
    # What every product gets from the others at large: alike for all, and all that one without links has.
    base = (1 - damping) / max(count - damping * alone, 1 - damping)
    if alone == count:
        return totals.select("product_key", "partners", F.lit(base).alias("centrality"))

    # The score of each unit of weight. A round takes weighted means of it, so the largest
    # change shrinks by the damping factor in each, which bounds the distance to the solution.
    scores = totals.where("total > 0").select("product_key", "total", F.lit((1 - alone * base) / total).alias("score"))
    links = pairs.join(totals.where("total > 0").select("product_key", "total"), "product_key").checkpoint()
    small = fits_broadcast(totals)
    while True:
        for _ in range(ROUNDS_TOGETHER):
            known = scores.select(F.col("product_key").alias("partner"), "score")
            received = links.join(F.broadcast(known) if small else known, "partner").groupBy("product_key", "total").agg(
                F.sum(F.col("weight") * F.col("score")).alias("received"), F.max(F.when(own, F.col("score"))).alias("before"))
            scores = received.withColumn("score", (F.lit(base) + damping * F.col("received")) / F.col("total"))
        scores = scores.checkpoint()
        moved, least = scores.agg(F.max(F.abs(F.col("score") - F.col("before"))), F.min("score")).first()
        if moved * damping / (1 - damping) <= tolerance / 2 * least:
            break
    return (totals.join(scores.select("product_key", "score"), "product_key", "left")
            .select("product_key", "partners", F.coalesce(F.col("score") * F.col("total"), F.lit(base)).alias("centrality")))

"""What buyers are likely to do next: products to recommend and chances of return.

Both jobs learn from order lines dated before a cutoff and compare with the
lines after it, so their results show how well they would have worked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CUTOFF = dt.date(2024, 7, 1)

#: Customers of the average return rate that every group counts besides its own.
PRIOR_CUSTOMERS = 10


def product_recommendations(sales: DataFrame, cutoff: dt.date = CUTOFF, products: int = 5) -> DataFrame:
    """The most widely bought products that each buyer hasn't bought yet.

    Returns ``customer_key, rank, product_key, score, bought_later``; ``score`` is the
    number of customers who bought the product before ``cutoff``.

    A customer who bought n products finds the recommendations among the first
    n + ``products`` of the ranking, so no customer meets the whole catalogue and the
    rows compared grow with the purchases.
    """
    known = sales.where("order_date IS NOT NULL AND customer_key IS NOT NULL AND product_key IS NOT NULL")
    pair = ["customer_key", "product_key"]
    bought = known.where(F.col("order_date") < F.lit(cutoff)).select(pair).distinct()
    later = known.where(F.col("order_date") >= F.lit(cutoff)).select(pair).distinct()
    # One row for each product: the catalogue has a fixed size.
    ranking = (bought.groupBy("product_key").agg(F.count(F.lit(1)).alias("buyers"))
               .withColumn("place", F.row_number().over(Window.orderBy(F.desc("buyers"), "product_key"))))
    reach = (bought.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n"))
             .select("customer_key", F.explode(F.sequence(F.lit(1), (F.col("n") + products).cast("int"))).alias("place")))
    best = Window.partitionBy("customer_key").orderBy("place")
    return (reach.join(F.broadcast(ranking), "place").join(bought, pair, "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= products)
            .join(later.withColumn("found", F.lit(True)), pair, "left")
            .select("customer_key", "rank", "product_key", F.col("buyers").cast("double").alias("score"),
                    F.coalesce("found", F.lit(False)).alias("bought_later")))


def customer_return_scores(sales: DataFrame, cutoff: dt.date = CUTOFF, months: int = 6) -> DataFrame:
    """``customer_key, score, returned`` of every customer who bought before ``cutoff``.

    ``score`` estimates the chance of another order within ``months``. Customers are
    grouped by how often they ordered and how long ago they did last. A group's score
    is the share of customers in the same position ``months`` before the cutoff who
    came back by the cutoff; small groups lean on the average of all.
    """
    day = F.col("order_date")
    end, then = F.add_months(F.lit(cutoff), months), F.add_months(F.lit(cutoff), -months)

    def position(at: Column) -> Column:
        """Group of a customer as seen at the date ``at``; NULL without earlier orders."""
        days, last = F.count_distinct(F.when(day < at, day)), F.max(F.when(day < at, day))
        return F.when(days > 0, F.struct(
            F.floor(2 * F.log2(days)).alias("orders"),
            F.least(F.floor(F.months_between(at, last) / 3), F.lit(8)).alias("quarters")))

    customers = (sales.where("order_date IS NOT NULL AND customer_key IS NOT NULL").groupBy("customer_key")
                 .agg(position(F.lit(cutoff)).alias("now"), position(then).alias("before"),
                      F.coalesce(F.max((day >= F.lit(cutoff)) & (day < end)), F.lit(False)).alias("returned"),
                      F.max((day >= then) & (day < F.lit(cutoff))).cast("int").alias("came_back"))
                 .where("now IS NOT NULL"))
    # Today's groups join the table with no weight, so that each of them has a score.
    seen = customers.select(F.inline(F.array(
        F.struct(F.col("before").alias("now"), F.lit(1).alias("n"), "came_back"),
        F.struct("now", F.lit(0).alias("n"), F.lit(0).alias("came_back"))))).where("now IS NOT NULL")
    everything = Window.partitionBy()  # over one row for each group, a few hundred at most
    average = F.coalesce(F.try_divide(F.sum("back").over(everything), F.sum("n").over(everything)), F.lit(0.5))
    scores = (seen.groupBy("now").agg(F.sum("n").alias("n"), F.sum("came_back").alias("back"))
              .select("now", ((F.col("back") + PRIOR_CUSTOMERS * average) / (F.col("n") + PRIOR_CUSTOMERS)).alias("score")))
    return customers.join(F.broadcast(scores), "now").select("customer_key", "score", "returned")

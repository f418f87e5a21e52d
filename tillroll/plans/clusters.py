"""Natural groups of buyers, beside the fixed customer types."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import DEFAULT_AS_OF, as_of_date, month_boundaries
from tillroll.session import shared_dir

MEASURES = ("orders", "spend", "recency", "life_span")
#: Different starts, each followed for a few steps. The best one is then followed to its end.
STARTS = 6
FIRST_STEPS = 10


def buying_habits(sales: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """``customer_key``, its ``total_sales`` and four measures of how it buys.

    ``orders`` and ``spend`` are logarithms of one plus the count and the sum, so that a few
    very large buyers don't hide all other differences; spend below zero counts as zero.
    """
    sold = F.coalesce(F.sum("sales_amount"), F.lit(0))
    return (sales.where("customer_key IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_key")
            .agg(F.count_distinct("order_number").alias("orders"), F.greatest(sold, F.lit(0)).alias("total_sales"),
                 F.min("order_date").alias("first"), F.max("order_date").alias("last"))
            .select("customer_key", "total_sales", F.log1p("orders").alias("orders"), F.log1p("total_sales").alias("spend"),
                    month_boundaries("last", as_of_date(as_of)).cast("double").alias("recency"),
                    month_boundaries("first", "last").cast("double").alias("life_span")))


def customer_clusters(sales: DataFrame, groups: int = 5, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """``customer_key, cluster, distance``: each buyer's group and how far it is from the group's mean.

    Groups are found by k-means over :func:`buying_habits`, each measure scaled to mean 0 and
    deviation 1 (a constant one is 0). They are numbered from 1 by falling mean spend. Fewer
    different buyers than ``groups`` form fewer groups.
    """
    shared_dir(sales.sparkSession)  # where checkpoints go
    habits = buying_habits(sales, as_of).checkpoint()
    scale = habits.agg(*[f(m).alias(f"{name}_{m}") for m in MEASURES
                         for name, f in (("mean", F.avg), ("deviation", F.stddev_pop), ("least", F.min), ("most", F.max))]).first()
    scaled = habits.select("customer_key", "total_sales", *[
        F.lit(0.0).alias(m) if scale[f"least_{m}"] == scale[f"most_{m}"]
        else ((F.col(m) - scale[f"mean_{m}"]) / scale[f"deviation_{m}"]).alias(m) for m in MEASURES])
    if habits.isEmpty():
        return scaled.select("customer_key", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))

    points = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(scaled).cache()
    search = KMeans(k=groups)
    seed = min(range(STARTS), key=lambda s: search.setSeed(s).setMaxIter(FIRST_STEPS).fit(points).summary.trainingCost)
    members = search.setSeed(seed).setMaxIter(300).fit(points).transform(points).drop("features").checkpoint()
    points.unpersist()
    means = (members.groupBy("prediction").agg(F.avg("total_sales").alias("mean_sales"), *[F.avg(m).alias(f"mean_{m}") for m in MEASURES])
             .withColumn("cluster", F.row_number().over(Window.orderBy(F.desc("mean_sales"), "prediction"))))  # one row for each group
    apart = reduce(lambda a, b: a + b, [F.pow(F.col(m) - F.col(f"mean_{m}"), 2) for m in MEASURES])
    return members.join(F.broadcast(means), "prediction").select("customer_key", "cluster", F.sqrt(apart).alias("distance"))

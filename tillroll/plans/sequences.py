"""Products that are bought one after another, as frequent sequences of purchases."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spark's search needs a longest sequence; this one excludes none.
ANY_LENGTH = 2**31 - 1


def purchase_sequences(sales: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Sequences of two or more products that many customers buy in this order.

    A customer follows a sequence if it bought each product on a later day than the one
    before, whatever it bought in between. Returns ``products, buyers, support`` (the share
    of all customers) and ``next_share`` (the share of those who follow the sequence without
    its last product). Lines without a customer, product or date don't count. The bound is
    compared as an exact fraction.

    Purchases are folded to a set of products for each customer and day before they are put
    in order, so a guest account holds at most one entry for each product and day.
    """
    lines = sales.where("customer_key IS NOT NULL AND product_key IS NOT NULL AND order_date IS NOT NULL")
    customers = lines.select(F.count_distinct("customer_key")).first()[0]
    histories = (lines.groupBy("customer_key", "order_date").agg(F.collect_set("product_key").alias("items"))
                 .groupBy("customer_key").agg(F.sort_array(F.collect_list(F.struct("order_date", "items"))).alias("days"))
                 .select(F.col("days.items").alias("sequence")))
    # The search gets a slightly lower bound, so that rounding never costs a sequence.
    search = PrefixSpan(minSupport=min_support * (1 - 1e-9), maxPatternLength=ANY_LENGTH)
    support = Fraction(str(min_support))
    found = (search.findFrequentSequentialPatterns(histories)
             .where(F.forall("sequence", lambda items: F.size(items) == 1)  # one product a day
                    & (F.col("freq") * support.denominator >= support.numerator * customers))
             .select(F.flatten("sequence").alias("products"), F.col("freq").alias("buyers")))
    shorter = found.select(F.col("products").alias("before"), F.col("buyers").alias("buyers_before"))
    longer = found.where(F.size("products") > 1).withColumn("before", F.slice("products", 1, F.size("products") - 1))
    return longer.join(shorter, "before").select(
        "products", "buyers", (F.col("buyers") / F.lit(customers)).alias("support"),
        (F.col("buyers") / F.col("buyers_before")).alias("next_share"))

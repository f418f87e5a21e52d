"""Declared schemas of the star tables.

The tables carry no constraints: every column is nullable, keys may repeat
and facts may refer to keys that no dimension row has. Loads are positional,
so the field order below is the order of the CSV columns.
"""

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_number", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthdate", T.DateType()),
    T.StructField("create_date", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_number", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("maintenance", T.StringType()),
    T.StructField("cost", T.IntegerType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("start_date", T.DateType()),
])

SALES = T.StructType([
    T.StructField("order_number", T.StringType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("shipping_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("sales_amount", T.IntegerType()),
    T.StructField("quantity", T.ShortType()),
    T.StructField("price", T.IntegerType()),
])

LANDING_LINES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

#: Star table name -> schema, in load order.
STAR_SCHEMAS = {
    "dim_customers": CUSTOMERS,
    "dim_products": PRODUCTS,
    "fact_sales": SALES,
}

#: Longest text a text column may hold in a delivered file.
MAX_TEXT_LENGTH = 50

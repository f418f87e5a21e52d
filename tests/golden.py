"""A small made-up star schema that exercises every rule of the core analyses.

The rows are invented for the tests. They cover orphan keys, a NULL order
number, an undated line, a zero quantity, a repeated order number, two
products sharing a name, a NULL category and cost, costs on band edges, ages
on group edges and a missing birth date. The reporting date is 2014-01-15.
"""

from __future__ import annotations

import datetime as dt

from tillroll.schemas import CUSTOMERS, PRODUCTS, SALES
from tillroll.sources.star import StarTables

AS_OF = dt.date(2014, 1, 15)
D = dt.date.fromisoformat


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


CUSTOMER_ROWS = [
    _row(CUSTOMERS, customer_key=k, customer_number=n, first_name=f, last_name=l,
         birthdate=D(b) if b else None)
    for k, n, f, l, b in [
        (1, "C1", "Ada", "Stone", "1994-12-31"), (2, "C2", "Bo", None, "1995-01-01"),
        (3, "C3", "Cy", "Reed", "1989-06-15"), (4, "C4", "Di", "Park", "1979-06-15"),
        (5, "C5", "Eli", "Moss", "1969-06-15"), (6, "C6", "Fay", "Lund", None),
        (7, "C7", "Gus", "Hale", "1950-06-15"), (8, "C8", "Hal", "Voss", "1960-06-15")]]

PRODUCT_ROWS = [
    _row(PRODUCTS, product_key=k, product_name=n, category=c, subcategory=s, cost=cost)
    for k, n, c, s, cost in [
        (1, "Alpha", "Tools", "Hand", 99), (2, "Beta", "Tools", "Power", 100),
        (3, "Gamma", "Parts", "Bolts", 101), (4, "Delta", None, None, 500),
        (5, "Echo", "Parts", "Nuts", 501), (6, "Echo", "Parts", "Nuts", 1000),
        (7, "Zeta", "Parts", "Nuts", None)]]

SALES_ROWS = [
    _row(SALES, order_number=o, product_key=p, customer_key=c, order_date=D(d) if d else None,
         sales_amount=a, quantity=q)
    for o, p, c, d, a, q in [
        ("SO1", 1, 1, "2012-01-31", 2500, 1), ("SO2", 1, 1, "2013-01-01", 2500, 2),
        ("SO3", 4, 2, "2013-01-31", 10, 3), ("SO4", 4, 2, "2013-02-01", 5, 0),
        ("SO5", 4, 3, "2011-12-15", 10, 1), ("SO6", 5, 3, "2013-02-10", 30, 1),
        ("SO7", 2, 4, "2013-04-01", 50000, 200), ("SO7", 2, 4, "2013-04-01", 1, 1),
        ("SO8", 3, 5, "2013-04-20", 10000, 4), (None, 6, 6, "2012-01-05", 40, 1),
        ("SO9", 1, 7, None, 700, 1), ("SO10", 98, 98, "2013-04-02", 7, 1),
        ("SO11", 99, 99, "2013-04-03", 8, 1)]]


def star(spark) -> StarTables:
    return StarTables(fact_sales=spark.createDataFrame(SALES_ROWS, SALES),
                      dim_customers=spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS),
                      dim_products=spark.createDataFrame(PRODUCT_ROWS, PRODUCTS))

"""Made-up delivered CSV lines for loader tests.

Every line below is invented test input, including the deliberately broken
ones (bad integers, impossible dates, over-long text, wrong field counts).
"""

from __future__ import annotations

import datetime as dt

from tillroll.schemas import LANDING_LINES

CUSTOMER_HEADER = "﻿KEY,ID,NUMBER,FIRST,LAST,COUNTRY,MARITAL,GENDER,BORN,CREATED\r"
PRODUCT_HEADER = "pk,pid,num,name,catid,cat,sub,maint,cost,line,start"
SALES_HEADER = "a,b,c,d,e,f,g,h,i"

GOOD_CUSTOMER = "1,11,CU0000000001,Ada,O'Neil,France,Married,Female,1980-02-29,2020-01-01\r"
GOOD_PRODUCT = "7,70,BK-1-1,\"Alpha\" / Beta,CO_X,Bikes ,Road,Yes,100,n/a,2020-01-01"
GOOD_SALES = "SO1,7,1,2020-01-05,2020-01-08,2020-01-17,300,255,1\r"


def lines(batch: int, received: dt.datetime, files: dict[str, list[str]]):
    rows = []
    for table, body in files.items():
        name = f"drop-{batch:06d}/{table}.csv"
        for i, text in enumerate(body, start=1):
            rows.append((batch, name, i, received, text))
    return rows


def delivery(batch: int, received: dt.datetime, sales: list[str] | None = None):
    return lines(batch, received, {
        "dim_customers": [CUSTOMER_HEADER, GOOD_CUSTOMER],
        "dim_products": [PRODUCT_HEADER, GOOD_PRODUCT],
        "fact_sales": [SALES_HEADER] + (sales if sales is not None else [GOOD_SALES]),
    })


def frame(spark, rows):
    return spark.createDataFrame(rows, LANDING_LINES)

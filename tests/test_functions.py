"""Scalar semantics: calendar boundaries, truncation, rounding, text and segments."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll import functions as T


def one(spark, expr, **cols):
    df = spark.createDataFrame([tuple(cols.values())], list(cols)) if cols else spark.range(1)
    return df.select(expr.alias("v")).collect()[0]["v"]


def test_month_boundaries_count_calendar_months(spark):
    assert one(spark, T.month_boundaries(F.lit(dt.date(2013, 1, 31)), F.lit(dt.date(2013, 2, 1)))) == 1
    assert one(spark, T.month_boundaries(F.lit(dt.date(2012, 1, 31)), F.lit(dt.date(2013, 1, 1)))) == 12
    assert one(spark, T.month_boundaries(F.lit(dt.date(2013, 4, 1)), F.lit(dt.date(2013, 4, 30)))) == 0


def test_year_boundaries_give_age_by_calendar_year(spark):
    assert one(spark, T.year_boundaries(F.lit(dt.date(1994, 12, 31)), F.lit(dt.date(2014, 1, 15)))) == 20
    assert one(spark, T.year_boundaries(F.lit(None).cast("date"), F.lit(dt.date(2014, 1, 15)))) is None


@pytest.mark.parametrize("a,b,expected", [(7, 2, 3), (-7, 2, -3), (7, -2, -3), (5, 0, None),
                                          (4_000_000_000, 3, 1_333_333_333)])
def test_int_div_truncates_toward_zero(spark, a, b, expected):
    assert one(spark, T.int_div(F.lit(a).cast("long"), F.lit(b).cast("long"))) == expected


def test_truncated_mean_of_one_and_two_is_one(spark):
    assert one(spark, T.truncated_mean(F.lit(3), F.lit(2))) == 1


@pytest.mark.parametrize("x,expected", [(1.005, 1.01), (-16.666666, -16.67), (488.12499999999994, 488.13),
                                        (2.675, 2.68), (-0.001, 0.0), (1e20, 1e20)])
def test_round2_halves_away_from_zero(spark, x, expected):
    assert one(spark, T.round2(F.lit(x))) == expected


def test_percent_change_and_zero_base(spark):
    assert one(spark, T.percent_change(F.lit(10), F.lit(12))) == -16.67
    assert one(spark, T.percent_change(F.lit(10), F.lit(0))) is None
    assert one(spark, T.percent_change(F.lit(10), F.lit(None).cast("long"))) is None


@pytest.mark.parametrize("x,text", [(50.0, "50"), (15.3, "15.3"), (-16.67, "-16.67"), (0.0, "0"),
                                    (12345.67, "12345.7"), (84.64, "84.64"), (0.06, "0.06"),
                                    (1234567.0, "1.23457e+06"), (100.0, "100"), (-25.0, "-25")])
def test_short_number(spark, x, text):
    assert one(spark, T.short_number(F.lit(x))) == text


def test_percent_text_prints_suffix_alone_for_null(spark):
    assert one(spark, T.percent_text(F.lit(None).cast("double"))) == "%"
    assert one(spark, T.percent_text(F.lit(15.3), " %")) == "15.3 %"


def test_join_names_reads_null_as_empty(spark):
    assert one(spark, T.join_names(F.lit("Bo"), F.lit(None).cast("string"))) == "Bo "
    assert one(spark, T.join_names(F.lit(None).cast("string"), F.lit(None).cast("string"))) == " "


@pytest.mark.parametrize("cost,band", [(99, "below 100"), (100, "above 1000"), (101, "100-500"),
                                       (500, "above 1000"), (501, "500-1000"), (1000, "above 1000"),
                                       (None, "above 1000"), (0, "below 100"), (-5, "below 100")])
def test_cost_range_excludes_edges(spark, cost, band):
    assert one(spark, T.cost_range(F.lit(cost).cast("int"))) == band


@pytest.mark.parametrize("age,group", [(19, "minor"), (20, "senior_citizen"), (25, "young"),
                                       (30, "senior_citizen"), (35, "middle_aged"), (40, "senior_citizen"),
                                       (45, "aged"), (50, "senior_citizen"), (None, "senior_citizen")])
def test_age_group_excludes_edges(spark, age, group):
    assert one(spark, T.age_group(F.lit(age).cast("int"))) == group


@pytest.mark.parametrize("spend,months,kind", [(5000, 12, "vip"), (4999, 11, "regular"),
                                               (4999, 12, "new"), (5000, 11, "new"),
                                               (None, 3, "new"), (100, None, "new")])
def test_customer_type(spark, spend, months, kind):
    assert one(spark, T.customer_type(F.lit(spend).cast("long"), F.lit(months).cast("int"))) == kind


@pytest.mark.parametrize("sales,segment", [(50001, "best_performer"), (50000, "low_performer"),
                                           (10000, "low_performer"), (9999, "mid_performer"),
                                           (None, "low_performer")])
def test_product_segment(spark, sales, segment):
    assert one(spark, T.product_segment(F.lit(sales).cast("long"))) == segment


def test_comparison_labels(spark):
    assert one(spark, T.versus_average(F.lit(0.0))) == "below_average"
    assert one(spark, T.versus_average(F.lit(0.01))) == "above_average"
    assert one(spark, T.versus_previous(F.lit(0.0))) == "initial_year"
    assert one(spark, T.versus_previous(F.lit(None).cast("double"))) == "initial_year"
    assert one(spark, T.versus_previous(F.lit(-1.0))) == "below_past_sale"

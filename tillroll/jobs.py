"""Runnable jobs: each reads the tables under a folder and returns its result.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet`` (``fact_sales``, ``dim_customers``, ``dim_products`` and
``landing_lines``), and returns a lazy DataFrame; the caller decides how to
write or collect it. Jobs that keep state (published tables, streaming
progress) keep it below the session's checkpoint directory, see
:func:`tillroll.session.shared_dir`.

Jobs with ages or recency take the reporting date as ``as_of``, by default
:data:`tillroll.functions.DEFAULT_AS_OF`; ``None`` means today. Live reports
always use the default.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions import DEFAULT_AS_OF
from tillroll.plans import (
    approximate,
    baskets,
    buyers,
    clusters,
    contribution,
    cube,
    deliveries,
    forecast,
    history,
    levels,
    lifecycle,
    loading,
    margin,
    network,
    order_values,
    performance,
    quality,
    reports,
    retention,
    rhythm,
    segmentation,
    sequences,
    trends,
    versions,
    warehouse,
)
from tillroll.session import work_path
from tillroll.sources import landing
from tillroll import streaming
from tillroll.sources.star import read_landing, read_star, read_table


def _state_root(spark: SparkSession, job: str, folder: str) -> str:
    """A stable folder for ``job``'s state over the tables in ``folder``."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]
    return work_path(spark, job, tag)


# Change over time ----------------------------------------------------------

def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales, distinct buyers and units."""
    return trends.sales_trend(read_table(spark, folder, "fact_sales"))


def approx_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales and units with an approximate count of distinct buyers."""
    return trends.approx_sales_trend(read_table(spark, folder, "fact_sales"))


def two_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales beside the previous selling month and their sum."""
    return trends.two_month_sales(read_table(spark, folder, "fact_sales"))


def running_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales with the all-time running total."""
    return trends.running_sales(read_table(spark, folder, "fact_sales"))


def running_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales with a year-to-date running total."""
    return trends.running_sales_by_year(read_table(spark, folder, "fact_sales"))


def yearly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales, orders, buyers and units."""
    return trends.yearly_sales_trend(read_table(spark, folder, "fact_sales"))


def monthly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales, units and orders per category."""
    t = read_star(spark, folder)
    return trends.monthly_sales_by_category(t.fact_sales, t.dim_products)


def monthly_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales and buyers per customer country."""
    t = read_star(spark, folder)
    return trends.monthly_sales_by_country(t.fact_sales, t.dim_customers)


def monthly_avg_selling_price(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly unweighted average selling price per unit."""
    return trends.monthly_avg_selling_price(read_table(spark, folder, "fact_sales"))


def yoy_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each month against the same month a year earlier."""
    return trends.yoy_monthly_sales(read_table(spark, folder, "fact_sales"))


def monthly_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """New and returning buyers per month."""
    return retention.monthly_new_customers(read_table(spark, folder, "fact_sales"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers by first-order month, counted in each later month."""
    return retention.cohort_retention(read_table(spark, folder, "fact_sales"))


# Performance ---------------------------------------------------------------

def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales per product name against its average and previous year."""
    t = read_star(spark, folder)
    return performance.product_performance(t.fact_sales, t.dim_products)


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales per category against its average and previous year."""
    t = read_star(spark, folder)
    return performance.category_performance(t.fact_sales, t.dim_products)


def customer_yearly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly spend per customer against its average and previous year."""
    return performance.customer_yearly_performance(read_table(spark, folder, "fact_sales"))


def subcategory_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales per subcategory against its average and previous year."""
    t = read_star(spark, folder)
    return performance.subcategory_performance(t.fact_sales, t.dim_products)


def product_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per product listing: first and last sale, and sales after it was relisted."""
    t = read_star(spark, folder)
    return lifecycle.product_lifecycle(t.fact_sales, t.dim_products)


def customer_lifecycle(spark: SparkSession, folder: str,
                       as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Per customer version: months from creation to first order, and recency."""
    t = read_star(spark, folder)
    return lifecycle.customer_lifecycle(t.fact_sales, t.dim_customers, as_of)


# Part to whole -------------------------------------------------------------

def category_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of all sales."""
    t = read_star(spark, folder)
    return contribution.category_contribution(t.fact_sales, t.dim_products)


def subcategory_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each subcategory's share of its category and of all sales."""
    t = read_star(spark, folder)
    return contribution.subcategory_contribution(t.fact_sales, t.dim_products)


def product_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each product name's share of all sales."""
    t = read_star(spark, folder)
    return contribution.product_contribution(t.fact_sales, t.dim_products)


def country_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer country's share of all sales and its buyers."""
    t = read_star(spark, folder)
    return contribution.country_contribution(t.fact_sales, t.dim_customers)


def yearly_category_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of each year's sales."""
    t = read_star(spark, folder)
    return contribution.yearly_category_contribution(t.fact_sales, t.dim_products)


# Segmentation --------------------------------------------------------------

def cost_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Products per unit-cost band."""
    return segmentation.cost_segments(read_table(spark, folder, "dim_products"))


def cost_segment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units and products sold per unit-cost band."""
    t = read_star(spark, folder)
    return segmentation.cost_segment_sales(t.fact_sales, t.dim_products)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per type from spend and buying span."""
    t = read_star(spark, folder)
    return segmentation.customer_segments(t.fact_sales, t.dim_customers)


def age_group_customers(spark: SparkSession, folder: str,
                        as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Registered customers per age group."""
    return segmentation.age_group_customers(read_table(spark, folder, "dim_customers"),
                                            as_of)


def age_group_category_sales(spark: SparkSession, folder: str,
                             as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Sales and buyers per age group and category."""
    t = read_star(spark, folder)
    return segmentation.age_group_category_sales(t.fact_sales, t.dim_customers, t.dim_products,
                                                 as_of)


def vip_qualification_month(spark: SparkSession, folder: str) -> DataFrame:
    """First month each buyer qualifies as vip."""
    return segmentation.vip_qualification_month(read_table(spark, folder, "fact_sales"))


# Reports -------------------------------------------------------------------

def customer_report(spark: SparkSession, folder: str,
                    as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """One profile per customer."""
    t = read_star(spark, folder)
    return reports.customer_report(t.fact_sales, t.dim_customers, as_of)


def product_report(spark: SparkSession, folder: str,
                   as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """One profile per product."""
    t = read_star(spark, folder)
    return reports.product_report(t.fact_sales, t.dim_products, as_of)


def category_report(spark: SparkSession, folder: str,
                    as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """One profile per category."""
    t = read_star(spark, folder)
    return reports.category_report(t.fact_sales, t.dim_products, as_of)


def customer_type_summary(spark: SparkSession, folder: str,
                          as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Totals per customer type of the customer report."""
    return reports.customer_type_summary(customer_report(spark, folder, as_of))


def product_segment_summary(spark: SparkSession, folder: str,
                            as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Totals per product segment of the product report."""
    return reports.product_segment_summary(product_report(spark, folder, as_of))


def report_history(spark: SparkSession, folder: str,
                   reporting_dates: Iterable[dt.date] = history.YEAR_ENDS) -> DataFrame:
    """Publish both reports as of each date; return their types and segments."""
    root = _state_root(spark, "report_history", folder)
    return history.report_history(spark, read_star(spark, folder), root, reporting_dates)


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order number."""
    return reports.order_summary(read_table(spark, folder, "fact_sales"))


# Exploration and data quality ----------------------------------------------

def business_measures_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row of headline measures."""
    t = read_star(spark, folder)
    return quality.business_measures_overview(t.fact_sales, t.dim_customers, t.dim_products)


def date_range_exploration(spark: SparkSession, folder: str,
                           as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Span of order dates, undated lines and range of ages."""
    t = read_star(spark, folder)
    return quality.date_range_exploration(t.fact_sales, t.dim_customers, as_of)


def dimension_exploration(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the descriptive dimension columns with row counts."""
    t = read_star(spark, folder)
    return quality.dimension_exploration(t.dim_customers, t.dim_products)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and distinct values per column of the star tables."""
    t = read_star(spark, folder)
    return quality.column_profile(t.fact_sales, t.dim_customers, t.dim_products)


def orphan_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a missing or dangling product or customer key."""
    t = read_star(spark, folder)
    return quality.orphan_sales_summary(t.fact_sales, t.dim_customers, t.dim_products)


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys listed more than once."""
    t = read_star(spark, folder)
    return quality.duplicate_dimension_keys(t.dim_customers, t.dim_products)


def duplicate_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines delivered more than once."""
    return quality.duplicate_sales_lines(read_table(spark, folder, "fact_sales"))


def product_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Product names shared by several keys."""
    return quality.product_name_collisions(read_table(spark, folder, "dim_products"))


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Categories spelled several ways."""
    return quality.category_spelling_variants(read_table(spark, folder, "dim_products"))


# Loading deliveries --------------------------------------------------------

def load_customers_file(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customer rows of every valid delivered customer line."""
    return landing.load_file_rows(read_landing(spark, folder), "dim_customers")


def load_products_file(spark: SparkSession, folder: str) -> DataFrame:
    """Typed product rows of every valid delivered product line."""
    return landing.load_file_rows(read_landing(spark, folder), "dim_products")


def load_sales_file(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines of every valid delivered sales line."""
    return landing.load_file_rows(read_landing(spark, folder), "fact_sales")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered data line that fails the typed load, with its reason."""
    return landing.quarantine(read_landing(spark, folder))


def landing_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: valid and invalid lines, and whether its delivery loads."""
    return landing.file_validation(read_landing(spark, folder))


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales delivery: its lines dated before the previous delivery arrived."""
    return deliveries.delivery_lateness(read_landing(spark, folder))


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the star tables with the newest clean delivery; see :func:`warehouse.full_refresh`."""
    root = _state_root(spark, "warehouse", folder)
    return warehouse.full_refresh(spark, read_landing(spark, folder), root)


def warehouse_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Add new deliveries to the star tables; return all sales with their current names."""
    root = _state_root(spark, "incremental", folder)
    return loading.load_deliveries(spark, read_landing(spark, folder), root)


def warehouse_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Keep every version of each customer and product; return them with the sales made under each."""
    root = _state_root(spark, "history", folder)
    return versions.load_history(spark, read_landing(spark, folder), root)


def silver_layer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cleaned middle layer of all deliveries; return its table sizes."""
    root = _state_root(spark, "silver", folder)
    return warehouse.build_silver(spark, read_landing(spark, folder), root)


def analytics_batch_run(spark: SparkSession, folder: str,
                        as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Run and publish the nine core analyses; return their result sizes."""
    root = _state_root(spark, "analyses", folder)
    return warehouse.run_analyses(spark, read_star(spark, folder), root, as_of)


# Pivots, margins and buying habits ------------------------------------------

def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, orders and buyers by month, country and category with every subtotal."""
    t = read_star(spark, folder)
    return cube.sales_cube(t.fact_sales, t.dim_customers, t.dim_products)


def product_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly margin per catalogue number, at the cost valid on each order date."""
    t = read_star(spark, folder)
    return margin.product_margin(t.fact_sales, t.dim_products)


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of order value per country and period."""
    t = read_star(spark, folder)
    return order_values.order_value_percentiles(t.fact_sales, t.dim_customers)


def buying_sprees(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of each buyer's orders with no gap over 30 days."""
    return rhythm.buying_sprees(read_table(spark, folder, "fact_sales"))


def repurchase_waits(spark: SparkSession, folder: str) -> DataFrame:
    """The share of buyers still waiting to buy again after so many days."""
    return rhythm.repurchase_waits(read_table(spark, folder, "fact_sales"))


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Products that at least 2% of all customers buy one after another."""
    return sequences.purchase_sequences(read_table(spark, folder, "fact_sales"))


def central_products(spark: SparkSession, folder: str) -> DataFrame:
    """How central each product is in the network of joint purchases."""
    return network.central_products(read_table(spark, folder, "fact_sales"))


def customer_clusters(spark: SparkSession, folder: str,
                      as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Five natural groups of buyers by how often, how much, how recently and how long they buy."""
    return clusters.customer_clusters(read_table(spark, folder, "fact_sales"), as_of=as_of)


def sales_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The lasting levels of each category's daily sales, and when they changed."""
    t = read_star(spark, folder)
    return levels.sales_level_changes(t.fact_sales, t.dim_products)


# Outlook ------------------------------------------------------------------

def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales forecast per category for 2025, with a backtest on 2024."""
    t = read_star(spark, folder)
    return forecast.sales_forecast(t.fact_sales, t.dim_products)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five products that each buyer hasn't bought yet, checked against later purchases."""
    return buyers.product_recommendations(read_table(spark, folder, "fact_sales"))


def customer_return_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's estimated chance of ordering again within six months, and what happened."""
    return buyers.customer_return_scores(read_table(spark, folder, "fact_sales"))


def basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules saying that orders with certain products often hold another one too."""
    return baskets.basket_rules(read_table(spark, folder, "fact_sales"))


# Approximate distinct counts -----------------------------------------------

def approx_product_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per product key: exact sales, approximate distinct orders and buyers."""
    return approximate.approx_product_reach(read_table(spark, folder, "fact_sales"))


def approx_category_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and year: exact sales, approximate distinct buyers."""
    t = read_star(spark, folder)
    return approximate.approx_category_buyers(t.fact_sales, t.dim_products)


# Streams ----------------------------------------------------------------------
#
# Each stream watches the table in ``folder`` for new files, processes what is
# there, records its progress and returns its current result. Calling the job
# again resumes where the last call stopped.

def _sales_source(folder: str) -> str:
    return f"{folder.rstrip('/')}/fact_sales.parquet"


def stream_sales_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append the valid lines of newly delivered sales files to the sales table."""
    root = _state_root(spark, "stream_sales_file_ingest", folder)
    return streaming.ingest_sales_files(spark, f"{folder.rstrip('/')}/landing_lines.parquet", root)


def stream_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales trend kept current as order lines arrive."""
    root = _state_root(spark, "stream_sales_trend", folder)
    return streaming.SALES_TREND.run(spark, _sales_source(folder), root)


def stream_running_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales and running total kept current as order lines arrive."""
    root = _state_root(spark, "stream_running_sales", folder)
    return streaming.RUNNING_SALES.run(spark, _sales_source(folder), root)


def stream_category_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Category shares of all sales kept current as order lines arrive."""
    root = _state_root(spark, "stream_category_contribution", folder)
    report = streaming.category_contribution(read_table(spark, folder, "dim_products"))
    return report.run(spark, _sales_source(folder), root)


def stream_customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customer report kept current as order lines arrive."""
    root = _state_root(spark, "stream_customer_report", folder)
    report = streaming.customer_report(read_table(spark, folder, "dim_customers"), DEFAULT_AS_OF)
    return report.run(spark, _sales_source(folder), root)


def stream_product_report(spark: SparkSession, folder: str) -> DataFrame:
    """Product report kept current as order lines arrive."""
    root = _state_root(spark, "stream_product_report", folder)
    report = streaming.product_report(read_table(spark, folder, "dim_products"), DEFAULT_AS_OF)
    return report.run(spark, _sales_source(folder), root)


def stream_sales_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by month, country and category kept current as deliveries arrive."""
    root = _state_root(spark, "stream_sales_dashboard", folder)
    return streaming.sales_dashboard(spark, f"{folder.rstrip('/')}/landing_lines.parquet", root)

"""Named jobs: each takes a SparkSession and the root folder of a raw data
drop (``<root>/<table>.parquet``, or ``catalog:<database>`` for tables of the
session catalog) and returns the job's result DataFrame.

These are the entry points a scheduler or notebook calls; the plans they
compose live in ``commerce_lake.plans`` and ``commerce_lake.streaming``.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.plans import (
    active_buyers as activity,
    allocation,
    baskets,
    changes,
    cities,
    coverage,
    customers,
    delivery,
    erasure,
    facts,
    forecast,
    geo,
    gold,
    history,
    insights,
    models,
    order_store as stores,
    quality,
    reviews,
    sales,
    silver,
    sketches,
)
from commerce_lake.plans import layers
from commerce_lake.schemas import RAW_TABLES
from commerce_lake.session import cut_lineage, lake_root
from commerce_lake.sources import catalog, read_parquet, read_raw, table_path, write_partitioned
from commerce_lake.streaming import ingest, merge, unpaid
from commerce_lake.streaming import marts as stream_marts


log = logging.getLogger(__name__)


class Lake:
    """Raw tables of one data drop and the silver tables derived from them.

    Every property is a lazy DataFrame; nothing is computed until an action.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @cached_property
    def orders(self) -> DataFrame:
        return silver.clean_orders(self.raw("order_headers"))

    @cached_property
    def latest_orders(self) -> DataFrame:
        """One row per order_id: the last one to arrive."""
        return silver.latest_orders(self.raw("order_headers"))

    @cached_property
    def items(self) -> DataFrame:
        return silver.clean_order_items(self.raw("order_items"))

    @cached_property
    def payments(self) -> DataFrame:
        return silver.clean_payments(self.raw("order_payments"))

    @cached_property
    def products(self) -> DataFrame:
        return silver.clean_products(self.raw("products"))

    @cached_property
    def sellers(self) -> DataFrame:
        return silver.clean_sellers(self.raw("sellers"))

    @cached_property
    def reviews(self) -> DataFrame:
        return silver.clean_reviews(self.raw("order_reviews"))

    @cached_property
    def profile(self) -> DataFrame:
        return silver.customer_profile(
            self.raw("customers"), self.raw("order_headers"), self.raw("order_payments")
        )

    @cached_property
    def unique_customers(self) -> DataFrame:
        return silver.unique_customers(self.raw("customers"))

    @cached_property
    def unique_sellers(self) -> DataFrame:
        return silver.unique_sellers(self.raw("sellers"))

    @cached_property
    def located_orders(self) -> DataFrame:
        return gold.located_orders(self.orders, self.profile)

    @cached_property
    def category_sales(self) -> DataFrame:
        return gold.category_sales(self.items, self.products, self.orders, self.profile)

    @cached_property
    def category_units(self) -> DataFrame:
        """category_sales without its final sort, for further aggregation."""
        return gold.category_sales(self.items, self.products, self.orders, self.profile, ordered=False)

    @cached_property
    def payment_mix(self) -> DataFrame:
        return gold.payment_mix(self.payments, self.orders, self.profile)

    @cached_property
    def payment_counts(self) -> DataFrame:
        """payment_mix without its final sort, for further aggregation."""
        return gold.payment_mix(self.payments, self.orders, self.profile, ordered=False)

    @cached_property
    def zip_centroids(self) -> DataFrame:
        return geo.zip_centroids(self.raw("geolocation"))

    @cached_property
    def rfm(self) -> DataFrame:
        return customers.rfm_values(self.orders, self.profile, self.payments)

    @cached_property
    def copurchase_pairs(self) -> DataFrame:
        return baskets.category_copurchase_pairs(self.items, self.products)


# Silver ---------------------------------------------------------------------


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order rows with approval latency and purchase period."""
    return Lake(spark, root).orders


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated item lines with defaulted money and line totals."""
    return Lake(spark, root).items


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated payment parts with method labels and rounded amounts."""
    return Lake(spark, root).payments


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """One row per product with weight, volume and size class."""
    return Lake(spark, root).products


def clean_sellers(spark: SparkSession, root: str) -> DataFrame:
    """One row per seller with defaulted location and region."""
    return Lake(spark, root).sellers


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Distinct review triples, the input of the review mart."""
    return Lake(spark, root).reviews


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Customer location plus raw order and payment statistics."""
    return Lake(spark, root).profile


def customer_order_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct and delivered raw orders per customer."""
    lake = Lake(spark, root)
    return silver.customer_order_stats(lake.raw("customers"), lake.raw("order_headers"))


def customer_payment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean payment and payment rows per type for each customer id of the order feed."""
    lake = Lake(spark, root)
    return silver.customer_payment_stats(lake.raw("order_headers"), lake.raw("order_payments"))


# Gold -----------------------------------------------------------------------


def located_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order rows with the customer's region, state and city."""
    return Lake(spark, root).located_orders


def freight_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Mean freight per item by customer location and purchase month."""
    lake = Lake(spark, root)
    return gold.freight_by_location(lake.items, lake.orders, lake.profile)


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units per product category by location and month, largest first."""
    return Lake(spark, root).category_sales


def ticket_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Mean item price by customer location and purchase month."""
    lake = Lake(spark, root)
    return gold.ticket_by_location(lake.items, lake.orders, lake.profile)


def review_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per score by customer location and purchase month."""
    lake = Lake(spark, root)
    return gold.review_distribution(lake.reviews, lake.orders, lake.profile)


def orders_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Order rows by customer location and purchase month."""
    lake = Lake(spark, root)
    return gold.orders_by_location(lake.orders, lake.profile)


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payment parts per method by location and month, largest first."""
    return Lake(spark, root).payment_mix


def delivery_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Status-based on-time, late and early shares by location and month."""
    lake = Lake(spark, root)
    return gold.delivery_status_mix(lake.orders, lake.profile)


# Dashboards -----------------------------------------------------------------


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Three best-selling categories per customer region."""
    return insights.top_categories(Lake(spark, root).category_units)


def regional_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units, revenue and mean price and freight per region and month."""
    lake = Lake(spark, root)
    return insights.regional_sales(lake.items, lake.orders, lake.profile)


def delivery_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """Date-based early, on-time and late deliveries by location and month."""
    lake = Lake(spark, root)
    return insights.delivery_punctuality(lake.orders, lake.profile)


def payment_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Count, share and rank of payment methods per region."""
    return insights.payment_preferences(Lake(spark, root).payment_counts)


def review_score_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean review score and five-star share per region."""
    lake = Lake(spark, root)
    return insights.review_score_trend(lake.reviews, lake.orders, lake.profile)


def category_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per state, per region and in total."""
    return insights.category_rollup(Lake(spark, root).category_units)


def region_category_cube(spark: SparkSession, root: str) -> DataFrame:
    """Units sold over every combination of region, category and year."""
    return insights.region_category_cube(Lake(spark, root).category_units)


def payment_method_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Payment parts per purchase month, one column per method."""
    lake = Lake(spark, root)
    return insights.payment_method_pivot(lake.payments, lake.orders)


def top_sellers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Five sellers with the most revenue from each customer state."""
    lake = Lake(spark, root)
    return insights.top_sellers_by_state(lake.items, lake.orders, lake.profile)


def order_value_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Mean order value by customer location and purchase month."""
    lake = Lake(spark, root)
    return insights.order_value_by_location(lake.items, lake.located_orders)


# Sellers, products, payments -------------------------------------------------


def seller_performance(spark: SparkSession, root: str) -> DataFrame:
    """Seller scorecard: units, orders, revenue, review score, late share."""
    lake = Lake(spark, root)
    return sales.seller_performance(lake.sellers, lake.items, lake.orders, lake.reviews)


def seller_customer_flows(spark: SparkSession, root: str) -> DataFrame:
    """Items and mean freight from seller state to customer state."""
    lake = Lake(spark, root)
    return sales.seller_customer_flows(lake.items, lake.sellers, lake.orders, lake.profile)


def shipping_deadline_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Items handed to the carrier after the seller's deadline, per seller."""
    lake = Lake(spark, root)
    return sales.shipping_deadline_breaches(lake.items, lake.orders)


def freight_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Price, freight and freight share per product category."""
    lake = Lake(spark, root)
    return sales.freight_share_by_category(lake.items, lake.products)


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue per month and its change against the previous month."""
    lake = Lake(spark, root)
    return sales.monthly_revenue_growth(lake.items, lake.orders)


def top_products_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-selling products within each category."""
    lake = Lake(spark, root)
    return sales.top_products_by_category(lake.items, lake.products)


def order_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders per number of items and distinct products."""
    return sales.order_size_distribution(Lake(spark, root).items)


def installment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Payment parts and amounts per method and installment count."""
    return sales.installment_profile(Lake(spark, root).payments)


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments differ from their items plus freight."""
    lake = Lake(spark, root)
    return sales.reconcile_payments(lake.items, lake.payments)


def product_size_mix(spark: SparkSession, root: str) -> DataFrame:
    """Products, mean weight and size classes per category."""
    return sales.product_size_mix(Lake(spark, root).products)


def translated_products(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned products with their English category name."""
    lake = Lake(spark, root)
    return sales.translated_products(lake.products, lake.raw("product_category_translation"))


# Customers -------------------------------------------------------------------


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly first-purchase cohorts and their repeat-purchase shares."""
    lake = Lake(spark, root)
    return customers.cohort_retention(lake.orders, lake.profile)


def repeat_buyer_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Buyers and repeat buyers per customer state."""
    lake = Lake(spark, root)
    return customers.repeat_buyer_rate_by_state(lake.orders, lake.profile)


def rfm_values(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per person."""
    return Lake(spark, root).rfm


def customer_identity_map(spark: SparkSession, root: str) -> DataFrame:
    """Customer records, states and orders per person."""
    lake = Lake(spark, root)
    return customers.customer_identity_map(lake.orders, lake.profile)


# Delivery and reviews --------------------------------------------------------


def delivery_delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Orders per delivery delay in days."""
    return delivery.delivery_delay_histogram(Lake(spark, root).orders)


def review_score_by_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score per delivery delay band."""
    lake = Lake(spark, root)
    return delivery.review_score_by_delay(lake.reviews, lake.orders)


def approval_latency_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median approval minutes per purchase month."""
    return delivery.approval_latency_by_month(Lake(spark, root).orders)


def canceled_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of canceled or unavailable order rows per month."""
    return delivery.canceled_share_by_month(Lake(spark, root).orders)


def carrier_handoff_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median hours to carrier hand-off per seller."""
    lake = Lake(spark, root)
    return delivery.carrier_handoff_time(lake.items, lake.orders)


def review_response_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median review answer hours per month."""
    return delivery.review_response_time(Lake(spark, root).raw("order_reviews"))


def review_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies of review comments per score."""
    return reviews.review_word_counts(Lake(spark, root).raw("order_reviews"))


def duplicate_review_ids(spark: SparkSession, root: str) -> DataFrame:
    """Review ids filed against more than one order."""
    return reviews.duplicate_review_ids(Lake(spark, root).reviews)


# Data quality ----------------------------------------------------------------


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose reference points nowhere, per relation."""
    return quality.orphan_report(Lake(spark, root).raw)


def raw_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL, NaN, distinct and repeat counts per raw column."""
    lake = Lake(spark, root)
    return quality.raw_quality_profile({name: lake.raw(name) for name in RAW_TABLES})


def quarantine_invalid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Set invalid raw order rows aside in the lake, valid ones beside them; returns the rejected rows."""
    lake = lake_root(spark, root)
    for row in layers.quarantine_orders(spark, root, lake).collect():
        log.info("%s order rows: %d", row.table_name, row.row_count)
    return layers.quarantined_orders(spark, lake)


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status changes between re-sent rows of the same order."""
    return quality.order_status_transitions(Lake(spark, root).raw("order_headers"))


def late_order_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Order rows arriving more than a day behind newer orders."""
    return quality.late_order_arrivals(Lake(spark, root).raw("order_headers"))


# Geography and baskets -------------------------------------------------------


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    """One centre point per zip prefix."""
    return Lake(spark, root).zip_centroids


def customer_seller_distance(spark: SparkSession, root: str) -> DataFrame:
    """Customer-to-seller distances per customer state."""
    lake = Lake(spark, root)
    return geo.customer_seller_distance(
        lake.items, lake.orders, lake.unique_customers, lake.profile, lake.unique_sellers, lake.zip_centroids
    )


def category_copurchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Category pairs bought together in one order."""
    return Lake(spark, root).copurchase_pairs


def frequent_category_sets(spark: SparkSession, root: str) -> DataFrame:
    """Category sets bought together in at least 0.1% of orders."""
    lake = Lake(spark, root)
    return baskets.frequent_category_sets(lake.items, lake.products)


def category_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of categories on the co-purchase graph."""
    return baskets.category_pagerank(Lake(spark, root).copurchase_pairs)


# Sketches and samples --------------------------------------------------------


def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct persons per state and month."""
    lake = Lake(spark, root)
    return sketches.approx_distinct_buyers(lake.located_orders, lake.profile)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price percentiles per category."""
    lake = Lake(spark, root)
    return sketches.approx_price_quantiles(lake.items, lake.products)


def approx_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers holding more than 1% of item rows."""
    return sketches.approx_top_sellers(Lake(spark, root).items)


def sample_orders_by_state(spark: SparkSession, root: str) -> DataFrame:
    """About 1% of located orders of every state."""
    return sketches.sample_orders_by_state(Lake(spark, root).located_orders)


# Models ----------------------------------------------------------------------


def review_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Low-review probability per labelled order."""
    lake = Lake(spark, root)
    return models.review_score_model(lake.reviews, lake.orders, lake.items)


def review_text_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Low-score probability of review comments from their text."""
    return models.review_text_classifier(Lake(spark, root).raw("order_reviews"))


def delivery_days_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted delivery days for open orders."""
    lake = Lake(spark, root)
    distances = geo.order_distances(
        lake.items, lake.orders, lake.unique_customers, lake.unique_sellers, lake.zip_centroids
    )
    return models.delivery_days_model(lake.orders, lake.items, lake.profile, lake.sellers, distances)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """RFM segments of persons."""
    return models.customer_segments(Lake(spark, root).rfm)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Product recommendations per person."""
    lake = Lake(spark, root)
    return models.product_recommendations(lake.items, lake.orders, lake.profile)


# Lake layers -----------------------------------------------------------------


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Copy the raw tables into bronze Parquet and report their row counts."""
    return layers.bronze_ingest(spark, root, lake_root(spark, root))


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Refresh bronze from the raw drop, then write the silver tables from it."""
    lake = lake_root(spark, root)
    layers.bronze_ingest(spark, root, lake)
    return layers.silver_build(spark, lake)


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Refresh bronze and silver, then write the gold marts from silver."""
    lake = lake_root(spark, root)
    layers.bronze_ingest(spark, root, lake)
    layers.silver_build(spark, lake)
    return layers.gold_build(spark, lake)


def medallion_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run bronze, silver and gold in order, resuming a stopped run."""
    return layers.medallion_refresh(spark, root, lake_root(spark, root))


def csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load a drop of CSV files into bronze and set rows with unreadable values aside."""
    return layers.csv_ingest(spark, root, lake_root(spark, root))


def catalog_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh all layers and publish their tables in the databases bronze, silver and gold.

    ``root`` is usually ``catalog:<database>``, the database that holds the raw tables.
    """
    lake = lake_root(spark, root)
    layers.medallion_refresh(spark, root, lake)
    return layers.publish(spark, lake)


def discover_tables(spark: SparkSession, root: str) -> DataFrame:
    """Describe and register the nine raw datasets of a drop."""
    return catalog.discover_tables(spark, root, names=RAW_TABLES)


# Monthly revenue, orders and mean freight per region, joining a gold mart
# with the silver tables it summarises.
REGION_MONTH_SQL = """
SELECT o.region, o.year, o.month,
       SUM(o.order_count) AS order_rows,
       FIRST(r.revenue) AS item_revenue,
       FIRST(r.avg_freight) AS avg_freight
FROM gold_orders_by_location o
LEFT JOIN (
  SELECT c.region, s.year, s.month,
         ROUND(SUM(CAST(i.price AS DECIMAL(38, 6))), 2) AS revenue,
         ROUND(AVG(CAST(i.freight_cost AS DECIMAL(38, 6))), 2) AS avg_freight
  FROM silver_order_items i
  JOIN silver_orders s ON i.order_id = s.order_id
  JOIN silver_customers c ON s.customer_id = c.customer_id
  GROUP BY c.region, s.year, s.month
) r ON o.region = r.region AND o.year = r.year AND o.month = r.month
GROUP BY o.region, o.year, o.month
"""


def stored_lake(spark: SparkSession, root: str) -> str:
    """Folder of the stored layers of a raw drop.

    Layers that no finished run has stored yet are built first; ``medallion_refresh``
    brings stored ones up to date.
    """
    lake = lake_root(spark, root)
    if not layers.Progress(spark, lake).finished():
        layers.medallion_refresh(spark, root, lake)
    return lake


def register_lake(spark: SparkSession, root: str) -> None:
    """Register the stored layers of a raw drop as bronze_*, silver_* and gold_* views."""
    catalog.register_views(layers.stored_layers(spark, stored_lake(spark, root)))


def query_lake(spark: SparkSession, root: str, sql: str = REGION_MONTH_SQL) -> DataFrame:
    """Ad-hoc SQL over the stored bronze, silver and gold datasets of a drop."""
    register_lake(spark, root)
    return catalog.query_lake(spark, sql)


# Streams ---------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, root: str, job: str) -> tuple[str, str]:
    base = f"{lake_root(spark, root)}/streams/{job}"
    return f"{base}/data", f"{base}/_checkpoint"


def stream_bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Continuously append the order, item, payment and review feeds to bronze."""
    data, checkpoint = _stream_dirs(spark, root, "bronze")
    return ingest.stream_bronze_ingest(spark, root, data, checkpoint)


def dedupe_order_stream(spark: SparkSession, root: str) -> DataFrame:
    """The order feed without exact re-sent rows, first arrivals kept."""
    data, checkpoint = _stream_dirs(spark, root, "dedupe_orders")
    return ingest.dedupe_order_stream(spark, root, data, checkpoint)


def stream_orders_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Orders-by-location mart kept current from the order feed."""
    data, checkpoint = _stream_dirs(spark, root, "orders_by_location")
    return stream_marts.stream_orders_by_location(spark, root, read_raw(spark, root, "customers"), data, checkpoint)


def windowed_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly order counts with a one-day watermark."""
    data, checkpoint = _stream_dirs(spark, root, "hourly_orders")
    return stream_marts.windowed_order_counts(spark, root, data, checkpoint)


def stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Running daily orders, items and revenue from the order and item feeds."""
    data, checkpoint = _stream_dirs(spark, root, "daily_sales")
    landing = data.rsplit("/", 1)[0] + "/landing"
    return stream_marts.stream_daily_sales(spark, root, data, landing, checkpoint)


def upsert_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Orders merged by order_id from the order feed, latest row winning."""
    data, checkpoint = _stream_dirs(spark, root, "order_upserts")
    return merge.upsert_order_status(spark, root, data, checkpoint)


def merge_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Item rows merged by key so the table equals a rebuild of silver items."""
    data, checkpoint = _stream_dirs(spark, root, "item_merges")
    return merge.merge_order_items(spark, root, data, checkpoint)


# Added analyses ----------------------------------------------------------------


def seller_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Items, orders and revenue per seller and purchase month."""
    lake = Lake(spark, root)
    return sales.seller_monthly_sales(lake.items, lake.orders)


def delivery_lead_time_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median days from purchase to delivery per customer state."""
    lake = Lake(spark, root)
    return delivery.delivery_lead_time_by_state(lake.orders, lake.profile)


def category_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Items per product category in fixed price bands."""
    lake = Lake(spark, root)
    return sales.category_price_bands(lake.items, lake.products)


def dashboard_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Categories and payment methods ranked per region, state and city."""
    lake = Lake(spark, root)
    return insights.dashboard_drilldown(lake.category_units, lake.payment_counts)


def late_delivery_causes(spark: SparkSession, root: str) -> DataFrame:
    """Late orders per customer region by whether the seller or the carrier was late."""
    lake = Lake(spark, root)
    return delivery.late_delivery_causes(lake.latest_orders, lake.items, lake.profile)


def city_name_map(spark: SparkSession, root: str) -> DataFrame:
    """Every city spelling of the raw tables with one name per city."""
    lake = Lake(spark, root)
    return cities.city_name_map(lake.raw("customers"), lake.raw("sellers"), lake.raw("geolocation"))


def sales_facts(spark: SparkSession, root: str) -> DataFrame:
    """Store one wide row per item sold, by purchase month, and return the stored rows."""
    lake = Lake(spark, root)
    products = sales.translated_products(lake.products, lake.raw("product_category_translation"))
    rows = facts.sales_facts(lake.items, lake.latest_orders, lake.profile, products, lake.sellers, lake.reviews)
    path = layers.layer_path(lake_root(spark, root), "facts", "sales")
    write_partitioned(rows, path, gold.PERIOD)
    return read_parquet(spark, path, rows.schema)


def mart_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Compare the stored marts with the silver rows that they should count."""
    return coverage.mart_coverage(spark, stored_lake(spark, root))


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units per product category: forecasts of the next three months and a backtest of the last three."""
    lake = Lake(spark, root)
    return forecast.category_demand_forecast(cut_lineage(forecast.monthly_units(lake.items, lake.products, lake.orders)))


def purchase_time_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known about seller and buyer when each order was placed, to train models on."""
    lake = Lake(spark, root)
    return history.purchase_time_features(lake.items, lake.latest_orders, lake.raw("order_reviews"), lake.reviews, lake.profile)


def seller_transit_peaks(spark: SparkSession, root: str) -> DataFrame:
    """How many parcels of each seller were on their way at the same time."""
    lake = Lake(spark, root)
    return history.seller_transit_peaks(lake.items, lake.latest_orders)


def nearest_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest sellers of every zip area."""
    lake = Lake(spark, root)
    return geo.nearest_sellers(lake.unique_sellers, lake.zip_centroids)


def order_drop_changes(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored orders from the last drop to the next one and return what changed."""
    base = layers.layer_path(lake_root(spark, root), "drops", "order_headers")
    schema = RAW_TABLES["order_headers"]
    table = changes.VersionedTable(spark, f"{base}/rows", schema)
    table.replace(read_raw(spark, root, "order_headers"))
    drop = read_parquet(spark, table_path(root, "order_headers_next"), schema)
    return changes.bring_up_to_date(table, drop, "order_id", f"{base}/changes")


def order_store(spark: SparkSession, root: str) -> DataFrame:
    """Store orders, items, payments and reviews in matching parts and report how well they match."""
    lake = Lake(spark, root)
    store = stores.OrderStore(spark, lake_root(spark, root))
    store.replace(lake.orders, lake.profile, lake.items, lake.payments, lake.reviews)
    return store.audit()


def unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payment did not arrive within 72 hours, from the order and payment notice feeds."""
    data, checkpoint = _stream_dirs(spark, root, "unpaid_orders")
    return unpaid.unpaid_orders(spark, root, data, checkpoint)


def active_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary of buyers per region and day, and count active buyers from these alone."""
    lake = Lake(spark, root)
    path = layers.layer_path(lake_root(spark, root), "gold", "daily_buyers")
    write_partitioned(activity.daily_buyers(lake.located_orders, lake.profile), path, gold.PERIOD)
    return activity.active_buyers(spark.read.schema(activity.SUMMARY).parquet(path))


def payment_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Each order's payments split among its items to the cent, to report money received by category or seller."""
    lake = Lake(spark, root)
    return allocation.payment_allocation(lake.payments, lake.items)


def erase_persons(spark: SparkSession, root: str) -> DataFrame:
    """Store a lake without the persons of ``erasure_requests`` and report what each dataset lost.

    The lake lies apart from the one that other jobs rebuild from the same raw drop, which
    still holds these persons. ``erasure.erase_persons`` works on any stored lake.
    """
    lake = f"{lake_root(spark, root)}/without_erased"
    layers.medallion_refresh(spark, root, lake)
    return erasure.erase_persons(spark, lake, spark.read.parquet(table_path(root, "erasure_requests")))

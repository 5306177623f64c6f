"""Held-out model quality, sketch error bounds and the column profile, on the sf0.01 drop."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from commerce_lake import jobs
from commerce_lake.plans import models
from commerce_lake.schemas import RAW_TABLES
from tests.conftest import data_dir

ROOT = "sf0.01"


def held_out_auc(df):
    """Area under the ROC curve of held-out rows, as the rank-sum statistic (ties averaged)."""
    held = df.where(~F.col("in_training")).select(F.col("p_low").cast("double").alias("p"), "label").toPandas()
    ranks = held["p"].rank(method="average")
    pos = held["label"] == 1.0
    n_pos, n_neg = int(pos.sum()), int((~pos).sum())
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_review_score_model_auc(spark):
    root = data_dir(ROOT)
    scored = jobs.review_score_model(spark, root)
    labels = (
        jobs.Lake(spark, root).reviews.where("review_score IS NOT NULL")
        .groupBy("order_id").agg(F.max((F.col("review_score") <= 2).cast("double")).alias("label"))
    )
    data = scored.join(labels, "order_id")
    assert data.count() == scored.count() == labels.join(jobs.Lake(spark, root).orders.select("order_id").distinct(), "order_id").count()
    share = scored.where("in_training").count() / scored.count()
    assert 0.75 <= share <= 0.85
    assert held_out_auc(data) >= 0.70


def test_review_text_classifier_auc(spark):
    scored = jobs.review_text_classifier(spark, data_dir(ROOT))
    data = scored.withColumn("label", (F.col("review_score") <= 2).cast("double"))
    assert held_out_auc(data) >= 0.85


def test_approx_distinct_buyers_within_five_percent(spark):
    root = data_dir(ROOT)
    lake = jobs.Lake(spark, root)
    exact = (
        lake.located_orders.join(lake.profile.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("state", "year", "month").agg(F.count_distinct("customer_unique_id").alias("n"))
    )
    joined = jobs.approx_distinct_buyers(spark, root).join(exact, ["state", "year", "month"], "full_outer")
    assert joined.where(F.col("n").isNull() | F.col("approx_buyers").isNull()).count() == 0
    assert joined.where(F.abs(F.col("approx_buyers") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_approx_price_quantiles_rank_error(spark):
    root = data_dir(ROOT)
    lake = jobs.Lake(spark, root)
    prices = defaultdict(list)
    rows = lake.items.join(lake.products.select("product_id", "product_category_name"), "product_id")
    for r in rows.select("product_category_name", "price").collect():
        prices[r.product_category_name].append(r.price)
    for r in jobs.approx_price_quantiles(spark, root).collect():
        values = sorted(prices[r.product_category_name])
        n = len(values)
        assert r["items"] == n and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_top_sellers_thresholds(spark):
    root = data_dir(ROOT)
    items = jobs.Lake(spark, root).items
    n = items.count()
    counts = {r.seller_id: r["count"] for r in items.groupBy("seller_id").count().collect()}
    got = {r.seller_id: r.approx_items for r in jobs.approx_top_sellers(spark, root).collect()}
    assert {s for s, c in counts.items() if c > 0.01 * n} <= set(got)
    assert not {s for s, c in counts.items() if c <= 0.009 * n} & set(got)
    assert all(abs(got[s] - counts[s]) <= 0.001 * n for s in got)


def test_sample_orders_by_state_bounds(spark):
    root = data_dir(ROOT)
    located = jobs.located_orders(spark, root)
    sizes = {r.state: r["count"] for r in located.groupBy("state").count().collect()}
    kept = {r.state: r["count"] for r in jobs.sample_orders_by_state(spark, root).groupBy("state").count().collect()}
    for state, n in sizes.items():
        assert abs(kept.get(state, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


@pytest.mark.parametrize("scale", ["odd"])
def test_raw_quality_profile_brute_force(spark, scale):
    root = data_dir(scale)
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.raw_quality_profile(spark, root).collect()}
    for name in RAW_TABLES:
        table = pq.read_table(f"{root}/{name}.parquet").to_pylist()
        whole = {tuple(("nan" if isinstance(v, float) and math.isnan(v) else v) for v in row.values()) for row in table}
        for col in RAW_TABLES[name].fieldNames():
            values = [row[col] for row in table]
            nans = sum(1 for v in values if isinstance(v, float) and math.isnan(v))
            distinct = {("nan" if isinstance(v, float) and math.isnan(v) else v) for v in values if v is not None}
            want = (len(table), sum(v is None for v in values), nans, len(distinct), len(table) - len(whole))
            assert got[(name, col)] == want, (name, col)


def test_delivery_days_model_beats_the_mean_on_held_out_orders(spark):
    from commerce_lake.plans import geo, models

    root = data_dir(ROOT)
    lake = jobs.Lake(spark, root)
    distances = geo.order_distances(lake.items, lake.orders, lake.unique_customers, lake.unique_sellers, lake.zip_centroids)
    data = models.delivery_days_data(lake.orders, lake.items, lake.profile, lake.sellers, distances)
    data = data.withColumn("train", models.in_training("order_id")).cache()
    model = models.fit_delivery_days(data.where("train"))
    # Junk lead times, such as purchases dated at the epoch, would drown the error of all others.
    delivered = data.where("label BETWEEN 0 AND 180")
    mean, median = delivered.where("train").agg(F.avg("label"), F.expr("percentile(label, 0.5)")).first()
    held = model.transform(delivered.where("NOT train")).agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("label"))).alias("mean"),
        F.avg(F.abs(F.lit(median) - F.col("label"))).alias("median"),
    ).first()
    # Lead times carry little signal in these tables: the model must beat the
    # mean and stay within 5% of the best constant rather than fit noise.
    assert held.model < held.mean and held.model <= 1.05 * held.median
    over = F.col("order_delivered_customer_date").isNotNull() | F.col("order_status").isin(
        "delivered", "late_delivery", "early_delivery", "canceled", "unavailable"
    )
    ended = {r.order_id for r in lake.orders.where(over).select("order_id").collect()}
    open_ids = {r.order_id for r in lake.orders.select("order_id").collect()} - ended
    predicted = jobs.delivery_days_model(spark, root).collect()
    assert {r.order_id for r in predicted} == open_ids
    assert all(r.predicted_days >= 0 for r in predicted)


def test_customer_segments_cover_every_person_once(spark):
    root = data_dir(ROOT)
    seg = jobs.customer_segments(spark, root)
    persons = jobs.rfm_values(spark, root).count()
    assert seg.count() == persons == seg.select("customer_unique_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_customer_segments_work_out_their_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def noted(days):
        read.add(1)
        return days

    rfm = spark.range(40).select(
        F.col("id").cast("string").alias("customer_unique_id"),
        F.udf(noted, "int")(F.col("id").cast("int")).alias("recency_days"),
        (F.col("id") % 3 + 1).alias("frequency"),
        (F.col("id") * 2.5).alias("monetary"),
    )
    assert len(models.customer_segments(rfm).collect()) == 40
    assert read.value == 40


def test_recommendations_rank_products_per_person(spark):
    root = data_dir(ROOT)
    recs = jobs.product_recommendations(spark, root)
    per_person = recs.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"))
    assert per_person.where("n > 10 OR n <> top").count() == 0
    assert recs.select("customer_unique_id", "product_id").distinct().count() == recs.count()

"""Predictive models with Spark ML: low-review risk, review-text sentiment,
delivery time, customer segments and product recommendations.

Training and scoring run as distributed Spark ML pipelines.  Train/holdout
splits hash a stable id, so a row's side of the split never depends on
partitioning or on re-execution after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_lake.functions import calendar_day_diff, hours_between
from commerce_lake.operators.inner_products import largest_inner_products
from commerce_lake.operators.ranking import dense_ids
from commerce_lake.session import cut_lineage

TRAIN_SHARE_PERCENT = 80


def in_training(*ids: Column | str) -> Column:
    """Deterministic ~80% training flag from a hash of the given id columns."""
    cols = [F.col(c) if isinstance(c, str) else c for c in ids]
    return F.pmod(F.xxhash64(*cols), F.lit(100)) < TRAIN_SHARE_PERCENT


def _p_positive() -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col("probability"))[1]


# Order statuses of the shop feed, each an indicator feature.
ORDER_STATUSES = [
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
    "late_delivery",
    "early_delivery",
]


def order_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order_id: delivery, price and freight facts known before a review is written."""
    per_order = orders.groupBy("order_id").agg(
        F.max(calendar_day_diff("order_delivered_customer_date", "order_estimated_delivery_date")).alias("delay_days"),
        F.max(hours_between("order_purchase_timestamp", "order_delivered_customer_date") / 24).alias("delivery_days"),
        F.max(hours_between("order_purchase_timestamp", "order_estimated_delivery_date") / 24).alias("promised_days"),
        F.max(F.col("order_delivered_customer_date").isNull().cast("double")).alias("undelivered"),
        *[F.max((F.col("order_status") == status).cast("double")).alias(status) for status in ORDER_STATUSES],
        F.max(F.col("approval_time_minutes")).alias("approval_minutes"),
    )
    basket = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").alias("basket_price"),
        F.sum("freight_cost").alias("basket_freight"),
        F.count_distinct("seller_id").alias("n_sellers"),
    )
    joined = per_order.join(basket, "order_id", "left")
    return joined.select(
        "order_id",
        F.coalesce("delay_days", F.lit(0)).cast("double").alias("delay_days"),
        F.greatest(F.coalesce("delay_days", F.lit(0)), F.lit(0)).cast("double").alias("days_late"),
        (F.coalesce("delay_days", F.lit(0)) > 0).cast("double").alias("is_late"),
        F.coalesce("delivery_days", F.lit(0.0)).alias("delivery_days"),
        F.coalesce("promised_days", F.lit(0.0)).alias("promised_days"),
        F.coalesce("undelivered", F.lit(0.0)).alias("undelivered"),
        *[F.coalesce(status, F.lit(0.0)).alias(status) for status in ORDER_STATUSES],
        F.coalesce("approval_minutes", F.lit(0)).cast("double").alias("approval_minutes"),
        F.coalesce("n_items", F.lit(0)).cast("double").alias("n_items"),
        F.log1p(F.coalesce("basket_price", F.lit(0.0))).alias("log_price"),
        F.log1p(F.coalesce("basket_freight", F.lit(0.0))).alias("log_freight"),
        F.coalesce("n_sellers", F.lit(0)).cast("double").alias("n_sellers"),
    )


ORDER_FEATURES = [
    "delay_days",
    "days_late",
    "is_late",
    "delivery_days",
    "promised_days",
    "undelivered",
    *ORDER_STATUSES,
    "approval_minutes",
    "n_items",
    "log_price",
    "log_freight",
    "n_sellers",
]


def review_score_model(reviews: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Probability that an order gets a low (1-2) review, from its order facts.

    Labels: an order is low when any of its scored reviews is 1 or 2.  A
    logistic regression on standardised delivery, status, price and freight
    facts trains on ~80% of labelled orders (full-batch L-BFGS, so the model
    does not depend on how rows are partitioned); every labelled order is
    scored, with ``in_training`` marking the split.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    labels = (
        reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.max((F.col("review_score") <= 2).cast("double")).alias("label"))
    )
    data = labels.join(order_features(orders, items), "order_id").withColumn(
        "in_training", in_training("order_id")
    )
    data = cut_lineage(data)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=ORDER_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(data.where("in_training"))
    return model.transform(data).select("order_id", _p_positive().alias("p_low"), "in_training")


def review_text_classifier(reviews_raw: DataFrame) -> DataFrame:
    """Probability that a review comment belongs to a low (1-2) score, from its text alone.

    Text is lower-cased and split into letter runs; words are hashed into
    term frequencies with IDF weights and fed to a regularised logistic
    regression.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer

    rows = (
        reviews_raw.select("review_id", "order_id", "review_comment_message", "review_score")
        .where(F.col("review_comment_message").isNotNull() & F.col("review_score").isNotNull())
        .distinct()
    )
    data = rows.select(
        "review_id",
        "order_id",
        "review_score",
        F.lower("review_comment_message").alias("text"),
        (F.col("review_score") <= 2).cast("double").alias("label"),
        in_training("review_id", "order_id", "review_comment_message").alias("in_training"),
    )
    data = cut_lineage(data)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\p{L}+", gaps=False),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.2),
        ]
    )
    model = pipeline.fit(data.where("in_training"))
    return model.transform(data).select(
        "review_id", "order_id", "review_score", _p_positive().alias("p_low"), "in_training"
    )


def delivery_days_data(
    orders: DataFrame,
    items: DataFrame,
    profile: DataFrame,
    sellers: DataFrame,
    distances: DataFrame,
) -> DataFrame:
    """One row per order: purchase-time facts, and ``label`` = days to delivery (NULL if not delivered).

    ``distances`` has order_id, km (customer to seller zip centres).
    """
    base = orders.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("order_purchase_timestamp"),
        F.max("order_delivered_customer_date").alias("_delivered"),
        F.max("order_estimated_delivery_date").alias("_estimated"),
        F.min("customer_id").alias("customer_id"),
        F.coalesce(F.max(F.col("order_status").isin(*ENDED)), F.lit(False)).alias("_ended"),
    )
    # One row per order and seller meets the sellers, so a busy seller brings fewer rows.
    sold = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("freight_cost").alias("freight"), F.sum("price").alias("price")
    )
    basket = sold.join(sellers.select("seller_id", F.col("region").alias("seller_region")), "seller_id", "left")
    basket = basket.groupBy("order_id").agg(
        F.sum("n").cast("double").alias("n_items"),
        F.sum("freight").alias("freight"),
        F.sum("price").alias("price"),
        F.min("seller_region").alias("seller_region"),
    )
    return (
        base.join(profile.select("customer_id", "region"), "customer_id", "left")
        .join(basket, "order_id", "left")
        .join(distances, "order_id", "left")
        .select(
            "order_id",
            "order_purchase_timestamp",
            (hours_between("order_purchase_timestamp", "_delivered") / 24).alias("label"),
            (F.col("_delivered").isNull() & ~F.col("_ended")).alias("under_way"),
            F.coalesce(hours_between("order_purchase_timestamp", "_estimated") / 24, F.lit(0.0)).alias("promised_days"),
            F.month("order_purchase_timestamp").cast("double").alias("month"),
            F.dayofweek("order_purchase_timestamp").cast("double").alias("weekday"),
            F.coalesce("n_items", F.lit(0.0)).alias("n_items"),
            F.coalesce("freight", F.lit(0.0)).alias("freight"),
            F.coalesce("price", F.lit(0.0)).alias("price"),
            F.coalesce("km", F.lit(-1.0)).alias("km"),
            F.coalesce("region", F.lit("Unknown")).alias("region"),
            F.coalesce("seller_region", F.lit("Unknown")).alias("seller_region"),
        )
    )


# Statuses after which no delivery is awaited; an order does not leave them again.
ENDED = ("delivered", "late_delivery", "early_delivery", "canceled", "unavailable")


def fit_delivery_days(training: DataFrame):
    """Gradient-boosted regression of days to delivery on purchase-time facts.

    It learns from every delivered order how far it lies from the median, on a
    log scale to both sides, where a junk lead time (a purchase dated at the
    epoch, say) weighs little.  Absolute loss and
    shallow, well-populated trees keep the model close to the median lead time
    unless a fact really shifts it, which guards against fitting noise.  The
    model adds ``predicted_days``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    delivered = training.where(F.col("label").isNotNull())
    median = delivered.agg(F.percentile_approx("label", 0.5)).first()[0]
    from_median = F.col("label") - F.lit(median)
    delivered = delivered.withColumn("log_distance", F.signum(from_median) * F.log1p(F.abs(from_median)))
    days = f"greatest({median}D + signum(prediction) * expm1(abs(prediction)), 0D)"
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="region", outputCol="region_ix", handleInvalid="keep"),
            StringIndexer(inputCol="seller_region", outputCol="seller_region_ix", handleInvalid="keep"),
            VectorAssembler(
                inputCols=["promised_days", "month", "weekday", "n_items", "freight", "price", "km", "region_ix", "seller_region_ix"],
                outputCol="features",
            ),
            GBTRegressor(
                labelCol="log_distance",
                featuresCol="features",
                lossType="absolute",
                maxIter=20,
                maxDepth=2,
                stepSize=0.1,
                minInstancesPerNode=20,
                seed=7,
            ),
            SQLTransformer(statement=f"SELECT *, {days} AS predicted_days FROM __THIS__"),
        ]
    )
    return pipeline.fit(delivered)


def delivery_days_model(
    orders: DataFrame,
    items: DataFrame,
    profile: DataFrame,
    sellers: DataFrame,
    distances: DataFrame,
) -> DataFrame:
    """Predicted days from purchase to delivery for orders that are still under way.

    The model trains on all delivered orders, from the promised lead time, basket shape, customer and seller regions
    and customer-seller distance.  Returns open orders with their predicted
    days and delivery date.
    """
    data = cut_lineage(delivery_days_data(orders, items, profile, sellers, distances))
    open_orders = data.where("under_way")
    return fit_delivery_days(data).transform(open_orders).select(
        "order_id",
        "order_purchase_timestamp",
        "predicted_days",
        F.to_date(
            F.timestamp_add("SECOND", (F.col("predicted_days") * 86400).cast("bigint"), F.col("order_purchase_timestamp"))
        ).alias("predicted_delivery_date"),
    )


def customer_segments(rfm: DataFrame, k: int = 4) -> DataFrame:
    """K-means segments of persons on standardised log recency, frequency and monetary value."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Scaling, clustering and the result all read these rows.
    data = cut_lineage(rfm).select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.col("monetary")).alias("_m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=7, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(data)
    return model.transform(data).select(
        "customer_unique_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int").alias("segment")
    )


def product_recommendations(
    items: DataFrame, orders: DataFrame, profile: DataFrame, k: int = 10
) -> DataFrame:
    """Top-k products per person from implicit-feedback ALS over purchase counts.

    ``already_bought`` flags recommendations the person has bought before
    (repeat purchases are legitimate recommendations too).
    """
    from pyspark.ml.recommendation import ALS

    bought = cut_lineage(
        items.select("order_id", "product_id")
        .join(orders.select("order_id", "customer_id").distinct(), "order_id")
        .join(profile.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id", "product_id")
        .agg(F.count(F.lit(1)).cast("float").alias("purchases"))
    )
    persons = dense_ids(bought, "customer_unique_id", "_person")
    products = dense_ids(bought, "product_id", "_product")
    ratings = cut_lineage(bought.join(persons, "customer_unique_id").join(products, "product_id"))
    als = ALS(
        userCol="_person",
        itemCol="_product",
        ratingCol="purchases",
        implicitPrefs=True,
        rank=16,
        maxIter=10,
        regParam=0.05,
        alpha=10.0,
        seed=7,
        coldStartStrategy="drop",
    )
    model = als.fit(ratings)
    owned = ratings.groupBy("_person", "customer_unique_id").agg(F.collect_list("product_id").alias("_owned"))
    tastes = model.userFactors.withColumnRenamed("id", "_person").join(owned, "_person").drop("_person")
    traits = model.itemFactors.withColumnRenamed("id", "_product").join(products, "_product")
    best = largest_inner_products(tastes, traits.select(F.col("product_id").alias("item"), "features"), k)
    return best.select("customer_unique_id", "_owned", F.posexplode("best").alias("_pos", "_rec")).select(
        "customer_unique_id",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_rec.item").alias("product_id"),
        F.col("_rec.score").alias("score"),
        F.array_contains("_owned", F.col("_rec.item")).alias("already_bought"),
    )

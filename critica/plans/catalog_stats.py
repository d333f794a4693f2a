"""Catalog analytics, alone and joined with the current reviews.

Reviews are folded to one row per product (partial aggregation before the
shuffle) before they meet the catalog, so a product holding a large share of
the reviews costs one row in every join that follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critica.functions.scoring import positive, round6, weighted_rating
from critica.functions.text import (
    code_points,
    keyword_hits,
    star_rating,
    strict_int,
    strict_int_or_zero,
)
from critica.operators.categories import leaf_categories, path_steps, product_categories
from critica.operators.latest import cleaned_catalog, current_catalog, current_reviews
from critica.operators.ranking import top_k, top_k_per_group
from critica.sources import tables


def _catalog(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return current_catalog(tables.catalog_entries(spark, sf_dir), ["product_id", *columns])


def _reviews(spark: SparkSession, sf_dir: str, *columns: str, **computed: Column) -> DataFrame:
    return current_reviews(tables.product_reviews(spark, sf_dir), list(columns), computed)


def review_facts(current: DataFrame) -> DataFrame:
    """One row per product: review, star and price-keyword totals (``hits``) of its current reviews."""
    stars = star_rating("rating")
    return current.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(stars).alias("rated"),
        F.sum(stars).alias("star_sum"),
        F.count(F.when(stars == 5, 1)).alias("five_star"),
        F.count(F.when(F.col("hits") > 0, 1)).alias("hit_reviews"),
        F.sum("hits").cast("bigint").alias("mentions"),
    )


def _facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return review_facts(_reviews(spark, sf_dir, "product_id", "rating", hits=keyword_hits("review_text")))


# ---------------------------------------------------------------- catalog alone


def category_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per current product, printed path and name in it."""
    return path_steps(_catalog(spark, sf_dir, "categories_raw"))


def category_product_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current products listing each name anywhere, and those ending a path with it."""
    catalog = _catalog(spark, sf_dir, "categories_raw")
    listed = product_categories(catalog).groupBy("category").agg(F.count(F.lit(1)).alias("product_count"))
    leaves = leaf_categories(catalog).groupBy("category").agg(F.count(F.lit(1)).alias("leaf_count"))
    return listed.join(leaves, "category", "left").select(
        "category", "product_count", F.coalesce("leaf_count", F.lit(0)).cast("bigint").alias("leaf_count")
    )


def category_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current products listed under both names of each pair of category names.

    Pairs are formed inside each product's own (short) name list; counts are
    combined partially before the shuffle.
    """
    from critica.functions.text import quoted_names

    catalog = _catalog(spark, sf_dir, "categories_raw")
    names = F.array_sort(F.array_distinct(quoted_names("categories_raw")))
    pairs = F.flatten(
        F.transform(
            names,
            lambda a, i: F.transform(
                F.slice(names, i + 2, F.greatest(F.size(names) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
            ),
        )
    )
    return (
        catalog.select(F.explode(pairs).alias("pair"))
        .groupBy("pair.category_a", "pair.category_b")
        .agg(F.count(F.lit(1)).alias("products"))
    )


def conflicting_catalog_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products whose versions disagree on the title, with the latest title."""
    versions = cleaned_catalog(tables.catalog_entries(spark, sf_dir)).where(
        F.col("title").isNotNull() & (F.col("title") != "")
    )
    return (
        versions.groupBy("product_id")
        .agg(
            F.count_distinct("title").alias("distinct_titles"),
            F.max_by("title", F.struct("updated_at", "title")).alias("latest_title"),
        )
        .where(F.col("distinct_titles") >= 2)
    )


# ---------------------------------------------------------------- coverage


def reviews_without_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reviewed product ids that no catalog version describes, with their reviews."""
    per_product = _reviews(spark, sf_dir, "product_id", "review_time").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.min("review_time").alias("first_time")
    )
    known = cleaned_catalog(tables.catalog_entries(spark, sf_dir)).select("product_id").distinct()
    return per_product.join(known, "product_id", "left_anti").select(
        "product_id", "review_count", F.timestamp_seconds("first_time").alias("first_review")
    )


def catalog_products_without_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current catalog products that no review delivery names exactly."""
    reviewed = tables.product_reviews(spark, sf_dir).select("product_id").distinct()
    return _catalog(spark, sf_dir, "title", "updated_at").join(reviewed, "product_id", "left_anti")


# ---------------------------------------------------------------- joined with reviews


def product_scores_from_feed(current: DataFrame) -> DataFrame:
    """Positive 6-decimal mean weighted rating per product from typed reviews."""
    r = strict_int("rating")
    w = weighted_rating(strict_int_or_zero("helpful_votes"), strict_int_or_zero("total_votes"), r)
    return (
        current.where(r.isNotNull())
        .groupBy("product_id")
        .agg(F.avg(w).alias("mean_w"))
        .select("product_id", round6(F.col("mean_w")).alias("score"))
        .where(positive(F.col("score")))
    )


def category_leaders_skip_unvoted(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """``category_leaders`` from voted reviews only: a review nobody voted on changes nothing."""
    return category_leaders(spark, sf_dir, k, voted_only=True)


def category_leaders(spark: SparkSession, sf_dir: str, k: int = 5, voted_only: bool = False) -> DataFrame:
    """Each category's five best products by mean weighted rating, from the typed feeds."""
    reviews = _reviews(spark, sf_dir, "product_id", "helpful_votes", "total_votes", "rating")
    if voted_only:
        reviews = reviews.where(strict_int_or_zero("total_votes") != 0)
    scores = product_scores_from_feed(reviews)
    catalog = _catalog(spark, sf_dir, "title", "categories_raw")
    entries = product_categories(catalog).join(catalog.select("product_id", "title"), "product_id")
    ranked = top_k_per_group(
        entries.join(scores, "product_id"), ["category"], [F.col("score").desc(), F.col("product_id").asc()], k
    )
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id", "title", "score")


def category_rating_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per category: reviewed products, joined reviews, mean stars and five-star share."""
    facts = _facts(spark, sf_dir)
    joined = product_categories(_catalog(spark, sf_dir, "categories_raw")).join(facts, "product_id")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("reviews").cast("bigint").alias("review_count"),
        F.try_divide(F.sum("star_sum"), F.sum("rated")).alias("mean_stars"),
        F.try_divide(F.sum("five_star"), F.sum("rated")).alias("five_star_share"),
    )


def keyword_mentions_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per category: joined reviews, reviews with a price keyword, their share and products."""
    facts = _facts(spark, sf_dir)
    joined = product_categories(_catalog(spark, sf_dir, "categories_raw")).join(facts, "product_id")
    return joined.groupBy("category").agg(
        F.sum("reviews").cast("bigint").alias("review_count"),
        F.sum("hit_reviews").cast("bigint").alias("hit_reviews"),
        F.try_divide(F.sum("hit_reviews"), F.sum("reviews")).alias("hit_share"),
        F.count(F.when(F.col("hit_reviews") > 0, 1)).alias("hit_products"),
    )


PRICE_BANDS = ((10, "0-10"), (25, "10-25"), (50, "25-50"), (100, "50-100"), (250, "100-250"))


def price_band(price: str = "price"):
    """Band of a list price: lower bound included, upper excluded; null is 'unknown'."""
    p = F.col(price)
    band = F.when(p.isNull(), F.lit("unknown"))
    for upper, label in PRICE_BANDS:
        band = band.when(p < upper, F.lit(label))
    return band.otherwise(F.lit("250+"))


def price_band_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per list-price band: reviewed products, reviews, mean stars and price-keyword share."""
    facts = _facts(spark, sf_dir)
    joined = _catalog(spark, sf_dir, "price").join(facts, "product_id")
    return joined.groupBy(price_band().alias("price_band")).agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("reviews").cast("bigint").alias("review_count"),
        F.try_divide(F.sum("star_sum"), F.sum("rated")).alias("mean_stars"),
        F.try_divide(F.sum("hit_reviews"), F.sum("reviews")).alias("hit_share"),
    )


def brand_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per brand: current products, reviewed products, reviews, mean stars, complaint share."""
    facts = _facts(spark, sf_dir)
    catalog = _catalog(spark, sf_dir, "brand").where(F.col("brand").isNotNull())
    joined = catalog.join(facts, "product_id", "left")
    return joined.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("reviews").alias("reviewed_products"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("review_count"),
        F.try_divide(F.sum("star_sum"), F.sum("rated")).alias("mean_stars"),
        F.try_divide(F.sum("hit_reviews"), F.sum("reviews")).alias("hit_share"),
    )


def price_complaint_leaders(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ten catalog products whose current reviews mention price keywords most."""
    facts = _facts(spark, sf_dir).where(F.col("mentions") > 0)
    joined = _catalog(spark, sf_dir, "title", "price").join(facts, "product_id").select(
        "product_id", "title", "price", "mentions", F.col("hit_reviews").alias("mention_reviews")
    )
    return top_k(joined, [F.col("mentions").desc(), F.col("product_id").asc()], k)


def approx_text_length_quantiles_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile review length per category.

    Lengths are counted per (product, length) first, then per (category,
    length); a category has at most one row per distinct length, so the
    cumulative count that picks each quantile runs over a bounded table.  The
    values are exact, which is inside the allowed error.
    """
    cur = _reviews(spark, sf_dir, "product_id", length=code_points("review_text"))
    per_length = cur.groupBy("product_id", "length").agg(F.count(F.lit(1)).alias("n"))
    categories = product_categories(_catalog(spark, sf_dir, "categories_raw"))
    hist = per_length.join(categories, "product_id").groupBy("category", "length").agg(F.sum("n").alias("n"))
    from pyspark.sql import Window

    w = Window.partitionBy("category").orderBy("length")
    cum = hist.select(
        "category",
        "length",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("n").over(Window.partitionBy("category")).alias("total"),
    )

    def pick(q: float):
        return F.min(F.when(F.col("cum") >= F.lit(q) * F.col("total"), F.col("length"))).cast("int")

    return cum.groupBy("category").agg(
        F.first("total").cast("bigint").alias("reviews"),
        pick(0.5).alias("p50"),
        pick(0.9).alias("p90"),
        pick(0.99).alias("p99"),
    )

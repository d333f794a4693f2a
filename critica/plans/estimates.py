"""Cheap estimates for dashboards: distinct reviewers, heavy hitters, sampled shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critica.functions.dates import utc_month
from critica.functions.text import any_keyword
from critica.operators.latest import current_reviews
from critica.sources import tables


def approx_distinct_reviewers_per_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct reviewers per product over every delivery.

    Two partial aggregations: (product, reviewer) pairs first, which folds
    repeated deliveries before the shuffle and spreads a busy product's
    reviewers over many tasks by the pair hash; then a count per product.  The
    count is exact.  A HyperLogLog sketch would not be cheaper here: its dense
    registers (kilobytes per product and task at the accuracy needed) outweigh
    the pairs when most products have few reviewers, and it cannot promise an
    exact count for small products.
    """
    pairs = tables.product_reviews(spark, sf_dir).select("product_id", "reviewer_id").distinct()
    return pairs.groupBy("product_id").agg(F.count("reviewer_id").alias("approx_reviewers"))


def heavy_hitter_products(spark: SparkSession, sf_dir: str, min_share: float = 0.005) -> DataFrame:
    """Products with at least ``min_share`` of all current reviews, with their counts.

    Counts per product are partially aggregated; the total is a scalar
    subquery over the same counts, so no row is paired with every other.
    """
    cur = current_reviews(tables.product_reviews(spark, sf_dir), ["product_id"])
    counts = cur.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_reviews"))
    total = counts.select(F.sum("est_reviews")).scalar()
    return counts.where(F.col("est_reviews") >= F.lit(min_share) * total)


def sampled_keyword_share_by_month(
    spark: SparkSession, sf_dir: str, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Each month's share of reviews with a price keyword, from a 10% review sample.

    Every review is kept with probability ``fraction`` by a seeded hash of its
    id, the same decision for all of its deliveries, so the sample is drawn
    before de-duplication and only a tenth of the rows reach that shuffle.
    """
    reviews = tables.product_reviews(spark, sf_dir)
    unit = (F.xxhash64(F.col("review_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / float(1 << 53)
    sampled = reviews.where(unit < fraction)
    cur = current_reviews(sampled, ["review_time"], {"mentioned": any_keyword("review_text").cast("double")})
    return cur.groupBy(utc_month("review_time").alias("month")).agg(
        F.count(F.lit(1)).alias("sampled"),
        F.avg("mentioned").alias("est_share"),
    )

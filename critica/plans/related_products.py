"""Products that share reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from critica.operators.iterate import settle
from critica.operators.latest import current_reviews
from critica.operators.ranking import top_k_per_group
from critica.operators.sequence import global_row_numbers
from critica.sources import tables


def related_products(reviews: DataFrame, k: int = 10, error: float = 0.01, block: int = 100) -> DataFrame:
    """Each product's ``k`` most related products: ``relatedness`` adds 1/n for a shared reviewer of n products.

    Every value is less than ``error`` below the exact one, as follows.  A reviewer of very many products
    adds little to each pair but has very many pairs.  So each product leaves out its busiest reviewers,
    as long as all that they could add stays under half the error.  A pair loses what either product left out.

    The products of a reviewer are dealt into blocks of about ``block``, and pairs are made block by block,
    so that a busy reviewer is spread over many tasks.  Numbers stand for the ids, and as relatedness is the same
    both ways, each pair is added up once, with the lower number first.
    """
    pairs = settle(reviews.select("reviewer_id", "product_id").distinct())
    products = settle(global_row_numbers(pairs.select("product_id").distinct(), ["product_id"], "product"))
    busy = settle(pairs.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("n")))
    weighed = pairs.join(busy.where("n > 1"), "reviewer_id")
    # Per product and n, what all reviewers with n products or more add up to.
    busiest_first = Window.partitionBy("product_id").orderBy(F.desc("n"))
    sums = weighed.groupBy("product_id", "n").agg((F.count(F.lit(1)) / F.col("n")).alias("share"))
    left_out = sums.withColumn("total", F.sum("share").over(busiest_first)).where(F.col("total") < 0.499 * error)
    limits = settle(left_out.groupBy("product_id").agg(F.min("n").alias("limit")))
    kept = weighed.join(limits, "product_id", "left").where("limit is null or n < limit")

    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("product"), blocks).cast("int")
    reviewer = F.monotonically_increasing_id().alias("reviewer")
    numbered = settle(busy.where("n > 1").select("reviewer_id", reviewer))
    dealt = settle(kept.join(products, "product_id").join(numbered, "reviewer_id").select("reviewer", "product", "n", blocks.alias("blocks"), own.alias("own")))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("reviewer", "n", F.col("own").alias("i"), others.alias("j"), F.col("product").alias("a"))
    right = dealt.select("reviewer", others.alias("i"), F.col("own").alias("j"), F.col("product").alias("b"))
    shared = left.join(right, ["reviewer", "i", "j"]).where("a < b")
    related = shared.groupBy("a", "b").agg(F.sum(1 / F.col("n")).alias("relatedness"))
    ends = F.expr("inline(array(named_struct('product', a, 'related', b), named_struct('product', b, 'related', a)))")
    ranked = top_k_per_group(related.select("relatedness", ends), ["product"], [F.desc("relatedness"), F.asc("related")], k)
    names = products.select(F.col("product").alias("related"), F.col("product_id").alias("related_product_id"))
    return ranked.join(products, "product").join(names, "related").select(
        "product_id", F.col("rank").cast("int").alias("rank"), "related_product_id", "relatedness"
    )


def also_reviewed_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten products that reviewers of each product also reviewed most."""
    return related_products(current_reviews(tables.product_reviews(spark, sf_dir), ["reviewer_id", "product_id"]))

"""Groups of reviewers who keep reviewing the same products at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from critica.operators.components import connected_components
from critica.operators.iterate import settle
from critica.operators.latest import current_reviews
from critica.operators.sequence import global_row_numbers
from critica.plans.feed_sql import CURRENT_REVIEWS
from critica.session import new_run_folder
from critica.sources import tables

WEEK = 7 * 86400


def reviewer_links(reviews: DataFrame, seconds: int = WEEK, least: int = 2, part: int = 5) -> DataFrame:
    """Pairs ``a`` < ``b`` of reviewers who meet on enough products, and their number, ``products``.

    Two reviewers meet on a product if they review it at most ``seconds`` apart.  Enough is ``least``, and one in
    ``part`` of the products of each.  A reviewer of n products who needs t meetings must meet every partner
    on one of the n - t + 1 least reviewed of them.  Only those are searched for partners, so
    products with very many reviews seldom are, and no link is lost.  A partner of fewer than t products
    can't be linked and is left out.

    The search finds all meetings up to the product where the first of the two searches ends.  Any others are among
    the t - 1 products that this reviewer has left, so only those are looked up for each pair.
    """
    known = reviews.where("reviewer_id is not null and product_id is not null and review_time is not null")
    visits = settle(known.select("reviewer_id", "product_id", "review_time").distinct())
    pairs = visits.select("reviewer_id", "product_id").distinct()
    # Numbers stand for the ids: products from the least reviewed on, reviewers in the order of their ids.
    crowds = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("crowd"))
    products = settle(global_row_numbers(crowds, ["crowd", "product_id"], "product").drop("crowd"))
    reviewers = settle(global_row_numbers(visits.select("reviewer_id").distinct(), ["reviewer_id"], "reviewer"))
    visits = settle(visits.join(products, "product_id").join(reviewers, "reviewer_id").select("reviewer", "product", "review_time"))

    own = Window.partitionBy("reviewer")
    needed = F.greatest(F.lit(least), F.ceil(F.col("n") / part))
    ranked = visits.select("reviewer", "product").distinct().select(
        "reviewer", "product", F.count(F.lit(1)).over(own).alias("n"), F.row_number().over(own.orderBy("product")).alias("place")
    )
    searched = F.col("place") <= F.col("n") - F.col("needed") + 1
    ranked = ranked.withColumn("needed", needed).withColumn("end", F.max(F.when(searched, F.col("product"))).over(own))
    rows = settle(visits.join(ranked.withColumn("searched", searched).drop("place"), ["reviewer", "product"]))

    found = rows.where("searched").select("product", "review_time", F.struct("reviewer", "n", "needed", "end").alias("who"))
    bucket = F.floor(F.col("review_time") / seconds)
    left = found.select("product", F.explode(F.array(*[bucket + i for i in (-1, 0, 1)])).alias("bucket"), F.col("who").alias("a"), F.col("review_time").alias("at"))
    right = found.select("product", bucket.alias("bucket"), F.col("who").alias("b"), "review_time")
    near = F.abs(F.col("at") - F.col("review_time")) <= seconds
    able = F.expr("a.reviewer < b.reviewer and a.needed <= b.n and b.needed <= a.n")
    met = left.join(right, ["product", "bucket"]).where(able & near)
    first, second = F.expr("if(a.end <= b.end, a, b)"), F.expr("if(a.end <= b.end, b, a)")
    candidates = settle(
        met.select(first.alias("x"), second.alias("y"), "product")
        .groupBy(F.col("x.reviewer").alias("x"), F.col("y.reviewer").alias("y"), F.col("x.needed").alias("left"), F.greatest("x.needed", "y.needed").alias("needed"))
        .agg(F.count_distinct("product").alias("found"))
        .where("found + left - 1 >= needed")
    )

    rest = rows.where("not searched").select(F.col("reviewer").alias("x"), "product", F.col("review_time").alias("at"))
    seen = visits.select(F.col("reviewer").alias("y"), "product", "review_time")
    later = candidates.join(rest, "x").join(seen, ["y", "product"]).where(near).select("x", "y", "needed", "product").distinct()
    counted = candidates.select("x", "y", "needed", "found").unionByName(later.select("x", "y", "needed", F.lit(1).alias("found")))
    links = counted.groupBy("x", "y", "needed").agg(F.sum("found").alias("products")).where("products >= needed")
    names = [reviewers.select(F.col("reviewer").alias(c), F.col("reviewer_id").alias(f"{c}_id")) for c in ("x", "y")]
    return links.join(names[0], "x").join(names[1], "y").select(F.least("x_id", "y_id").alias("a"), F.greatest("x_id", "y_id").alias("b"), "products")


def reviewer_rings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each linked reviewer's ring, its size and the reviewer's own partners.

    The linked pairs are saved below the session's shared folder, in ``reviewer_links``.
    """
    folder = new_run_folder(spark, "reviewer_links")
    reviewer_links(current_reviews(tables.product_reviews(spark, sf_dir), ["reviewer_id", "product_id", "review_time"])).write.parquet(folder)
    links = spark.read.parquet(folder)
    members = settle(connected_components(links, "a", "b"))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("partners"))
    return members.join(sizes, "component").join(ends, "node").select(
        F.col("node").alias("reviewer_id"), F.col("component").alias("ring"), "ring_size", "partners"
    )


REVIEWER_RINGS_SQL = f"""
WITH RECURSIVE cur AS MATERIALIZED (SELECT reviewer_id, product_id, review_time FROM {CURRENT_REVIEWS}),
sizes AS (SELECT reviewer_id, count(DISTINCT product_id) AS n FROM cur GROUP BY ALL),
met AS (
  SELECT x.reviewer_id AS a, y.reviewer_id AS b, count(DISTINCT x.product_id) AS products
  FROM cur x JOIN cur y ON x.product_id = y.product_id AND x.reviewer_id <> y.reviewer_id AND abs(x.review_time - y.review_time) <= 604800
  GROUP BY ALL HAVING count(DISTINCT x.product_id) >= 2),
links AS MATERIALIZED (
  SELECT a, b FROM met JOIN sizes s ON s.reviewer_id = a JOIN sizes t ON t.reviewer_id = b
  WHERE 5 * products >= s.n AND 5 * products >= t.n),
reached AS (SELECT a AS reviewer_id, a AS other FROM links UNION SELECT r.reviewer_id, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT reviewer_id, min(other) AS ring, count(DISTINCT other) AS ring_size,
       (SELECT count(*) FROM links WHERE a = reviewer_id) AS partners
FROM reached GROUP BY reviewer_id"""

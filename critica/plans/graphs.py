"""Iterative jobs over the reviewer-product graph and the rating matrix.

Each round is a join of the edge table with the current per-node state and a
partial aggregation per node; the state is checkpointed to the shared folder
every round, so plans stay short and a lost executor recomputes from the last
saved state.  Only convergence figures reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critica.functions.text import star_rating
from critica.operators.components import connected_components
from critica.operators.iterate import max_change, settle
from critica.operators.latest import current_reviews
from critica.sources import tables


def reviewer_product_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (reviewer, product) pairs that have a current review."""
    cur = current_reviews(tables.product_reviews(spark, sf_dir), ["reviewer_id", "product_id"])
    return settle(cur.select("reviewer_id", "product_id").distinct())


def co_review_components(edges: DataFrame) -> DataFrame:
    """Label every product with the least product id of its connected component."""
    first = edges.groupBy("reviewer_id").agg(F.min("product_id").alias("first"))
    labels = connected_components(edges.join(first, "reviewer_id"), "product_id", "first")
    products = edges.select("product_id").distinct()
    labelled = settle(
        products.join(labels, F.col("product_id") == F.col("node"), "left").select(
            "product_id", F.coalesce("component", "product_id").alias("component")
        )
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("product_id", "component", "component_size")


def product_co_review_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products grouped into clusters connected through shared reviewers."""
    return co_review_components(reviewer_product_edges(spark, sf_dir))


def numbered(edges: DataFrame, column: str, number: str) -> DataFrame:
    """Each value of ``column`` with a ``number`` of its own, saved so that it stays the same.

    Rounds that join on short numbers shuffle and compare far less than with the ids themselves.
    """
    return settle(edges.select(column).distinct().withColumn(number, F.monotonically_increasing_id()))


def co_review_pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, max_rounds: int = 100) -> DataFrame:
    """PageRank ``rank`` of every ``product_id`` in the undirected reviewer-product graph.

    A node's share is its rank per edge.  Products only hear from reviewers and the other way round, so a round
    passes the products' shares to the reviewers and back.  This is a linear map whose eigenvalues lie between 0
    and ``damping`` squared, so Chebyshev's recurrence, which mixes in the shares of the round before, takes
    far fewer rounds than repeating the map.  The map shrinks the largest error by ``damping`` squared at least, so
    how far it moves the shares bounds their error: rounds end when that is below ``tolerance`` of every share.
    """
    products, reviewers = numbered(edges, "product_id", "p"), numbered(edges, "reviewer_id", "r")
    links = settle(edges.join(products, "product_id").join(reviewers, "reviewer_id").select("p", "r"))
    count = links.count()
    base = (1 - damping) / max(products.count() + reviewers.count(), 1)

    def passed(shares: DataFrame, source: str, target: str) -> DataFrame:
        inflow = F.lit(base) + F.lit(damping) * F.sum("share")
        return links.join(shares, source).groupBy(target).agg((inflow / F.count(F.lit(1))).alias("share"), F.count(F.lit(1)).alias("degree"))

    most = damping**2
    step, spread = 2 / (2 - most), most / (2 - most)
    state = products.select("p", F.lit(1 / max(2 * count, 1)).alias("share"), F.lit(0.0).alias("before"))
    weight = 1.0
    for done in range(max_rounds):
        reached = passed(passed(state.select("p", "share"), "p", "r").select("r", "share"), "r", "p").withColumnRenamed("share", "reached")
        ahead = F.lit(step) * (F.col("reached") - F.col("share")) + F.col("share") - F.col("before")
        state = settle(
            state.select("p", "share", "before").join(reached, "p").select(
                "p", (F.lit(weight) * ahead + F.col("before")).alias("share"), F.col("share").alias("before"), "reached", "degree"
            )
        )
        moved, least = state.agg(F.max(F.abs(F.col("reached") - F.col("before"))), F.min("reached")).first()
        if moved is None or moved * most <= tolerance * (1 - most) * least:
            break
        weight = 1 / (1 - spread**2 / 2) if done == 0 else 1 / (1 - spread**2 * weight / 4)
    else:
        raise RuntimeError(f"not settled after {max_rounds} rounds: a share still moved by {moved}")
    return state.join(products, "p").select("product_id", (F.col("reached") * F.col("degree")).alias("rank"))


def product_co_review_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products ranked by centrality in the reviewer-product graph."""
    return co_review_pagerank(reviewer_product_edges(spark, sf_dir))


# ---------------------------------------------------------------- rating matrix


def rated_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    cur = current_reviews(tables.product_reviews(spark, sf_dir), ["reviewer_id", "product_id", "rating"])
    return settle(
        cur.select("reviewer_id", "product_id", star_rating("rating").cast("double").alias("s")).where(
            F.col("s").isNotNull()
        )
    )


def bias_decomposition(ratings: DataFrame, reg: float = 10.0, tolerance: float = 1e-6, max_rounds: int = 500):
    """Global mean plus product and reviewer offsets minimizing the ridge objective.

    Block coordinate descent: the mean, all product offsets and all reviewer
    offsets are each solved exactly given the others; the objective is strictly
    convex, so the rounds converge to its unique minimizer.
    """
    mu = ratings.agg(F.avg("s")).first()[0]
    # A rating counts for the mean if it has both offsets.
    full = ratings.where("reviewer_id is not null and product_id is not null").agg(F.sum("s").alias("stars"), F.count(F.lit(1)).alias("n")).first()
    b_u = settle(ratings.select("reviewer_id").distinct().withColumn("b_u", F.lit(0.0)))
    b_p = None
    for _ in range(max_rounds):
        with_u = ratings.join(b_u.select("reviewer_id", "b_u"), "reviewer_id")
        new_p = settle(
            with_u.groupBy("product_id").agg(
                (F.sum(F.col("s") - F.lit(mu) - F.col("b_u")) / (F.count(F.lit(1)) + F.lit(reg))).alias("b_p"),
                F.count(F.lit(1)).alias("reviews"),
            )
        )
        with_p = ratings.join(new_p.select("product_id", "b_p"), "product_id")
        new_u = settle(
            with_p.groupBy("reviewer_id").agg(
                (F.sum(F.col("s") - F.lit(mu) - F.col("b_p")) / (F.count(F.lit(1)) + F.lit(reg))).alias("b_u"),
                F.count(F.lit(1)).alias("reviews"),
            )
        )
        # Each offset counts once per rating, so the mean needs no ratings.
        of_products = new_p.where("product_id is not null").agg(F.sum(F.col("b_p") * F.col("reviews"))).first()[0]
        of_reviewers = new_u.where("reviewer_id is not null").agg(F.sum(F.col("b_u") * F.col("reviews"))).first()[0]
        new_mu = (full["stars"] - of_products - of_reviewers) / full["n"]
        moved = abs(new_mu - mu)
        if b_p is not None:
            moved = max(moved, max_change(new_p, b_p, ["product_id"], "b_p"))
        moved = max(moved, max_change(new_u, b_u, ["reviewer_id"], "b_u"))
        mu, b_p, b_u = new_mu, new_p, new_u
        if moved < tolerance:
            break
    else:
        raise RuntimeError(f"not settled after {max_rounds} rounds: a value still moved by {moved}")
    return mu, b_p, b_u


def rating_bias_decomposition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product quality separated from reviewer harshness by a regularized fit."""
    mu, b_p, _ = bias_decomposition(rated_reviews(spark, sf_dir))
    return b_p.select(
        "product_id", F.col("b_p").alias("product_bias"), F.lit(mu).alias("global_mean"), "reviews"
    )


def trust_and_quality(ratings: DataFrame, tolerance: float = 1e-6, max_rounds: int = 200) -> DataFrame:
    """Reviewer trust and product quality, each defined through the other.

    A product's quality is the trust-weighted mean of its stars; a reviewer's
    trust is ``1 / (1 + d)`` where ``d`` is the mean distance, in stars, of the
    reviewer's ratings from those qualities.  Both are iterated from equal
    trust until neither moves.  One row per product and per reviewer.  The rounds
    shuffle all ratings, so these hold numbers in place of the ids.
    """
    products, reviewers = numbered(ratings, "product_id", "p"), numbered(ratings, "reviewer_id", "r")
    # A missing id gets no number.
    ratings = settle(ratings.join(products, "product_id", "left").join(reviewers, "reviewer_id", "left").select("p", "r", "s"))
    trust = settle(ratings.select("r").distinct().withColumn("trust", F.lit(1.0)))
    quality = None
    for _ in range(max_rounds):
        new_q = settle(
            ratings.join(trust, "r")
            .groupBy("p")
            .agg(
                (F.sum(F.col("trust") * F.col("s")) / F.sum("trust")).alias("quality"),
                F.count(F.lit(1)).alias("reviews"),
            )
        )
        new_t = settle(
            ratings.join(new_q.select("p", "quality"), "p")
            .groupBy("r")
            .agg(
                (F.lit(1.0) / (F.lit(1.0) + F.avg(F.abs(F.col("s") - F.col("quality"))))).alias("trust"),
                F.count(F.lit(1)).alias("reviews"),
            )
        )
        moved = max_change(new_t, trust, ["r"], "trust")
        if quality is not None:
            moved = max(moved, max_change(new_q, quality, ["p"], "quality"))
        quality, trust = new_q, new_t
        if moved < tolerance:
            break
    else:
        raise RuntimeError(f"not settled after {max_rounds} rounds: a value still moved by {moved}")
    quality, trust = quality.join(products, "p", "left"), trust.join(reviewers, "r", "left")
    of_products = quality.select(F.lit("product").alias("kind"), F.col("product_id").alias("id"), F.col("quality").alias("score"), "reviews")
    of_reviewers = trust.select(F.lit("reviewer").alias("kind"), F.col("reviewer_id").alias("id"), F.col("trust").alias("score"), "reviews")
    return of_products.unionByName(of_reviewers)


def reviewer_product_trust(spark: SparkSession, sf_dir: str, tolerance: float = 1e-6, max_rounds: int = 200) -> DataFrame:
    """Trust of every reviewer and quality of every product, from all ratings."""
    return trust_and_quality(rated_reviews(spark, sf_dir), tolerance, max_rounds)

"""Products of the same kind that cost no more and are rated better."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critica.functions.scoring import round6, weighted_rating
from critica.functions.text import strict_int, strict_int_or_zero
from critica.operators.categories import category_paths_of
from critica.operators.iterate import settle
from critica.operators.latest import current_catalog, current_reviews
from critica.operators.ranking import top_k_per_group
from critica.plans.feed_sql import CURRENT_CATALOG, CURRENT_REVIEWS, STRICT, WEIGHTED
from critica.sources import tables


def _unbeaten(k: int):
    """Rows of one group that fewer than ``k`` others beat in rank, price and votes at once."""

    def keep(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["score", "price", "product_id"], ascending=[False, True, True])
        prices, votes = rows["price"].to_numpy(), rows["voted_reviews"].to_numpy()
        chosen: list[int] = []
        for i in range(len(rows)):
            # Whoever is beaten by a row left out is also beaten by the k rows that beat that one.
            if np.count_nonzero((prices[chosen] <= prices[i]) & (votes[chosen] >= votes[i])) < k:
                chosen.append(i)
        return rows.iloc[chosen]

    return keep


def best_alternatives(products: DataFrame, k: int = 3, parts: int = 64) -> DataFrame:
    """Each product's ``k`` best alternatives of the same ``kind``.

    ``products`` has a row per ``product_id`` and ``kind``, with ``price``, ``score`` and ``voted_reviews``.  A product that
    ``k`` others of its kind beat in rank, price and votes at once is no one's alternative, because whoever
    could take it could take those.  Few remain, first in each of ``parts`` of a kind and then in the kind, and
    only they are compared with all products.
    """
    products = settle(products)
    part = F.pmod(F.xxhash64("product_id"), F.lit(parts))
    offered = products.withColumn("part", part)
    offered = offered.groupBy("kind", "part").applyInPandas(_unbeaten(k), offered.schema).drop("part")
    offered = settle(offered.groupBy("kind").applyInPandas(_unbeaten(k), products.schema))
    other = offered.select(
        "kind", F.col("product_id").alias("alternative_id"), F.col("price").alias("alternative_price"),
        F.col("score").alias("alternative_score"), F.col("voted_reviews").alias("votes"),
    )
    better = (F.col("alternative_price") <= F.col("price")) & (F.col("alternative_score") > F.col("score")) & (F.col("votes") >= F.col("voted_reviews"))
    columns = ["product_id", "alternative_id", "price", "alternative_price", "score", "alternative_score"]
    order = [F.desc("alternative_score"), F.asc("alternative_price"), F.asc("alternative_id")]
    # The best of each kind first, so that products found through several kinds are told apart on few rows.
    by_kind = top_k_per_group(products.join(other, "kind").where(better), ["product_id", "kind"], order, k).select(*columns).distinct()
    ranked = top_k_per_group(by_kind, ["product_id"], order, k)
    return ranked.select("product_id", F.col("rank").cast("int").alias("rank"), *columns[1:])


def better_value_alternatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to three products of the same category path that cost no more and are rated better by as many voted reviews."""
    stars, votes = strict_int("rating"), strict_int_or_zero("total_votes")
    weight = F.when(stars.isNotNull() & (votes != 0), weighted_rating(strict_int_or_zero("helpful_votes"), votes, stars))
    reviews = current_reviews(tables.product_reviews(spark, sf_dir), ["product_id"], {"weight": weight}).where("weight is not null")
    scores = reviews.groupBy("product_id").agg(round6(F.avg("weight")).alias("score"), F.count(F.lit(1)).alias("voted_reviews"))
    catalog = current_catalog(tables.catalog_entries(spark, sf_dir), ["product_id", "brand", "price", "categories_raw"])
    paths = F.array_distinct(F.filter(category_paths_of("categories_raw"), lambda names: F.size(names) > 0))
    kinds = catalog.where("price is not null and not isnan(price)").select("product_id", "price", F.explode(paths).alias("path"))
    return best_alternatives(kinds.join(scores, "product_id").select("product_id", F.to_json("path").alias("kind"), "price", "score", "voted_reviews"))


BETTER_VALUE_ALTERNATIVES_SQL = rf"""
WITH scores AS (
  SELECT product_id, round(avg({WEIGHTED}), 6) AS score, count(*) AS votes FROM (
    SELECT product_id, coalesce({STRICT.format(c='helpful_votes')}, 0) AS h, coalesce({STRICT.format(c='total_votes')}, 0) AS t,
           {STRICT.format(c='rating')} AS r FROM {CURRENT_REVIEWS}) WHERE r IS NOT NULL AND t <> 0 GROUP BY product_id),
kinds AS (
  SELECT DISTINCT product_id, price, score, votes, regexp_extract_all(path, 'u''([^'']*)''|u"([^"]*)"') AS kind FROM (
    SELECT k.product_id, price, score, votes, unnest(regexp_extract_all(categories_raw, '\[(u''[^'']*''|u"[^"]*"|[^\[\]''"])*\]')) AS path
    FROM {CURRENT_CATALOG} k JOIN scores s ON s.product_id = k.product_id WHERE price IS NOT NULL AND NOT isnan(price))
  WHERE len(regexp_extract_all(path, 'u''([^'']*)''|u"([^"]*)"')) > 0),
pairs AS (
  SELECT DISTINCT a.product_id, b.product_id AS alternative_id, a.price, b.price AS alternative_price, a.score, b.score AS alternative_score
  FROM kinds a JOIN kinds b ON a.kind = b.kind AND b.price <= a.price AND b.score > a.score AND b.votes >= a.votes)
SELECT product_id, CAST(rank AS INTEGER) AS rank, alternative_id, price, alternative_price, score, alternative_score FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY alternative_score DESC, alternative_price, alternative_id) AS rank FROM pairs)
WHERE rank <= 3"""

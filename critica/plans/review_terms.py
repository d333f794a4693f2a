"""Words and word pairs that set some reviews apart: price complaints, praise and faults."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critica.functions.text import PRICE_KEYWORDS, any_keyword, star_rating
from critica.operators.iterate import settle
from critica.operators.latest import current_reviews
from critica.operators.ranking import top_k, top_k_per_group
from critica.operators.tasks import tasks_for
from critica.sources import tables

WORD = r"[\p{L}\p{Nd}]+"
GAP = "\u0001"  # stands for what was left out; no words are paired across it


def with_words(words: Column, use: Callable[[Column], Column]) -> Column:
    """The list that ``use`` makes of ``words``, which are worked out once, however often it names them."""
    return F.flatten(F.transform(F.array(words), use))


def successive_pairs(words: Column) -> Column:
    """Each two successive words, joined by a space, but none across a ``GAP``."""

    def pairs(words: Column) -> Column:
        following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
        # The last word has none after it; its pair is null as well.
        return F.zip_with(words, following, lambda a, b: F.when((a != GAP) & (b != GAP), F.concat_ws(" ", a, b)))

    return F.filter(with_words(words, pairs), lambda p: p.isNotNull())


def terms_without_keywords(text: str, keywords: tuple[str, ...] = PRICE_KEYWORDS) -> Column:
    """Distinct words and word pairs of a lower-cased text, without the pieces that hold a keyword."""
    piece = r"(?U)(?<!\S)\S*(?:" + "|".join(rf"\Q{k}\E" for k in keywords) + r")\S*"
    plain = F.translate(F.lower(text), GAP, "-")
    # Most texts hold no keyword, and looking for whole pieces is slow.
    holds = reduce(Column.__or__, [F.contains(plain, F.lit(k)) for k in keywords])
    marked = F.when(holds, F.regexp_replace(plain, piece, GAP)).otherwise(plain)
    words = F.regexp_extract_all(marked, F.lit(f"{WORD}|{GAP}"), 0)
    return F.array_distinct(with_words(words, lambda found: F.concat(F.filter(found, lambda w: w != GAP), successive_pairs(found))))


def likelihood_ratio(a: Column, b: Column, total_a: Column, total_b: Column) -> Column:
    """How surely a term's reviews split other than all reviews: twice the sum of O * ln(O / E) over the four counts."""
    every = total_a + total_b
    score = F.lit(0.0)
    for seen, total in ((a, total_a), (b, total_b)):
        for observed, row in ((seen, a + b), (total - seen, every - a - b)):
            expected = row.cast("double") * total / every
            score = score + F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
    return 2 * score


def complaint_terms(reviews: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` terms that go most surely with complaints.

    ``reviews`` has ``complaint`` and ``terms``.  An empty term in every review counts the reviews
    themselves, so the texts are read once.
    """
    listed = reviews.select("complaint", F.explode(F.concat("terms", F.array(F.lit("")))).alias("term"))
    counts = listed.groupBy("term").agg(
        F.count(F.when(F.col("complaint"), 1)).alias("complaints"), F.count(F.when(~F.col("complaint"), 1)).alias("others")
    )
    counts = settle(counts.where("complaints > 0 or term = ''"))
    total = counts.where("term = ''")
    all_complaints, all_others = total.select("complaints").scalar(), total.select("others").scalar()
    scored = counts.where(F.col("complaints").cast("double") * all_others > F.col("others").cast("double") * all_complaints).where("term != ''")
    score = F.round(likelihood_ratio(F.col("complaints"), F.col("others"), all_complaints, all_others), 6)
    best = top_k(scored.select("term", "complaints", "others", score.alias("score")), [F.desc("score"), F.asc("term")], k, "rank")
    return best.select(F.col("rank").cast("int").alias("rank"), "term", "complaints", "others", "score")


def price_complaint_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The hundred words and word pairs that go with price complaints, beside the known keywords."""
    deliveries = tables.product_reviews(spark, sf_dir)
    reviews = current_reviews(deliveries, ["review_text"], tasks=tasks_for(deliveries)).where("review_text is not null")
    return complaint_terms(reviews.select(any_keyword("review_text").alias("complaint"), terms_without_keywords("review_text").alias("terms")))


def pros_and_cons(reviews: DataFrame, k: int = 3, least: int = 2) -> DataFrame:
    """Each product's ``k`` phrases most typical of praise ('pro') and of criticism ('con').

    A phrase is two successive words.  Praise is a review of 4 or 5 stars, criticism one of 1 or 2.  A phrase
    leans to the side on which a greater share of all reviews uses it, and counts for a product when at least
    ``least`` of its reviews on that side do.  Phrases are ranked by these reviews times the lean.
    """
    words = F.regexp_extract_all(F.lower("review_text"), F.lit(rf"{WORD}|[.!?;,\n]"), 0)
    words = F.transform(words, lambda w: F.when(w.rlike(WORD), w).otherwise(GAP))
    judged = reviews.where("stars != 3").select("product_id", (F.col("stars") > 3).alias("praise"), F.array_distinct(successive_pairs(words)).alias("phrases"))
    # The empty phrase counts the reviews.
    phrases = judged.select("product_id", "praise", F.explode(F.concat("phrases", F.array(F.lit("")))).alias("phrase"))
    own = settle(
        phrases.groupBy("product_id", "phrase").agg(F.count(F.when(F.col("praise"), 1)).alias("praised"), F.count(F.when(~F.col("praise"), 1)).alias("faulted"))
    )
    everywhere = settle(own.groupBy("phrase").agg(F.sum("praised").alias("p"), F.sum("faulted").alias("f")))
    total = everywhere.where("phrase = ''")
    share = {side: (F.col(side) + 1) / (total.select(side).scalar() + 2) for side in ("p", "f")}
    leaning = everywhere.where("phrase != ''").select("phrase", F.log(share["p"] / share["f"]).alias("lean"))
    used = own.where(F.greatest("praised", "faulted") >= least).join(leaning, "phrase")
    used = used.withColumn("reviews", F.when(F.col("lean") > 0, F.col("praised")).otherwise(F.col("faulted"))).where(F.col("reviews") >= least)
    rows = used.where("lean != 0").select(
        "product_id", F.when(F.col("lean") > 0, "pro").otherwise("con").alias("side"), "phrase", "reviews",
        F.round(F.col("reviews") * F.abs("lean"), 6).alias("score"),
    )
    ranked = top_k_per_group(rows, ["product_id", "side"], [F.desc("score"), F.asc("phrase")], k)
    return ranked.select("product_id", "side", F.col("rank").cast("int").alias("rank"), "phrase", "reviews", "score")


def product_pros_and_cons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to three short phrases of praise and three of criticism for each product."""
    reviews = tables.product_reviews(spark, sf_dir)
    return pros_and_cons(current_reviews(reviews, ["product_id", "review_text"], {"stars": star_rating("rating")}, tasks_for(reviews)))

"""Reports that weigh reviews: suspicious ones left out, cohorts that stay, words that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from critica.functions.dates import utc_day, utc_day_number
from critica.functions.text import star_rating
from critica.operators.iterate import settle
from critica.operators.latest import current_reviews
from critica.operators.ranking import top_k_per_group
from critica.operators.tasks import tasks_for
from critica.plans.feed_sql import CURRENT_REVIEWS, DAY, STARS
from critica.plans.review_stats import burst_days
from critica.session import new_run_folder
from critica.sources import tables

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


# ---------------------------------------------------------------- suspicious reviews


def mark_suspicious(reviews: DataFrame, min_chars: int = 50) -> DataFrame:
    """Reviews with the flags ``copied``, ``burst`` and ``repeated``.

    Copied: another reviewer has a review with the same normalized text of at least ``min_chars``
    characters.  Burst: written on a day with a sudden crowd of reviews of the product.  Repeated: the same
    reviewer reviews the product again later.  ``reviews`` holds ``digest``, a hash of the normalized text (null
    if that is short), in place of the text, so only narrow rows are shuffled.
    """
    reviews = reviews.withColumn("day_number", utc_day_number("review_time"))
    writers = reviews.where("digest is not null").groupBy("digest").agg(F.min("reviewer_id").alias("a"), F.max("reviewer_id").alias("b"))
    # Saved first, so that both sides of each join come from a shuffle and Spark can split frequent keys.
    shared = settle(writers.where("a != b").select("digest", F.lit(True).alias("copied")))
    crowds = settle(burst_days(reviews).select("product_id", "day_number", F.lit(True).alias("burst")))
    latest = reviews.groupBy("reviewer_id", "product_id").agg(
        F.max(F.struct("review_time", "review_id")).alias("latest"), F.count(F.lit(1)).alias("times")
    )
    again = settle(latest.where("times > 1").select("reviewer_id", "product_id", F.col("latest.review_id").alias("latest_id")))
    return (
        reviews.join(shared, "digest", "left")
        .join(crowds, ["product_id", "day_number"], "left")
        .join(again, ["reviewer_id", "product_id"], "left")
        .select(
            "review_id",
            "reviewer_id",
            "product_id",
            "stars",
            F.coalesce("copied", F.lit(False)).alias("copied"),
            F.coalesce("burst", F.lit(False)).alias("burst"),
            F.coalesce(F.col("latest_id") != F.col("review_id"), F.lit(False)).alias("repeated"),
        )
    )


def adjusted_product_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each product's mean stars with and without suspicious reviews, which are saved with their reasons.

    The table for moderators lies below the session's shared folder, in ``suspicious_reviews``.
    """
    normalized = F.btrim(F.regexp_replace(F.lower("review_text"), r"(?U)\s+", " "), F.lit(" "))
    digest = F.when(F.char_length(normalized) >= 50, F.sha2(normalized, 256))
    columns = ["reviewer_id", "product_id", "review_time"]
    reviews = current_reviews(tables.product_reviews(spark, sf_dir), columns, {"digest": digest, "stars": star_rating("rating")})
    marked = settle(mark_suspicious(settle(reviews)))
    reasons = ("copied", "burst", "repeated")
    suspicious = F.col("copied") | F.col("burst") | F.col("repeated")
    marked.where(suspicious).drop("stars").write.parquet(new_run_folder(spark, "suspicious_reviews"))
    return marked.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.count(F.when(F.col(r), 1)).alias(r) for r in reasons],
        F.avg("stars").alias("mean_stars"),
        F.avg(F.when(~suspicious, F.col("stars"))).alias("adjusted_stars"),
    )


ADJUSTED_PRODUCT_RATINGS_SQL = rf"""
WITH cur AS (
  SELECT review_id, reviewer_id, product_id, review_time, {STARS} AS stars, {DAY} AS day,
         trim(regexp_replace(lower(review_text), '\s+', ' ', 'g')) AS norm
  FROM {CURRENT_REVIEWS}),
shared AS (SELECT norm FROM cur WHERE length(norm) >= 50 GROUP BY norm HAVING count(DISTINCT reviewer_id) > 1),
daily AS (SELECT product_id, day, count(*) AS n FROM cur GROUP BY ALL),
crowds AS (
  SELECT a.product_id, a.day FROM daily a WHERE a.n >= 10 AND a.n >= 5 * (
    SELECT coalesce(sum(b.n), 0) FROM daily b
    WHERE b.product_id = a.product_id AND b.day < a.day AND b.day >= a.day - 28) / 28.0),
marked AS (
  SELECT *, coalesce(norm IN (SELECT norm FROM shared), false) AS copied,
         (product_id, day) IN (SELECT (product_id, day) FROM crowds) AS burst,
         lead(review_id) OVER (PARTITION BY reviewer_id, product_id ORDER BY review_time, review_id) IS NOT NULL AS repeated
  FROM cur)
SELECT product_id, count(*) AS reviews, count(*) FILTER (copied) AS copied, count(*) FILTER (burst) AS burst,
       count(*) FILTER (repeated) AS repeated, avg(stars) AS mean_stars,
       avg(stars) FILTER (NOT copied AND NOT burst AND NOT repeated) AS adjusted_stars
FROM marked GROUP BY product_id"""


# ---------------------------------------------------------------- cohorts


def reviewer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many reviewers of each starting quarter write in each quarter after it, also where none do.

    Reviews shrink to one row per reviewer and quarter at once; the grid of cohorts and
    quarters is built from the totals.
    """
    day = utc_day("review_time")
    quarter = F.year(day) * 4 + F.quarter(day) - 1
    current = current_reviews(tables.product_reviews(spark, sf_dir), ["reviewer_id", "review_time"])
    active = current.select("reviewer_id", quarter.alias("quarter")).distinct()
    first = F.min("quarter").over(Window.partitionBy("reviewer_id"))  # at most one row per quarter
    counts = settle(active.withColumn("start", first).groupBy("start", "quarter").agg(F.count(F.lit(1)).alias("active")))
    last = counts.select(F.max("quarter")).scalar()
    cohorts = counts.where("start = quarter").select("start", F.col("active").alias("cohort_size"))
    grid = cohorts.withColumn("quarter", F.explode(F.sequence("start", last)))
    seen = F.coalesce("active", F.lit(0).cast("long"))
    return grid.join(counts, ["start", "quarter"], "left").select(
        F.make_date(F.floor(F.col("start") / 4).cast("int"), F.col("start") % 4 * 3 + 1, F.lit(1)).alias("cohort"),
        (F.col("quarter") - F.col("start")).cast("int").alias("quarters_since"),
        "cohort_size",
        seen.alias("active"),
        (seen / F.col("cohort_size")).alias("retention"),
    )


REVIEWER_COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT reviewer_id, CAST(date_trunc('quarter', {DAY}) AS DATE) AS q FROM {CURRENT_REVIEWS}),
starts AS (SELECT reviewer_id, min(q) AS cohort FROM active GROUP BY reviewer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM starts GROUP BY cohort),
quarters AS (SELECT CAST(unnest(generate_series((SELECT min(q) FROM active), (SELECT max(q) FROM active), INTERVAL 3 MONTH)) AS DATE) AS q)
SELECT s.cohort, CAST(date_diff('quarter', s.cohort, g.q) AS INTEGER) AS quarters_since, s.cohort_size,
       count(a.reviewer_id) AS active, count(a.reviewer_id) / s.cohort_size AS retention
FROM sizes s JOIN quarters g ON g.q >= s.cohort
LEFT JOIN (active a JOIN starts b ON a.reviewer_id = b.reviewer_id) ON b.cohort = s.cohort AND a.q = g.q
GROUP BY s.cohort, g.q, s.cohort_size"""


# ---------------------------------------------------------------- distinctive words


def distinctive_words(reviews: DataFrame, k: int = 10, min_chars: int = 3, slices: int = 32) -> DataFrame:
    """Each product's ``k`` words with the most reviews, weighted by how few products use them.

    A word's products are counted in ``slices`` by product, and meet the counts slice by
    slice, so a word that every product uses is spread over that many tasks.
    """
    found = F.array_distinct(F.regexp_extract_all(F.lower("review_text"), F.lit(WORD_PATTERN), 0))
    words = reviews.select("product_id", F.explode(F.filter(found, lambda w: F.char_length(w) >= min_chars)).alias("word"))
    counts = settle(
        words.groupBy("product_id", "word").agg(F.count(F.lit(1)).alias("reviews"))
        .withColumn("slice", F.pmod(F.xxhash64("product_id"), F.lit(slices)))
    )
    spread = counts.groupBy("word", "slice").agg(F.count(F.lit(1)).alias("n"))
    spread = settle(spread.select("word", "slice", F.sum("n").over(Window.partitionBy("word")).alias("spread")))
    products = reviews.select(F.count_distinct("product_id")).scalar()
    score = F.round(F.col("reviews") * F.log(products / F.col("spread")), 6)
    scored = counts.join(spread, ["word", "slice"]).select("product_id", "word", "reviews", score.alias("score")).where("score > 0")
    ranked = top_k_per_group(scored, ["product_id"], [F.desc("score"), F.asc("word")], k)
    return ranked.select("product_id", F.col("rank").cast("int").alias("rank"), "word", "reviews", "score")


def product_distinctive_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten words that set each product's reviews apart from those of other products."""
    reviews = tables.product_reviews(spark, sf_dir)
    return distinctive_words(current_reviews(reviews, ["product_id", "review_text"], tasks=tasks_for(reviews)))


PRODUCT_DISTINCTIVE_WORDS_SQL = rf"""
WITH cur AS (SELECT product_id, list_distinct(regexp_extract_all(lower(review_text), '[\p{{L}}\p{{Nd}}]+')) AS words FROM {CURRENT_REVIEWS}),
pairs AS (
  SELECT product_id, word, count(*) AS reviews FROM (SELECT product_id, unnest(words) AS word FROM cur)
  WHERE length(word) >= 3 GROUP BY ALL),
spread AS (SELECT word, count(*) AS spread FROM pairs GROUP BY word),
scored AS (
  SELECT product_id, word, reviews, round(reviews * ln((SELECT count(DISTINCT product_id) FROM cur) / spread), 6) AS score
  FROM pairs JOIN spread USING (word))
SELECT product_id, CAST(rank AS INTEGER) AS rank, word, reviews, score FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, word) AS rank FROM scored WHERE score > 0)
WHERE rank <= 10"""

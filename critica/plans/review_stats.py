"""Review-level analytics over the typed review feed.

Every query starts from the current reviews (each review's latest delivery),
pruned to the columns it needs before the de-duplicating shuffle.  Grouped
results aggregate partially before their shuffle, so a product or reviewer
that holds a large share of the rows does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from critica.functions.dates import epoch_seconds, timestamp_month, utc_day, utc_day_number, utc_month
from critica.functions.scoring import nan_to_null, weighted_rating
from critica.functions.text import (
    PRICE_KEYWORDS,
    code_points,
    digits_count,
    is_blank,
    keyword_hits,
    keyword_present,
    star_rating,
    strict_int,
    strict_int_or_zero,
)
from critica.operators.latest import current_reviews
from critica.operators.ranking import top_k_per_group
from critica.operators.sequence import bucketed_scan
from critica.session import new_run_folder
from critica.sources import tables


def _current(spark: SparkSession, sf_dir: str, *columns: str, **computed: Column) -> DataFrame:
    return current_reviews(tables.product_reviews(spark, sf_dir), list(columns), computed)


# ---------------------------------------------------------------- per review


def weighted_ratings(current: DataFrame) -> DataFrame:
    """Helpfulness-weighted rating of each review with a strict-integer rating."""
    r = strict_int("rating")
    w = weighted_rating(strict_int_or_zero("helpful_votes"), strict_int_or_zero("total_votes"), r)
    return current.where(r.isNotNull()).select("review_id", "product_id", nan_to_null(w).alias("weighted_rating"))


def review_weighted_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each current review's helpfulness-weighted rating (NaN shown as null)."""
    return weighted_ratings(_current(spark, sf_dir, "product_id", "helpful_votes", "total_votes", "rating"))


def review_keyword_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many of the six price keywords each current review contains."""
    return _current(spark, sf_dir, "product_id", keyword_hits=keyword_hits("review_text").cast("int"))


# ---------------------------------------------------------------- volumes


def review_volume_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current reviews and distinct products per UTC day of writing."""
    cur = _current(spark, sf_dir, "product_id", "review_time")
    return cur.groupBy(utc_day("review_time").alias("day")).agg(
        F.count(F.lit(1)).alias("review_count"), F.count_distinct("product_id").alias("product_count")
    )


def monthly_product_review_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each product's reviews, rated reviews and mean stars per UTC month."""
    cur = _current(spark, sf_dir, "product_id", "review_time", "rating")
    stars = star_rating("rating")
    return cur.groupBy("product_id", utc_month("review_time").alias("month")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count(stars).alias("rated_count"),
        F.avg(stars).alias("mean_stars"),
    )


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deliveries, late deliveries (over two days) and the worst delay per arrival month."""
    deliveries = tables.product_reviews(spark, sf_dir).select("ingested_at", "review_time")
    delay = epoch_seconds("ingested_at") - F.col("review_time")
    return deliveries.groupBy(timestamp_month("ingested_at").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(delay > 172800, 1)).alias("late_deliveries"),
        F.floor(F.max(delay) / 86400).cast("bigint").alias("max_delay_days"),
    )


# ---------------------------------------------------------------- products


def product_rating_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product: reviews, reviews per star, mean stars and vote totals."""
    cur = _current(spark, sf_dir, "product_id", "rating", "helpful_votes", "total_votes")
    stars = star_rating("rating")
    return cur.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        *[F.count(F.when(stars == s, 1)).alias(f"stars_{s}") for s in range(1, 6)],
        F.avg(stars).alias("mean_stars"),
        F.sum(digits_count("helpful_votes")).alias("helpful_votes"),
        F.sum(digits_count("total_votes")).alias("total_votes"),
    )


def product_helpfulness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product: vote totals, voted reviews and the helpful share of votes."""
    cur = _current(spark, sf_dir, "product_id", "helpful_votes", "total_votes")
    agg = cur.groupBy("product_id").agg(
        F.sum(digits_count("helpful_votes")).alias("helpful_votes"),
        F.sum(digits_count("total_votes")).alias("total_votes"),
        F.count(F.when(digits_count("total_votes") > 0, 1)).alias("voted_reviews"),
    )
    return agg.withColumn(
        "helpful_share",
        F.when(F.col("total_votes") != 0, F.col("helpful_votes") / F.col("total_votes")),
    )


def most_helpful_review_per_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each product's review with the most helpful votes (then most votes, least id)."""
    cur = _current(spark, sf_dir, "product_id", "helpful_votes", "total_votes")
    votes = cur.select(
        "product_id",
        "review_id",
        digits_count("helpful_votes").alias("helpful_votes"),
        digits_count("total_votes").alias("total_votes"),
    ).where(F.col("helpful_votes") >= 1)
    best = top_k_per_group(
        votes,
        ["product_id"],
        [F.col("helpful_votes").desc(), F.col("total_votes").desc(), F.col("review_id").asc()],
        1,
    )
    return best.select("product_id", "review_id", "helpful_votes", "total_votes")


def first_reviews_per_product(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Each product's first three reviews by writing time, then review id."""
    cur = _current(spark, sf_dir, "product_id", "reviewer_id", "rating", "review_time")
    ranked = top_k_per_group(cur, ["product_id"], [F.col("review_time").asc(), F.col("review_id").asc()], k, "position")
    return ranked.select(
        "product_id",
        F.col("position").cast("int").alias("position"),
        "review_id",
        "reviewer_id",
        star_rating("rating").alias("stars"),
        F.timestamp_seconds("review_time").alias("review_time"),
    )


def product_running_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each rated review with its product's running count and mean of stars.

    The running figures come from a bucketed scan: per product and UTC day,
    totals are folded over the (few) days before, and rows add their own
    running figures within the day, so a product with a large share of reviews
    is spread over many tasks instead of one.
    """
    cur = _current(spark, sf_dir, "product_id", "rating", "review_time")
    rated = cur.select(
        "review_id", "product_id", "review_time", star_rating("rating").alias("stars")
    ).where(F.col("stars").isNotNull())
    scanned = bucketed_scan(
        rated.withColumn("_day", utc_day_number("review_time")),
        key=["product_id"],
        bucket="_day",
        order=["review_time", "review_id"],
        lag_cols=["stars"],
        sum_cols=["stars"],
    )
    return scanned.select(
        "review_id",
        "product_id",
        "stars",
        F.col("running_count").cast("bigint").alias("running_count"),
        (F.col("running_sum_stars") / F.col("running_count")).alias("running_mean"),
        F.col("prev_stars").cast("int").alias("previous_stars"),
    )


def burst_days(reviews: DataFrame, min_reviews: int = 10, factor: float = 5.0) -> DataFrame:
    """Product-days (``day_number``) whose reviews reach 10 and 5x the mean of the 28 days before.

    Reviews are first counted per product and day; the trailing window then
    runs over that small table (one row per product-day).
    """
    daily = reviews.groupBy("product_id", "day_number").agg(F.count(F.lit(1)).alias("review_count"))
    w = Window.partitionBy("product_id").orderBy("day_number").rangeBetween(-28, -1)
    trailing = daily.withColumn("trailing_mean", F.coalesce(F.sum("review_count").over(w), F.lit(0)) / 28.0)
    return trailing.where(
        (F.col("review_count") >= min_reviews) & (F.col("review_count") >= factor * F.col("trailing_mean"))
    )


def review_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product-days with a sudden crowd of reviews, compared with the four weeks before."""
    cur = _current(spark, sf_dir, "product_id", "review_time")
    return burst_days(cur.withColumn("day_number", utc_day_number("review_time"))).select(
        "product_id",
        F.date_from_unix_date(F.col("day_number").cast("int")).alias("day"),
        "review_count",
        "trailing_mean",
    )


# ---------------------------------------------------------------- reviewers


def reviewer_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per reviewer: reviews, distinct products, first and last review, mean stars."""
    cur = _current(spark, sf_dir, "reviewer_id", "product_id", "review_time", "rating")
    return cur.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.timestamp_seconds(F.min("review_time")).alias("first_review"),
        F.timestamp_seconds(F.max("review_time")).alias("last_review"),
        F.avg(star_rating("rating")).alias("mean_stars"),
    )


def top_reviewers(spark: SparkSession, sf_dir: str, k: int = 100) -> DataFrame:
    """The hundred reviewers with the most current reviews."""
    cur = _current(spark, sf_dir, "reviewer_id", "helpful_votes")
    per_reviewer = cur.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum(digits_count("helpful_votes")).alias("helpful_votes")
    )
    best = per_reviewer.orderBy(F.col("review_count").desc(), F.col("reviewer_id").asc()).limit(k)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("review_count").desc(), F.col("reviewer_id").asc()))
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "reviewer_id", "review_count", "helpful_votes")


def repeat_reviewer_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reviewer and product pairs with two or more current reviews."""
    cur = _current(spark, sf_dir, "reviewer_id", "product_id", "review_time")
    return (
        cur.groupBy("reviewer_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.timestamp_seconds(F.min("review_time")).alias("first_review"),
            F.timestamp_seconds(F.max("review_time")).alias("last_review"),
        )
        .where(F.col("reviews") >= 2)
    )


def reviewer_review_sessions(spark: SparkSession, sf_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each reviewer's sessions: runs of reviews at most 30 minutes apart.

    Two bucketed scans (per reviewer and UTC day) find, for every review, the
    previous review's time and then the start of its session, so a prolific
    reviewer is spread over many tasks.
    """
    cur = _current(spark, sf_dir, "reviewer_id", "product_id", "review_time").withColumn(
        "_day", utc_day_number("review_time")
    )
    order = ["review_time", "review_id"]
    with_prev = bucketed_scan(cur, ["reviewer_id"], "_day", order, lag_cols=["review_time"])
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("prev_review_time").isNull() | (F.col("review_time") - F.col("prev_review_time") > gap_seconds),
            F.col("review_time"),
        ),
    ).drop("prev_review_time")
    with_session = bucketed_scan(starts, ["reviewer_id"], "_day", order, max_cols=["_start"])
    return with_session.groupBy("reviewer_id", F.col("running_max__start").alias("start")).agg(
        F.timestamp_seconds(F.min("review_time")).alias("session_start"),
        F.timestamp_seconds(F.max("review_time")).alias("session_end"),
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("product_id").alias("products"),
    ).drop("start")


# ---------------------------------------------------------------- texts


def repeated_review_texts(spark: SparkSession, sf_dir: str, min_chars: int = 50) -> DataFrame:
    """Normalized review texts (50+ characters) used by two or more reviewers.

    Texts are compared by a 256-bit hash, taken before anything is shuffled.  The
    repeated ones are saved, and each gets its text back from one of its deliveries.
    """
    normalized = F.btrim(F.regexp_replace(F.lower("review_text"), r"(?U)\s+", " "), F.lit(" "))
    digest = F.when(F.char_length(normalized) >= min_chars, F.sha2(normalized, 256))
    cur = _current(spark, sf_dir, "reviewer_id", "product_id", digest=digest).where(F.col("digest").isNotNull())
    counts = (
        cur.groupBy("digest")
        .agg(
            F.min("review_id").alias("review_id"),
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("reviewer_id").alias("reviewers"),
            F.count_distinct("product_id").alias("products"),
        )
        .where(F.col("reviewers") >= 2)
    )
    # The size of a saved table is known, so Spark broadcasts it when it is small.
    saved = new_run_folder(spark, "repeated_review_texts")
    counts.write.parquet(saved)
    texts = tables.product_reviews(spark, sf_dir).select("review_id", digest.alias("digest"), normalized.alias("normalized_text"))
    return (
        texts.join(spark.read.parquet(saved), ["review_id", "digest"])
        .dropDuplicates(["digest"])
        .select("normalized_text", "reviews", "reviewers", "products")
    )


def review_length_by_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per star value: reviews, empty reviews, mean and greatest length in code points."""
    cur = _current(
        spark, sf_dir, stars=star_rating("rating"), blank=is_blank("review_text"), length=code_points("review_text")
    )
    return cur.where(F.col("stars").isNotNull()).groupBy("stars").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("blank"), 1)).alias("empty_reviews"),
        F.avg("length").alias("mean_chars"),
        F.max("length").cast("int").alias("max_chars"),
    )


WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def top_words_by_rating(spark: SparkSession, sf_dir: str, k: int = 20, min_length: int = 3) -> DataFrame:
    """The twenty words found in the most reviews for each star rating.

    Words are counted once per review; partial counts per (stars, word) are
    combined before the shuffle, and ranking keeps at most k rows per star on
    each side of it.
    """
    cur = _current(spark, sf_dir, "rating", "review_text")
    words = F.array_distinct(
        F.filter(
            F.regexp_extract_all(F.lower("review_text"), F.lit(WORD_PATTERN), 0),
            lambda w: F.char_length(w) >= min_length,
        )
    )
    per_review = cur.select(star_rating("rating").alias("stars"), F.explode(words).alias("word")).where(
        F.col("stars").isNotNull()
    )
    counts = per_review.groupBy("stars", "word").agg(F.count(F.lit(1)).alias("reviews"))
    ranked = top_k_per_group(counts, ["stars"], [F.col("reviews").desc(), F.col("word").asc()], k)
    return ranked.select("stars", F.col("rank").cast("int").alias("rank"), "word", "reviews")


# ---------------------------------------------------------------- keywords


def keyword_mentions_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reviews mentioning each price keyword, and all reviews, per UTC month."""
    lowered = F.lower("review_text")
    mentions = {f"has_{i}": keyword_present(lowered, k) for i, k in enumerate(PRICE_KEYWORDS)}
    cur = _current(spark, sf_dir, "review_time", **mentions)
    monthly = cur.groupBy(utc_month("review_time").alias("month")).agg(
        F.count(F.lit(1)).alias("month_reviews"),
        *[F.count(F.when(F.col(f"has_{i}"), 1)).alias(f"k{i}") for i in range(len(PRICE_KEYWORDS))],
    )
    stacked = ", ".join(f"'{k}', k{i}" for i, k in enumerate(PRICE_KEYWORDS))
    return monthly.select(
        "month",
        F.expr(f"stack({len(PRICE_KEYWORDS)}, {stacked}) AS (keyword, mention_reviews)"),
        "month_reviews",
    ).select("month", "keyword", F.col("mention_reviews").cast("bigint"), "month_reviews")


def keyword_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reviews containing both keywords of each pair, from one pass and one tiny aggregate."""
    lowered = F.lower("review_text")
    words = sorted(PRICE_KEYWORDS)
    pairs = [(a, b) for i, a in enumerate(words) for b in words[i + 1 :]]
    mentions = {f"has_{j}": F.coalesce(keyword_present(lowered, k), F.lit(False)) for j, k in enumerate(words)}
    flags = _current(spark, sf_dir, **mentions)
    index = {k: j for j, k in enumerate(words)}
    counts = flags.agg(
        *[
            F.count(F.when(F.col(f"has_{index[a]}") & F.col(f"has_{index[b]}"), 1)).alias(f"p{n}")
            for n, (a, b) in enumerate(pairs)
        ]
    )
    stacked = ", ".join(f"'{a}', '{b}', p{n}" for n, (a, b) in enumerate(pairs))
    return (
        counts.select(F.expr(f"stack({len(pairs)}, {stacked}) AS (keyword_a, keyword_b, reviews)"))
        .select("keyword_a", "keyword_b", F.col("reviews").cast("bigint"))
        .where(F.col("reviews") > 0)
    )

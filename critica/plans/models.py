"""Learned models over review texts, built with Spark ML pipelines.

Features are hashed term frequencies (no vocabulary gathered on the driver)
weighted by IDF; fitting and scoring run on the executors.  Reviews whose
``review_id`` is a multiple of five are held out and scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    NGram,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critica.functions.text import DIGITS_PATTERN, is_blank, star_rating
from critica.operators.best_matches import best_matches
from critica.operators.iterate import settle
from critica.operators.latest import current_reviews
from critica.operators.ranking import top_k_per_group
from critica.operators.sequence import global_row_numbers
from critica.sources import tables

HOLD_OUT = 5
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def _held_out():
    return F.col("review_id") % HOLD_OUT == 0


def _text_features(input_col: str, buckets: int = 1 << 16, pair_buckets: int | None = None) -> list:
    """Stages turning a text column into ``features``: words and word pairs, hashed, IDF-weighted."""
    return [
        RegexTokenizer(inputCol=input_col, outputCol="_words", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        HashingTF(inputCol="_words", outputCol="_tf_words", numFeatures=buckets),
        HashingTF(inputCol="_pairs", outputCol="_tf_pairs", numFeatures=pair_buckets or buckets),
        VectorAssembler(inputCols=["_tf_words", "_tf_pairs"], outputCol="_tf"),
        IDF(inputCol="_tf", outputCol="text_features"),
    ]


SENTIMENT_LABELS = ("negative", "neutral", "positive")


def rating_sentiment_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict negative, neutral or positive from review text, trained on star ratings.

    The rating is only the training label; features come from the text and
    the headline.  A multinomial logistic regression is fitted on the kept
    reviews and scores every held-out one.
    """
    cur = current_reviews(tables.product_reviews(spark, sf_dir), ["rating", "summary", "review_text"])
    stars = star_rating("rating")
    label = F.when(stars <= 2, 0.0).when(stars == 3, 1.0).otherwise(2.0)
    data = cur.where(stars.isNotNull() & ~is_blank("review_text")).select(
        "review_id",
        label.alias("label"),
        F.concat_ws(" ", F.coalesce("summary", F.lit("")), "review_text").alias("text"),
    )
    stages = _text_features("text") + [
        LogisticRegression(featuresCol="text_features", labelCol="label", maxIter=60, regParam=0.002, family="multinomial")
    ]
    model = Pipeline(stages=stages).fit(data.where(~_held_out()))
    names = F.array(*[F.lit(n) for n in SENTIMENT_LABELS])
    return model.transform(data.where(_held_out())).select(
        "review_id", F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted")
    )


RATING_WORDS = {"one": 1, "two": 2, "three": 3, "four": 4, "five": 5}


def rating_level(c: str):
    """A lenient star level 0..5 from rating text (' 5', '5.0', 'five'); 0 when unreadable."""
    text = F.lower(F.btrim(F.col(c)))
    number = text.try_cast("double")
    for word, value in RATING_WORDS.items():
        number = F.when(text == word, F.lit(float(value))).otherwise(number)
    level = F.round(F.coalesce(number, F.lit(0.0)))
    return F.when((level >= 1) & (level <= 5), level).otherwise(F.lit(0.0))


def helpfulness_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the share of voters who find a review helpful from its rating.

    Quality is judged by absolute error, whose best constant is a median, so
    the model learns the median helpful share of each star level (read
    leniently from the rating text: ' 5', '5.0' and 'five' all count as 5).  The
    learned table has at most six rows and is broadcast to the scoring side;
    a level unseen in training falls back to the overall median.  A linear
    model over hashed text features did not beat the constant predictor on
    this measure, so the text is not used.  Votes are only the target.
    """
    cur = current_reviews(tables.product_reviews(spark, sf_dir), ["rating", "helpful_votes", "total_votes"])
    h, t = F.col("helpful_votes"), F.col("total_votes")
    voted = cur.where(h.rlike(DIGITS_PATTERN) & t.rlike(DIGITS_PATTERN))
    voted = voted.withColumns({"h": h.cast("double"), "t": t.cast("double")}).where(
        (F.col("t") >= 1) & (F.col("h") <= F.col("t"))
    )
    data = voted.select("review_id", (F.col("h") / F.col("t")).alias("share"), rating_level("rating").alias("level"))
    train = data.where(~_held_out())
    medians = train.groupBy("level").agg(F.percentile_approx("share", 0.5, 10000).alias("level_median"))
    overall = train.select(F.percentile_approx("share", 0.5, 10000)).scalar()
    scored = data.where(_held_out()).join(F.broadcast(medians), "level", "left")
    return scored.select("review_id", F.coalesce("level_median", overall).alias("predicted_share"))


def review_topic_clusters(spark: SparkSession, sf_dir: str, topics: int = 8, buckets: int = 1 << 15) -> DataFrame:
    """Topics of review texts (LDA), each review's main topic and its product's.

    Words are hashed into ``buckets``, so every word counts and no vocabulary is
    gathered.  A review without a word (stop words aside) has no topic.  A
    product's main topic is the one most of its reviews carry (ties to the lower
    number), and a topic is described by five words that are frequent in it and
    rare elsewhere.
    """
    cur = current_reviews(tables.product_reviews(spark, sf_dir), ["product_id", "review_text"])
    words = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="_words", pattern=TOKEN_PATTERN, gaps=False),
            StopWordsRemover(inputCol="_words", outputCol="terms"),
            HashingTF(inputCol="terms", outputCol="features", numFeatures=buckets),
        ]
    )
    texts = cur.select("review_id", "product_id", F.coalesce("review_text", F.lit("")).alias("text"))
    data = words.fit(texts).transform(texts).select("review_id", "product_id", "terms", "features").transform(settle)
    worded = data.where(F.size("terms") > 0)
    if worded.isEmpty():
        scored = data.select("*", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("topic_weight"))
    else:
        lda = LDA(k=topics, maxIter=20, optimizer="online", seed=7, topicDistributionCol="mix").fit(worded)
        mix = vector_to_array("mix")
        has_words = F.size("terms") > 0
        scored = lda.transform(data).select(
            "review_id",
            "product_id",
            "terms",
            F.when(has_words, F.array_position(mix, F.array_max(mix)) - 1).cast("int").alias("topic"),
            F.when(has_words, F.array_max(mix)).alias("topic_weight"),
        )
    scored = scored.transform(settle)

    votes = scored.where(F.col("topic").isNotNull()).groupBy("product_id", "topic").agg(F.count(F.lit(1)).alias("n"))
    main = top_k_per_group(votes, ["product_id"], [F.col("n").desc(), F.col("topic")], 1)
    main = main.select("product_id", F.col("topic").alias("product_topic"))
    described = topic_terms(scored)
    return (
        scored.join(main, "product_id", "left")
        .join(F.broadcast(described), "topic", "left")
        .select("review_id", "product_id", "topic", "topic_weight", "topic_terms", "product_topic")
    )


def topic_terms(scored: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words that most mark each topic: frequent in its reviews and rare in others."""
    uses = scored.where(F.col("topic").isNotNull()).select("topic", F.explode(F.array_distinct("terms")).alias("term"))
    counts = uses.groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("term").agg(F.sum("n").alias("total"))
    weighed = counts.join(totals, "term").withColumn("weight", F.col("n") * F.col("n") / F.col("total"))
    best = top_k_per_group(weighed, ["topic"], [F.col("weight").desc(), F.col("term")], k)
    ranked = F.array_sort(F.collect_list(F.struct("rank", "term")))
    return best.groupBy("topic").agg(F.transform(ranked, lambda r: r["term"]).alias("topic_terms"))


def _best_predicted(model: ALSModel, matrix: DataFrame, k: int) -> DataFrame:
    """``user``, ``item`` and ``predicted``: of all rated products, some that hold each user's ``k`` best unreviewed ones."""
    reviewed = matrix.groupBy("user").agg(F.collect_list("item").alias("skip"))
    users = model.userFactors.join(reviewed, F.col("id") == F.col("user")).select(F.col("id").alias("row"), F.col("features").alias("factors"), "skip")
    items = model.itemFactors.toDF("column", "factors")
    return best_matches(users, items, k).toDF("user", "item", "predicted")


def _most_popular(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Like ``_best_predicted`` without a prediction: the first n + ``k`` of ``items`` for a user of n reviewed products."""
    places = global_row_numbers(items, ["item"], "place").select("place", "item")
    offered = users.select("user", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("reviewed") + k - 1)).alias("place"))
    return offered.join(places, "place").select("user", "item", F.lit(None).cast("float").alias("predicted"))


def recommend(reviews: DataFrame, k: int = 10) -> DataFrame:
    """``k`` products per reviewer that they have not reviewed, the best predicted first.

    ``reviews`` holds ``reviewer_id``, ``product_id`` and ``stars`` (null if unreadable).
    A factorization of the ratings scores every reviewer against every rated product.
    What it cannot score follows by popularity: products without a rating, where a
    reviewer has fewer than ``k`` others left, and all products for reviewers without one.
    """
    pairs = (
        reviews.where(F.col("reviewer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("reviewer_id", "product_id")
        .agg(F.avg("stars").cast("float").alias("stars"))
    )
    popular = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("reviewers"), F.count("stars").alias("ratings"))
    items = global_row_numbers(popular, [F.col("reviewers").desc(), "product_id"], "item").select("product_id", "item", "ratings")
    activity = pairs.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("reviewed"), F.count("stars").alias("ratings"))
    users = global_row_numbers(activity, ["reviewer_id"], "user")
    # Numbers must stay the same in every later step, so the numbered pairs and ids are saved.
    items, users = items.transform(settle), users.transform(settle)
    matrix = (
        pairs.join(users.select("reviewer_id", "user"), "reviewer_id")
        .join(items.select("product_id", "item"), "product_id")
        .select("user", "item", "stars")
        .transform(settle)
    )

    raters, rated_items = users.where("ratings > 0"), items.where("ratings > 0").count()
    offered = _most_popular(users.where("ratings = 0"), items, k)
    predicted = None
    if rated_items:
        als = ALS(userCol="user", itemCol="item", ratingCol="stars", rank=16, maxIter=10, regParam=0.1, seed=11)
        model = als.fit(matrix.where(F.col("stars").isNotNull()))
        short = raters.where(F.col("reviewed") + k > rated_items)
        offered = offered.union(_most_popular(short, items.where("ratings = 0"), k))
        predicted = _best_predicted(model, matrix, k)
    unseen = offered.join(matrix.select("user", "item"), ["user", "item"], "left_anti")
    scored = (unseen.union(predicted) if predicted else unseen).withColumn("predicted", F.col("predicted").cast("double"))
    best = top_k_per_group(scored, ["user"], [F.col("predicted").desc_nulls_last(), F.col("item")], k)
    return best.join(users, "user").join(items, "item").select(
        "reviewer_id", "rank", "product_id", F.col("predicted").alias("predicted_stars")
    )


def product_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten products per reviewer that they have not reviewed, learned from all ratings."""
    cur = current_reviews(tables.product_reviews(spark, sf_dir), ["reviewer_id", "product_id", "rating"])
    return recommend(cur.select("reviewer_id", "product_id", star_rating("rating").alias("stars")))

"""Jobs over the stage files exchanged between the batch steps.

Stage lines mix several record kinds in one folder; the kind is told by the
number of fields.  These queries split them into typed records, join product
scores to categories, and produce the category and keyword reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critica.functions.text import (
    METRIC_NOISE,
    compact_label,
    display_label,
    printed_number,
)
from critica.operators.iterate import settle
from critica.operators.ranking import running_top_k, top_k, top_k_per_group
from critica.session import new_run_folder
from critica.sources import dumps, sinks, tables

RATING_JOIN = "stage/rating_join"
MENTION_JOIN = "stage/mention_join"
CATEGORY_SCORES = "stage/category_scores"


def _stage(staged: DataFrame, *dirs: str) -> DataFrame:
    return staged.where(F.col("stage_dir").isin(*dirs))


def split_feed(staged: DataFrame) -> DataFrame:
    """Typed records of every stage line, by folder and field count.

    Metric lines have 2 fields; product category lines 3 or more, one record
    per category field; category score lines exactly 4 (score folder only).
    """
    joins = _stage(staged, RATING_JOIN, MENTION_JOIN)
    metrics = dumps.staged_metrics(joins).select(
        "line_id",
        "stage_dir",
        F.lit("metric").alias("kind"),
        "product_id",
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("category"),
        "value_text",
    )
    categories = dumps.staged_categories(joins).select(
        "line_id",
        "stage_dir",
        F.lit("category").alias("kind"),
        "product_id",
        "title",
        "category",
        F.lit(None).cast("string").alias("value_text"),
    )
    scores = dumps.staged_category_scores(_stage(staged, CATEGORY_SCORES)).select(
        "line_id",
        "stage_dir",
        F.lit("category_score").alias("kind"),
        "product_id",
        "title",
        "category",
        "value_text",
    )
    return metrics.unionByName(categories).unionByName(scores)


def split_staged_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the mixed stage files into metrics, product categories and category scores."""
    return split_feed(tables.staged_lines(spark, sf_dir))


# ---------------------------------------------------------------- score join


def join_scores_to_categories(staged: DataFrame) -> DataFrame:
    """One row per category entry of each product that also has a score.

    A product's greatest title and greatest score text are found in one
    aggregation (partial aggregates before the shuffle), then joined back to
    the category entries.
    """
    lines = _stage(staged, RATING_JOIN)
    metrics = dumps.staged_metrics(lines)
    entries = dumps.staged_categories(lines)
    per_product = (
        metrics.select("product_id", F.lit(None).cast("string").alias("title"), "value_text")
        .unionByName(entries.select("product_id", "title", F.lit(None).cast("string").alias("value_text")))
        .groupBy("product_id")
        .agg(F.max("title").alias("title"), F.max("value_text").alias("score_text"))
        .where(F.col("title").isNotNull() & F.col("score_text").isNotNull())
    )
    return entries.select("product_id", "category").join(per_product, "product_id").select(
        "category", "title", "product_id", "score_text"
    )


def category_score_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join staged scores with staged categories; writes ``category|||<TAB>title|||id|||score``."""
    result = join_scores_to_categories(tables.staged_lines(spark, sf_dir)).transform(settle)
    sinks.write_stage(
        result,
        new_run_folder(spark, "category_score_join"),
        "category",
        ["title", "product_id", "score_text"],
    )
    return result


# ---------------------------------------------------------------- category reports


def score_candidates(staged: DataFrame) -> DataFrame:
    """Distinct cleaned (category, product_id, title, score) from the score folder."""
    rows = dumps.staged_category_scores(_stage(staged, CATEGORY_SCORES), strip_tabs=False)
    score = printed_number(F.col("value_text"), METRIC_NOISE)
    return (
        rows.select(
            "category",
            compact_label("product_id").alias("product_id"),
            compact_label("title").alias("title"),
            score.alias("score"),
        )
        .where(F.col("score").isNotNull() & ~F.isnan("score") & (F.col("score") != -1))
        .dropDuplicates(["category", "product_id", "title", "score"])
    )


def score_order() -> list:
    return [F.col("score").desc(), F.col("product_id").asc(), F.col("title").asc()]


def category_top_five(staged: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k_per_group(score_candidates(staged), ["category"], score_order(), k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id", "title", "score")


def category_top_five_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five best-scored products per category; writes ``category<TAB>,id,title,score`` lines."""
    result = category_top_five(tables.staged_lines(spark, sf_dir)).transform(settle)
    sinks.write_report(
        result,
        new_run_folder(spark, "category_top_five_report"),
        "category",
        ["product_id", "title", "score"],
        ["category", "rank"],
        single_file=False,
    )
    return result


def category_running_top_five(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Each category's top five drawn from it and every category sorted before it.

    This is what the sort job computes when one reducer sees all categories in
    order and never clears its buffer.
    """
    candidates = score_candidates(tables.staged_lines(spark, sf_dir))
    ranked = running_top_k(candidates, "category", score_order(), k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id", "title", "score")


# ---------------------------------------------------------------- keyword report


def expensive_items(staged: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the greatest staged mention count that have a title."""
    lines = _stage(staged, MENTION_JOIN)
    metrics = (
        dumps.staged_metrics(lines)
        .select("product_id", printed_number(F.col("value_text"), ("'", "\t", "&quot")).alias("mentions"))
        .where(F.col("mentions").isNotNull() & ~F.isnan("mentions") & (F.col("mentions") != -1))
        .groupBy("product_id")
        .agg(F.max("mentions").alias("mentions"))
    )
    titles = (
        dumps.staged_categories(lines, exact_width=3)
        .select("product_id", display_label("title").alias("title"))
        .groupBy("product_id")
        .agg(F.max("title").alias("title"))
    )
    joined = metrics.join(titles, "product_id").select("product_id", "title", "mentions")
    return top_k(joined, [F.col("mentions").desc(), F.col("product_id").asc()], k)


def expensive_items_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top ten staged mention counts with titles; writes ``id<TAB>,title,count`` lines."""
    result = expensive_items(tables.staged_lines(spark, sf_dir)).transform(settle)
    sinks.write_report(
        result,
        new_run_folder(spark, "expensive_items_report"),
        "product_id",
        ["title", "mentions"],
        [F.col("mentions").desc(), F.col("product_id").asc()],
    )
    return result


_STAGE_FIELDS_SQL = """
SELECT line_id, stage_dir, list_transform(regexp_extract_all(line, '[^|]+'),
                                          lambda x: regexp_replace(x, '^\\t', '')) AS f
FROM staged_lines
"""

SPLIT_STAGED_FEED_SQL = f"""
SELECT line_id, stage_dir, 'metric' AS kind, f[1] AS product_id, NULL::VARCHAR AS title,
       NULL::VARCHAR AS category, f[2] AS value_text
FROM ({_STAGE_FIELDS_SQL}) WHERE stage_dir IN ('stage/rating_join', 'stage/mention_join') AND len(f) = 2
UNION ALL
SELECT line_id, stage_dir, 'category', f[1], regexp_replace(f[2], '_T$', ''),
       regexp_replace(unnest(f[3:]), '_C$', ''), NULL
FROM ({_STAGE_FIELDS_SQL}) WHERE stage_dir IN ('stage/rating_join', 'stage/mention_join') AND len(f) >= 3
UNION ALL
SELECT line_id, stage_dir, 'category_score', f[3], f[2], f[1], f[4]
FROM ({_STAGE_FIELDS_SQL}) WHERE stage_dir = 'stage/category_scores' AND len(f) = 4
"""

CATEGORY_SCORE_JOIN_SQL = f"""
WITH s AS (SELECT * FROM ({_STAGE_FIELDS_SQL}) WHERE stage_dir = 'stage/rating_join'),
m AS (SELECT f[1] AS product_id, max(f[2]) AS score_text FROM s WHERE len(f) = 2 GROUP BY 1),
c AS (SELECT f[1] AS product_id, regexp_replace(f[2], '_T$', '') AS title,
             regexp_replace(unnest(f[3:]), '_C$', '') AS category FROM s WHERE len(f) >= 3),
t AS (SELECT product_id, max(title) AS title FROM c GROUP BY 1)
SELECT c.category, t.title, c.product_id, m.score_text
FROM c JOIN m USING (product_id) JOIN t USING (product_id)
"""

_NUMBER_RE = "^[+-]?(Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)$"

_CANDIDATES_SQL = f"""
SELECT DISTINCT category, product_id, title, score FROM (
  SELECT f[1] AS category,
         regexp_replace(replace(replace(replace(replace(f[3], '''', ''), chr(9), ''), ' ', ''), '&quot', ''),
                        '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS product_id,
         regexp_replace(replace(replace(replace(replace(f[2], '''', ''), chr(9), ''), ' ', ''), '&quot', ''),
                        '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS title,
         CASE WHEN regexp_matches(v, '{_NUMBER_RE}') THEN TRY_CAST(v AS DOUBLE) END AS score
  FROM (SELECT f, replace(replace(replace(replace(f[4], '''', ''), chr(9), ''), '&quot', ''), ' ', '') AS v
        FROM (SELECT regexp_extract_all(line, '[^|]+') AS f FROM staged_lines
              WHERE stage_dir = 'stage/category_scores')
        WHERE len(f) = 4))
WHERE score IS NOT NULL AND NOT isnan(score) AND score <> -1
"""

CATEGORY_TOP_FIVE_REPORT_SQL = f"""
SELECT category, rank::INTEGER AS rank, product_id, title, score FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY score DESC, product_id) AS rank
  FROM ({_CANDIDATES_SQL}))
WHERE rank <= 5
"""

CATEGORY_RUNNING_TOP_FIVE_SQL = f"""
WITH c AS ({_CANDIDATES_SQL}),
d AS (SELECT product_id, title, score, min(category) AS first_category FROM c GROUP BY ALL),
g AS (SELECT DISTINCT category FROM c)
SELECT category, rank::INTEGER AS rank, product_id, title, score FROM (
  SELECT g.category, d.product_id, d.title, d.score,
         row_number() OVER (PARTITION BY g.category ORDER BY d.score DESC, d.product_id) AS rank
  FROM g JOIN d ON d.first_category <= g.category)
WHERE rank <= 5
"""

EXPENSIVE_ITEMS_REPORT_SQL = f"""
WITH s AS (SELECT * FROM ({_STAGE_FIELDS_SQL}) WHERE stage_dir = 'stage/mention_join'),
m AS (SELECT product_id, max(v) AS mentions FROM (
        SELECT f[1] AS product_id,
               CASE WHEN regexp_matches(x, '{_NUMBER_RE}') THEN TRY_CAST(x AS DOUBLE) END AS v
        FROM (SELECT f, replace(replace(replace(f[2], '''', ''), chr(9), ''), '&quot', '') AS x
              FROM s WHERE len(f) = 2))
      WHERE v IS NOT NULL AND NOT isnan(v) AND v <> -1 GROUP BY 1),
t AS (SELECT f[1] AS product_id,
             max(regexp_replace(replace(replace(replace(regexp_replace(f[2], '_T$', ''), '''', ''), chr(9), ''),
                                        '&quot', ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS title
      FROM s WHERE len(f) = 3 GROUP BY 1)
SELECT m.product_id, t.title, m.mentions FROM m JOIN t USING (product_id)
ORDER BY m.mentions DESC, m.product_id LIMIT 10
"""

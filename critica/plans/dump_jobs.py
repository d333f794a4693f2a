"""The review-dump jobs: busiest dates, category leaders and price complaints.

These queries read the raw ``|||``-delimited dumps the way the original batch
jobs do: fields picked by position after splitting at runs of pipes, strict
integer checks, keyword substrings and the same cleaning of metadata.  Each
job is one Spark plan; stage and report files are still written, in the
original layouts, so downstream readers keep working.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critica.functions.scoring import nan_to_null, positive, round6, weighted_rating
from critica.functions.text import (
    PRICE_KEYWORDS,
    compact_label,
    display_label,
    field,
    keyword_hits,
    quoted_names,
    strict_int,
    strict_int_or_zero,
)
from critica.operators.iterate import settle
from critica.operators.ranking import top_k, top_k_per_group
from critica.session import new_run_folder
from critica.sources import dumps, sinks, tables

# ---------------------------------------------------------------- parsing


def parse_review_dump(spark: SparkSession, sf_dir: str, mode: str = "collapse") -> DataFrame:
    """Typed review table, one row per dump line (blank and junk lines included)."""
    return dumps.parse_review_lines(tables.review_lines(spark, sf_dir), mode)


def parse_review_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the review dumps as a typed table and store it as Parquet.

    The table is written below the shared work folder and read back, so later
    queries start from columnar data instead of re-splitting text.
    """
    out = new_run_folder(spark, "parse_review_lines")
    parse_review_dump(spark, sf_dir).write.parquet(out)
    return spark.read.parquet(out)


def parse_review_lines_literal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The review dumps split at the exact ``|||`` separator, empty fields kept."""
    return parse_review_dump(spark, sf_dir, mode="literal")


def parse_catalog_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned id, title and raw category list of each metadata line with 7+ fields."""
    return dumps.parse_catalog_lines(tables.catalog_lines(spark, sf_dir))


# ---------------------------------------------------------------- dates


def busiest_dates(lines: DataFrame) -> DataFrame:
    """Lines per field-9 text (lines with 10+ fields), busiest first.

    Partial counts are combined before the shuffle; the date text is never
    parsed, so shifted lines count under whatever field 9 holds.
    """
    f = F.col("fields")
    return (
        dumps.with_fields(lines)
        .where(F.size(f) >= 10)
        .groupBy(field(f, dumps.DATE).alias("review_date"))
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy(F.col("review_count").desc(), F.col("review_date").asc())
    )


def busiest_review_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count review dump lines per date text and write the ``date<TAB>count`` report."""
    result = busiest_dates(tables.review_lines(spark, sf_dir)).transform(settle)
    sinks.write_report(
        result,
        new_run_folder(spark, "busiest_review_dates"),
        "review_date",
        ["review_count"],
        [F.col("review_count").desc(), F.col("review_date").asc()],
        prefix="",
        single_file=False,
    )
    return result


BUSIEST_REVIEW_DATES_SQL = """
SELECT f[10] AS review_date, count(*) AS review_count
FROM (SELECT regexp_extract_all(line, '[^|]+') AS f FROM review_lines)
WHERE len(f) >= 10
GROUP BY 1
ORDER BY review_count DESC, review_date
"""

# ---------------------------------------------------------------- ratings


def scored_lines(lines: DataFrame, skip_unvoted: bool = False) -> DataFrame:
    """Dump lines that carry a strict-integer rating, with their weighted rating ``w``."""
    f = F.col("fields")
    scored = (
        dumps.with_fields(lines)
        .where(F.size(f) >= 7)
        .select(
            field(f, dumps.PRODUCT_ID).alias("product_id"),
            strict_int_or_zero(field(f, dumps.HELPFUL)).alias("h"),
            strict_int_or_zero(field(f, dumps.TOTAL)).alias("t"),
            strict_int(field(f, dumps.RATING)).alias("r"),
        )
        .where(F.col("r").isNotNull())
    )
    if skip_unvoted:
        scored = scored.where(F.col("t") != 0)
    return scored.select("product_id", weighted_rating(F.col("h"), F.col("t"), F.col("r")).alias("w"))


def mean_weighted_ratings(lines: DataFrame, skip_unvoted: bool = False) -> DataFrame:
    """Every product's mean weighted rating (6 decimals) and its scored line count."""
    return (
        scored_lines(lines, skip_unvoted)
        .groupBy("product_id")
        .agg(F.avg("w").alias("mean_w"), F.count(F.lit(1)).alias("scored_reviews"))
        .select("product_id", round6(F.col("mean_w")).alias("score"), "scored_reviews")
    )


def product_scores(lines: DataFrame, skip_unvoted: bool = False) -> DataFrame:
    """Products whose mean weighted rating is above zero (NaN fails, +Infinity passes)."""
    return mean_weighted_ratings(lines, skip_unvoted).where(positive(F.col("score"))).select("product_id", "score")


def product_weighted_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Positive mean weighted ratings per product; writes ``id|||<TAB>score`` stage lines."""
    result = product_scores(tables.review_lines(spark, sf_dir)).transform(settle)
    sinks.write_stage(result, new_run_folder(spark, "product_weighted_scores"), "product_id", ["score"])
    return result


def product_scores_skip_unvoted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As ``product_weighted_scores`` but reviews nobody voted on are ignored."""
    return product_scores(tables.review_lines(spark, sf_dir), skip_unvoted=True)


def product_mean_weighted_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every scored product's mean weighted rating, NaN shown as null."""
    return mean_weighted_ratings(tables.review_lines(spark, sf_dir)).select(
        "product_id", nan_to_null(F.col("score")).alias("score"), "scored_reviews"
    )


_SCORED_LINES_SQL = """
SELECT product_id,
       CASE WHEN t = 0 THEN
              CASE WHEN h = 0 OR r = 0 THEN 'NaN'::DOUBLE
                   WHEN (h > 0) = (r > 0) THEN 'Infinity'::DOUBLE
                   ELSE '-Infinity'::DOUBLE END
            ELSE (2.0 * h - t) / t * r END AS w, t
FROM (
  SELECT f[2] AS product_id,
         coalesce(CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS INTEGER) END, 0) AS h,
         coalesce(CASE WHEN regexp_matches(f[5], '^[+-]?[0-9]+$') THEN TRY_CAST(f[5] AS INTEGER) END, 0) AS t,
         CASE WHEN regexp_matches(f[7], '^[+-]?[0-9]+$') THEN TRY_CAST(f[7] AS INTEGER) END AS r
  FROM (SELECT regexp_extract_all(line, '[^|]+') AS f FROM review_lines)
  WHERE len(f) >= 7)
WHERE r IS NOT NULL
"""

PRODUCT_WEIGHTED_SCORES_SQL = f"""
SELECT product_id, round(avg(w), 6) AS score
FROM ({_SCORED_LINES_SQL})
GROUP BY product_id
HAVING round(avg(w), 6) > 0 AND NOT isnan(round(avg(w), 6))
"""

PRODUCT_SCORES_SKIP_UNVOTED_SQL = f"""
SELECT product_id, round(avg(w), 6) AS score
FROM ({_SCORED_LINES_SQL}) WHERE t <> 0
GROUP BY product_id
HAVING round(avg(w), 6) > 0
"""

PRODUCT_MEAN_WEIGHTED_RATINGS_SQL = f"""
SELECT product_id,
       CASE WHEN isnan(avg(w)) THEN NULL ELSE round(avg(w), 6) END AS score,
       count(*) AS scored_reviews
FROM ({_SCORED_LINES_SQL})
GROUP BY product_id
"""

# ---------------------------------------------------------------- keywords


def keyword_mentions(
    lines: DataFrame, keywords=PRICE_KEYWORDS, match: str = "substring", mode: str = "collapse"
) -> DataFrame:
    """Summed distinct-keyword hits per product over dump lines with 6+ fields."""
    f = F.col("fields")
    return (
        dumps.with_fields(lines, mode)
        .where(F.size(f) >= 6)
        .select(
            field(f, dumps.PRODUCT_ID).alias("product_id"),
            keyword_hits(field(f, dumps.TEXT), keywords, match).alias("hits"),
        )
        .where(F.col("hits") > 0)
        .groupBy("product_id")
        .agg(F.sum("hits").cast("bigint").alias("mentions"))
    )


def product_keyword_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price-keyword mentions per product; writes ``id|||<TAB>count`` stage lines."""
    result = keyword_mentions(tables.review_lines(spark, sf_dir)).transform(settle)
    sinks.write_stage(
        result,
        new_run_folder(spark, "product_keyword_mentions"),
        "product_id",
        [F.col("mentions").cast("double")],
    )
    return result


def product_keyword_mentions_literal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price-keyword mentions per product from lines split at the exact separator."""
    return keyword_mentions(tables.review_lines(spark, sf_dir), mode="literal")


def product_mentions_word_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price-keyword mentions per product, counting whole words only."""
    return keyword_mentions(tables.review_lines(spark, sf_dir), match="word")


def _keyword_sum_sql(predicate: str, fields: str = "regexp_extract_all(line, '[^|]+')") -> str:
    terms = " + ".join(predicate.format(k=k) for k in PRICE_KEYWORDS)
    return f"""
SELECT product_id, sum(hits)::BIGINT AS mentions
FROM (SELECT f[2] AS product_id, coalesce({terms}, 0) AS hits
      FROM (SELECT {fields} AS f FROM review_lines)
      WHERE len(f) >= 6)
WHERE hits > 0
GROUP BY product_id
"""


_SUBSTRING_HIT_SQL = "CAST(contains(lower(f[6]), '{k}') AS INTEGER)"
PRODUCT_KEYWORD_MENTIONS_SQL = _keyword_sum_sql(_SUBSTRING_HIT_SQL)
PRODUCT_KEYWORD_MENTIONS_LITERAL_SQL = _keyword_sum_sql(_SUBSTRING_HIT_SQL, "string_split(line, '|||')")

PRODUCT_MENTIONS_WORD_MATCH_SQL = _keyword_sum_sql(
    "CAST(regexp_matches(lower(f[6]), '(^|[^\\pL\\p{{Nd}}]){k}([^\\pL\\p{{Nd}}]|$)') AS INTEGER)"
)

# ---------------------------------------------------------------- metadata


def catalog_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dumps.parse_catalog_lines(tables.catalog_lines(spark, sf_dir))


def titles_per_product(catalog: DataFrame) -> DataFrame:
    """One title per cleaned product id: the greatest, with the count of distinct titles."""
    return catalog.groupBy("product_id").agg(
        F.max("title").alias("title"), F.count_distinct("title").alias("versions")
    )


def product_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reduce the metadata dump to one cleaned title per product."""
    return titles_per_product(catalog_rows(spark, sf_dir))


def quoted_category_rows(catalog: DataFrame) -> DataFrame:
    return catalog.select("line_id", "product_id", "title", F.explode(quoted_names("categories_raw")).alias("category"))


def catalog_categories_quoted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per metadata line and quoted category name, names kept as printed."""
    return quoted_category_rows(catalog_rows(spark, sf_dir))


def product_category_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per metadata line and comma piece of its category list.

    Writes ``id|||<TAB>title_T|||category_C`` stage lines, the layout the join
    job reads.
    """
    rows = dumps.product_category_rows(catalog_rows(spark, sf_dir)).transform(settle)
    sinks.write_stage(
        rows,
        new_run_folder(spark, "product_category_rows"),
        "product_id",
        [F.concat(F.col("title"), F.lit("_T")), F.concat(F.col("category"), F.lit("_C"))],
    )
    return rows


_PARSED_CATALOG_SQL = r"""
SELECT line_id,
  regexp_replace(replace(replace(replace(replace(f[1], 'u''', ''), '[[', ''), ']]', ''), '''', ''),
                 '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS product_id,
  regexp_replace(replace(replace(replace(replace(f[2], 'u''', ''), '[[', ''), ']]', ''), '''', ''),
                 '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
  f[7] AS categories_raw
FROM (SELECT line_id, regexp_extract_all(line, '[^|]+') AS f FROM catalog_lines)
WHERE len(f) >= 7
"""

PARSE_CATALOG_LINES_SQL = _PARSED_CATALOG_SQL

PRODUCT_TITLES_SQL = f"""
SELECT product_id, max(title) AS title, count(DISTINCT title) AS versions
FROM ({_PARSED_CATALOG_SQL}) GROUP BY product_id
"""

CATALOG_CATEGORIES_QUOTED_SQL = f"""
SELECT line_id, product_id, title, m[3:len(m) - 1] AS category
FROM (SELECT line_id, product_id, title,
             unnest(regexp_extract_all(categories_raw, 'u''[^'']*''|u"[^"]*"')) AS m
      FROM ({_PARSED_CATALOG_SQL}))
"""

_CATEGORY_ROWS_SQL = rf"""
SELECT product_id, title,
  regexp_replace(
    replace(replace(replace(
      replace(replace(replace(replace(replace(replace(piece, 'u''', ''), 'u''', ''), '''', ''), '[[', ''), ']]', ''), '''', ''),
      '[[', ''), chr(9), ''), ']]', ''),
    '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category
FROM (SELECT product_id, title,
             unnest(CASE WHEN regexp_replace(categories_raw, ',+$', '') = '' THEN []
                         ELSE string_split(regexp_replace(categories_raw, ',+$', ''), ',') END) AS piece
      FROM ({_PARSED_CATALOG_SQL}))
"""

PRODUCT_CATEGORY_ROWS_SQL = _CATEGORY_ROWS_SQL

# ---------------------------------------------------------------- category leaders


def category_leaders_from_dumps(
    review_lines: DataFrame, catalog_lines: DataFrame, k: int = 5, skip_unvoted: bool = False, quoted: bool = False
) -> DataFrame:
    """Each category's k best products by positive mean weighted rating.

    Scores (one row per product) and category rows meet in a single inner
    join; a product's greatest title is taken per product before the join, so
    no window runs over a hot product.  Ranking keeps at most k rows per
    category on each side of the shuffle.  ``quoted`` reads category names by their
    quotes instead of splitting the list at commas.
    """
    scores = product_scores(review_lines, skip_unvoted)
    catalog = dumps.parse_catalog_lines(catalog_lines)
    rows = quoted_category_rows(catalog) if quoted else dumps.product_category_rows(catalog)
    titles = rows.groupBy("product_id").agg(F.max("title").alias("title"))
    entries = rows.where(F.col("category") != "").select("product_id", "category")
    candidates = (
        entries.join(scores, "product_id")
        .join(titles, "product_id")
        .select("category", "product_id", "title", "score")
        .dropDuplicates(["category", "product_id", "title", "score"])
    )
    ranked = top_k_per_group(candidates, ["category"], [F.col("score").desc(), F.col("product_id").asc()], k)
    return ranked.select(
        "category",
        F.col("rank").cast("int").alias("rank"),
        compact_label("product_id").alias("product_id"),
        compact_label("title").alias("title"),
        "score",
    )


def top_products_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each category's five best products from the raw dumps; writes the report lines."""
    result = category_leaders_from_dumps(
        tables.review_lines(spark, sf_dir), tables.catalog_lines(spark, sf_dir)
    ).transform(settle)
    sinks.write_report(
        result,
        new_run_folder(spark, "top_products_per_category"),
        "category",
        ["product_id", "title", "score"],
        ["category", "rank"],
        single_file=False,
    )
    return result


def top_products_per_category_skip_unvoted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As ``top_products_per_category`` with reviews nobody voted on ignored."""
    return category_leaders_from_dumps(
        tables.review_lines(spark, sf_dir), tables.catalog_lines(spark, sf_dir), skip_unvoted=True
    )


def catalog_lines_quoted_leaders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As ``top_products_per_category`` with whole quoted names, so 'Bags, Cases' is one category."""
    return category_leaders_from_dumps(
        tables.review_lines(spark, sf_dir), tables.catalog_lines(spark, sf_dir), quoted=True
    )


def _compact_sql(col: str) -> str:
    return (
        f"regexp_replace(replace(replace(replace(replace({col}, '''', ''), chr(9), ''), ' ', ''), '&quot', ''), "
        r"'^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    )


def _leaders_sql(scores_sql: str, rows_sql: str = _CATEGORY_ROWS_SQL) -> str:
    return f"""
SELECT category, rank::INTEGER AS rank, {_compact_sql('product_id')} AS product_id,
       {_compact_sql('title')} AS title, score
FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY score DESC, product_id) AS rank
  FROM (SELECT DISTINCT c.category, c.product_id, t.title, s.score
        FROM ({rows_sql}) c
        JOIN ({scores_sql}) s ON s.product_id = c.product_id
        JOIN (SELECT product_id, max(title) AS title FROM ({rows_sql}) GROUP BY product_id) t
          ON t.product_id = c.product_id
        WHERE c.category <> ''))
WHERE rank <= 5
"""


TOP_PRODUCTS_PER_CATEGORY_SQL = _leaders_sql(PRODUCT_WEIGHTED_SCORES_SQL)
TOP_PRODUCTS_PER_CATEGORY_SKIP_UNVOTED_SQL = _leaders_sql(PRODUCT_SCORES_SKIP_UNVOTED_SQL)
CATALOG_LINES_QUOTED_LEADERS_SQL = _leaders_sql(PRODUCT_WEIGHTED_SCORES_SQL, CATALOG_CATEGORIES_QUOTED_SQL)

# ---------------------------------------------------------------- price complaints


def most_mentioned_products(review_lines: DataFrame, catalog_lines: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most keyword hits that have a metadata title.

    The limit comes after the inner join: a product without metadata takes no
    place.  Each task keeps only its own best k before the final merge.
    """
    mentions = keyword_mentions(review_lines)
    rows = dumps.product_category_rows(dumps.parse_catalog_lines(catalog_lines))
    titles = rows.groupBy("product_id").agg(F.max("title").alias("title"))
    joined = mentions.join(titles, "product_id").select(
        "product_id", display_label("title").alias("title"), "mentions"
    )
    return top_k(joined, [F.col("mentions").desc(), F.col("product_id").asc()], k)


def most_called_expensive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten most price-complained-about products; writes ``id<TAB>,title,count`` lines."""
    result = most_mentioned_products(
        tables.review_lines(spark, sf_dir), tables.catalog_lines(spark, sf_dir)
    ).transform(settle)
    sinks.write_report(
        result,
        new_run_folder(spark, "most_called_expensive"),
        "product_id",
        ["title", F.col("mentions").cast("double")],
        [F.col("mentions").desc(), F.col("product_id").asc()],
    )
    return result


MOST_CALLED_EXPENSIVE_SQL = f"""
SELECT m.product_id,
       regexp_replace(replace(replace(replace(t.title, '''', ''), chr(9), ''), '&quot', ''),
                      '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS title,
       m.mentions
FROM ({PRODUCT_KEYWORD_MENTIONS_SQL}) m
JOIN (SELECT product_id, max(title) AS title FROM ({_CATEGORY_ROWS_SQL}) GROUP BY product_id) t
  ON t.product_id = m.product_id
ORDER BY m.mentions DESC, m.product_id
LIMIT 10
"""

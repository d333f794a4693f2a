"""What the catalog said at any time, and how reviews changed with a product's price.

Catalog versions are kept as a log with one row per product and instant.  Validity follows
from the log's order alone, so versions may arrive late, twice or in any batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from critica.functions.dates import SECONDS_PER_DAY
from critica.functions.text import any_keyword, star_rating
from critica.operators.iterate import settle
from critica.operators.latest import cleaned_catalog, current_reviews
from critica.operators.merge import KeyedTable
from critica.operators.sequence import bucketed_scan
from critica.plans.feed_sql import ANY_HIT, CLEAN, CURRENT_REVIEWS, STARS
from critica.session import new_run_folder
from critica.sources import tables

DESCRIBED = ("title", "brand", "price", "categories_raw")


def _greatest_first() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in DESCRIBED]


def version_log(spark: SparkSession, path: str) -> KeyedTable:
    """The log of catalog versions at ``path``: of versions with one instant, the greatest description stays."""
    return KeyedTable(spark, path, ["product_id", "updated_at"], _greatest_first)


def add_versions(log: KeyedTable, entries: DataFrame) -> None:
    """Add delivered versions to the log, in any order and also again."""
    versions = cleaned_catalog(entries).where("product_id != ''")
    log.merge(versions.select("product_id", "updated_at", *DESCRIBED))


def validity(versions: DataFrame) -> DataFrame:
    """Versions as intervals: each holds from ``valid_from`` until the product's next different one.

    A version that repeats the one before it opens no interval.  A late version only
    changes the intervals next to it.
    """
    by_time = Window.partitionBy("product_id").orderBy("updated_at")
    now, before = F.struct(*DESCRIBED), F.lag(F.struct(*DESCRIBED)).over(by_time)
    opened = versions.withColumn("_new", before.isNull() | ~now.eqNullSafe(before)).where("_new")
    return opened.select(
        "product_id", *DESCRIBED, F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(by_time).alias("valid_to")
    )


def catalog_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The catalog's history as a saved table: one row per product and interval."""
    folder = new_run_folder(spark, "catalog_history")
    log = version_log(spark, f"{folder}/versions")
    add_versions(log, tables.catalog_entries(spark, sf_dir))
    validity(log.read()).write.parquet(f"{folder}/intervals")
    return spark.read.parquet(f"{folder}/intervals")


VERSIONS_SQL = f"""(SELECT {CLEAN.format(c='product_id')} AS product_id, {CLEAN.format(c='title')} AS title,
         brand, price, categories_raw, updated_at FROM catalog_entries)"""

CATALOG_VERSION_HISTORY_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, updated_at ORDER BY title DESC NULLS LAST,
         brand DESC NULLS LAST, price DESC NULLS LAST, categories_raw DESC NULLS LAST) AS rn
  FROM {VERSIONS_SQL} WHERE product_id <> ''),
compared AS (
  SELECT a.*, EXISTS (
    SELECT 1 FROM ranked b WHERE b.rn = 1 AND b.product_id = a.product_id AND b.updated_at = (
      SELECT max(c.updated_at) FROM ranked c WHERE c.product_id = a.product_id AND c.updated_at < a.updated_at)
    AND b.title IS NOT DISTINCT FROM a.title AND b.brand IS NOT DISTINCT FROM a.brand
    AND b.price IS NOT DISTINCT FROM a.price AND b.categories_raw IS NOT DISTINCT FROM a.categories_raw) AS same
  FROM ranked a WHERE a.rn = 1)
SELECT product_id, title, brand, price, categories_raw, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to
FROM compared WHERE NOT same"""


def price_spells(entries: DataFrame) -> DataFrame:
    """``product_id``, ``changed_at``, ``old_price`` and ``new_price`` for each price a product had.

    ``old_price`` is null for its first known price.  Versions without a price are ignored; of those with the
    same instant the greatest price counts.
    """
    priced = cleaned_catalog(entries.select("product_id", "title", "price", "updated_at")).where("product_id != '' and price is not null")
    by_time = Window.partitionBy("product_id").orderBy("updated_at")
    prices = priced.groupBy("product_id", "updated_at").agg(F.max("price").alias("new_price"))
    return (
        prices.withColumn("old_price", F.lag("new_price").over(by_time))
        .where("old_price is null or old_price != new_price")
        .select("product_id", F.col("updated_at").alias("changed_at"), "old_price", "new_price")
    )


def price_at_review(reviews: DataFrame, spells: DataFrame) -> DataFrame:
    """Reviews with ``since``: when the price that held at ``review_time`` began, in microseconds (null before the first).

    Prices and reviews are put in one order by time and the last start is carried forward.  A
    product with very many reviews is cut by day, so no task needs all of them.
    """
    starts = spells.select("product_id", F.unix_micros("changed_at").alias("at"), F.unix_micros("changed_at").alias("start"))
    events = reviews.withColumn("at", F.col("review_time") * 1_000_000).unionByName(starts, allowMissingColumns=True)
    placed = bucketed_scan(
        events.withColumns({"day": F.floor(F.col("at") / (SECONDS_PER_DAY * 1_000_000)), "is_review": F.col("start").isNull()}),
        key=["product_id"],
        bucket="day",
        order=["at", "is_review"],
        max_cols=["start"],
    )
    return placed.where("is_review").select(*reviews.columns, F.col("running_max_start").alias("since"))


def price_change_complaints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each change of a list price, with the reviews written under the old and the new price."""
    spells = settle(price_spells(tables.catalog_entries(spark, sf_dir)))
    reviews = current_reviews(
        tables.product_reviews(spark, sf_dir),
        ["product_id", "review_time"],
        {"complaint": any_keyword("review_text").cast("long"), "stars": star_rating("rating")},
    )
    changed = spells.where("old_price is not null").select("product_id").distinct()
    reviews = reviews.drop("review_id").join(changed, "product_id", "left_semi")
    sums = price_at_review(reviews, spells.join(changed, "product_id", "left_semi")).groupBy("product_id", "since").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("complaint").alias("complaints"), F.sum("stars").alias("stars"), F.count("stars").alias("rated")
    )
    by_time = Window.partitionBy("product_id").orderBy("changed_at")
    rows = spells.withColumn("since", F.unix_micros("changed_at")).join(sums, ["product_id", "since"], "left")
    totals = ["reviews", "complaints", "stars", "rated"]
    rows = rows.withColumns({f"old_{c}": F.lag(c).over(by_time) for c in totals}).where("old_price is not null")
    both = {"before": "old_", "after": ""}
    return rows.select(
        "product_id",
        "changed_at",
        "old_price",
        "new_price",
        *[F.coalesce(f"{p}reviews", F.lit(0)).alias(f"reviews_{side}") for side, p in both.items()],
        *[F.try_divide(f"{p}complaints", f"{p}reviews").alias(f"complaint_share_{side}") for side, p in both.items()],
        *[F.try_divide(f"{p}stars", f"{p}rated").alias(f"mean_stars_{side}") for side, p in both.items()],
    )


PRICE_CHANGE_COMPLAINTS_SQL = f"""
WITH prices AS (
  SELECT product_id, updated_at, max(price) AS price FROM {VERSIONS_SQL}
  WHERE product_id <> '' AND price IS NOT NULL GROUP BY ALL),
spells AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS until FROM (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY updated_at) AS old_price FROM prices)
  WHERE old_price IS NULL OR old_price <> price),
figures AS (
  SELECT s.product_id, s.updated_at, s.until, s.old_price, s.price, count(r.review_id) AS reviews,
         avg(CASE WHEN r.review_id IS NOT NULL THEN CAST({ANY_HIT} AS INTEGER) END) AS share, avg({STARS}) AS stars
  FROM spells s LEFT JOIN {CURRENT_REVIEWS} r ON r.product_id = s.product_id
   AND make_timestamp(r.review_time * 1000000) >= s.updated_at
   AND (s.until IS NULL OR make_timestamp(r.review_time * 1000000) < s.until)
  GROUP BY ALL)
SELECT n.product_id, n.updated_at AS changed_at, n.old_price, n.price AS new_price, o.reviews AS reviews_before,
       n.reviews AS reviews_after, o.share AS complaint_share_before, n.share AS complaint_share_after,
       o.stars AS mean_stars_before, n.stars AS mean_stars_after
FROM figures n JOIN figures o ON o.product_id = n.product_id AND o.until = n.updated_at"""

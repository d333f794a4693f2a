"""Keep the latest version of each keyed record.

Feeds deliver the same record several times; the current state of a key is its
row with the greatest version column.  One hash shuffle on the key, then a
sorted window keeps the first row of each key; the optimizer turns the
``row_number() == 1`` filter into a group limit that also trims repeats before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from critica.functions.text import clean_product_field


REVIEW_COLUMNS = (
    "review_id",
    "reviewer_id",
    "reviewer_name",
    "product_id",
    "helpful_votes",
    "total_votes",
    "rating",
    "summary",
    "review_text",
    "review_time",
    "review_date",
    "ingested_at",
)


def current_reviews(
    reviews: DataFrame, columns: Sequence[str] = REVIEW_COLUMNS, computed: dict[str, Column] | None = None, tasks: int | None = None
) -> DataFrame:
    """Each review's latest delivery (greatest ``ingested_at``), keeping ``columns``.

    ``computed`` columns are worked out for every delivery before the shuffle, so a
    small value taken from a long text travels instead of the text.  ``tasks`` sets the
    number of partitions of the result, for steps that make many rows of each review.

    Rows equal in ``review_id`` and ``ingested_at`` are copies, so the pick is
    deterministic.
    """
    cols = list(dict.fromkeys(["review_id", *columns, "ingested_at"]))
    w = Window.partitionBy("review_id").orderBy(F.col("ingested_at").desc())
    rows = reviews.select(*cols, *[c.alias(name) for name, c in (computed or {}).items()])
    if tasks:
        rows = rows.repartition(tasks, "review_id")
    return (
        rows.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .select("review_id", *[c for c in columns if c != "review_id"], *(computed or {}))
    )


CATALOG_COLUMNS = (
    "product_id",
    "title",
    "brand",
    "price",
    "image_url",
    "sales_rank",
    "categories_raw",
    "updated_at",
)


def cleaned_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog versions with cleaned ``product_id`` and ``title``."""
    return catalog.withColumns(
        {
            "product_id": clean_product_field("product_id"),
            "title": clean_product_field("title"),
        }
    )


def current_catalog(catalog: DataFrame, columns: Sequence[str] = CATALOG_COLUMNS) -> DataFrame:
    """One row per non-empty cleaned product id: its latest version.

    The greatest ``updated_at`` wins; ties go to the greatest cleaned title
    (nulls lowest), then to the remaining columns so the pick never depends on
    arrival order.
    """
    cols = list(dict.fromkeys(["product_id", *columns, "updated_at", "title"]))
    cleaned = cleaned_catalog(catalog).where(F.col("product_id") != "")
    tie_breaks = [F.col(c).desc_nulls_last() for c in CATALOG_COLUMNS if c not in ("product_id", "updated_at", "title") and c in cols]
    w = Window.partitionBy("product_id").orderBy(
        F.col("updated_at").desc(), F.col("title").desc_nulls_last(), *tie_breaks
    )
    return (
        cleaned.select(*cols)
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .select(*columns)
    )

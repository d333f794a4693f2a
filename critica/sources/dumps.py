"""Parsers for the raw ``|||``-delimited dumps and the mixed stage files.

Fields are picked by position.  The default ``collapse`` mode splits at every
run of pipes and drops empty pieces, exactly as the dump jobs tokenise; the
``literal`` mode splits at the exact three-pipe separator and keeps empty
fields, which is the corrected reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from critica.functions.text import (
    clean_category_piece,
    clean_product_field,
    field,
    literal_fields,
    pipe_fields,
    strict_int,
    strict_int_or_zero,
)

# Zero-based positions of the review dump fields.
REVIEW_ID, PRODUCT_ID, HELPFUL, TOTAL, TEXT, RATING, DATE = 0, 1, 3, 4, 5, 6, 9
# Zero-based positions of the metadata dump fields.
META_ID, META_TITLE, META_CATEGORIES = 0, 1, 6


def tokens(line: Column | str, mode: str = "collapse") -> Column:
    if mode == "collapse":
        return pipe_fields(line)
    if mode == "literal":
        return literal_fields(line)
    raise ValueError(f"unknown split mode {mode!r}")


def with_fields(lines: DataFrame, mode: str = "collapse") -> DataFrame:
    """Add a ``fields`` array column split from ``line``."""
    return lines.withColumn("fields", tokens("line", mode))


def vote(fields: Column, position: int) -> Column:
    """A present vote field as a strict integer, else 0; absent stays null."""
    f = field(fields, position)
    return F.when(f.isNotNull(), strict_int_or_zero(f))


def parse_review_lines(lines: DataFrame, mode: str = "collapse", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed review table, one row per line; short lines keep nulls.

    Vote fields that are present but not strict integers become 0; a rating
    that is not a strict integer becomes null.
    """
    f = F.col("fields")
    return with_fields(lines, mode).select(
        *keep,
        field(f, REVIEW_ID).alias("source_review"),
        field(f, PRODUCT_ID).alias("product_id"),
        vote(f, HELPFUL).alias("helpful_votes"),
        vote(f, TOTAL).alias("total_votes"),
        field(f, TEXT).alias("review_text"),
        strict_int(field(f, RATING)).alias("rating"),
        field(f, DATE).alias("review_date"),
    )


def parse_catalog_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Cleaned id, title and raw category list of every metadata line with 7+ fields."""
    f = F.col("fields")
    return (
        with_fields(lines)
        .where(F.size(f) >= 7)
        .select(
            *keep,
            clean_product_field(field(f, META_ID)).alias("product_id"),
            clean_product_field(field(f, META_TITLE)).alias("title"),
            field(f, META_CATEGORIES).alias("categories_raw"),
        )
    )


def comma_pieces(c: Column | str) -> Column:
    """Split at every comma, dropping trailing empty pieces (as Java's split does)."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, r",+\z", "")
    return F.split(F.nullif(trimmed, F.lit("")), ",", -1)


def product_category_rows(catalog: DataFrame) -> DataFrame:
    """One row per metadata line and comma piece of its category list.

    Pieces are cleaned the way the metadata job cleans them, so names holding
    commas split and inner brackets survive; repeats and empty pieces stay.
    """
    return catalog.select(
        "product_id",
        "title",
        F.explode(comma_pieces("categories_raw")).alias("category"),
    ).select("product_id", "title", clean_category_piece("category").alias("category"))


def stage_fields(line: Column | str) -> Column:
    """Split a stage line at runs of pipes and strip one leading tab per field."""
    return F.transform(pipe_fields(line), lambda t: F.regexp_replace(t, r"^\t", ""))


def strip_suffix(c: Column, suffix: str) -> Column:
    return F.regexp_replace(c, suffix + r"\z", "")


def staged_metrics(staged: DataFrame) -> DataFrame:
    """Two-field stage lines: ``(product_id, value_text)``."""
    f = F.col("fields")
    return (
        staged.withColumn("fields", stage_fields("line"))
        .where(F.size(f) == 2)
        .select("line_id", "stage_dir", field(f, 0).alias("product_id"), field(f, 1).alias("value_text"))
    )


def staged_categories(staged: DataFrame, exact_width: int | None = None) -> DataFrame:
    """Product category stage lines: one row per category field from position 2.

    ``exact_width`` keeps only lines of that many fields (the keyword report
    reads 3-field lines only); by default any line of 3 or more fields counts.
    """
    f = F.col("fields")
    width_ok = F.size(f) == exact_width if exact_width else F.size(f) >= 3
    return (
        staged.withColumn("fields", stage_fields("line"))
        .where(width_ok)
        .select(
            "line_id",
            "stage_dir",
            field(f, 0).alias("product_id"),
            strip_suffix(field(f, 1), "_T").alias("title"),
            F.explode(F.slice(f, 3, F.size(f))).alias("category"),
        )
        .withColumn("category", strip_suffix(F.col("category"), "_C"))
    )


def staged_category_scores(staged: DataFrame, strip_tabs: bool = True) -> DataFrame:
    """Four-field category score lines: ``(category, title, product_id, value_text)``.

    ``strip_tabs=False`` keeps each field exactly as split, leading tab included.
    """
    f = F.col("fields")
    split = stage_fields("line") if strip_tabs else pipe_fields("line")
    return (
        staged.withColumn("fields", split)
        .where(F.size(f) == 4)
        .select(
            "line_id",
            "stage_dir",
            field(f, 0).alias("category"),
            field(f, 1).alias("title"),
            field(f, 2).alias("product_id"),
            field(f, 3).alias("value_text"),
        )
    )

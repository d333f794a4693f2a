"""Compare the raw metadata dump with the typed catalog feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critica.functions.text import java_trim, literal_fields, quoted_names
from critica.sources import tables

# An escaped character: a pair of surrogates, one unit that needs no partner, or a byte.
PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
ESCAPED = PAIR + r"|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4}|\\x[0-9a-fA-F]{2}"


def unescape(text: Column) -> Column:
    r"""Replace ``\xHH`` and ``\uHHHH`` by the characters they name; half a surrogate pair stays as printed."""
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s){ESCAPED}|\\|[^\\]+"), F.lit(0))

    def decode(piece: Column) -> Column:
        units = F.replace(F.replace(piece, F.lit("\\x"), F.lit("00")), F.lit("\\u"), F.lit(""))
        return F.when(piece.rlike(f"^({ESCAPED})$"), F.decode(F.unhex(units), "UTF-16BE")).otherwise(piece)

    decoded = F.transform(pieces, decode)
    return F.when(F.contains(text, F.lit("\\")), F.array_join(decoded, "")).otherwise(text)


def printed_name(c: str) -> Column:
    """An id or title without its printed wrapper: trimmed, taken out of ``u'...'`` and unescaped."""
    trimmed = java_trim(c)
    wrapped = trimmed.rlike(r"""(?s)^u('.*'|".*")\z""") & (F.char_length(trimmed) > 2)
    return F.when(wrapped, java_trim(unescape(trimmed.substr(F.lit(3), F.char_length(trimmed) - 3)))).otherwise(trimmed)


def reconcile(dump: DataFrame, feed: DataFrame) -> DataFrame:
    """Per product of either source: its rows there, and the titles and category names that only one side gives.

    Both take ``product_id``, ``title`` and ``categories_raw``.  Rows turn into items (the row itself, its title, its
    names), which are counted per side before sides are compared, so no product's rows meet in one task.
    """

    def item(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    def items(rows: DataFrame, side: int) -> DataFrame:
        names = F.transform(F.coalesce(quoted_names("categories_raw"), F.array().cast("array<string>")), lambda name: item("category", name))
        title = printed_name("title")
        all_items = F.concat(F.array(item("row", F.lit("")), item("title", F.coalesce(title, F.lit("")))), names)
        named = rows.select(printed_name("product_id").alias("product_id"), F.explode(all_items).alias("item"))
        return named.where("product_id != '' and (item.kind != 'title' or item.value != '')").select(
            "product_id", "item.*", F.lit(1 - side).alias("dump"), F.lit(side).alias("feed")
        )

    both = items(dump, 0).unionByName(items(feed, 1)).groupBy("product_id", "kind", "value").agg(F.sum("dump").alias("dump"), F.sum("feed").alias("feed"))

    def only(kind: str, side: str, other: str) -> Column:
        return F.count(F.when((F.col("kind") == kind) & (F.col(side) > 0) & (F.col(other) == 0), 1))

    def total(side: str) -> Column:
        return F.sum(F.when(F.col("kind") == "row", F.col(side)).otherwise(0))

    return both.groupBy("product_id").agg(
        total("dump").alias("dump_lines"),
        total("feed").alias("feed_versions"),
        only("title", "dump", "feed").alias("dump_only_titles"),
        only("title", "feed", "dump").alias("feed_only_titles"),
        only("category", "dump", "feed").alias("dump_only_categories"),
        only("category", "feed", "dump").alias("feed_only_categories"),
    )


def catalog_dump_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the metadata dump and the catalog feed say differently about each product."""
    fields = tables.catalog_lines(spark, sf_dir).select(literal_fields("line").alias("f")).where(F.size("f") >= 7)
    dump = fields.select(*[F.col("f")[i].alias(c) for c, i in {"product_id": 0, "title": 1, "categories_raw": 6}.items()])
    return reconcile(dump, tables.catalog_entries(spark, sf_dir).select("product_id", "title", "categories_raw"))

"""Declared schemas and readers for the review and catalog tables.

Every reader takes the folder holding the tables as an argument and reads
Parquet with an explicit schema, so nothing is inferred and column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRODUCT_REVIEWS = StructType(
    [
        StructField("review_id", LongType()),
        StructField("reviewer_id", StringType()),
        StructField("reviewer_name", StringType()),
        StructField("product_id", StringType()),
        StructField("helpful_votes", StringType()),
        StructField("total_votes", StringType()),
        StructField("rating", StringType()),
        StructField("summary", StringType()),
        StructField("review_text", StringType()),
        StructField("review_time", LongType()),
        StructField("review_date", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

CATALOG_ENTRIES = StructType(
    [
        StructField("product_id", StringType()),
        StructField("title", StringType()),
        StructField("brand", StringType()),
        StructField("price", DoubleType()),
        StructField("image_url", StringType()),
        StructField("sales_rank", LongType()),
        StructField("categories_raw", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

DUMP_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("dump_file", StringType()),
        StructField("line", StringType()),
    ]
)

STAGED_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("stage_dir", StringType()),
        StructField("line", StringType()),
    ]
)

SCHEMAS = {
    "product_reviews": PRODUCT_REVIEWS,
    "catalog_entries": CATALOG_ENTRIES,
    "review_lines": DUMP_LINES,
    "catalog_lines": DUMP_LINES,
    "staged_lines": STAGED_LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the project's tables from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def product_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_reviews")


def catalog_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_entries")


def review_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_lines")


def catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_lines")


def staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_lines")

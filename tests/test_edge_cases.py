"""Hand-worked cases for the dump jobs, sink round trips and partition-count invariance."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from critica.functions.text import pipe_fields
from critica.plans import dump_jobs
from critica.sources import dumps, sinks

# Made-up dump lines for the test: shifted fields, unvoted reviews, bad numbers.
REVIEW_LINES = [
    "r1|||P1|||n|||3|||4|||Too EXPENSIVE, really expensive|||4|||s|||t|||d1",
    "r2|||P1|||n|||2|||2|||pricey and overpriced|||5|||s|||t|||d1",
    "r3|||P2|||n|||0|||0|||inexpensive|||5|||s|||t|||d1",
    "r4|||P2|||n|||4|||4|||fine|||4|||s|||t|||d2",
    "r5|||P3|||n|||x|||2|||fine|||3|||s|||t|||d2",
    "r6|||P4|||n|||1|||1|||premium|||5.0|||s|||t|||d3",
    "r7|||P4|||n|||1|||1|||fine|||2|||s|||t|||d1",
    "r8|||P5|||n|||1|||x|||fine|||1|||s|||t|||d2",
    "r9|||P1||||||1|||1|||costly|||5|||s|||t|||d3",
    "r10|||P1|||n|||1|||1|||good|costly|||5|||s|||t|||d3",
    "r11|||P9|||n|||1|||1|||high-priced",
]
PRODUCT_LINES = [
    "u'P1'|||u'Lens 13&quot; Cap'|||a|||b|||c|||d|||[[u'Audio', u'Bags, Cases']]",
    "u'P2'|||u'Cable'|||a|||b|||c|||d|||[[u'Audio']]",
    "u'P4'|||u'Menu'|||a|||b|||c|||d|||[[u'Audio', u'Video', u'TV'], [u'Audio', u'Video']]",
    "u'P5'|||u'Short row'|||a",
    "u'P6'|||u'Unrated'|||a|||b|||c|||d|||[[u'Audio']]",
]


def _lines(spark, lines):
    return spark.createDataFrame(
        [(i, "dump.txt", line) for i, line in enumerate(lines)], "line_id bigint, dump_file string, line string"
    )


def test_busiest_dates_in_order(spark):
    got = [tuple(r) for r in dump_jobs.busiest_dates(_lines(spark, REVIEW_LINES)).collect()]
    assert got == [("d1", 4), ("d2", 3), ("d3", 1), ("t", 1)]


def test_scores_default_and_skip_unvoted(spark):
    default = {r.product_id: r.score for r in dump_jobs.product_scores(_lines(spark, REVIEW_LINES)).collect()}
    assert default == {"P1": 3.5, "P4": 2.0, "P5": math.inf}
    skip = {r.product_id: r.score for r in dump_jobs.product_scores(_lines(spark, REVIEW_LINES), True).collect()}
    assert skip == {"P1": 3.5, "P2": 4.0, "P4": 2.0}


def test_keyword_mentions(spark):
    got = {r.product_id: r.mentions for r in dump_jobs.keyword_mentions(_lines(spark, REVIEW_LINES)).collect()}
    assert got == {"P1": 3, "P2": 1, "P4": 1, "P9": 1}
    words = dump_jobs.keyword_mentions(_lines(spark, REVIEW_LINES), match="word").collect()
    assert {r.product_id: r.mentions for r in words} == {"P1": 3, "P4": 1, "P9": 1}


def test_category_pieces_keep_brackets(spark):
    rows = dumps.product_category_rows(dumps.parse_catalog_lines(_lines(spark, PRODUCT_LINES)))
    p4 = rows.where(F.col("product_id") == "P4").collect()
    assert {r.title for r in p4} == {"Men"}
    assert [r.category for r in p4] == ["Audio", "Video", "TV]", "[Audio", "Video"]


def test_category_leaders(spark):
    got = dump_jobs.category_leaders_from_dumps(_lines(spark, REVIEW_LINES), _lines(spark, PRODUCT_LINES))
    rows = sorted((r.category, r.rank, r.product_id, r.title) for r in got.collect())
    assert rows == sorted(
        [
            ("Audio", 1, "P1", "Lens13;Cap"),
            ("Audio", 2, "P4", "Men"),
            ("Bags", 1, "P1", "Lens13;Cap"),
            ("Cases", 1, "P1", "Lens13;Cap"),
            ("TV]", 1, "P4", "Men"),
            ("Video", 1, "P4", "Men"),
            ("[Audio", 1, "P4", "Men"),
        ]
    )


def test_most_mentioned(spark):
    got = dump_jobs.most_mentioned_products(_lines(spark, REVIEW_LINES), _lines(spark, PRODUCT_LINES))
    assert [tuple(r) for r in got.collect()] == [("P1", "Lens 13; Cap", 3), ("P2", "Cable", 1), ("P4", "Men", 1)]


def test_stage_and_report_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="sinks-")
    scores = dump_jobs.product_scores(_lines(spark, REVIEW_LINES))
    sinks.write_stage(scores, os.path.join(folder, "stage"), "product_id", ["score"])
    back = sinks.read_lines(spark, [os.path.join(folder, "stage")]).select(pipe_fields("value").alias("f"))
    parsed = {r.f[0]: float(r.f[1].lstrip("\t")) for r in back.collect()}
    assert parsed == {"P1": 3.5, "P4": 2.0, "P5": math.inf}
    dates = dump_jobs.busiest_dates(_lines(spark, REVIEW_LINES))
    path = sinks.write_report(
        dates, os.path.join(folder, "report"), "review_date", ["review_count"],
        [F.col("review_count").desc(), F.col("review_date")], prefix="",
    )
    assert [r.value for r in sinks.read_lines(spark, path).collect()] == ["d1\t4", "d2\t3", "d3\t1", "t\t1"]


def test_results_do_not_depend_on_partitions(spark, sf_dir):
    def snapshot():
        df = dump_jobs.category_leaders_from_dumps(
            dumps_table(spark, sf_dir, "review_lines"), dumps_table(spark, sf_dir, "catalog_lines")
        )
        return sorted(tuple(r) for r in df.collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def dumps_table(spark, folder, name):
    from critica.sources import tables

    return tables.read_table(spark, folder, name).repartition(5)


def test_plans_use_no_python_udf(spark, sf_dir):
    df = dump_jobs.category_leaders_from_dumps(dumps_table(spark, sf_dir, "review_lines"), dumps_table(spark, sf_dir, "catalog_lines"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_category_lists_are_bounded_and_distinct(spark, sf_dir):
    df = dump_jobs.category_leaders_from_dumps(dumps_table(spark, sf_dir, "review_lines"), dumps_table(spark, sf_dir, "catalog_lines"))
    per_category = df.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("product_id").alias("products"), F.max("rank").alias("top")
    )
    assert per_category.where((F.col("n") > 5) | (F.col("products") != F.col("n")) | (F.col("top") != F.col("n"))).count() == 0


def test_date_counts_sum_to_dated_lines(spark, sf_dir):
    lines = dumps_table(spark, sf_dir, "review_lines")
    total = dump_jobs.busiest_dates(lines).agg(F.sum("review_count")).first()[0]
    assert total == lines.where(F.size(pipe_fields("line")) >= 10).count()

"""Components, row numbers, part-file streams and narrow shuffles, on small cases."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from critica.operators.components import connected_components
from critica.operators.merge import KeyedTable
from critica.operators.ranking import running_top_k
from critica.operators.sequence import global_row_numbers
from critica.plans import catalog_stats, dump_jobs, graphs, review_stats
from critica.session import new_run_folder
from critica.sources import tables


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(500)] + [(900, 901), (7, 7), (None, 3)], "a int, b int")
    found = {r.node: r.component for r in connected_components(chain, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(501)}, 900: 900, 901: 900}


@pytest.mark.parametrize("block_size", [1, 3, 1000])
def test_running_top_k_in_blocks(spark, block_size):
    """Lists equal a plain loop over the groups in order, however they fall into blocks."""
    rows = [(f"g{(i * 7) % 11:02d}", f"p{i % 23}", float((i * 31) % 17)) for i in range(60)] + [("g99", "p0", 0.0)]
    frame = spark.createDataFrame(rows, "grp string, id string, score double")
    order = [F.col("score").desc(), F.col("id")]
    found = running_top_k(frame, "grp", order, 3, block_size=block_size).select("grp", "rank", "id", "score")
    expected = []
    for group in sorted({r[0] for r in rows}):
        best = sorted({(-s, p) for g, p, s in rows if g <= group})[:3]
        expected += [(group, rank, p, -s) for rank, (s, p) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_products_sharing_reviewers(spark):
    edges = spark.createDataFrame(
        [("r1", "p1"), ("r1", "p2"), ("r2", "p2"), ("r2", "p3"), ("r3", "p9")], "reviewer_id string, product_id string"
    )
    found = sorted(tuple(r) for r in graphs.co_review_components(edges).collect())
    assert found == [("p1", "p1", 3), ("p2", "p1", 3), ("p3", "p1", 3), ("p9", "p9", 1)]


def test_row_numbers_follow_the_order(spark):
    rows = spark.range(1000, numPartitions=7).selectExpr("(id * 37) % 1000 AS k")
    assert all(r.k == r.n for r in global_row_numbers(rows, ["k"], "n").collect())


@pytest.mark.parametrize(
    "query",
    [
        review_stats.review_keyword_hits,
        review_stats.review_length_by_rating,
        review_stats.keyword_mentions_by_month,
        review_stats.keyword_cooccurrence,
        catalog_stats.brand_scorecard,
        catalog_stats.approx_text_length_quantiles_by_category,
    ],
)
def test_texts_stay_out_of_shuffles(spark, sf_dir, query):
    def inputs_of_windows(node):
        below = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Window":
            yield below[0].output().toString()
        for child in below:
            yield from inputs_of_windows(child)

    inputs = list(inputs_of_windows(query(spark, sf_dir)._jdf.queryExecution().optimizedPlan()))
    assert inputs and not any("review_text" in columns for columns in inputs)


def test_unvoted_reviews_do_not_count(spark):
    folder = new_run_folder(spark, "made-up-feed")
    line = lambda product, helpful, total, rating: (1, "r", "n", product, helpful, total, rating, "", "", 0, "", None)
    reviews = [(i, *line("p", *v)[1:]) for i, v in enumerate([("2", "2", "4"), ("0", "0", "1")])]
    spark.createDataFrame(reviews, tables.PRODUCT_REVIEWS).write.parquet(f"{folder}/product_reviews.parquet")
    spark.createDataFrame([("p", "T", "b", 1.0, "", 1, "[[u'C']]", None)], tables.CATALOG_ENTRIES).write.parquet(
        f"{folder}/catalog_entries.parquet"
    )
    assert [tuple(r) for r in catalog_stats.category_leaders_skip_unvoted(spark, folder).collect()] == [("C", 1, "p", "T", 4.0)]


def test_exact_separator_keeps_empty_fields(spark):
    lines = spark.createDataFrame([("r|||p||||||0|||0|||PRICEY and inexpensive|||5",), ("short|||p",)], "line string")
    assert [tuple(r) for r in dump_jobs.keyword_mentions(lines, mode="literal").collect()] == [("p", 2)]


def test_keyed_table_takes_batches_in_any_order(spark):
    """An older batch after a newer one, a repeated batch and a full copy leave the newest rows."""
    table = KeyedTable(spark, new_run_folder(spark, "keyed"), ["k"], lambda: [F.col("version").desc()])
    batch = lambda *rows: spark.createDataFrame(rows, "k int, version int")
    assert table.read() is None and table.compact() is None
    newer, older = batch((1, 5), (2, 5), (2, 6)), batch((1, 3), (3, 1))
    for step in (lambda: table.merge(newer), lambda: table.merge(older), table.compact, lambda: table.merge(older)):
        step()
    table.merge(batch((3, 2)))
    assert sorted(map(tuple, table.read().collect())) == [(1, 5), (2, 6), (3, 2)]

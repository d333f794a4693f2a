"""Catalog history and weighed reviews against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from critica.operators.iterate import settle
from critica.plans import catalog_history, review_insights
from critica.session import new_run_folder
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_root

QUERIES = {n[: -len("_SQL")].lower(): m for m in (catalog_history, review_insights) for n in dir(m) if hasattr(m, n[: -len("_SQL")].lower()) and n.endswith("_SQL")}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    assert_same(getattr(QUERIES[name], name)(spark, path), duckdb_result(path, getattr(QUERIES[name], name.upper() + "_SQL")))


def day(n: int) -> datetime:
    return datetime(2013, 1, n)


def entries(spark, rows):
    schema = "product_id string, title string, brand string, price double, categories_raw string, updated_at timestamp"
    return spark.createDataFrame([(p, t, None, price, "[[]]", at) for p, t, price, at in rows], schema)


def history(spark, batches):
    """The history after adding made-up versions batch by batch."""
    log = catalog_history.version_log(spark, new_run_folder(spark, "test_history"))
    for batch in batches:
        catalog_history.add_versions(log, entries(spark, batch))
    rows = catalog_history.validity(log.read()).orderBy("product_id", "valid_from").collect()
    return [(r.product_id, r.title, r.price, r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows]


def test_history_does_not_depend_on_delivery(spark):
    versions = [("u'A'", "Lamp", 5.0, day(1)), ("A", "Lamp", 5.0, day(3)), ("A", "Lamp", 6.0, day(5)), ("A", "Lamp", None, day(9)),
                ("A", "Lam", 7.0, day(9)), ("B", None, None, day(2)), ("''", "no id", 1.0, day(1))]  # fmt: off
    expected = [("A", "Lamp", 5.0, 1, 5), ("A", "Lamp", 6.0, 5, 9), ("A", "Lamp", None, 9, None), ("B", None, None, 2, None)]
    assert history(spark, [versions]) == expected
    assert history(spark, [versions[3:], versions[::-1], versions[:1]]) == expected


def test_late_version_changes_only_its_neighbours(spark):
    versions = [("A", "Lamp", float(n), day(n)) for n in (1, 5, 9, 12)]
    before, after = history(spark, [versions]), history(spark, [versions, [("A", "Lamp", 7.0, day(7))]])
    assert set(before) - set(after) == {("A", "Lamp", 5.0, 5, 9)}
    assert set(after) - set(before) == {("A", "Lamp", 5.0, 5, 7), ("A", "Lamp", 7.0, 7, 9)}


def test_review_belongs_to_the_price_of_its_second(spark):
    spells = catalog_history.price_spells(entries(spark, [("A", "x", 5.0, day(2)), ("A", "x", 5.0, day(3)), ("A", "x", 4.0, day(4)), ("A", "x", None, day(5))]))
    assert [(r.old_price, r.new_price) for r in spells.orderBy("changed_at").collect()] == [(None, 5.0), (5.0, 4.0)]
    second, fourth = (int((day(n) - datetime(1970, 1, 1)).total_seconds()) for n in (2, 4))
    times = {second - 1: None, second: second, fourth - 1: second, fourth: fourth, fourth + 10**7: fourth}
    reviews = spark.createDataFrame([("A", t) for t in times] + [("other", fourth)], "product_id string, review_time long")
    got = {(r.product_id, r.review_time): r.since for r in catalog_history.price_at_review(reviews, settle(spells)).collect()}
    assert got == {("other", fourth): None} | {("A", t): since and since * 10**6 for t, since in times.items()}


def test_every_reason_is_found(spark):
    text = "h" * 64
    rows = [(1, "ann", "A", 0, text, 5), (2, "bob", "B", 0, text, 1), (3, "cat", "A", 9, None, 4), (4, "cat", "A", 9, None, 2)]
    rows += [(10 + i, f"crowd{i}", "C", 86400 * 50 + i, None, 3) for i in range(10)]
    reviews = spark.createDataFrame(rows, "review_id long, reviewer_id string, product_id string, review_time long, digest string, stars int")
    marked = review_insights.mark_suspicious(reviews).collect()
    found = {reason: {r.review_id for r in marked if r[reason]} for reason in ("copied", "burst", "repeated")}
    assert found == {"copied": {1, 2}, "repeated": {3}, "burst": set(range(10, 20))}

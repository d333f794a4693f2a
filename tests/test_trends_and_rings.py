"""Category trends, reviewer rings and alternatives against DuckDB statements and plain versions."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from datetime import date

import pytest

from critica.operators.iterate import settle
from critica.plans import alternatives, rings
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_root

QUERIES = {
    "better_value_alternatives": alternatives,
    "reviewer_rings": rings,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    assert_same(getattr(QUERIES[name], name)(spark, path), duckdb_result(path, getattr(QUERIES[name], name.upper() + "_SQL")))


def test_alternatives_survive_many_equal_products(spark):
    # Made-up products with few different values, so that most are tied.
    rows = [(f"p{i:03d}", "x" if i % 3 else "y", float(i % 4), float(i % 5), i % 3) for i in range(150)]
    found = alternatives.best_alternatives(spark.createDataFrame(rows, "product_id string, kind string, price double, score double, voted_reviews long"), parts=4)
    expected = set()
    for name, kind, price, score, votes in rows:
        better = sorted((-s, p, n) for n, k, p, s, v in rows if k == kind and p <= price and s > score and v >= votes)
        expected |= {(name, rank, n) for rank, (_, _, n) in enumerate(better[:3], 1)}
    assert {(r.product_id, r["rank"], r.alternative_id) for r in found.collect()} == expected


def test_links_look_up_few_pairs(spark, monkeypatch):
    # Made-up reviews: groups of reviewers of 3 to 40 products, and one reviewer who meets everybody on many products.
    pick = random.Random(5)
    rows = {(f"r{i:02}", f"p{pick.randrange(i % 6 * 12, i % 6 * 12 + 40):02}", pick.randrange(20)) for i in range(60) for _ in range(3 + i * 7 % 38)}
    rows |= {("busy", f"p{i:02}", 10) for i in range(100)} | {("busy", f"q{i}", 10) for i in range(400)}
    met, reviewed = defaultdict(set), defaultdict(set)
    for a, p, at in rows:
        reviewed[a].add(p)
        for b, q, then in rows:
            if a < b and p == q and abs(at - then) <= 4:
                met[a, b].add(p)
    exact = {(a, b): len(p) for (a, b), p in met.items() if len(p) >= 2 and 5 * len(p) >= max(len(reviewed[a]), len(reviewed[b]))}
    saved = []
    monkeypatch.setattr(rings, "settle", lambda df: saved.append(settle(df)) or saved[-1])
    found = rings.reviewer_links(spark.createDataFrame(rows, "reviewer_id string, product_id string, review_time long"), seconds=4)
    assert {(r.a, r.b): r.products for r in found.collect()} == exact and len(exact) > 50
    looked_up = [df for df in saved if "found" in df.columns]
    assert len(looked_up) == 1 and len(exact) <= looked_up[0].count() < len(met) - 50

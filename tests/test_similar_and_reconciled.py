"""Copies' sources, related products and the two catalogs against plain versions."""

from __future__ import annotations

import contextlib
import io
import os
import re
from collections import Counter, defaultdict

import pytest

from critica.operators.latest import current_reviews
from critica.plans import reconciliation, related_products
from critica.sources import tables
from tests.conftest import data_root


def triples(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return frozenset(zip(words, words[1:], words[2:])) if len(words) >= 30 else frozenset()


def likeness(a, b):
    return len(a & b) / len(a | b)


def check_sources(found, reviews):
    """``reviews`` maps each id to its time and text."""
    sets = {i: triples(text or "") for i, (_, text) in reviews.items()}
    sets = {i: s for i, s in sets.items() if s}
    holders = defaultdict(list)
    for i, s in sets.items():
        for triple in s:
            holders[triple].append(i)
    copies = set()
    for i, s in sets.items():
        for other, n in Counter(j for triple in s for j in holders[triple]).items():
            if (reviews[other][0], other) < (reviews[i][0], i) and n / (len(s) + len(sets[other]) - n) >= 0.8:
                copies.add(i)
    rows = {r.review_id: r for r in found}
    assert len(rows) == len(found)
    for r in found:
        assert (reviews[r.source_id][0], r.source_id) < (reviews[r.review_id][0], r.review_id)
        assert r.similarity == pytest.approx(likeness(sets[r.review_id], sets[r.source_id])) and r.similarity >= 0.8
    assert len(rows.keys() & copies) >= 0.95 * len(copies)
    return copies


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_related_products(spark, folder):
    current = current_reviews(tables.product_reviews(spark, os.path.join(data_root(), folder)), ["reviewer_id", "product_id"])
    reviewed = defaultdict(set)
    for r in current.collect():
        reviewed[r.reviewer_id].add(r.product_id)
    check_related(related_products.also_reviewed_products(spark, os.path.join(data_root(), folder)).collect(), reviewed)


def check_related(rows, reviewed):
    exact = defaultdict(Counter)
    for products in reviewed.values():
        for a in products:
            for b in products:
                if a != b:
                    exact[a][b] += 1 / len(products)
    listed = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        assert r["rank"] == len(listed[r.product_id]) + 1
        assert abs(r.relatedness - exact[r.product_id][r.related_product_id]) < 0.01
        listed[r.product_id].append(r.related_product_id)
    for product, others in exact.items():
        rest = [value for other, value in others.items() if other not in listed[product]]
        least = min((others[o] for o in listed[product]), default=0) if len(listed[product]) == 10 else 0
        assert max(rest, default=0) <= least + 0.01


def test_busy_reviewers_cost_less_than_the_error(spark):
    # Made-up reviewers: one with 1500 products, one with 250, and a few with some.
    reviewed = {"all": {f"p{i}" for i in range(1500)}, "many": {f"p{i}" for i in range(250)}}
    reviewed |= {f"r{i}": {f"p{i % 7}", f"p{i % 5}", f"p{i}"} for i in range(40)}
    rows = spark.createDataFrame([(r, p) for r, products in reviewed.items() for p in products], "reviewer_id string, product_id string")
    check_related(related_products.related_products(rows).collect(), reviewed)


def test_pairs_of_products_are_shuffled_once_as_numbers(spark):
    # Made-up reviewers with overlapping products.
    reviewed = {f"r{i}": {f"p{i * j % 31}" for j in range(1, 9)} for i in range(1, 60)}
    rows = spark.createDataFrame([(r, p) for r, products in reviewed.items() for p in products], "reviewer_id string, product_id string")
    found = related_products.related_products(rows, block=3)
    check_related(found.collect(), reviewed)
    plan = found._jdf.queryExecution().toString()
    assert re.search(r"hashpartitioning\(a#\d+L, b#\d+L", plan) and re.search(r"\(a#\d+L < b#\d+L\)", plan)


def plain_name(text):
    strip = lambda t: t.strip("".join(map(chr, range(33))))
    text = strip(text or "")
    wrapped = re.fullmatch(r"""u(?:'(.*)'|"(.*)")""", text, re.S)
    if not wrapped:
        return text
    inside = wrapped[1] if wrapped[1] is not None else wrapped[2]
    inside = re.sub(r"\\x([0-9a-fA-F]{2})|\\u([0-9a-fA-F]{4})", lambda m: chr(int(m[1] or m[2], 16)), inside)
    return strip(inside.encode("utf-16", "surrogatepass").decode("utf-16"))


def plain_reconciliation(dump, feed):
    sides = []
    for rows in (dump, feed):
        found = defaultdict(lambda: [0, set(), set()])
        for product, title, categories in rows:
            if name := plain_name(product):
                own = found[name]
                own[0] += 1
                own[1] |= {plain_name(title)} - {""}
                own[2] |= {a or b for a, b in re.findall(r"""u'([^']*)'|u"([^"]*)\"""", categories or "")}
        sides.append(found)
    out = set()
    for product in {*sides[0], *sides[1]}:
        (n, titles, names), (m, feed_titles, feed_names) = sides[0][product], sides[1][product]
        out.add((product, n, m, len(titles - feed_titles), len(feed_titles - titles), len(names - feed_names), len(feed_names - names)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation(spark, folder):
    path = os.path.join(data_root(), folder)
    lines = [r.line.split("|||") for r in tables.catalog_lines(spark, path).collect()]
    dump = [(f[0], f[1], f[6]) for f in lines if len(f) >= 7]
    feed = [(r.product_id, r.title, r.categories_raw) for r in tables.catalog_entries(spark, path).collect()]
    got = {tuple(r) for r in reconciliation.catalog_dump_reconciliation(spark, path).collect()}
    assert got == plain_reconciliation(dump, feed)


def test_printed_names(spark):
    names = ["u'Caf\\xe9 \\u20ac'", 'u"\\ud83d\\ude00 x"', " u'a' b", "u''", "u'", "\\xe9", None, "u' \\\\x41 \\n '", "\tu'one\ntwo'"]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string")
    got = {r.i: r.name for r in rows.select("i", reconciliation.printed_name("name").alias("name")).collect()}
    assert got == {i: n and plain_name(n) for i, n in enumerate(names)}
    lone = spark.createDataFrame([("u'\\ud83d x'",)], "name string").select(reconciliation.printed_name("name")).first()[0]
    assert lone == "\\ud83d x"

"""Terms of complaints and praise against plain Python versions."""

from __future__ import annotations

import contextlib
import io
import math
import os
from collections import Counter

import pytest
import regex

from critica.functions.text import PRICE_KEYWORDS
from critica.operators.latest import current_reviews
from critica.plans.review_terms import price_complaint_terms, pros_and_cons, terms_without_keywords
from critica.sources import tables
from tests.conftest import data_root


def plain_terms(text: str) -> set[str]:
    terms, last = set(), None
    for piece in regex.split(r"\s+", text.lower()):
        if any(k in piece for k in PRICE_KEYWORDS):
            last = None
            continue
        for word in regex.findall(r"[\p{L}\p{Nd}]+", piece):
            terms |= {word} if last is None else {word, f"{last} {word}"}
            last = word
    return terms


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_complaint_terms_match_a_plain_count(spark, folder):
    path = os.path.join(data_root(), folder)
    texts = [r.review_text for r in current_reviews(tables.product_reviews(spark, path), ["review_text"]).collect() if r.review_text is not None]
    counts, sizes = {True: Counter(), False: Counter()}, Counter()
    for text in texts:
        complaint = any(k in text.lower() for k in PRICE_KEYWORDS)
        counts[complaint].update(plain_terms(text))
        sizes[complaint] += 1
    scored = []
    for term, a in counts[True].items():
        b = counts[False][term]
        if a * sizes[False] > b * sizes[True]:
            table = [(a, a + b, sizes[True]), (b, a + b, sizes[False])]
            table += [(sizes[c] - counts[c][term], len(texts) - a - b, sizes[c]) for c in (True, False)]
            score = 2 * sum(o * math.log(o * len(texts) / (row * column)) for o, row, column in table if o)
            scored.append((-round(score, 6), term, a, b))
    found = [(r["rank"], r.term, r.complaints, r.others) for r in price_complaint_terms(spark, path).orderBy("rank").collect()]
    assert found == [(i, *row[1:]) for i, row in enumerate(sorted(scored)[:100], 1)]


def test_no_pair_crosses_a_keyword(spark):
    # Made-up reviews.
    texts = ["Far too-EXPENSIVE, really bad", "a\u0001b", "", "premium", "one"]
    rows = spark.createDataFrame([(t,) for t in texts], "review_text string").select("review_text", terms_without_keywords("review_text").alias("t"))
    assert {r.review_text: set(r.t) for r in rows.collect()} == {t: plain_terms(t) for t in texts}


def test_the_words_of_a_text_are_found_once(spark):
    # A made-up review.
    rows = spark.createDataFrame([("one two",)], "review_text string").select(terms_without_keywords("review_text").alias("terms"))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        rows.explain()
    assert plan.getvalue().count("regexp_extract_all(") == 1


def test_pros_and_cons_take_the_side_that_uses_a_phrase(spark):
    # Made-up reviews; single uses and phrases of both sides are left out.
    rows = [("A", "Great sound. It came", 5), ("A", "great sound, it came", 4), ("A", "Bad cable! It came", 1), ("A", "bad cable it came", 2),
            ("A", "dull thing", 1), ("A", "nice thing", 5), ("A", "so so", 3), ("B", None, 5), (None, "", None)]
    found = pros_and_cons(spark.createDataFrame(rows, "product_id string, review_text string, stars int")).collect()
    assert {(r.product_id, r.side, r.phrase, r.reviews) for r in found} == {("A", "pro", "great sound", 2), ("A", "con", "bad cable", 2)}

"""Estimates, graph iterations and models against brute-force or held-out checks."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import regex

from critica.plans import estimates, graphs, models, review_stats
from tests.compare import duckdb_result
from tests.conftest import data_root

CURRENT = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) rn
FROM product_reviews) WHERE rn = 1"""


def _current(folder):
    return duckdb_result(folder, CURRENT)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_reviewers_within_bounds(spark, folder):
    exact = duckdb_result(folder, "SELECT product_id, count(DISTINCT reviewer_id) n FROM product_reviews GROUP BY 1")
    got = estimates.approx_distinct_reviewers_per_product(spark, folder).toPandas().merge(exact, on="product_id")
    assert len(got) == len(exact)
    assert ((got.approx_reviewers - got.n).abs() <= 0.05 * got.n).all()
    assert (got[got.n <= 10].approx_reviewers == got[got.n <= 10].n).all()


def test_heavy_hitters(spark, folder):
    cur = _current(folder)
    share = cur.groupby("product_id").size() / len(cur)
    got = estimates.heavy_hitter_products(spark, folder).toPandas().set_index("product_id")
    assert set(share[share >= 0.005].index) <= set(got.index)
    assert not set(share[share < 0.004].index) & set(got.index)
    counts = cur.groupby("product_id").size()
    assert ((got.est_reviews - counts[got.index]).abs() <= 0.001 * len(cur)).all()


def test_top_words_match_plain_count(spark, folder):
    cur = _current(folder)
    counts = defaultdict(Counter)
    for stars, text in zip(cur.rating, cur.review_text.fillna("")):
        if stars in ("1", "2", "3", "4", "5"):
            counts[int(stars)].update({w for w in regex.findall(r"[\p{L}\p{Nd}]+", text.lower()) if len(w) >= 3})
    expected = [
        (stars, rank, word, n)
        for stars, words in sorted(counts.items())
        for rank, (word, n) in enumerate(sorted(words.items(), key=lambda c: (-c[1], c[0]))[:20], 1)
    ]
    assert sorted(map(tuple, review_stats.top_words_by_rating(spark, folder).collect())) == expected


def test_sampled_share_within_error(spark, folder):
    cur = _current(folder)
    cur["month"] = pd.to_datetime(cur.review_time, unit="s").dt.to_period("M").dt.start_time.dt.date
    words = ("expensive", "costly", "high-priced", "pricey", "overpriced", "premium")
    cur["hit"] = cur.review_text.fillna("").str.lower().apply(lambda t: any(w in t for w in words))
    got = estimates.sampled_keyword_share_by_month(spark, folder).toPandas()
    for row in got.itertuples():
        month = cur[cur.month == row.month]
        assert abs(row.est_share - month.hit.mean()) <= 2.5 / math.sqrt(row.sampled)
        assert abs(row.sampled - 0.1 * len(month)) <= 1 + 5 * math.sqrt(0.09 * len(month))


def _edges(folder):
    cur = _current(folder)
    return cur[["reviewer_id", "product_id"]].drop_duplicates()


def test_components_match_union_find(spark, folder):
    edges = _edges(folder)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r, p in edges.itertuples(index=False):
        parent[find(("r", r))] = find(("p", p))
    groups = defaultdict(list)
    for p in edges.product_id.unique():
        groups[find(("p", p))].append(p)
    expected = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = graphs.product_co_review_components(spark, folder).toPandas()
    assert len(got) == len(expected)
    for row in got.itertuples():
        assert (row.component, row.component_size) == expected[row.product_id]


def test_pagerank_matches_power_iteration(spark, folder):
    edges = _edges(folder)
    nodes = [("r", r) for r in edges.reviewer_id.unique()] + [("p", p) for p in edges.product_id.unique()]
    index = {n: i for i, n in enumerate(nodes)}
    a = np.array([index[("r", r)] for r in edges.reviewer_id])
    b = np.array([index[("p", p)] for p in edges.product_id])
    n = len(nodes)
    deg = np.bincount(np.concatenate([a, b]), minlength=n).astype(float)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        share = rank / deg
        inflow = np.bincount(b, weights=share[a], minlength=n) + np.bincount(a, weights=share[b], minlength=n)
        new = 0.15 / n + 0.85 * inflow
        if np.max(np.abs(new - rank) / rank) < 1e-13:
            rank = new
            break
        rank = new
    got = graphs.product_co_review_pagerank(spark, folder).toPandas()
    for row in got.itertuples():
        exact = rank[index[("p", row.product_id)]]
        assert abs(row.rank - exact) <= 1e-4 * exact


def test_pagerank_settles_in_few_rounds(spark):
    # Made-up edges: one product that everyone reviews, a long chain and a pair of its own.
    pairs = [(f"r{i}", "hub") for i in range(60)] + [(f"r{i}", f"p{i + d}") for i in range(60) for d in (0, 1)] + [("hub", "alone")]
    got = graphs.co_review_pagerank(spark.createDataFrame(pairs, "reviewer_id string, product_id string"), max_rounds=20)
    index = {node: i for i, node in enumerate(sorted({(k, pair[k]) for pair in pairs for k in (0, 1)}))}
    links = np.zeros((len(index), len(index)))
    for r, p in pairs:
        links[index[0, r], index[1, p]] = links[index[1, p], index[0, r]] = 1
    exact = np.linalg.solve(np.eye(len(index)) - 0.85 * links / links.sum(axis=0), np.full(len(index), 0.15 / len(index)))
    found = {r.product_id: r["rank"] for r in got.collect()}
    assert found == pytest.approx({node: exact[i] for (kind, node), i in index.items() if kind}, rel=1e-6)


def test_trust_and_quality_match_a_plain_loop(spark):
    # Made-up ratings; one comes twice.
    ratings = [(f"r{i % 7}", f"p{i * i % 5}", float(1 + i * 3 % 5)) for i in range(40)] + [("r0", "p0", 1.0)]
    trust = {r: 1.0 for r, _, _ in ratings}
    for _ in range(300):
        quality = {p: sum(trust[r] * s for r, q, s in ratings if q == p) / sum(trust[r] for r, q, _ in ratings if q == p) for _, p, _ in ratings}
        trust = {u: 1 / (1 + np.mean([abs(s - quality[p]) for r, p, s in ratings if r == u])) for u in trust}
    got = graphs.trust_and_quality(spark.createDataFrame(ratings, "reviewer_id string, product_id string, s double")).collect()
    assert {(r.kind, r.id): r.score for r in got} == pytest.approx(
        {("product", p): q for p, q in quality.items()} | {("reviewer", r): t for r, t in trust.items()}, abs=1e-4
    )
    assert sum(r.reviews for r in got) == 2 * len(ratings)


def test_bias_decomposition_matches_normal_equations(spark, folder):
    cur = _current(folder)
    cur = cur[cur.rating.isin(["1", "2", "3", "4", "5"])]
    s = cur.rating.astype(float).to_numpy()
    products = {p: i for i, p in enumerate(cur.product_id.unique())}
    reviewers = {u: i for i, u in enumerate(cur.reviewer_id.unique())}
    P, U = len(products), len(reviewers)
    rows = np.arange(len(cur))
    X = np.zeros((len(cur), 1 + P + U))
    X[:, 0] = 1
    X[rows, 1 + cur.product_id.map(products).to_numpy()] = 1
    X[rows, 1 + P + cur.reviewer_id.map(reviewers).to_numpy()] = 1
    penalty = np.full(1 + P + U, 10.0)
    penalty[0] = 0
    theta = np.linalg.solve(X.T @ X + np.diag(penalty), X.T @ s)
    got = graphs.rating_bias_decomposition(spark, folder).toPandas()
    assert len(got) == P
    for row in got.itertuples():
        assert abs(row.global_mean - theta[0]) <= 1e-3
        assert abs(row.product_bias - theta[1 + products[row.product_id]]) <= 1e-3


def test_sentiment_model_beats_majority(spark, folder):
    cur = _current(folder)
    got = models.rating_sentiment_model(spark, folder).toPandas().merge(cur, on="review_id")
    truth = got.rating.astype(int).map(lambda s: "negative" if s <= 2 else ("neutral" if s == 3 else "positive"))
    accuracy = (got.predicted == truth).mean()
    train = cur[(cur.review_id % 5 != 0) & cur.rating.isin(["1", "2", "3", "4", "5"])]
    majority = train.rating.astype(int).map(lambda s: "negative" if s <= 2 else ("neutral" if s == 3 else "positive")).mode()[0]
    assert accuracy >= 0.80 and accuracy >= (truth == majority).mean() + 0.10


def test_helpfulness_model_beats_mean(spark, folder):
    cur = _current(folder)
    ok = cur.helpful_votes.fillna("").str.fullmatch(r"[0-9]+") & cur.total_votes.fillna("").str.fullmatch(r"[0-9]+")
    cur = cur[ok].copy()
    cur["h"], cur["t"] = cur.helpful_votes.astype(float), cur.total_votes.astype(float)
    cur = cur[(cur.t >= 1) & (cur.h <= cur.t)]
    cur["share"] = cur.h / cur.t
    train_mean = cur[cur.review_id % 5 != 0].share.mean()
    got = models.helpfulness_model(spark, folder).toPandas().merge(cur, on="review_id")
    assert got.predicted_share.between(0, 1).all()
    assert (got.predicted_share - got.share).abs().mean() <= 0.95 * (train_mean - got.share).abs().mean()


def test_every_reviewer_gets_ten_unreviewed_products(spark, folder):
    cur = _current(folder)
    reviewed = set(zip(cur.reviewer_id, cur.product_id))
    got = models.product_recommendations(spark, folder).toPandas()
    assert not reviewed & set(zip(got.reviewer_id, got.product_id))
    assert (got.groupby("reviewer_id")["rank"].apply(sorted).map(tuple) == tuple(range(1, 11))).all()
    assert set(got.reviewer_id) == set(cur.reviewer_id.dropna())


def test_recommendations_without_ratings_follow_popularity(spark):
    reviews = [("a", "p1", None), ("a", "p2", None), ("b", "p1", None), ("c", "p3", None)]
    frame = spark.createDataFrame(reviews, "reviewer_id string, product_id string, stars int")
    got = sorted((r.reviewer_id, r["rank"], r.product_id) for r in models.recommend(frame, k=1).collect())
    assert got == [("a", 1, "p3"), ("b", 1, "p2"), ("c", 1, "p1")]


def test_unpopular_products_are_recommended(spark):
    # Made-up ratings: reviewers like either even or odd products; one product has a single review.
    rows = [(f"r{u:02}", f"p{i:03}", 5 if i % 2 == u % 2 else 1) for u in range(24) for i in range(320) if (i * 7 + u * 5) % 12 < 8]
    rows = [r for r in rows if r[0] != "r00"] + [("r00", f"p{i:03}", 5 if i % 2 == 0 else 1) for i in range(6)]
    rows += [("r02", "rare", 5), ("r00", "unrated", None)]
    frame = spark.createDataFrame(rows, "reviewer_id string, product_id string, stars int")
    got = models.recommend(frame, k=400).where("reviewer_id = 'r00'").toPandas().set_index("product_id")
    assert set(got.index) == {r[1] for r in rows} - {r[1] for r in rows if r[0] == "r00"}
    assert got.predicted_stars.notna().all()
    first = models.recommend(frame, k=3).where("reviewer_id = 'r00'").toPandas()
    assert sorted(first.predicted_stars) == sorted(got.predicted_stars.nlargest(3))


def test_unrated_products_fill_up_recommendations(spark):
    reviews = [("a", "p1", 5), ("a", "p2", None), ("b", "p1", 3), ("b", "p3", 4), ("c", "p4", None), ("d", "p4", None)]
    frame = spark.createDataFrame(reviews, "reviewer_id string, product_id string, stars int")
    got = sorted((r.reviewer_id, r["rank"], r.product_id) for r in models.recommend(frame, k=2).collect())
    assert got == [("a", 1, "p3"), ("a", 2, "p4"), ("b", 1, "p4"), ("b", 2, "p2"), ("c", 1, "p1"), ("c", 2, "p2"), ("d", 1, "p1"), ("d", 2, "p2")]


def test_topics_keep_every_review(spark, folder):
    cur = _current(folder)
    got = models.review_topic_clusters(spark, folder).toPandas().merge(cur[["review_id", "review_text"]], on="review_id")
    assert len(got) == len(cur)
    blank = got.review_text.fillna("").str.strip() == ""
    assert got.topic[blank].isna().all() and got.topic[~blank].notna().mean() > 0.95
    assert got[got.topic.notna()].topic_terms.map(len).eq(5).all()

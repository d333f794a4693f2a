"""Importance resampling against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from critica.llm import importance

SCHEMA = "doc_id long, score string, text string, rank string"
WORDS = ["Alpha", "beta", "γάμμα", "4th", "x", "ÉTÉ", "it's", "a\x00b", "end.", " ", "zeta-eta"]


def made_up(seed: int, docs: int) -> list[tuple]:
    """Invented texts, some without words, one long, with a repeated row."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(5, 80))) for _ in range(docs)]
    texts += [None, "", " .. ", "word " * 30_000]
    rows = [(i, "s", t, "r") for i, t in enumerate(texts)]
    return [*rows, rows[3]]


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 1000 for run in runs]


@pytest.mark.parametrize("longest, head", [(1, 4), (2, 5), (3, 1000)])
def test_draw_matches_plain_version(spark, longest, head):
    docs, target = made_up(1, 90), made_up(2, 9)
    s, t = (Counter(f for row in rows for f in features(row[2], longest)[1]) for rows in (docs, target))
    size, wanted = s.total(), t.total()
    gain = {
        b: math.floor(1000 * math.log((t[b] + 1) * (size + 1000) / ((s[b] + 1) * (wanted + 1000)))) for b in range(1000)
    }
    expected = []
    for i, _, text, _ in docs:
        words, found = features(text, longest)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f] for f in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append((words >= 20, score, i, len(found), weight))
    fit = sorted((-score, i) for ok, score, i, _, _ in expected if ok)
    ranks = {}
    for place, key in enumerate(fit[: len(fit) * 10 // 100], 1):
        ranks.setdefault(key, []).append(place)
    rows = []
    for ok, score, i, n, weight in expected:
        places = ranks.get((-score, i), [])
        rows.append((i, n, weight, score, places.pop(0) if ok and places else None))
    got = importance.resample_documents(
        spark.createDataFrame(docs, SCHEMA).repartition(4),
        spark.createDataFrame(target, SCHEMA),
        max_run=longest, buckets=1000, head=head,
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


def test_empty_tables_and_rows_without_an_id(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert importance.resample_documents(empty, empty).count() == 0
    docs = spark.createDataFrame([(None, "s", "a " * 25, "r")] * 10, SCHEMA)
    assert sorted(r["rank"] or 0 for r in importance.resample_documents(docs, empty).collect()) == [0] * 9 + [1]

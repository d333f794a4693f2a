"""Removal of repeated byte strings against a plain count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from critica.llm import byte_repeats

SCHEMA = "doc_id long, mark string, text string, start string, anchor string"


def prose(rng: random.Random, size: int, letters: str = "abcdé ") -> str:
    return "".join(rng.choice(letters) for _ in range(size))


def made_up(window: int) -> list[tuple]:
    """Invented texts: copies, edited copies, shared passages, periods, short and missing texts, repeated rows."""
    rng = random.Random(window)
    base, passage = prose(rng, 12 * window), prose(rng, 3 * window)
    texts = [base, base, base[: 5 * window] + "#" + base[5 * window :], None, "", "short", "a" * (4 * window), "a" * window, "ab" * window]
    for _ in range(40):
        first = rng.randrange(2 * window)
        part = passage[first : first + rng.randrange(window // 2, 2 * window)]
        texts.append(prose(rng, rng.randrange(window)) + part + prose(rng, rng.randrange(window)))
    texts += [prose(rng, rng.randrange(4 * window)) for _ in range(10)]
    texts += [passage + prose(rng, 30) + passage, prose(rng, 60 * window) + passage[: 2 * window]]
    rows = [(i, "m", t, "s", "a") for i, t in enumerate(texts)]
    return [*rows, rows[12], (None, "m", base[:window] + "é", "s", "a"), (None, "m", None, "s", "a"), (3, "m", passage, "s", "a")]


def plain_removal(rows: list[tuple], window: int) -> list[tuple]:
    data = [(row[2] or "").encode() for row in rows]
    times = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for row, d in zip(rows, data):
        gone = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if times[d[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((row[0], len(d), sum(gone), runs, kept))
    return out


@pytest.mark.parametrize("window, crowd, block", [(24, 20_000, 1 << 20), (24, 1, 300), (41, 3, 1 << 20)])
def test_matches_plain_count(spark, window, crowd, block):
    rows = made_up(window)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = byte_repeats.remove_repeated_bytes(docs, window, crowd, block).collect()
    got = [(r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in got]
    assert sorted(got, key=str) == sorted(plain_removal(rows, window), key=str)


def test_strings_are_ordered():
    rng = random.Random(4)
    strings = [prose(rng, 30, "ab").encode()[: rng.randrange(31)] for _ in range(300)]
    strings += [strings[0] + b"x" * rng.randrange(40) + bytes([rng.randrange(3)]) for _ in range(300)]
    strings += [b"y" * 50 + s for s in strings[:200]]
    order = byte_repeats.sort_strings(strings, list(range(len(strings))))
    assert [strings[i] for i in order] == sorted(strings)
    assert sorted(order) == list(range(len(strings)))


def test_empty_table(spark):
    assert byte_repeats.remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0

"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from critica.llm import conversations

SCHEMA = "turn long, role string, text string, conv_id long, place string, audit string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(turns: list[tuple]) -> tuple[int, str, list[str]]:
    """Least cost, its least audit and the repaired lines, by trying every edit everywhere."""
    seen, kinds = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        kinds.append("gone" if not bare or (role, text) in seen else "whole" if bare[-1] in ".!?" else "open")
        seen.add((role, text))

    @cache
    def best(i: int, last: str, inserted: int = 0):
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        follower = NEXT[last]
        if inserted < 2:
            cost, audit, lines = best(i, follower, inserted + 1)
            ways.append((cost + 2, "I" + audit, (NAMES[follower] + ":", *lines)))
        if i < len(turns):
            _, role, text = turns[i]
            cost, audit, lines = best(i + 1, last)
            ways.append((cost + 3, "D" + audit, lines))
            if kinds[i] != "gone":
                extra = kinds[i] == "open"
                if role[:1] == follower or (role[:1] == "s" and last == ""):
                    cost, audit, lines = best(i + 1, role[:1])
                    ways.append((cost + extra, "K" + audit, (f"{role}:{text}", *lines)))
                cost, audit, lines = best(i + 1, follower)
                ways.append((cost + 2 + extra, "R" + audit, (f"{NAMES[follower]}:{text}", *lines)))
        return min(ways, default=(10**9, "", ()))

    for i in range(len(turns), -1, -1):  # from the end, so that no call goes deep
        for last in NEXT:
            best(i, last)
    return best(0, "")


def report(turns: list[tuple]) -> tuple:
    """What a conversation's row should hold."""
    rows = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            faults["blank"] += 1
        elif (role, text) in seen:
            faults["duplicate"] += 1
        elif not re.search(r"[.!?][\x20\x09-\x0D]*\Z", text):
            faults["truncated"] += 1
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    wrong = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, lines = plain_repair(rows)
    return (gaps, *faults.values(), wrong, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng: random.Random, size: int) -> list[tuple]:
    """Invented turns with every fault, ties and repeats."""
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "Why?", "so then", "é!", "", " \n", None, "ok. ", "x" * 3000 + "."]
    turns = [(rng.choice([None, *range(size)]), rng.choice(roles), rng.choice(texts)) for _ in range(size)]
    return turns + rng.sample(turns, len(turns) // 4)


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(5)
    return {i: made_up(rng, i % 9) for i in range(-3, 160) if i % 9} | {1000: made_up(rng, 90)}


def table(spark, talks):
    rows = [(*turn, i, "x", "y") for i, turns in talks.items() for turn in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame([*rows, (1, "user", "No id.", None, "x", "y")], SCHEMA).repartition(3)


def check(turns, talks):
    plan = conversations.plan_repairs(turns)
    got = {r.conv_id: tuple(r)[1:] for r in conversations.digest_repairs(turns, plan).collect()}
    expected = {i: report(turns) for i, turns in talks.items()}
    assert {i: r for i, r in got.items() if r != expected[i]} == {}
    assert got.keys() == expected.keys()
    return plan


def test_repairs_match_a_plain_search(spark, talks):
    turns = table(spark, talks)
    plan = check(turns, talks)
    lines: dict[int, list] = {i: [] for i in talks}
    for r in conversations.repaired_turns(turns, plan).orderBy("conv_id", "place").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    for i, own in lines.items():
        assert hashlib.sha256("\n".join(own).encode()).hexdigest() == report(talks[i])[-1]


def test_a_long_conversation_crosses_partitions(spark):
    rng = random.Random(8)
    turns = [(i // 2, rng.choice(["user", "assistant", "system"]), f"{rng.random()}{rng.choice('.! ')}") for i in range(700)]
    talks = {1: turns[:5], 2: turns, 3: turns[5:9]}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check(table(spark, talks), talks)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_edits_do_not_depend_on_the_block_size():
    rng = random.Random(2)
    kinds = conversations.np.array([rng.randrange(9) for _ in range(500)])
    bounds = conversations.np.array([0, 3, 4, 300, 500])
    whole = conversations.find_edits(kinds, bounds)
    for block in (1, 7, 100):
        cut = conversations.find_edits(kinds, bounds, block=block)
        assert all((a == b).all() for a, b in zip(whole, cut))


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert check(turns, {}).count() == 0

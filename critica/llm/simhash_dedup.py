"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Each text gets a 64-bit fingerprint, the majority vote of its shingles' hashes.
Two texts are linked when their fingerprints differ in few bits, and documents
that links connect form a group.

Distinct fingerprints are indexed in two parts.  The upper nodes hold the
fingerprints that share a masked bit pattern: with ``d`` bits allowed to differ,
the free bits of a node are cut in ``d + 1`` parts, and any linked pair agrees on
one of them.  A node too large for one task is divided the same way again.
Inside a node, fingerprints are sorted by Gray rank, which puts similar ones side
by side, and runs of them are factored into groups that remember the bits all
members share.  The search compares groups first and drops a pair of groups as
soon as the differences among their shared bits exceed the limit.  A node reports
one link per fingerprint to its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from critica.llm.rows import without_documents
from critica.llm.words import text_pieces
from critica.operators.components import connected_components
from critica.operators.iterate import settle

BITS = 64
SEED = 42
FANOUT = 8
# Bits set in each byte value, from the least significant bit up.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint_texts(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """SimHash of each UTF-8 text; zero where there is no word."""
    counts = np.zeros((len(texts), 8, 256), np.int64)
    totals = np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        if len(words) <= shingle_words:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
        totals[row] = len(hashes)
        for place, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            counts[row, place] = np.bincount(column, minlength=256)
    votes = (counts @ BYTE_BITS).reshape(len(texts), BITS)
    majority = 2 * votes > totals[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` (the 64 bits as a signed long).

    Only A-Z are lower-cased; a null text has no words and the fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_pieces(batches, limit=1 << 20):
            raw = data.tobytes()
            texts = [raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            values = np.concatenate([fingerprint_texts(texts[i : i + 256], shingle_words) for i in range(0, len(texts), 256)])
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _parts(free: int, parts: int) -> list[int]:
    """Cut the set bits of ``free`` into masks of nearly equal size."""
    bits = [b for b in range(BITS) if free >> b & 1]
    masks = [sum(1 << b for b in bits[i * len(bits) // parts : (i + 1) * len(bits) // parts]) for i in range(parts)]
    return [m for m in masks if m]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _gray_rank(value: Column) -> Column:
    """Place of a bit pattern in the order of the reflected binary code."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value.bitwiseXOR(F.lit(_signed(1 << (BITS - 1))))  # signed order follows unsigned


def _place(rows: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
    """Put each fingerprint under every child of the node with its ``mask``."""
    children = F.lit(None).cast("array<long>")
    for mask, below in masks.items():
        longs = F.array(*[F.lit(_signed(mask | m)).cast("long") for m in below])
        children = F.when(F.col("mask") == F.lit(_signed(mask)), longs).otherwise(children)
    placed = rows.select("fingerprint", "doc_id", F.explode(children).alias("mask"))
    return placed.withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask")))


def upper_nodes(distinct: DataFrame, max_distance: int, node_limit: int) -> DataFrame:
    """Fingerprints under index nodes ``(mask, pattern)`` of at most ``node_limit`` members.

    Any two fingerprints within ``max_distance`` bits share a node.
    """
    masks = [0]
    rows = distinct.withColumn("mask", F.lit(0).cast("long"))
    whole = None
    while True:
        children = {m: _parts(~m & ((1 << BITS) - 1), max_distance + 1) for m in masks}
        rows = settle(_place(rows, children))
        large = settle(rows.groupBy("mask", "pattern").count().where(F.col("count") > node_limit).drop("count"))
        found = [m[0] for m in large.select("mask").distinct().collect()]  # masks of one level, not patterns
        small = rows.join(large, ["mask", "pattern"], "left_anti") if found else rows
        whole = small if whole is None else whole.unionByName(small)
        if not found:
            return whole
        rows = rows.join(large, ["mask", "pattern"], "left_semi")
        masks = [m & ((1 << BITS) - 1) for m in found]


def _pairs_of(left: np.ndarray, left_n: np.ndarray, right: np.ndarray, right_n: np.ndarray):
    """All (left + i, right + j) with i < left_n and j < right_n, row by row."""
    sizes = left_n * right_n
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return left[row] + place // right_n[row], right[row] + place % right_n[row]


def link_sorted(prints: np.ndarray, node: np.ndarray, max_distance: int, chunk: int = 1 << 18) -> np.ndarray:
    """For each fingerprint, the first one of its linked group within the same node.

    ``prints`` are sorted by node and Gray rank.  Level 0 holds the fingerprints;
    each level above groups up to ``FANOUT`` neighbours and keeps the AND and the OR
    of all bits below, whose agreement is the pattern the members share.
    """
    group = np.arange(len(prints))
    if len(prints) < 2:
        return group
    levels = [(prints, prints, None, None)]
    owner = node
    while len(np.unique(owner)) < len(owner):
        begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(begins, len(owner)))
        place = np.arange(len(owner)) - np.repeat(begins, sizes)
        first = np.flatnonzero(place % FANOUT == 0)
        low, high = levels[-1][:2]
        levels.append(
            (
                np.bitwise_and.reduceat(low, first),
                np.bitwise_or.reduceat(high, first),
                first,
                np.diff(np.append(first, len(owner))),
            )
        )
        owner = owner[first]
    tops = np.arange(len(owner))
    open_pairs = [(len(levels) - 1, tops, tops)]
    while open_pairs:
        level, a, b = open_pairs.pop()
        if len(a) > chunk // FANOUT**2 and level:
            half = len(a) // 2
            if half:
                open_pairs += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
                continue
        if level:
            _, _, first, size = levels[level]
            a, b = _pairs_of(first[a], size[a], first[b], size[b])
            keep = a <= b
            a, b, level = a[keep], b[keep], level - 1
            low, high = levels[level][:2]
            shared = ~(low[a] ^ high[a]) & ~(low[b] ^ high[b])
            near = np.bitwise_count((low[a] ^ low[b]) & shared) <= max_distance
            open_pairs.append((level, a[near], b[near]))
            continue
        while True:  # join the groups of linked fingerprints, always under the first member
            one, two = group[a], group[b]
            apart = one != two
            if not apart.any():
                break
            np.minimum.at(group, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
            while (group[group] != group).any():
                group = group[group]
    return group


def links(distinct: DataFrame, max_distance: int = 3, node_limit: int = 4096) -> DataFrame:
    """Pairs ``(a, b)`` of ``doc_id`` whose chains connect all linked fingerprints.

    ``distinct`` holds each fingerprint once, with one ``doc_id`` to stand for it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
            ends = _node_starts(table)
            if table.num_rows < 1 << 16 or ends[-1] == 0:
                kept = table
                continue
            yield from _linked(table.slice(0, ends[-1]))
            kept = table.slice(ends[-1])
        if kept is not None and kept.num_rows:
            yield from _linked(kept)

    def _node_starts(table: pa.Table) -> np.ndarray:
        mask, pattern = table["mask"].to_numpy(), table["pattern"].to_numpy()
        return np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])))

    def _linked(table: pa.Table) -> Iterator[pa.RecordBatch]:
        starts = _node_starts(table)
        node = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, table.num_rows)))
        docs = table["doc_id"].to_numpy()
        group = link_sorted(table["fingerprint"].to_numpy().view(np.uint64), node, max_distance)
        linked = group != np.arange(len(group))
        yield pa.RecordBatch.from_arrays([pa.array(docs[group[linked]]), pa.array(docs[linked])], ["a", "b"])

    nodes = upper_nodes(distinct, max_distance, node_limit)
    return (
        nodes.repartition("mask", "pattern")
        .sortWithinPartitions("mask", "pattern", _gray_rank(F.col("fingerprint")))
        .select("mask", "pattern", "fingerprint", "doc_id")
        .mapInArrow(run, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, node_limit: int = 4096
) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the least ``doc_id`` that links reach, the row's own
    included.  Empty and null texts share the fingerprint zero and so one group.
    Repeated rows keep a result each; a null ``doc_id`` never names a group unless
    all its members have none.
    """
    prints = settle(fingerprints(docs, shingle_words))
    distinct = settle(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    known = distinct.where(F.col("doc_id").isNotNull())
    groups = connected_components(links(known, max_distance, node_limit), "a", "b")
    named = distinct.join(groups, distinct["doc_id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, node_limit: int = 4096
) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` names their group: one document of each group.

    Rows without a ``doc_id`` are kept, since nothing tells them apart.
    """
    groups = near_duplicates(docs, shingle_words, max_distance, node_limit)
    return without_documents(docs, groups.where(F.col("doc_id") != F.col("component_id")))

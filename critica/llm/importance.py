"""Draw the documents that most resemble a target collection, by importance resampling.

Every run of up to ``max_run`` words is a feature, hashed to a bucket by the CRC-32 of its
bytes.  A bucket that is commoner in the target than in the corpus adds to a
document's weight, a rarer one takes from it.  Gumbel noise, fixed by the seed and the
document's id, turns the highest scores into a random draw in proportion to the weights.

Word frequencies are very uneven, so the vocabulary is split.  The head, a bounded
number of the most frequent words and word pairs, is sent to every task: words with their CRC state, from
which a longer run goes on, and pairs with their bucket.  Anything else, the tail, is hashed
on the spot.  The head only saves time: bucket totals are exact and cover every text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critica.llm.words import row_sums, text_pieces
from critica.operators.iterate import settle
from critica.operators.sequence import global_row_numbers

# Digits, letters in lower case and all bytes of other characters stay; the rest parts words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts that lie in ``data`` between ``offsets``, and the bounds of each text's words."""
    raw = data.tobytes().translate(WORD_BYTES)
    words, bounds = [], [0]
    for first, last in pairwise(offsets.tolist()):
        words += raw[first:last].split()
        bounds.append(len(words))
    return words, np.array(bounds)


class WordStates(dict):
    """CRC-32 of each frequent word; any other word is hashed when asked for, and not kept."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


@dataclass(frozen=True)
class FeatureHasher:
    """Buckets of word runs, with a table for the frequent ones."""

    buckets: int
    max_run: int
    states: WordStates
    pairs: dict[tuple[bytes, bytes], int]

    def features(self, words: list[bytes], bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bucket of every feature, and the text that it belongs to."""
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        states = list(map(self.states.__getitem__, words))
        found, owners = [np.array(states, np.int64) % self.buckets], [text]
        for size in range(2, self.max_run + 1):
            inside = np.flatnonzero(text[: len(text) - size + 1] == text[size - 1 :]) if len(text) >= size else text[:0]
            if size == 2:
                buckets = np.zeros(len(inside), np.int64)
                for i, at in enumerate(inside.tolist()):
                    known = self.pairs.get((words[at], words[at + 1]))
                    buckets[i] = crc32(b" " + words[at + 1], states[at]) % self.buckets if known is None else known
                found.append(buckets)
            if self.max_run > 2:
                for at in inside.tolist():
                    states[at] = crc32(b" " + words[at + size - 1], states[at])
                if size > 2:
                    found.append(np.array([states[at] for at in inside.tolist()], np.int64) % self.buckets)
            owners.append(text[inside])
        return np.concatenate(found), np.concatenate(owners)


def frequent_features(docs: DataFrame, max_run: int, head: int, buckets: int) -> FeatureHasher:
    """A hasher that knows about ``head`` frequent words and, for longer runs, as many pairs.

    Each task reports its own most frequent ones only, so few rows are shuffled and at most
    ``head`` of each kind reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[Counter] = [Counter() for _ in range(min(max_run, 2))]
        for _, data, offsets in text_pieces(batches):
            words, bounds = split_words(data, offsets)
            seen[0].update(words)
            if max_run > 1:
                for first, last in pairwise(bounds.tolist()):
                    seen[1].update(b" ".join(pair) for pair in pairwise(words[first:last]))
            for i, counts in enumerate(seen):
                if len(counts) > 16 * head:
                    seen[i] = Counter(dict(counts.most_common(4 * head)))
        for size, counts in enumerate(seen, 1):
            top = counts.most_common(head)
            columns = [pa.array([size] * len(top), pa.int32()), pa.array([w for w, _ in top], pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in top], pa.int64())], ["size", "feature", "n"])

    counted = docs.select("text").mapInArrow(count, "size int, feature binary, n long").groupBy("size", "feature")
    totals = settle(counted.agg(F.sum("n").alias("n")))

    def best(size: int) -> list[bytes]:
        rows = totals.where(F.col("size") == size).orderBy(F.desc("n"), "feature").limit(head).collect()
        return [bytes(r.feature) for r in rows]

    pairs = {tuple(p.split(b" ")): crc32(p) % buckets for p in best(2)} if max_run > 1 else {}
    return FeatureHasher(buckets, max_run, WordStates((w, crc32(w)) for w in best(1)), pairs)


def bucket_totals(docs: DataFrame, hasher: FeatureHasher) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(hasher.buckets, np.int64)
        for _, data, offsets in text_pieces(batches):
            total += np.bincount(hasher.features(*split_words(data, offsets))[0], minlength=hasher.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    totals = np.zeros(hasher.buckets, np.int64)
    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in counts.collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, rounded down."""
    size, corpus_all, target_all = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = [
        (t + 1) * (corpus_all + size) / ((s + 1) * (target_all + size)) for s, t in zip(corpus.tolist(), target.tolist())
    ]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def resample_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    max_run: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    head: int = 1 << 15,
) -> DataFrame:
    """Each row's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` in the draw.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down; the
    others have no rank.  Ties go to the smaller ``doc_id``.  A null text has no words,
    and so a weight of zero.  Rows that share an id get the same noise and are
    ranked apart; a null id counts as an empty text in the noise and comes last in a tie.  An
    empty ``target`` leaves only the smoothing, an empty ``docs`` gives no rows.  Very
    long texts are read whole, one at a time.
    """
    hasher = frequent_features(docs, max_run, head, buckets)
    gains = bucket_gains(bucket_totals(docs, hasher), bucket_totals(target, hasher))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_pieces(batches):
            words, bounds = split_words(data, offsets)
            found, owners = hasher.features(words, bounds)
            order = np.argsort(owners, kind="stable")
            ends = np.searchsorted(owners[order], np.arange(len(bounds)))
            weights = row_sums(gains[found[order]], ends)
            columns = [pa.array(c.astype(np.int64)) for c in (np.diff(bounds), np.diff(ends), weights)]
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long"
    )
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = settle(
        weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= min_words).alias("fit"))
    )
    drawn = scored.where("fit").count() * percent // 100
    placed = global_row_numbers(scored, [F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    rank = F.when(F.col("fit") & (F.col("place") < drawn), F.col("place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))

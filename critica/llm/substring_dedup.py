"""Remove passages that already occur earlier in the corpus.

The corpus is its own reference: every document is parsed into factors, runs of
words copied from an earlier place, and literal words.  A stretch of ``window``
words that also starts earlier (in a document with a smaller id, or further up in the
same one) makes its words a duplicate.

1. The reference is indexed by phrases of eight words.  Of each stretch, the
   phrase with the least hash is selected, so equal stretches select the same one.
   A stretch can only have a copy if its phrase occurs more than once, which leaves
   most text out of the next step.
2. The remaining stretches are looked up in the index, which is cut in blocks by
   hash, and learn their earliest place.
3. Factors are merged from these lookups: stretches that follow each other in the text
   and in their earliest places make one factor.  It ends where the earliest place of
   the next stretch lies elsewhere, even if its own source goes on, so factors are not
   always the longest matches.  Together they cover exactly the duplicate words.
   All factors hold at least ``window`` words.

A text that equals an earlier one is a single factor and skips these steps.  Tasks settle the repeats among their own texts before anything is shuffled.  A
passage in very many documents sends one row per task to its block, not one per copy.
Stretches are compared by 64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critica.llm.words import find_words, hash_runs, hash_words, mix, text_pieces

PHRASE = 8
LEAST_ID = -(1 << 62)  # rows without an id get one below this, made from their text
PIECE = 8 << 20
FACTORS = "array<struct<start: int, n_words: int, source_doc: long, source_start: int>>"


def select_phrases(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every stretch inside one text: its start and the place of its least phrase; and all phrase hashes."""
    phrases = hash_runs(hashes, PHRASE)
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), phrases
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(row[: len(row) - window + 1] == row[window - 1 :])
    # The least of ``span`` phrases from two overlapping runs of a power of two; the first wins a tie.
    span, size, place = window - PHRASE + 1, 1, np.arange(len(phrases))
    while size * 2 <= span:
        ahead, here = place[size:], place[:-size]
        place = np.where(phrases[ahead] < phrases[here], ahead, here)
        size *= 2
    one, two = place[starts], place[starts + span - size]
    return starts, np.where(phrases[two] < phrases[one], two, one), phrases


def _first_of_equals(keys: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """For each key, the index of the equal key that comes first by ``order``."""
    ranked = np.lexsort([*order[::-1], keys])
    new = np.append(True, keys[ranked][1:] != keys[ranked][:-1])[: len(keys)]
    first = np.empty(len(keys), np.int64)
    first[ranked] = ranked[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    return first


def _spread(keys: np.ndarray, settled: np.ndarray) -> pa.Array:
    """The keys, with settled rows under keys of their own, since they need no block."""
    own = mix(keys + np.arange(1, len(keys) + 1, dtype=np.uint64))
    return pa.array(np.where(settled, own, keys).view(np.int64))


def _phrase_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_pieces(batches, limit=PIECE):
            starts, bounds = find_words(data, offsets)
            _, least, phrases = select_phrases(hash_words(data, starts), bounds, window)
            chosen = np.unique(least)
            keys, text = phrases[chosen], np.searchsorted(bounds, chosen, "right") - 1
            first = _first_of_equals(keys)
            again = first != np.arange(len(first))
            repeated = again.copy()
            repeated[first[again]] = True
            yield pa.RecordBatch.from_arrays(
                [
                    _spread(keys, again),
                    rows.column(0).take(pa.array(text)),
                    pa.array((chosen - bounds[text]).astype(np.int32)),
                    pa.array(repeated),
                ],
                ["hash", "id", "place", "repeated"],
            )

    return run


def _stretch_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_pieces(batches, limit=PIECE):
            begins, bounds = find_words(data, offsets)
            hashes = hash_words(data, begins)
            starts, least, phrases = select_phrases(hashes, bounds, window)
            places = rows.column(1)
            text = np.repeat(np.arange(rows.num_rows), places.value_lengths().fill_null(0).to_numpy())
            repeated = np.zeros(len(phrases) + PHRASE, bool)
            at = bounds[text] + places.flatten().to_numpy()
            repeated[at[at < bounds[text + 1]]] = True  # an id with several texts can name places beyond this one
            starts = starts[repeated[least]]
            keys = hash_runs(hashes, window)[starts]
            text = np.searchsorted(bounds, starts, "right") - 1
            ids, starts = rows.column(0).to_numpy()[text], starts - bounds[text]
            first = _first_of_equals(keys, ids, starts)
            later = (ids[first] != ids) | (starts[first] != starts)
            yield pa.RecordBatch.from_arrays(
                [
                    _spread(keys, later),
                    pa.array(ids),
                    pa.array(starts.astype(np.int32)),
                    pa.array(ids[first], mask=~later),
                    pa.array(starts[first].astype(np.int32), mask=~later),
                ],
                ["hash", "id", "start", "source_doc", "source_start"],
            )

    return run


def parse_factors(
    starts: list[int], source_docs: list[int], source_starts: list[int], window: int
) -> list[tuple[int, int, int, int]]:
    """Greedy factors (start, words, source) from a text's stretches that have an earlier place."""
    factors: list[tuple[int, int, int, int]] = []
    for start, doc, source in sorted(set(zip(starts, source_docs, source_starts))):
        if factors:
            first, words, last_doc, last_source = factors[-1]
            ahead = start - first
            if ahead == words - window + 1 and (doc, source) == (last_doc, last_source + ahead):
                factors[-1] = (first, words + 1, doc, last_source)
                continue
        factors.append((start, window, doc, source))
    return factors


def _cut(window: int):
    kinds = pa.struct(
        [("start", pa.int32()), ("n_words", pa.int32()), ("source_doc", pa.int64()), ("source_start", pa.int32())]
    )
    names = ["doc_id", "n_words", "n_removed", "kept_text", "factors"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 64):
                ids, *columns = batch.slice(row, 64).columns
                out = []
                for text, copied, *stretches in zip(*(c.to_pylist() for c in columns)):
                    words = (text or "").encode().split()
                    factors = parse_factors(*stretches, window) if stretches[0] else []
                    if copied is not None and len(words) >= window:
                        factors = [(0, len(words), copied, 0)]
                    kept, upto = [], 0
                    for start, size, _, _ in factors:
                        kept += words[upto:start]
                        upto = max(upto, start + size)
                    kept += words[upto:]
                    found = [dict(zip(kinds.names, f)) for f in factors]
                    out.append((len(words), len(words) - len(kept), b" ".join(kept).decode(), found))
                types = (pa.int64(), pa.int64(), pa.string(), pa.list_(kinds))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(zip(*out), types))], names)

    return run


def later_copies(texts: DataFrame) -> DataFrame:
    """``id`` and ``copied``: texts that equal the whole text of a smaller id, and the least such id."""
    hashed = texts.select("id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    first = hashed.groupBy("h1", "h2").agg(F.min("id").alias("copied"))
    return hashed.join(first, ["h1", "h2"]).where(F.col("id") != F.col("copied")).select("id", "copied").distinct()


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` and ``factors``.

    ``kept_text`` joins the words that are left by one space.  ``factors`` are the removed
    spans in words, with the earlier place each was copied from; they can overlap.  A
    null text counts as empty.  Rows with the same ``doc_id`` are read as copies of one
    document and treated alike; rows without one come before all others, ordered by a
    hash of their text, and are named by a number below -2**62 where they are a source.
    ``window`` must be at least eight words.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit(-LEAST_ID - 1)) + F.lit(2 * LEAST_ID)
    texts = docs.select(F.coalesce("doc_id", made).alias("id"), "text")  # shuffled once, used twice
    known = F.col("repeated") | (F.count(F.lit(1)).over(Window.partitionBy("hash")) > 1)
    phrases = (
        texts.mapInArrow(_phrase_rows(window), "hash long, id long, place int, repeated boolean")
        .withColumn("repeated", known)
        .where("repeated")
        .groupBy("id")
        .agg(F.collect_list("place").alias("places"))
    )
    copies = later_copies(texts)
    earliest = Window.partitionBy("hash").orderBy("id", "start")
    settled = F.col("source_doc").isNotNull()
    stretches = (
        texts.join(phrases.join(copies, "id", "left_anti"), "id")
        .select("id", "places", "text")
        .mapInArrow(_stretch_rows(window), "hash long, id long, start int, source_doc long, source_start int")
        .withColumns({"first_doc": F.first("id").over(earliest), "first_start": F.first("start").over(earliest)})
        .where(settled | (F.col("id") != F.col("first_doc")) | (F.col("start") != F.col("first_start")))
        .groupBy("id")
        .agg(
            F.collect_list("start").alias("starts"),
            F.collect_list(F.coalesce("source_doc", "first_doc")).alias("source_docs"),
            F.collect_list(F.coalesce("source_start", "first_start")).alias("source_starts"),
        )
    )
    return (
        texts.join(stretches.join(copies, "id", "full_outer"), "id", "left")
        .select(F.when(F.col("id") >= LEAST_ID, F.col("id")).alias("doc_id"), "text", "copied", "starts", "source_docs", "source_starts")
        .mapInArrow(_cut(window), f"doc_id long, n_words long, n_removed long, kept_text string, factors {FACTORS}")
    )

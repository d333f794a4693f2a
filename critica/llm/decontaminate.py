"""Find benchmark items in documents, also when they were slightly edited.

The search follows the q-gram lemma.  A passage within ``k`` edits of an item of
``m`` bytes shares at least ``m - q + 1 - k * q`` of the item's q-grams with it, and
their diagonals (text place minus item place) differ by at most ``k``.  Shared
q-grams are counted in overlapping diagonal bands, wide enough for every such
passage to fit in one band whole.  Only bands that reach the count are aligned
with the item, inside the band.

Items and texts are compared as UTF-8 bytes without letter case and with every
ASCII white space character read as a space, so an edit is a changed, missing or
extra byte.  Folding case keeps the length of every character, so that places in the
folded text are places in the text; the few letters whose other case takes more or
fewer bytes stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critica.llm.rows import without_documents
from critica.llm.words import SPACE, text_pieces

Q = 8
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32
FOLD[SPACE] = 32
CASED = 1 << 17  # no letter from here on has a case
TABLE_BITS = 22


def _fold_character(char: str) -> bytes:
    own = char.encode()
    return next((f for f in (char.casefold().encode(), char.lower().encode()) if len(f) == len(own)), own)


@cache
def _case_changes() -> np.ndarray:
    """For each code point above ASCII, the bits that folding flips in its UTF-8 bytes."""
    changes = np.zeros((CASED, 4), np.uint8)
    for code in range(128, CASED):
        char = chr(code)
        if char.casefold() != char:
            own, folded = char.encode(), _fold_character(char)
            changes[code, : len(own)] = np.bitwise_xor(np.frombuffer(own, np.uint8), np.frombuffer(folded, np.uint8))
    return changes


def fold_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with letters in lower case and white space as spaces, all at their old places."""
    out = FOLD[data]
    leads = np.flatnonzero(data >= 0xC0)
    for size, least, end in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0xF8)):
        at = leads[(data[leads] >= least) & (data[leads] < end) & (leads + size <= len(data))]
        code = data[at].astype(np.int64) - least
        for step in range(1, size):
            code = code << 6 | data[at + step] & 0x3F
        flips = _case_changes()[np.where(code < CASED, code, 0)]
        cased = flips.any(axis=1)
        at, flips = at[cased], flips[cased]
        for step in range(size):
            out[at + step] ^= flips[:, step]
    return out


def qgrams(data: np.ndarray) -> np.ndarray:
    """The ``Q`` bytes from each place on, as one number."""
    out = np.empty(max(0, len(data) - Q + 1), "<u8")
    for step in range(min(Q, len(out))):
        part = out[step::Q]
        part[:] = data[step : step + Q * len(part)].view("<u8")
    return out


def _slot(codes: np.ndarray) -> np.ndarray:
    return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).view(np.int64)


class ItemIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: tuple[tuple[int, str], ...], max_edits: float):
        folded = [(i, fold_case(np.frombuffer(t.encode(), np.uint8))) for i, t in items]
        folded = [(i, t) for i, t in folded if len(t) >= Q]
        self.ids = [i for i, _ in folded]
        self.texts = [t for _, t in folded]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        # The lemma says something only while the count it asks for stays above zero.
        self.edits = np.minimum((self.sizes * max_edits).astype(np.int64), (self.sizes - Q) // Q)
        self.needed = self.sizes - Q + 1 - self.edits * Q
        codes = np.concatenate([qgrams(t) for t in self.texts]) if folded else np.empty(0, np.uint64)
        item = np.repeat(np.arange(len(self.sizes)), self.sizes - Q + 1)
        self.begins = np.cumsum(self.sizes - Q + 1) - (self.sizes - Q + 1)
        order = np.argsort(codes, kind="stable")
        self.item = item[order]
        self.codes, self.code, self.count = np.unique(codes, return_inverse=True, return_counts=True)
        self.first = np.cumsum(self.count) - self.count
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[_slot(self.codes)] = True

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows ``(text, item, first diagonal of the band)`` that hold enough shared q-grams.

        A q-gram's items are looked up once for each text that has it, however often it does.  Places are
        compared only for items of which the text has enough q-grams at all.
        """
        codes = qgrams(data)
        at = np.flatnonzero(self.table[_slot(codes)])
        found = np.searchsorted(self.codes, codes[at])
        same = self.codes[np.minimum(found, len(self.codes) - 1)] == codes[at]
        at, found = at[same], found[same]
        held = (np.searchsorted(offsets, at, "right") - 1) * len(self.codes) + found
        order = np.argsort(held, kind="stable")
        at = at[order]
        held, first, times = np.unique(held[order], return_index=True, return_counts=True)
        text, code = np.divmod(held, len(self.codes))
        out = [np.empty((0, 3), np.int64)]
        for some in _slices(self.count[code], np.append(True, text[1:] != text[:-1])):
            entry, hit = _expand(self.first[code[some]], self.count[code[some]])
            pairs, shared = np.unique(text[some][hit] * len(self.ids) + self.item[entry], return_counts=True)
            pairs = pairs[shared >= self.needed[pairs % len(self.ids)]]
            for few in _slices(self.sizes[pairs % len(self.ids)]):
                out.append(self._bands(pairs[few], held, first, times, at, offsets))
        return np.concatenate(out)

    def _bands(self, pairs, held, first, times, at, offsets) -> np.ndarray:
        """The bands of diagonals in which these pairs of text and item share enough q-grams."""
        text, item = np.divmod(pairs, len(self.ids))
        place, pair = _expand(self.begins[item], self.sizes[item] - Q + 1)
        wanted = text[pair] * len(self.codes) + self.code[place]
        known = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
        same = held[known] == wanted
        place, pair, known = place[same] - self.begins[item[pair[same]]], pair[same], known[same]
        out = [np.empty((0, 3), np.int64)]
        for some in _slices(times[known], np.append(True, pair[1:] != pair[:-1])):
            hit, owner = _expand(first[known[some]], times[known[some]])
            both = pair[some][owner]
            # Bands are 2 (k + 1) wide and start every k + 1 diagonals.
            step = self.edits[item[both]] + 1
            band = (at[hit] - offsets[text[both]] - place[some][owner]) // step
            shift = 1 << 40
            keys = np.concatenate([both, both]) * 2 * shift + shift + np.concatenate([band, band - 1])
            keys, counts = np.unique(keys, return_counts=True)
            both, band = keys // (2 * shift), keys % (2 * shift) - shift
            kept = counts >= self.needed[item[both]]
            both, band = both[kept], band[kept]
            out.append(np.stack([text[both], item[both], band * (self.edits[item[both]] + 1)], axis=1))
        return np.concatenate(out)


def _expand(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the runs that start at ``first``, and the run of each."""
    run = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(run)) + np.repeat(first - np.cumsum(counts) + counts, counts), run


def _slices(sizes: np.ndarray, begins: np.ndarray | None = None, limit: int = 1 << 21) -> Iterator[slice]:
    """Slices of about ``limit`` in total size, or of one group, where groups start at ``begins``."""
    starts = np.arange(len(sizes)) if begins is None else np.flatnonzero(begins[: len(sizes)])
    before = np.append(0, np.cumsum(sizes))[np.append(starts, len(sizes))]
    group = 0
    while group < len(starts):
        last = max(group + 1, int(np.searchsorted(before, before[group] + limit, "right")) - 1)
        yield slice(starts[group], starts[last] if last < len(starts) else len(sizes))
        group = last


def align(item: np.ndarray, text: np.ndarray, diagonal: int, edits: int) -> tuple[int, int, int] | None:
    """Fewest edits, start and end of the item in the text, starting in the band at ``diagonal``.

    A cell holds the edits and, in its low bits, the start; cells run over the
    diagonals of the band, ``edits`` more on either side.
    """
    starts, one = 2 * (edits + 1), 1 << 40
    exact = text[max(0, diagonal) : diagonal + starts + len(item) - 1].tobytes().find(item.tobytes())
    if exact >= 0:
        return 0, max(0, diagonal) + exact, max(0, diagonal) + exact + len(item)
    width = starts + 2 * edits
    begin = diagonal - edits
    places = np.arange(begin, begin + width + len(item))
    inside = (places >= 0) & (places < len(text))
    padded = np.where(inside, text[np.clip(places, 0, len(text) - 1)].astype(np.int64), -1)
    free = np.arange(begin, begin + width)
    cells = np.where((free >= max(0, diagonal)) & (free < diagonal + starts), np.maximum(free, 0), one * (edits + 1))
    steps = np.arange(width) * one
    for i, byte in enumerate(item):
        changed = cells + (padded[i : i + width] != byte) * one
        dropped = np.append(cells[1:], one * (edits + 1)) + one
        cells = np.minimum.accumulate(np.minimum(changed, dropped) - steps) + steps
    best = int(cells.argmin())
    cost, start = divmod(int(cells[best]), one)
    return (cost, start, min(len(text), begin + best + len(item))) if cost <= edits else None


@cache
def _index(items: tuple[tuple[int, str], ...], max_edits: float) -> ItemIndex:
    return ItemIndex(items, max_edits)


def _matches(index: ItemIndex, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    found: list[tuple[int, int, int, int, int]] = []
    if not index.ids or len(data) < Q:
        return found
    folded = fold_case(data)
    for row, item, diagonal in index.candidates(folded, offsets).tolist():
        text = folded[offsets[row] : offsets[row + 1]]
        limit = int(index.edits[item])
        again = bool(found) and found[-1][:2] == (row, item)
        if again and found[-1][4] == 0 and diagonal + 2 * limit + 2 <= found[-1][3]:
            continue  # the band starts inside a perfect match
        hit = align(index.texts[item], text, diagonal, limit)
        if hit is None:
            continue
        edits, start, end = hit
        if again and start < found[-1][3]:  # the next band sees the same passage
            if edits < found[-1][4]:
                found[-1] = (row, item, start, end, edits)
            continue
        found.append((row, item, start, end, edits))
    return found


def find_items(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.08, block_bytes: int = 2 << 20) -> DataFrame:
    """One row per benchmark passage in a document.

    Returns ``doc_id``, ``item_id``, the ``start_byte`` and ``end_byte`` of the passage in
    the UTF-8 text, and its ``edits``.  ``max_edits`` is the share of an item's bytes that
    may differ.  Items shorter than eight bytes or null are too short to
    identify and are not searched; null texts hold nothing.  Repeated documents and
    repeated items are reported each.

    The benchmark is searched in blocks of about ``block_bytes``, one pass over the
    documents for each, so its size is not limited by one task's memory.
    """
    items = benchmark.select("item_id", "text").where(F.octet_length("text") >= Q)
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // block_bytes + 1
    results = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        part = tuple(tuple(r) for r in own.collect())  # one block, bounded by block_bytes

        def run(batches: Iterator[pa.RecordBatch], part=part) -> Iterator[pa.RecordBatch]:
            index = _index(part, max_edits)
            for rows, data, offsets in text_pieces(batches, limit=2 << 20):
                hits = _matches(index, data, offsets)
                columns = list(zip(*hits)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0).take(pa.array(columns[0], pa.int64())),
                        pa.array([index.ids[i] for i in columns[1]], pa.int64()),
                        *(pa.array(c, pa.int64()) for c in columns[2:]),
                    ],
                    ["doc_id", "item_id", "start_byte", "end_byte", "edits"],
                )

        found = docs.select("doc_id", "text").mapInArrow(
            run, "doc_id long, item_id long, start_byte long, end_byte long, edits long"
        )
        results = found if results is None else results.unionByName(found)
    return results


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage.

    Rows without a ``doc_id`` stay, since no match can be traced to them.
    """
    return without_documents(docs, find_items(docs, benchmark, **settings))

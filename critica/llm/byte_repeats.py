"""Remove long byte strings that occur more than once in the corpus, wherever they start.

Every window of ``window`` bytes holds grams of a quarter of its size.  The least gram by hash is
its anchor, so equal windows have the same anchor at the same place, and consecutive windows
mostly share one.  The stretch of text that such a run of windows covers is one row:

1. Anchors that occur once rule out all their windows, which drops most of the text.
2. A stretch that occurs more than once as a whole is repeated in all its windows.
3. What is left are stretches around the same anchor that differ somewhere.  They are ordered like the
   suffixes of a suffix array, once to the right of the anchor and once to the left: a multikey quicksort
   compares the first bytes, and blind tries order the groups that agree further.  Two windows are
   equal if what neighbours in both orders have in common spans them.

Step 3 compares the bytes themselves; steps 1 and 2 use 64 and 128 bits of hashes.  Stretches repeated
within a task count once in the shuffles after it, and joins on anchors can be split.  Where very many
different stretches share an anchor, their windows are counted one by one, by 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critica.llm.words import mix, text_pieces
from critica.operators.iterate import settle
from critica.session import new_run_folder

VALUES = np.random.default_rng(400).integers(1, 2**64, 256, dtype=np.uint64)
BASES = [0x9E3779B97F4A7C15, 0xD1342543DE82EF95]
WORD, SHALLOW = 8, 16  # the quicksort's character, and the depth where tries take over


class StringHashes:
    """Hashes of any stretches of some bytes, from sums over their prefixes."""

    def __init__(self, data: np.ndarray, base: int):
        size = len(data) + 1
        self.inverse = self._powers(pow(base, -1, 1 << 64), size)
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(VALUES[data] * self._powers(base, size)[:-1], out=self.sums[1:])

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        return np.cumprod(powers)

    def __call__(self, first: np.ndarray | slice, last: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[last] - self.sums[first]) * self.inverse[first])


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of ``size`` values from each position on."""
    reach = 1
    while reach * 2 <= size:
        values = pick(values[reach:], values[:-reach])
        reach *= 2
    return pick(values[size - reach :], values[: len(values) - size + reach]) if size > reach else values


def find_stretches(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Text, begin, end and anchor of every run of windows with the same anchor, and two hashes.

    The first hash names the anchor, the second the whole stretch and the anchor's place in it.
    """
    gram = window // 4
    text = np.flatnonzero(np.diff(offsets) >= window)
    if not len(text):
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),) * 2
    one, two = (StringHashes(data, base) for base in BASES)
    grams = one(slice(0, len(data) - gram + 1), slice(gram, None))
    span = window - gram + 1
    least = _slide(grams, span, np.minimum)  # by window
    padded = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    anchors = np.flatnonzero(_slide(padded, span, np.maximum) == grams)
    # A run ends where the least gram changes or its first place leaves the window.
    breaks = np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, anchors + 1, offsets[text]])
    last_start = offsets[text + 1] - window
    begins = np.unique(breaks)
    owner = np.searchsorted(offsets[text], begins, "right") - 1
    inside = (owner >= 0) & (begins <= last_start[owner])
    begins, owner = begins[inside], owner[inside]
    at = np.searchsorted(anchors, begins)
    while len(wrong := np.flatnonzero(grams[anchors[at]] != least[begins])):
        at[wrong] += 1
    place = anchors[at]
    new = np.append(True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]))
    begins, place, owner = begins[new], place[new], owner[new]
    ends = np.append(begins[1:] - 1, 0)
    final = np.append(owner[1:] != owner[:-1], True)
    ends[final] = last_start[owner[final]]
    ends += window
    return text[owner], begins, ends, place, grams[place], two(begins, ends) ^ mix((place - begins).astype(np.uint64))


def _blocks(data: np.ndarray, offsets: np.ndarray, window: int, block: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of the data as they are, but a very long text in blocks that overlap by a window."""
    if len(data) <= 2 * block or len(offsets) > 2:
        yield 0, data, offsets
        return
    for first in range(0, len(data), block):
        part = data[first : first + block + window - 1]
        yield first, part, np.array([0, len(part)])


def first_of_equals(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a row equals an earlier one, and whether it equals any other."""
    order = np.lexsort(keys)
    same = np.ones(len(order), bool)
    same[:1] = False
    for key in keys:
        same[1:] &= key[order][1:] == key[order][:-1]
    again, several = np.empty(len(order), bool), np.empty(len(order), bool)
    again[order] = same
    several[order] = same | np.append(same[1:], False)[: len(order)]
    return again, several


def _common(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common from their start."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differing.bit_length() + 7) // 8


def _trie_order(strings: list[bytes], items: list[int]) -> list[int]:
    """Order items by their strings with a blind trie: only branching bytes are looked at on the way down.

    An inner node is its depth and its children by byte; a leaf is a list of items with equal strings.
    """

    def branch(item: int, depth: int) -> int:
        return strings[item][depth] if depth < len(strings[item]) else -1

    root: list | tuple = [items[0]]
    for item in items[1:]:
        node = root
        while isinstance(node, tuple):  # any leaf below shows how far the way down was right
            node = node[1].get(branch(item, node[0])) or next(iter(node[1].values()))
        other = node[0]
        if strings[item] == strings[other]:
            node.append(item)
            continue
        depth = _common(strings[item], strings[other])
        parent, node = None, root
        while isinstance(node, tuple) and node[0] < depth:
            parent, node = node, node[1][branch(item, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][branch(item, depth)] = [item]
        else:
            split = (depth, {branch(other, depth): node, branch(item, depth): [item]})
            if parent is None:
                root = split
            else:
                parent[1][branch(item, parent[0])] = split
    order, open_nodes = [], [root]
    while open_nodes:
        node = open_nodes.pop()
        if isinstance(node, list):
            order += node
        else:
            open_nodes += [node[1][b] for b in sorted(node[1], reverse=True)]
    return order


def sort_strings(strings: list[bytes], items: list[int]) -> list[int]:
    """Order items by their strings: multikey quicksort at first, blind tries for those that agree further."""
    order, waiting = [], [(items, 0)]
    while waiting:
        items, depth = waiting.pop()
        if len(items) < 2:
            order += items
        elif depth >= SHALLOW:
            order += _trie_order(strings, items)
        else:
            parts = [strings[i][depth : depth + WORD] for i in items]
            pivot = parts[len(parts) // 2]
            less, equal, more = [], [], []
            for item, part in zip(items, parts):
                (less if part < pivot else more if part > pivot else equal).append(item)
            waiting += [(more, depth), (equal, depth + WORD if len(pivot) == WORD else SHALLOW), (less, depth)]
    return order


def _classes(strings: list[bytes], groups: list[range]) -> tuple[np.ndarray, np.ndarray]:
    """The place of each string in the order of its group, and how much each has in common with the one before it."""
    order, common = [], []
    for group in groups:
        own = sort_strings(strings, list(group))
        common += [-1, *(_common(strings[a], strings[b]) for a, b in pairwise(own))]
        order += own
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return place, np.array(common)


def repeated_windows(
    stretches: list[bytes], anchors: np.ndarray, groups: list[range], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretch, begin and end of all runs of windows that another stretch of the same group holds too.

    ``anchors`` tells where in its stretch the group's common gram begins.
    """
    gram, sizes = window // 4, np.array([len(s) for s in stretches])
    right, right_common = _classes([s[a + gram :] for s, a in zip(stretches, anchors.tolist())], groups)
    left, left_common = _classes([s[:a][::-1] for s, a in zip(stretches, anchors.tolist())], groups)
    found = np.zeros((window - gram + 2, len(stretches)), bool)
    for ahead in range(window - gram + 1):  # bytes of the window before the anchor
        held = np.flatnonzero((ahead <= anchors) & (anchors - ahead + window <= sizes))
        before = np.cumsum(left_common < ahead)[left[held]]
        after = np.cumsum(right_common < window - gram - ahead)[right[held]]
        found[ahead, held] = first_of_equals(before, after)[1]
    change = np.diff(found.astype(np.int8), axis=0, prepend=0).T
    item, low = np.nonzero(change > 0)
    high = np.nonzero(change < 0)[1] - 1
    return item, anchors[item] - high, anchors[item] - low + window


STRETCH = "anchor long, whole long, id long, mark long, start long, size int, place int, again boolean, several boolean"
SPAN = "id long, mark long, start long, size int"


def _stretch_rows(window: int, block: int):
    names = [field.split()[0] for field in STRETCH.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_pieces(batches, limit=block):
            for first, part, bounds in _blocks(data, offsets, window, block):
                text, begin, end, place, anchor, whole = find_stretches(part, bounds, window)
                again, several = first_of_equals(anchor, whole)
                owner = pa.array(text)
                start = begin - bounds[text] + first
                columns = [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))]
                columns += [rows.column(0).take(owner), rows.column(1).take(owner), pa.array(start)]
                columns += [pa.array((end - begin).astype(np.int32)), pa.array((place - begin).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(again), pa.array(several)], names)

    return run


def _read_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that were listed for each text."""
    for batch in batches:
        for row in range(batch.num_rows):
            id, mark, listed, text = (c[row].as_py() for c in batch.columns)
            data = (text or "").encode()
            for first in range(0, len(listed), 1024):
                part = [{**s, "id": id, "mark": mark, "bytes": data[s["start"] : s["start"] + s["size"]]} for s in listed[first : first + 1024]]
                yield pa.RecordBatch.from_pylist(part, READ_SCHEMA)


READ = "anchor long, several boolean, id long, mark long, start long, place int, bytes binary"
READ_SCHEMA = pa.schema(
    {"anchor": pa.int64(), "several": pa.bool_(), "id": pa.int64(), "mark": pa.int64()}
    | {"start": pa.int64(), "place": pa.int32(), "bytes": pa.binary()}
)


def _spans(rows: pa.RecordBatch | pa.Table, item: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    owner = pa.array(item)
    start = rows.column("start").to_numpy()[item] + begin
    columns = [rows.column(c).take(owner) for c in ("id", "mark")]
    return pa.RecordBatch.from_arrays([*columns, pa.array(start), pa.array((end - begin).astype(np.int32))], ["id", "mark", "start", "size"])


def _sort_groups(window: int, batch_rows: int = 4096):
    """Repeated windows of the stretches around each anchor; all stretches of an anchor come one after the other."""

    def solve(rows: list[dict]) -> pa.RecordBatch:
        table = pa.RecordBatch.from_pylist(rows, READ_SCHEMA)
        bounds, groups = 0, []
        for _, group in groupby(rows, lambda r: r["anchor"]):
            groups.append(range(bounds, bounds := bounds + len(list(group))))
        found = repeated_windows([r["bytes"] for r in rows], table.column("place").to_numpy().astype(np.int64), groups, window)
        return _spans(table, *found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if len(held) >= batch_rows and row["anchor"] != held[-1]["anchor"]:
                    yield solve(held)
                    held = []
                held.append(row)
        if held:
            yield solve(held)

    return run


def _window_rows(window: int):
    """Two hashes of every window of some stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                rows = batch.slice(first, 1024)
                stretches = rows.column("bytes").to_pylist()
                data, size = np.frombuffer(b"".join(stretches), np.uint8), np.array([len(s) for s in stretches])
                count = size - window + 1
                item = np.repeat(np.arange(len(size)), count)
                begin = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
                at = begin + (np.cumsum(size) - size)[item]
                one, two = (StringHashes(data, base)(at, at + window) for base in BASES)
                again, several = first_of_equals(one, two)
                several |= rows.column("several").to_numpy(zero_copy_only=False)[item]
                spans = _spans(rows, item, begin, begin + window)
                columns = [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), *spans.columns, pa.array(again), pa.array(several)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "whole", *spans.schema.names, "again", "several"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "spans", "kept"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct({"start": pa.int64(), "size": pa.int64()})), pa.binary()]
    for batch in batches:
        for first in range(0, batch.num_rows, 64):
            out = []
            for doc_id, text, found in zip(*(c.to_pylist() for c in batch.slice(first, 64).columns)):
                data, spans = (text or "").encode(), []
                for start, end in sorted((s["start"], s["start"] + s["size"]) for s in found or []):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                edges = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                removed = [{"start": a, "size": b - a} for a, b in spans]
                out.append((doc_id, len(data), len(data) - len(kept), removed, kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _repeated(rows: DataFrame) -> DataFrame:
    """Rows with ``n``, how often their strings occur; a task's own repeats come as one row."""
    same = Window.partitionBy("anchor", "whole")
    return rows.where("not again").withColumn("n", F.count(F.lit(1)).over(same) + F.col("several").cast("int"))


def remove_repeated_bytes(docs: DataFrame, window: int = 400, crowd: int = 20_000, block: int = 1 << 20) -> DataFrame:
    """Each row's ``doc_id``, ``n_bytes``, ``n_removed``, removed ``spans`` and ``kept`` bytes.

    A byte of a text's UTF-8 is removed if any string of ``window`` bytes that covers it also starts elsewhere,
    in the same text or another; the first occurrence goes too.  ``spans`` are maximal.  A cut can
    fall inside a character, so what is kept are bytes.

    A null text is empty, and texts shorter than ``window`` stay whole.  Each row is a document of
    its own, also where ids are null or repeated: equal long rows remove each other.  Very long texts are hashed
    in blocks of ``block`` bytes.  An anchor with over ``crowd`` different stretches has its windows counted one by one.
    """
    spark = docs.sparkSession
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(doc_id, F.coalesce(doc_id, F.lit(0)).alias("id"), F.xxhash64("text").alias("mark"), "text")
    folder = new_run_folder(spark, "stretches")
    texts.select("id", "mark", "text").mapInArrow(_stretch_rows(window, block), STRETCH).write.parquet(folder)
    stretches = spark.read.parquet(folder)
    shared = settle(
        stretches.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("n"))
        .where("n > 1").select("anchor", "kinds")
    )
    again = stretches.where("again")
    counted = _repeated(stretches.join(shared, "anchor"))
    whole = counted.where("n > 1")
    nth = F.row_number().over(Window.partitionBy("anchor", "whole").orderBy("id", "mark", "start"))
    unclear = counted.where("kinds > 1").withColumn("nth", nth).where("nth = 1")
    listed = F.collect_list(F.struct("anchor", (F.col("n") > 1).alias("several"), "start", "size", "place")).alias("listed")

    def read(rows: DataFrame) -> DataFrame:
        by_text = rows.groupBy("id", "mark").agg(listed).join(texts, ["id", "mark"])
        return by_text.select("id", "mark", "listed", "text").mapInArrow(_read_stretches, READ)

    groups = read(unclear.where(F.col("kinds") <= crowd)).repartition("anchor").sortWithinPartitions("anchor")
    sorted_groups = groups.mapInArrow(_sort_groups(window), SPAN)
    windows = read(unclear.where(F.col("kinds") > crowd)).mapInArrow(
        _window_rows(window), f"anchor long, whole long, {SPAN}, again boolean, several boolean"
    )
    names = ["id", "mark", "start", "size"]
    spans = again.select(*names).unionByName(whole.select(*names)).unionByName(sorted_groups)
    spans = spans.unionByName(windows.where("again").select(*names)).unionByName(_repeated(windows).where("n > 1").select(*names))
    by_text = spans.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "size")).alias("found"))
    return (
        texts.join(by_text, ["id", "mark"], "left")
        .select("doc_id", "text", "found")
        .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, size: long>>, kept binary")
    )


def count_spans(cleaned: DataFrame) -> DataFrame:
    """The sizes of a cleaned corpus and a digest of what is kept."""
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )

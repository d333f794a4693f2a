"""Word positions and word hashes of whole Arrow columns of text, in numpy.

A word is a run of bytes other than the six ASCII white-space characters, which
in UTF-8 is the same as a run of such characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# One random 64-bit value for each byte, none for white space.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
BYTE_VALUES[SPACE] = 0
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Piece = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def text_pieces(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = 4 << 20) -> Iterator[Piece]:
    """Cut batches into pieces of whole rows with at most ``limit`` bytes of text.

    A longer text makes a piece of its own.  Yields the rows, their text bytes and
    the offsets of each row in them; a null text counts as empty.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        column = column.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(column):
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), len(column))
            yield (
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word, and for each row the number of words before it (plus the total)."""
    word = ~SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = word[rows]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words everywhere."""
    out = np.empty(len(starts), np.uint64)
    ends = np.append(starts[1:], len(data))
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + block)))
        begin, own = starts[first], starts[first:last]
        place = np.arange(ends[last - 1] - begin) - np.repeat(own - begin, ends[first:last] - own)
        powers = np.full(int(place.max()) + 1, MULTIPLIER)
        powers[0] = 1
        values = BYTE_VALUES[data[begin : ends[last - 1]]] * np.cumprod(powers)[place]
        out[first:last] = np.add.reduceat(values, own - begin)
        first = last
    return mix(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all 64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_runs(words: np.ndarray, length: int, multiplier: np.uint64 = MULTIPLIER) -> np.ndarray:
    """A hash of the ``length`` consecutive word hashes from each position on.

    Runs are built by doubling; the last ``length - 1`` positions have none.
    """
    if len(words) < length:
        return words[:0]
    total, size, power, out, covered = words, 1, multiplier, None, 0
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                if out is None:
                    out = total
                else:
                    keep = len(words) - covered - size + 1
                    out = out[:keep] * power + total[covered : covered + keep]
                covered += size
            if covered == length:
                return mix(out)
            total = total[:-size] * power + total[size:]
            size, power = size * 2, power * power


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each row's offsets; zero for an empty row."""
    out = np.zeros(len(offsets) - 1, np.int64)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full], dtype=np.int64)
    return out

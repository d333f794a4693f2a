"""Counts over whole document texts, for quality rules and quality models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from critica.llm.words import SPACE, find_words, hash_runs, hash_words, mix, row_sums, text_pieces


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = _bytes("#*$%&|<>")
# Bytes to count, by name; all but the last two are ASCII characters.
BYTE_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_upper": _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_digits": _bytes("0123456789"),
    "n_stops": _bytes("."),
    "n_commas": _bytes(","),
    "n_exclaims": _bytes("!?"),
    "n_bars": _bytes("|"),
    "n_line_ends": _bytes("\n"),
    "n_wide": np.arange(256) >= 0xC0,
    "word_chars": ~SPACE & ((np.arange(256) & 0xC0) != 0x80),
}
COUNTS = ("n_words", *BYTE_CLASSES, "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_doubled_words")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once and whether this is its first place."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    several, first = np.empty(len(keys), bool), np.empty(len(keys), bool)
    several[order] = ~new | ~np.append(new[1:], True)
    first[order] = new
    return several, first


def count_texts(data: np.ndarray, offsets: np.ndarray, window: int = 3) -> dict[str, np.ndarray]:
    """All ``COUNTS`` for the texts that lie in ``data`` between ``offsets``."""
    out = {name: row_sums(table[data], offsets) for name, table in BYTE_CLASSES.items()}
    starts, bounds = find_words(data, offsets)
    out["n_words"] = np.diff(bounds)
    row = np.repeat(np.arange(len(offsets) - 1), out["n_words"])
    salt = mix(row.astype(np.uint64) + np.uint64(1))  # the same word in two texts counts as two
    hashes = hash_words(data, starts)
    out["n_distinct_words"] = row_sums(_repeats(hashes ^ salt)[1], bounds) if len(row) else bounds[1:] * 0
    doubled = np.append(False, (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))[: len(row)]
    out["n_doubled_words"] = row_sums(doubled, bounds)
    repeated = np.zeros(len(row), bool)
    if len(row) >= window:
        last = len(row) - window + 1
        own = np.flatnonzero(row[:last] == row[window - 1 :])
        own = own[_repeats(hash_runs(hashes, window)[own] ^ salt[own])[0]]
        for step in range(window):
            repeated[own + step] = True
    out["n_repeat_words"] = row_sums(repeated, bounds)
    raw = data.tobytes()
    out["n_dup_lines"] = np.zeros(len(offsets) - 1, np.int64)
    for i in np.flatnonzero(out["n_line_ends"]).tolist():
        lines = [x for x in raw[offsets[i] : offsets[i + 1]].split(b"\n") if x.strip()]
        out["n_dup_lines"][i] = len(lines) - len(set(lines))
    return out


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of every row and the ``COUNTS`` of its whole ``text``.

    * ``n_words``, ``word_chars``: words, and the characters in them
    * ``n_dup_lines``: lines with a word that equal an earlier line of the text
    * ``n_repeat_words``: words in three-word windows that the text holds twice or more
    * ``n_distinct_words``, ``n_doubled_words``: different words; words equal to the one before
    * the rest: characters of the classes in ``BYTE_CLASSES``

    A null text counts as empty: all counts are zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_pieces(batches):
            counts = count_texts(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)], [*keep, *COUNTS]
            )

    kept = docs.select(*keep, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(run, ", ".join([schema, *(f"{c} long" for c in COUNTS)]))

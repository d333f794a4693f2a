"""The best-scoring columns of each row, where a score is the inner product of two factor vectors.

Rows and columns travel in blocks of bounded size.  Every pair of blocks is one task, which
multiplies them as matrices and keeps only each row's best scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from critica.operators.iterate import settle
from critica.operators.tasks import tasks_for

ROWS_EACH, COLUMNS_EACH = 1 << 15, 1 << 19
STRIP, CHUNK = 256, 512  # scores worked out at once: small enough for a core's cache


def best_of_block(rows: np.ndarray, columns: np.ndarray, skipped: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Row, column and score of each row's ``k`` best columns (ties to the first), without the ``skipped`` (row, column) pairs."""
    found = []
    skipped = skipped[np.lexsort((skipped[:, 1], skipped[:, 0] // STRIP))]
    bounds = np.searchsorted(skipped[:, 0] // STRIP, np.arange(-(-len(rows) // STRIP) + 1))
    for top, a, b in zip(range(0, len(rows), STRIP), bounds, bounds[1:]):
        strip, own = rows[top : top + STRIP], skipped[a:b] - [top, 0]
        cuts = np.searchsorted(own[:, 1], np.arange(0, len(columns) + CHUNK, CHUNK))
        least = np.full(len(strip), -np.inf, np.float32)  # only higher scores can still count
        held, n_new = [], 0
        for left, a, b in zip(range(0, len(columns), CHUNK), cuts, cuts[1:]):
            scores = strip @ columns[left : left + CHUNK].T
            scores[own[a:b, 0], own[a:b, 1] - left] = -np.inf
            if left == 0 and k < scores.shape[1]:
                least = np.nextafter(np.partition(scores, -k, axis=1)[:, -k], np.float32(-np.inf))
            better = np.flatnonzero(scores.max(axis=1) > least)
            r, c = np.nonzero(scores[better] > least[better, None])
            r = better[r]
            held.append((r, c + left, scores[r, c]))
            n_new += len(r)
            if n_new > k * len(strip) or left + CHUNK >= len(columns):
                r, c, s = map(np.concatenate, zip(*held))
                order = np.lexsort((c, -s, r))
                r, c, s = r[order], c[order], s[order]
                place = np.arange(len(r)) - np.searchsorted(r, r)
                least[r[place == k - 1]] = s[place == k - 1]
                held, n_new = [(r[place < k], c[place < k], s[place < k])], 0
        found.append((held[0][0] + top, *held[0][1:]))
    return tuple(map(np.concatenate, zip(*found)))


def _floats(lists: pa.Array) -> bytes:
    return lists.flatten().to_numpy().astype(np.float32).tobytes()


def _row_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the whole partition: ids, factors, how many columns each row skips, and those."""
    parts = [
        (ids.to_numpy().tobytes(), _floats(factors), skip.value_lengths().fill_null(0).to_numpy().astype("<i8").tobytes(), skip.flatten().to_numpy().tobytes())
        for ids, factors, skip in (batch.columns for batch in batches)
    ]
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array([b"".join(p)], pa.binary()) for p in zip(*parts)], ["rows", "row_factors", "sizes", "skip"])


def _column_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(ids.to_numpy().tobytes(), _floats(factors)) for ids, factors in (batch.columns for batch in batches)]
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array([b"".join(p)], pa.binary()) for p in zip(*parts)], ["columns", "column_factors"])


def best_matches(rows: DataFrame, columns: DataFrame, k: int) -> DataFrame:
    """``row``, ``column`` and ``score``: for every row, a few columns that hold its ``k`` best.

    ``rows`` has ``row``, ``factors`` and ``skip``, the columns that a row must not get (or null);
    ``columns`` has ``column`` and ``factors``.  Every row is scored against every column.
    Each block of columns gives up to ``k`` for a row, so the caller ranks them.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                row_ids, row_factors, sizes, skip, column_ids, column_factors = (value.as_buffer() for value in pair)
                row_ids, column_ids = np.frombuffer(row_ids, "<i8"), np.frombuffer(column_ids, "<i8")
                order = np.argsort(column_ids)
                column_ids = column_ids[order]
                left = np.frombuffer(row_factors, np.float32).reshape(len(row_ids), -1)
                right = np.frombuffer(column_factors, np.float32).reshape(len(column_ids), -1)[order]
                owner, skip = np.repeat(np.arange(len(row_ids)), np.frombuffer(sizes, "<i8")), np.frombuffer(skip, "<i8")
                place = np.minimum(np.searchsorted(column_ids, skip), len(column_ids) - 1)
                here = column_ids[place] == skip
                r, c, s = best_of_block(left, right, np.stack([owner[here], place[here]], axis=1), k)
                real = s > -np.inf
                found = [row_ids[r[real]], column_ids[c[real]], s[real]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["row", "column", "score"])

    rows = rows.selectExpr("cast(row as long)", "factors", "cast(skip as array<long>) as skip").repartition(tasks_for(rows, ROWS_EACH))
    columns = columns.selectExpr("cast(column as long)", "factors").repartition(-(-columns.count() // COLUMNS_EACH) or 1)
    row_blocks = settle(rows.mapInArrow(_row_block, "rows binary, row_factors binary, sizes binary, skip binary"))
    column_blocks = settle(columns.mapInArrow(_column_block, "columns binary, column_factors binary"))
    pairs = row_blocks.crossJoin(column_blocks.hint("shuffle_replicate_nl"))
    return pairs.mapInArrow(score, "row long, column long, score float")

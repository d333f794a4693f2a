"""Repair the turn structure of conversations at least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Turns are kept (K), given another role (R) or deleted (D), and empty turns
are inserted (I).  The edits of a conversation, read in order, are its audit; of all
cheapest repairs the one with the least audit is taken.

1. Turns are sorted over the whole table, so a long conversation spreads over many
   partitions, and copies of a turn travel as one row with a count.
2. A cost DP runs from each conversation's end to its start.  Costs matter only up to a
   constant, which leaves a few dozen cost vectors; a step from turn to turn is a table lookup.
3. The edits that keep a path cheapest form a graph.  Its nodes are ranked by the first 1, 2, 4, ... edits of
   the least audit that starts there, and each node's pointer doubles its reach in the same way.
   Ranks choose the edit at each node, the doubled pointers list the whole path at once.

Of conversations that cross partitions, each partition sends a small table for its first and
last one to the driver: how cost vectors and states pass through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critica.operators.iterate import settle

START, SYSTEM, USER, ASSISTANT = range(4)  # the role of the last turn so far
FOLLOWER = np.array([USER, USER, ASSISTANT, USER])  # the role that an inserted or changed turn takes
ROLES = np.array(["", "system", "user", "assistant"])
EDITS = "DIKR"
DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1  # costs
# Kinds of rows: 0 must go; 1 to 8 are an initial of INITIALS, whole or truncated; two kinds end a stretch.
INITIALS = "sua"
END, CUT = 9, 10
SPACES = " \t\n\v\f\r"


def _layer(after: tuple[int, ...], kind: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Costs before a row of this kind, given those after it; the cheapest edits, and where each leads.

    Targets count from the row's own START node; the next row's nodes follow at 4.
    """
    initial, truncated = divmod(kind - 1, 2)
    own = [np.inf] * 4 if kind < END else ([0, np.inf, np.inf, 0] if kind == END else list(after))
    steps = np.full((4, 4), np.inf)
    target = np.zeros((4, 4), int)
    for state in range(4):
        target[state] = [4 + state, FOLLOWER[state], 4 + FOLLOWER[state], 4 + FOLLOWER[state]]
        if kind < END:
            steps[state, 0] = DELETE + after[state]
        if 0 < kind < END:
            steps[state, 3] = RENAME + truncated + after[FOLLOWER[state]]
            if initial == 0 and state == START:
                target[state, 2] = 4 + SYSTEM
                steps[state, 2] = truncated + after[SYSTEM]
            elif initial == FOLLOWER[state] - 1:
                steps[state, 2] = truncated + after[FOLLOWER[state]]
    costs = np.minimum(own, steps.min(axis=1))
    for _ in range(4 if kind != CUT else 0):  # insertions in a row settle
        steps[:, 1] = INSERT + costs[FOLLOWER]
        costs = np.minimum(costs, steps[:, 1])
    return costs.astype(int).tolist(), (steps == costs[:, None]) & (costs != own)[:, None], target


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each cost vector after a row and each kind: the vector before it, cheapest edits and targets."""
    last = tuple(_layer((0,) * 4, END)[0])
    vectors, before, cheapest, targets = [last], [], [], []
    for after in vectors:
        layers = [_layer(after, kind) for kind in range(CUT + 1)]
        rows = []
        for costs, _, _ in layers[:END]:
            level = tuple(c - min(costs) for c in costs)
            if level not in vectors:
                vectors.append(level)
            rows.append(vectors.index(level))
        before.append(rows)
        cheapest.append([layer[1] for layer in layers])
        targets.append([layer[2] for layer in layers])
    return np.array(before), np.array(cheapest), np.array(targets)


BEFORE, CHEAPEST, TARGETS = _tables()


def least_audits(cheapest: np.ndarray, target: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least path from each start: its nodes, path after path, the edit at each and where it ends.

    Both tables have a row per node and a column per edit, in the order of ``EDITS``.  No node has
    two ways with the same edit, so the first edit of its least audit gives its first pointer.
    """
    nodes = np.arange(len(cheapest))
    done = ~cheapest.any(axis=1)
    first = cheapest.argmax(axis=1)
    rank = np.where(done, 0, first + 1)
    pointer, length = np.where(done, nodes, target[nodes, first]), (~done).astype(np.int64)
    pointers = [pointer]
    while not done[pointer].all():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        length = length + length[pointer]
        pointer = pointer[pointer]
        pointers.append(pointer)
    scores = np.where(cheapest, np.arange(4) * (rank.max() + 1) + rank[np.where(cheapest, target, 0)], 4 * len(nodes) + 4)
    sizes = length[starts]
    path = np.repeat(starts, sizes)
    place = np.arange(len(path)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    for bit, jump in enumerate(pointers):
        path = np.where(place >> bit & 1, jump[path], path)
    return path, scores[path].argmin(axis=1), pointer[starts]


def _cost_vectors(kinds: np.ndarray, bounds: np.ndarray, last_after: int) -> np.ndarray:
    """The cost vector after each row; that after the last row of all is given."""
    step, out = BEFORE.tolist(), []
    ends = set(bounds[1:-1].tolist())
    vector = last_after
    for i in range(len(kinds) - 1, -1, -1):
        if i + 1 in ends:
            vector = 0
        out.append(vector)
        vector = step[vector][kinds[i]]
    return np.array(out[::-1], np.int64)


def find_edits(
    kinds: np.ndarray, bounds: np.ndarray, entry: int = START, last_after: int | None = None, block: int = 1 << 16
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, edit and state after it for all edits of conversations whose rows lie between ``bounds``.

    ``entry`` is the state in which the first conversation goes on; ``last_after`` the cost vector after
    the last row if its conversation goes on elsewhere.  The graph is built for a block of rows at a time.
    """
    after = _cost_vectors(kinds, bounds, last_after or 0)
    found = []
    for first in range(0, len(kinds), block):
        last = min(first + block, len(kinds))
        inner = bounds[(bounds > first) & (bounds < last)]
        begins = np.append(first, inner)
        ends = np.append(inner, last)
        closed = np.isin(ends, bounds) & ((ends < len(kinds)) | (last_after is None))
        size = ends - begins
        # One more layer after each stretch: the end of its conversation, or a cut.
        at = np.arange(last - first) + np.repeat(np.arange(len(size)), size)
        end_at = np.cumsum(size + 1) - 1
        layers, vectors = np.empty(last - first + len(size), np.int64), np.zeros(last - first + len(size), np.int64)
        layers[at], vectors[at], layers[end_at] = kinds[first:last], after[first:last], np.where(closed, END, CUT)
        nodes = np.arange(len(layers))[:, None, None] * 4
        starts = (end_at - size) * 4
        starts[0] += entry
        cheapest, target = CHEAPEST[vectors, layers].reshape(-1, 4), (TARGETS[vectors, layers] + nodes).reshape(-1, 4)
        path, edit, stops = least_audits(cheapest, target, starts)
        entry = int(stops[-1] % 4) if not closed[-1] else START
        row = np.empty(len(layers), np.int64)
        row[at], row[end_at] = np.arange(first, last), ends - 1  # what is inserted at the end belongs to the last row
        found.append((row[path // 4], edit, target[path, edit] % 4))
    return tuple(np.concatenate(x) for x in zip(*found))


def _whole(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    held = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(held).combine_chunks() if held else None


def _bounds(ids: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(ids[1:] != ids[:-1]) + 1, [len(ids)]])


def _pass_through(kinds: np.ndarray) -> tuple[list[int], list[int]]:
    """For each cost vector after these rows: the vector before them; and each state's way through."""
    vectors = np.arange(len(BEFORE))
    cheapest = CHEAPEST[:, :END].argmax(axis=3)  # least edit; repeated below while it is an insertion
    exits = np.tile(np.arange(4), (len(vectors), 1))
    ways = np.empty((len(BEFORE), END, 4), np.int64)
    for vector in range(len(BEFORE)):
        for kind in range(END):
            for state in range(4):
                at = state
                while at < 4:
                    at = TARGETS[vector, kind, at, cheapest[vector, kind, at]]
                ways[vector, kind, state] = at - 4
    for kind in kinds[::-1].tolist():
        exits = np.take_along_axis(exits, ways[vectors, kind], axis=1)
        vectors = BEFORE[vectors, kind]
    return vectors.tolist(), exits.ravel().tolist()


def _borders(placed: DataFrame) -> dict[int, dict]:
    """What each partition must know of its neighbours, for those whose first or last conversation crosses."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _whole(batches)
        if table is None:
            return
        ids, kinds = table.column("conv_id").to_numpy(), table.column("kind").to_numpy()
        last_row = {c: table.column(c)[-1].as_py() for c in ("part", "initial", "turn")}
        bounds = _bounds(ids)
        for first, last in {(0, int(bounds[1])), (int(bounds[-2]), len(ids))}:
            vectors, exits = _pass_through(kinds[first:last])
            row = {**last_row, "conv_id": int(ids[first]), "vectors": vectors, "exits": exits}
            yield pa.RecordBatch.from_pylist([row], schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema(
        {"part": pa.int64(), "conv_id": pa.int64(), "vectors": longs, "exits": longs, "initial": pa.string(), "turn": pa.int64()}
    )
    rows = (
        placed.select("part", "conv_id", "kind", "initial", "turn")
        .mapInArrow(summarize, "part long, conv_id long, vectors array<long>, exits array<long>, initial string, turn long")
        .collect()
    )
    borders: dict[int, dict] = {}
    for _, pieces in groupby(sorted(rows, key=lambda r: (r.conv_id, r.part)), lambda r: r.conv_id):
        pieces = list(pieces)
        vector, state = 0, START
        for piece, following in zip(pieces[-2::-1], pieces[:0:-1]):
            vector = following.vectors[vector]
            borders.setdefault(piece.part, {})["last_after"] = vector
        for piece, following in zip(pieces, pieces[1:]):
            state = piece.exits[4 * borders[piece.part]["last_after"] + state]
            borders.setdefault(following.part, {}).update(entry=state, initial=piece.initial, turn=piece.turn)
    return borders


PLAN = (
    "conv_id long, place long, audit string, new_role string, cost long, turn long, role string, lead string, h1 long, h2 long, "
    "blank long, duplicate long, truncated long, illegal long, new_turn long"
)


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns with a conversation and the columns that order them: a text's first characters, then a hash of it."""
    text = F.coalesce("text", F.lit(""))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.substring(text, 1, 32).alias("lead"),
        F.xxhash64(text).alias("h1"),
        F.xxhash64(F.lit(1), text).alias("h2"),
        text.alias("text"),
    )


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row per different turn or insertion.

    ``place`` orders the rows, ``audit`` holds the edits (a turn's further copies are deleted), ``new_role`` is
    null for what is deleted, and ``cost`` adds up what the edits cost.  ``blank``, ``duplicate`` and
    ``truncated`` count the turns with that fault, ``illegal`` the neighbours in a wrong order, and
    ``new_turn`` is 1 for each further turn number.  The other columns name the turn, as in ``turns``.

    Turns go by number, those without one first, then by role and text (its first 32 characters, then a
    hash).  A null text is blank and a null role fits nowhere; both count as empty.  Rows without a
    ``conv_id`` are left out; other columns are ignored.  An empty table gives no rows.
    """
    rows = _keyed(turns)
    bare = F.rtrim("text", F.lit(SPACES))
    narrow = rows.select(
        *rows.columns[:-1], (bare == "").alias("empty"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("open")
    )
    same = [c for c in narrow.columns if c != "turn"]
    least = F.min(F.struct(F.col("turn").isNotNull(), "turn"))["turn"]
    firsts = narrow.groupBy(*same).agg(least.alias("turn")).select(*narrow.columns, F.lit(0).alias("n"), F.lit(1).alias("first"))
    counted = narrow.select("*", F.lit(1).alias("n"), F.lit(0).alias("first")).unionByName(firsts)
    initial = F.substring("role", 1, 1)
    kind = F.when(F.col("empty") | (F.col("first") == 0), 0).otherwise(
        1 + 2 * F.coalesce(*[F.when(initial == x, i) for i, x in enumerate(INITIALS)], F.lit(3)) + F.col("open").cast("int")
    )
    distinct = counted.groupBy(*narrow.columns).agg(F.sum("n").alias("n"), F.max("first").alias("first"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "lead", "h1", "h2"]
    placed = settle(distinct.select("*", kind.alias("kind"), initial.alias("initial")).orderBy(*order))
    placed = placed.withColumn("part", F.shiftright(F.monotonically_increasing_id(), 33))
    borders = _borders(placed)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _whole(batches)
        if table is None:
            return
        part = table.column("part")[0].as_py()
        border = borders.get(part, {})
        ids, kinds, n = (table.column(c).to_numpy() for c in ("conv_id", "kind", "n"))
        bounds = _bounds(ids)
        row, edits, state = find_edits(kinds, bounds, border.get("entry", START), border.get("last_after"))
        own = edits != EDITS.index("I")
        known = table.column("turn").is_valid().to_numpy()
        turn = table.column("turn").fill_null(0).to_numpy()
        initial = np.array(table.column("initial").to_pylist(), object)
        first = np.zeros(len(ids), bool)
        first[bounds[:-1]] = True
        first[0] = "entry" not in border
        pairs = np.append(border.get("initial", ""), initial[:-1]).astype(object) + initial
        wrong = ~first & ~np.isin(pairs.astype(str), ["su", "ua", "au"])
        twice = ~np.isin((initial + initial).astype(str), ["su", "ua", "au"])
        before_known = np.append(border.get("turn") is not None, known[:-1])
        before = np.append(border.get("turn") or 0, turn[:-1])
        empty, open_end = table.column("empty").to_numpy(), table.column("open").to_numpy()
        counts = {
            "blank": n * empty,
            "duplicate": np.where(empty, 0, n - (kinds > 0)),
            "truncated": (kinds > 0) & open_end,
            "illegal": wrong + (n - 1) * twice,
            "new_turn": known & (first | ~before_known | (turn != before)),
        }
        prices = np.array([DELETE, INSERT, 0, RENAME])[edits]
        prices = prices + own * (DELETE * (n[row] - 1) + (edits > 1) * counts["truncated"][row] * TRUNCATED)
        roles = np.where(edits == 0, None, np.where(edits == 2, None, ROLES[state]).astype(object))
        audits = [EDITS[e] + "D" * more for e, more in zip(edits.tolist(), (own * (n[row] - 1)).tolist())]
        taken = table.select(["turn", "role", "lead", "h1", "h2"]).take(pa.array(row))
        old = np.array(taken.column("role").to_pylist(), object)
        columns = [
            pa.array(ids[row]),
            pa.array((np.int64(part) << 33) + np.arange(len(row))),
            pa.array(audits, pa.string()),
            pa.array(np.where(edits == 2, old, roles), pa.string()),
            pa.array(prices.astype(np.int64)),
            *(taken.column(c).combine_chunks() for c in taken.column_names),
            *(pa.array((c[row] * own).astype(np.int64)) for c in counts.values()),
        ]
        names = [field.split()[0] for field in PLAN.split(", ")]
        yield from pa.Table.from_arrays(columns, names).to_batches(max_chunksize=1 << 14)

    return placed.mapInArrow(edit, PLAN)


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``role`` and ``text`` of the repaired conversations; inserted turns are empty."""
    key = ["conv_id", "turn", "role", "h1", "h2"]
    kept = plan.where("new_role is not null").alias("p")
    texts = _keyed(turns).dropDuplicates(key).alias("t")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"t.{c}")) for c in key]
    text = F.when(F.startswith("p.audit", F.lit("I")), "").otherwise(F.col("t.text"))
    return kept.join(texts, same).select("p.conv_id", "p.place", F.col("p.new_role").alias("role"), text.alias("text"))


def digest_repairs(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of its repair, and a digest of the result.

    ``gaps`` counts missing turn numbers.  ``repaired_sha256`` hashes the repaired ``role:text`` lines; a hash reads its input in order, so
    each conversation passes one task as a stream, of which only the audit is held.
    """
    sums = ["cost", "blank", "duplicate", "truncated", "illegal", "new_turn"]
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "lead", "h1", "h2", F.asc_nulls_last("place")]
    both = plan.unionByName(_keyed(turns), allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions(*order)
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    schema = ", ".join(f"{c} {'string' if c in names[-2:] else 'long'}" for c in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, waiting, done = None, [], []
        for batch in batches:
            for conv, turn, place, audit, role, text, *numbers in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != open_id:
                    if open_id is not None:
                        done.append((open_id, totals, low, high, "".join(audits), digest.hexdigest()))
                    open_id, totals, low, high, audits = conv, [0] * len(sums), None, None, []
                    digest, joint, waiting = hashlib.sha256(), b"", []
                if place is None:  # a text comes after the edits of its turn; its copies find none left
                    for new_role, inserted in waiting:
                        digest.update(joint + f"{new_role}:{'' if inserted else text}".encode())
                        joint = b"\n"
                    waiting = []
                    continue
                totals = [a + b for a, b in zip(totals, numbers)]
                audits.append(audit)
                if turn is not None:
                    low, high = turn if low is None else low, turn
                if role is not None:
                    waiting.append((role, audit == "I"))
            if len(done) >= 4096:
                yield rows(done)
                done = []
        if open_id is not None:
            done.append((open_id, totals, low, high, "".join(audits), digest.hexdigest()))
        yield rows(done)

    def rows(done: list[tuple]) -> pa.RecordBatch:
        out = []
        for conv, (cost, *faults, turns_seen), low, high, audit, digest in done:
            gaps = 0 if low is None else high - low + 1 - turns_seen
            out.append((conv, gaps, *faults, cost, audit, digest))
        columns = list(zip(*out)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.string() if name in names[-2:] else pa.int64()) for name, c in zip(names, columns)], names
        )

    return both.select("conv_id", "turn", "place", "audit", "new_role", "text", *sums).mapInArrow(run, schema)

"""Write tokenized documents as compact binary files and read them back.

Token ids are replaced by their rank in the corpus, the most frequent first, so
that most take one byte.  A block holds up to a million ranks in byte-aligned
variable-length code: a control byte gives the lengths (1 to 4 bytes) of four
values, and all control bytes come before all value bytes.  Both directions work on
whole arrays: a table turns control bytes into lengths, which locate the values.

A file is a sequence of blocks.  A block starts with three 64-bit little-endian
numbers (documents that end in it, values, value bytes), then the ids of those documents,
a byte each that tells whether the id is known, the number of values up to each end,
the control bytes and the value bytes.  Files and documents follow the order of ``doc_id``.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice
from string import punctuation

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from critica.operators.iterate import settle

BLOCK = 1 << 20
OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]


def id_type(vocabulary: int) -> str:
    """The smallest little-endian type that holds all token ids, for data between steps."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _single_spaces(text: str) -> bool:
    """Whether all white space is single spaces and line ends, each followed by something else."""
    runs = any(pair in text for pair in ("  ", " \n", "\n ", "\n\n")) or text.endswith((" ", "\n"))
    return not runs and not any(c in text for c in OTHER_SPACES)


# Lengths of the four values that a control byte describes, two bits each.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and value bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    sizes = 1 + (values >= 1 << 8) + (values >= 1 << 16) + (values >= 1 << 24)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control, values.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]


def decode_values(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values behind control bytes and value bytes."""
    sizes = LENGTHS[control].ravel()[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < sizes[:, None]] = data
    return out.view("<u4").ravel()


class WordEncoder:
    """Token ids of whole texts, with each word looked up once.

    A byte-level pre-tokenizer never joins a character to white space after it, so
    texts can be cut before any white space that follows a word, and each part
    encoded alone.  Texts with white space in a row, and tokenizers of other kinds, are
    encoded whole.  Frequent words turn up early, so the first quarter stays when the cache is full.
    """

    def __init__(self, path: str, cache_size: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        kind = self.tokenizer.pre_tokenizer
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = (
            isinstance(kind, pre_tokenizers.ByteLevel)
            and kind.use_regex
            and not kind.add_prefix_space
            and self.tokenizer.normalizer is None
            and not any(c.isspace() for t in added for c in t)
        )
        # In UTF-8 bytes; the vocabulary writes every byte as one character.
        special = {i: len(t.content.encode()) for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        sizes = {i: special.get(i, len(t)) for t, i in self.tokenizer.get_vocab().items()}
        self.sizes = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])
        self.kind = id_type(self.tokenizer.get_vocab_size())
        self.cache_size = cache_size
        self.known: dict[str, bytes] = {}
        # Marks never share a token with letters before them, unless they are part of an added token.
        self.marks = "".join(set(punctuation).difference(*added))
        self.tails: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.kind).tobytes() for e in encoded]

    def _learn(self, parts: list[str]) -> None:
        """Encode many parts as one text and cut the ids where the parts end."""
        joined = [p if p[0] == "\n" else " " + p for p in parts]
        ids = np.frombuffer(self._whole(["".join(joined)])[0], self.kind)
        ends = np.cumsum([len(p.encode()) for p in joined])
        cuts = ((np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1) * ids.itemsize).tolist()
        self.known.update(zip(parts, map(ids.tobytes().__getitem__, map(slice, [0, *cuts], cuts))))

    def _learn_new(self, parts: set[str]) -> None:
        """Learn new parts; marks after a word are encoded apart from it, so that fewer words are new."""
        marked, fresh = [], set()
        for part in parts:
            stem = part.rstrip(self.marks)
            if len(stem) < len(part) and stem[-1:].isalpha():
                marked.append((part, stem, part[len(stem) :]))
                part = stem
            if part not in self.known:
                fresh.add(part)
        if fresh:
            self._learn(list(fresh))
        if unseen := list({tail for _, _, tail in marked}.difference(self.tails)):
            self.tails.update(zip(unseen, self._whole(unseen)))
        for part, stem, tail in marked:
            self.known[part] = self.known[stem] + self.tails[tail]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, in the bytes of ``id_type``."""
        if not self.by_word:
            return self._whole(texts)
        if len(self.known) > self.cache_size:
            self.known, self.tails = dict(islice(self.known.items(), self.cache_size // 4)), {}
        # A part starts with a line end or, left out here, a space. A text's first part has neither.
        plain = [_single_spaces(t) for t in texts]
        parts = [t.replace("\n", " \n").split(" ") if ok else [t] for t, ok in zip(texts, plain)]
        firsts = self._whole([part.pop(0) for part in parts])
        found = [list(map(self.known.get, part)) for part in parts]
        if new := {p for part, ids in zip(parts, found) if None in ids for p, x in zip(part, ids) if x is None}:
            self._learn_new(new)
            found = [[x or self.known[p] for p, x in zip(part, ids)] for part, ids in zip(parts, found)]
        return [first + b"".join(ids) for first, ids in zip(firsts, found)]


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id``, the ``width`` of an id in bytes, and ``ids``, the token ids with ``end_id`` last.

    A null text counts as empty.  Each task ends with a row that has only ``counts``: how often each
    id occurs in its texts, as 64-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_path), np.array([end_id], _encoder(tokenizer_path).kind).tobytes()
        names, total = ["doc_id", "width", "ids", "counts"], np.zeros(max(len(encoder.sizes), end_id + 1), np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = part.column(1).fill_null("").to_pylist()
                ids = [x + end for x in encoder.encode(texts)]
                total += np.bincount(np.frombuffer(b"".join(ids), encoder.kind), minlength=len(total))
                width = pa.array([len(end)] * len(ids), pa.int32())
                columns = [part.column(0), width, pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)
        types = (pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([*(pa.nulls(1, t) for t in types), pa.array([total.tobytes()], pa.binary())], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, width int, ids binary, counts binary")


def frequency_order(tokens: DataFrame) -> np.ndarray:
    """All token ids that occur, the most frequent first (ties by id).

    One number per id of the vocabulary reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for own in batch.column(0):
                total = np.frombuffer(own.as_buffer(), np.int64) + (total if len(total) else 0)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    per_task = tokens.select("counts").where("counts is not null")
    counts = per_task.mapInArrow(add, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = counts.toPandas().sort_values(["n", "id"], ascending=[False, True])
    return rows["id"].to_numpy(np.uint32)


def _write_block(out, docs: list, ends: list[int], values: np.ndarray) -> None:
    control, data = encode_values(values)
    known = np.array([d is not None for d in docs], np.uint8)
    ids = np.array([d or 0 for d in docs], "<i8")
    for part in (np.array([len(docs), len(values), len(data)], "<i8"), ids, known, np.array(ends, "<i8"), control, data):
        out.write(part.tobytes())


def read_blocks(stream) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Per block: ids of the documents that end in it, their ends, and all values."""
    while head := stream.read(24):
        docs, count, size = np.frombuffer(head, "<i8").tolist()
        ids = np.frombuffer(stream.read(8 * docs), "<i8").tolist()
        known = stream.read(docs)
        ends = np.frombuffer(stream.read(8 * docs), "<i8")
        control = np.frombuffer(stream.read(-(-count // 4)), np.uint8)
        values = decode_values(control, np.frombuffer(stream.read(size), np.uint8), count)
        yield [i if k else None for i, k in zip(ids, known)], ends, values


@dataclass(frozen=True)
class TokenFiles:
    """A folder of token files and the token ids by rank."""

    folder: str
    order: np.ndarray

    def read(self, spark: SparkSession) -> DataFrame:
        """``file``, ``place`` in it, ``doc_id``, ``n_tokens``, ``ids_crc32`` and ``ids`` of every document."""
        order = self.order

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["file", "place", "doc_id", "n_tokens", "ids_crc32", "ids"]
            for batch in batches:
                for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                    place, open_part = 0, np.empty(0, "<u4")
                    for docs, ends, values in read_blocks(io.BytesIO(content.as_buffer())):
                        ids = np.concatenate([open_part, order[values].astype("<u4")])
                        cuts = [0, *(ends + len(open_part)).tolist()]
                        open_part = ids[cuts[-1] :]
                        parts = [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([path.rsplit("/", 1)[-1]] * len(docs), pa.string()),
                                pa.array(range(place, place + len(docs)), pa.int64()),
                                pa.array(docs, pa.int64()),
                                pa.array([len(p) // 4 for p in parts], pa.int64()),
                                pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                                pa.array(parts, pa.binary()),
                            ],
                            names,
                        )
                        place += len(docs)

        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(self.folder)
        return files.select("path", "content").mapInArrow(
            run, "file string, place long, doc_id long, n_tokens long, ids_crc32 long, ids binary"
        )


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, tokens_per_file: int = 1 << 23
) -> TokenFiles:
    """Encode every text and write the ids below ``folder`` in ascending ``doc_id`` order.

    ``folder`` (and the same path plus ``-ids``) must be new and reachable from every executor; a file gets about
    ``tokens_per_file`` tokens.  A task writes under a name of its own and renames the
    finished file, so a task that runs again replaces it whole.
    """
    target, base = fs.FileSystem.from_uri(folder)  # fails before any work if pyarrow can't write there
    target.create_dir(base)
    spark, kept = docs.sparkSession, f"{folder.rstrip('/')}-ids"  # ids before they are ranked
    tokenize(docs, tokenizer_path, end_id).write.option("compression", "zstd").parquet(kept)
    order = frequency_order(spark.read.parquet(kept))
    tokens = spark.read.parquet(kept).where("ids is not null")
    rank = np.zeros(int(order.max(initial=0)) + 1, np.uint32)
    rank[order] = np.arange(len(order))
    total = tokens.agg(F.coalesce(F.sum((F.octet_length("ids") / F.col("width")).cast("long")), F.lit(0))).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, path = fs.FileSystem.from_uri(folder)
        out, name, written = None, "", 0
        docs, ends, values, held = [], [], [], 0
        for batch in batches:
            for part, doc, width, ids in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                if out is None:
                    name = f"{path}/{part:08d}"
                    attempt = f"{name}.{uuid.uuid4().hex}.part"
                    out = where.open_output_stream(attempt)
                own = rank[np.frombuffer(ids.as_buffer(), f"<u{width}")]
                while held + len(own) > BLOCK:
                    values.append(own[: BLOCK - held])
                    own = own[BLOCK - held :]
                    _write_block(out, docs, ends, np.concatenate(values))
                    docs, ends, values, held = [], [], [], 0
                values.append(own)
                held += len(own)
                docs.append(doc)
                ends.append(held)
                written += 1
        if out is not None:
            _write_block(out, docs, ends, np.concatenate(values))
            out.close()
            where.move(attempt, f"{name}.tokens")
        yield pa.RecordBatch.from_arrays([pa.array([written], pa.int64())], ["written"])

    (
        tokens.repartitionByRange(int(total // tokens_per_file) + 1, F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "ids")
        .select(F.spark_partition_id(), "doc_id", "width", "ids")
        .mapInArrow(run, "written long")
        .agg(F.sum("written"))
        .collect()
    )
    return TokenFiles(folder, order)


def token_positions(files: TokenFiles, spark: SparkSession) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before), ``n_tokens`` and ``ids_crc32``, from the files."""
    rows = settle(files.read(spark).drop("ids"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    sizes = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(sizes, "file")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )

"""Identify the language of texts from character n-grams.

A text becomes a sparse vector over hashed character n-grams: each one's share of
the text, times its inverse document frequency.  A multinomial logistic regression
is trained on a bounded sample per language with follow-the-regularised-leader
steps, whose L1 part keeps most weights at zero and whose L2 part keeps the others
small.  A temperature, fitted on texts left out of training, calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKET_BITS = 16
SIZES = (1, 2, 3)
BLOCK = 1 << 20  # characters of a text that are read at once
SCALE = 100.0  # brings shares of a text near one, where the step sizes suit them


def hashed_ngrams(text: str) -> np.ndarray:
    """The bucket of every n-gram of the lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    out, gram = [], np.zeros(len(codes), np.uint64)
    for size in range(1, max(SIZES) + 1):
        gram = gram[: len(codes) - size + 1] * np.uint64(0x100000001B3) + codes[size - 1 :] + np.uint64(size)
        if size in SIZES:
            out.append((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS))
        if len(codes) <= size:
            break
    return np.concatenate(out).view(np.int64)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams and how often each occurs, read in blocks."""
    if len(text) <= BLOCK:
        return np.unique(hashed_ngrams(text), return_counts=True)
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for first in range(0, len(text), BLOCK):
        counts += np.bincount(hashed_ngrams(text[first : first + BLOCK]), minlength=len(counts))
    return np.flatnonzero(counts), counts[counts > 0]


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts.

    One number per bucket reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
        seen = np.zeros(1 << BUCKET_BITS, bool)
        for batch in batches:
            for text in batch.column(0):
                whole = text.as_py() or ""
                for first in range(0, max(1, len(whole)), BLOCK):
                    seen[hashed_ngrams(whole[first : first + BLOCK])] = True
                found = np.flatnonzero(seen)
                counts[found] += 1
                counts[-1] += 1
                seen[found] = False
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
    counts[rows["bucket"]] = rows["n"]
    return counts[:-1], int(counts[-1])


def sparse_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = ngram_counts(text)
    return buckets, SCALE * counts / max(1, counts.sum()) * idf[buckets]


def _chances(margins: np.ndarray) -> np.ndarray:
    powers = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train_ftrl(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    l1: float,
    l2: float,
    epochs: int,
    rate: float = 0.5,
    seed: int = 0,
) -> np.ndarray:
    """Weights ``(bucket, class)`` by follow-the-regularised-leader with elastic net."""
    pull, speed = np.zeros((1 << BUCKET_BITS, classes)), np.zeros((1 << BUCKET_BITS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(vectors)):
            buckets, values = vectors[i]
            z, n = pull[buckets], speed[buckets]
            own = weights(z, n)
            error = _chances(values @ own)
            error[labels[i]] -= 1
            slope = values[:, None] * error
            grown = n + slope**2
            pull[buckets] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * own
            speed[buckets] = grown
    return weights(pull, speed)


def fit_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the margins, from a fixed list, that makes left-out labels likeliest."""
    options = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_chances(margins / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(loss))]) if len(labels) else 1.0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # with the document frequencies and the temperature worked in

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        if len(text) <= BLOCK >> 6:
            buckets = hashed_ngrams(text)
            margins = self.weights.take(buckets, axis=0).sum(axis=0) / len(buckets)
        else:  # one row of weights per bucket, not per n-gram
            buckets, counts = ngram_counts(text)
            margins = counts @ self.weights[buckets] / counts.sum()
        chances = _chances(margins)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def train_language_model(
    labelled: DataFrame, rows_per_language: int = 1000, l1: float = 0.05, l2: float = 1.0, epochs: int = 3
) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows with a null in either are ignored.

    Document frequencies cover all labelled rows.  The regression uses about
    ``rows_per_language`` of each language, chosen by a hash of the text.
    """
    known = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32))
    frequency, texts = document_frequencies(known.select("text"))
    idf = np.log((1 + texts) / (1 + frequency)) + 1
    # The hash takes values below 2**31 evenly, so this keeps about the wanted number.
    limits = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, rows_per_language / sizes[lang]))])
    share = F.shiftrightunsigned(F.xxhash64("text"), 33) / float(1 << 31)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                buckets, values = sparse_vector(text.as_py(), idf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.array([buckets.astype("<u4").tobytes()]), pa.array([values.astype("<f4").tobytes()])],
                    ["lang", "buckets", "values"],
                )

    sample = known.where(share < limits[F.col("lang")]).mapInArrow(run, "lang string, buckets binary, values binary")
    rows = sorted(tuple(map(bytes, (r[0].encode(), r[1], r[2]))) for r in sample.toLocalIterator())
    vectors = [(np.frombuffer(b, "<u4").astype(np.int64), np.frombuffer(v, "<f4").astype(float)) for _, b, v in rows]
    labels = np.array([languages.index(lang.decode()) for lang, _, _ in rows], np.int64)
    left_out = np.arange(len(rows)) % 5 == 4
    weights = train_ftrl([v for v, out in zip(vectors, left_out) if not out], labels[~left_out], len(languages), l1, l2, epochs)
    margins = np.array([v @ weights[b] for (b, v), out in zip(vectors, left_out) if out]).reshape(-1, len(languages))
    temperature = fit_temperature(margins, labels[left_out])
    return LanguageModel(languages, (weights * idf[:, None] * SCALE / temperature).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and its ``score`` (0 to 1) for every row of ``docs``.

    A null text and a text without letters are ``und`` with score zero; digits, fractions and other signs are
    no letters.  Very long texts are read in blocks, whose borders n-grams don't cross.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array([f[0] for f in found], pa.string()),
                    pa.array([f[1] for f in found], pa.float64()),
                ],
                [*keep, "lang_pred", "score"],
            )

    kept = docs.select(*keep, "text")
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1]]
    return kept.mapInArrow(run, ", ".join([*schema, "lang_pred string", "score double"]))

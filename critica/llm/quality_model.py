"""Score document quality with histogram gradient-boosted trees.

The inputs are ratios of counts over the whole text.  Training bins every input
at quantiles of a bounded sample of labelled documents and grows shallow trees from
histograms of gradients.  The trees are kept as flat arrays, complete binary trees in
level order, so scoring walks all documents of a batch through a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critica.llm.statistics import COUNTS, text_statistics
from critica.operators.iterate import settle


def ratios(counts: pd.DataFrame) -> np.ndarray:
    """Inputs of the model: all counts per word, letter cases per character, and the length."""
    words = np.maximum(counts["n_words"].to_numpy(float), 1)
    chars = np.maximum(counts["word_chars"].to_numpy(float), 1)
    per_word = [counts[c].to_numpy(float) / words for c in COUNTS if c != "n_words"]
    per_char = [counts[c].to_numpy(float) / chars for c in ("n_symbols", "n_upper", "n_digits", "n_wide")]
    return np.stack([*per_word, *per_char, np.log1p(words - 1)], axis=1)


@dataclass(frozen=True)
class TreeModel:
    """Trees of equal depth: per inner node an input and a threshold, per leaf a value."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, inputs: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(inputs), self.start), np.arange(len(inputs))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(inputs), np.int64)
            for _ in range(int(np.log2(len(value)))):
                node = 2 * node + 1 + (inputs[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def train_trees(
    inputs: np.ndarray, labels: np.ndarray, trees: int, depth: int, bins: int, rate: float, leaf_weight: float = 5.0
) -> TreeModel:
    """Boosted trees for the log loss; each split maximises the gain over binned inputs.

    Without rows of both labels every text gets the share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    inner, width = 2**depth - 1, inputs.shape[1]
    if len(np.unique(labels)) < 2:
        trees = 0
    cuts = np.quantile(inputs, np.arange(1, bins) / bins, axis=0).T if len(labels) else np.zeros((width, bins - 1))
    binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, inputs.T)], axis=1)
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    total, rows = np.full(len(labels), start), np.arange(len(labels))
    columns = np.arange(width) * bins
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first) * width * bins)[:, None] + columns + binned
            size = count * width * bins
            sums = [
                np.bincount(cell.ravel(), np.repeat(w, width), size).reshape(count, width, bins).cumsum(axis=2)
                for w in (slope, curve)
            ]
            left_g, left_h = (s[:, :, :-1] for s in sums)
            all_g, all_h = (s[:, :, -1:] for s in sums)
            gain = (
                left_g**2 / (left_h + leaf_weight)
                + (all_g - left_g) ** 2 / (all_h - left_h + leaf_weight)
                - all_g**2 / (all_h + leaf_weight)
            ).reshape(count, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(count), best] > 1e-9
            chosen, cut = best // (bins - 1), best % (bins - 1)
            feature[tree, first : first + count] = chosen
            threshold[tree, first : first + count] = np.where(split, cuts[chosen, cut], np.inf)
            limit = np.where(split, cut, bins)
            node = 2 * node + 1 + (binned[rows, chosen[node - first]] > limit[node - first])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, curve))
        value[tree] = rate * g / (h + leaf_weight)
        total += value[tree][leaf]
    return TreeModel(start, feature, threshold, value)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    trees: int = 60,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.2,
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0; other values are ignored).  At most
    ``max_rows`` labelled documents, those with the least hashed ids, are used for
    training.  Only the text is an input.  Null and empty texts are scored like any other.
    """
    counts = settle(text_statistics(docs, "doc_id"))
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sample = (
        counts.join(marked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality", *COUNTS).limit(max_rows).toPandas()
    )
    model = train_trees(ratios(sample), sample["quality"].to_numpy(float), trees, depth, bins, rate)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": model.score(ratios(rows))})

    return counts.mapInPandas(run, "doc_id long, score double")

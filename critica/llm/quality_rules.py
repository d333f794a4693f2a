"""Quality rules whose cutoffs carry a guarantee about good documents.

Fixed rules reject texts that are too short or mostly repeat themselves.  Further
rules compare a ratio with a cutoff that labelled documents choose, separately in
each stratum (by default each language).  Every rule has a fixed list of cutoffs,
from lenient to strict.

The bad labelled documents and a fifth of the good ones (about 30 at least, to know what
good documents look like) put the cutoffs of all rules in one sequence, in which ever more documents are rejected: first those steps that
catch many bad documents and few good ones.  The other good documents test it.  A
step is certified if an exact binomial bound shows that all rules up to it together
reject at most the allowed share of good documents.  Testing stops at the first step
that fails, and the tested documents had no part in the order, so the tests of one
stratum need no correction; the error rate is divided by the number of strata.  With
the chosen confidence, the rules then reject at most ``max_false_rejection`` of the
good documents of every stratum.  Among the certified steps the one that best
separates bad from good labelled documents is taken; all rules stay off if none does.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from critica.llm.rows import without_documents
from critica.llm.statistics import text_statistics
from critica.operators.iterate import settle

# Per rule: the ratio to n_words (a text without words is rejected before), its sign (-1: small values are bad) and the
# cutoffs from lenient to strict.
RULES = {
    "symbols_per_word": ("n_symbols", 1, (3.0, 2.0, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05)),
    "repeated_lines_per_word": ("n_dup_lines", 1, (0.2, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)),
    "repeated_words_share": ("n_repeat_words", 1, (0.5, 0.4, 0.3, 0.2, 0.15, 0.1)),
    "long_words": ("word_chars", 1, (40.0, 25.0, 15.0, 12.0, 10.0, 9.0, 8.0)),
    "short_words": ("word_chars", -1, (-1.2, -1.5, -2.0, -2.5, -3.0, -3.5, -4.0)),
}

# Good documents are dealt into parts; the first parts order the cutoffs and the others test them.
PARTS = 20
ORDERING_SHARE = 0.2
ORDERING_LEAST = 30


def binomial_tail(successes: int, trials: int, chance: float) -> float:
    """Exact probability of at most ``successes`` in ``trials``."""
    if successes >= trials:
        return 1.0
    k = np.arange(successes + 1)
    log_choose = math.lgamma(trials + 1) - np.array([math.lgamma(i + 1) + math.lgamma(trials - i + 1) for i in k])
    return float(np.exp(log_choose + k * math.log(chance) + (trials - k) * math.log1p(-chance)).sum())


def _ratio(name: str) -> Column:
    column, sign, _ = RULES[name]
    return F.col(column) * F.lit(float(sign)) / F.greatest("n_words", F.lit(1))


def order_cutoffs(exceeded: np.ndarray, bad: np.ndarray, good: np.ndarray) -> list[tuple[int, int]]:
    """Steps ``(rule, number of its cutoffs in use)``, each adding to what the ones before reject.

    ``exceeded`` has a row per kind of document and a column per rule: how many of the
    rule's cutoffs it exceeds.  ``bad`` and ``good`` count the documents of each kind.
    """
    lengths = [len(cuts) for _, _, cuts in RULES.values()]
    used, steps, left = [0] * len(lengths), [], np.ones(len(exceeded), bool)
    while True:
        best, chosen = 0.0, None
        for rule, length in enumerate(lengths):
            for count in range(used[rule] + 1, length + 1):
                over = left & (exceeded[:, rule] > length - count)  # the strictest are exceeded first
                worth = bad[over].sum() / (1 + good[over].sum())
                if worth > best:
                    best, chosen = worth, (rule, count)
        if chosen is None:
            return steps
        rule, count = chosen
        steps += [(rule, n) for n in range(used[rule] + 1, count + 1)]
        used[rule] = count
        left &= exceeded[:, rule] <= lengths[rule] - count


def choose_cutoffs(
    stats: DataFrame, labels: DataFrame, stratum: str, max_false_rejection: float, error_rate: float
) -> DataFrame:
    """Rows ``(stratum, rule, cutoff)`` for the rules that are on.

    ``stats`` are the documents that passed the fixed rules.  Only counts per
    stratum and combination of exceeded cutoffs are gathered.
    """
    names = list(RULES)
    passed = [sum(F.when(_ratio(name) > c, 1).otherwise(0) for c in RULES[name][2]).alias(name) for name in names]
    marked = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("good"))
    counts = settle(
        stats.join(marked, "doc_id")
        .select(F.col(stratum).alias("stratum"), "good", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"), *passed)
        .groupBy("stratum", "part", *names)
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    )
    strata = counts.select("stratum").distinct().count()

    def certify(rows: pd.DataFrame) -> pd.DataFrame:
        exceeded = rows[names].to_numpy()
        bad, good = rows["bad"].to_numpy(), rows["good"].to_numpy()
        share = max(ORDERING_SHARE, ORDERING_LEAST / max(1, good.sum()))
        ordering = np.where(rows["part"] < math.ceil(PARTS * share), good, 0)
        tested = good - ordering
        rejected, used = np.zeros(len(rows), bool), {}
        best, chosen = 0.0, {}
        for rule, count in order_cutoffs(exceeded, bad, ordering):
            cuts = RULES[names[rule]][2]
            rejected |= exceeded[:, rule] > len(cuts) - count
            used[names[rule]] = cuts[count - 1]
            if binomial_tail(int(tested[rejected].sum()), int(tested.sum()), max_false_rejection) > error_rate / strata:
                break
            gain = bad[rejected].sum() / max(1, bad.sum()) - good[rejected].sum() / max(1, good.sum())
            if gain > best:
                best, chosen = gain, dict(used)
        found = [(rows["stratum"].iloc[0], name, cutoff) for name, cutoff in chosen.items()]
        return pd.DataFrame(found, columns=["stratum", "rule", "cutoff"])

    return counts.groupBy("stratum").applyInPandas(certify, "stratum string, rule string, cutoff double")


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_false_rejection: float = 0.02,
    error_rate: float = 0.05,
) -> DataFrame:
    """Counts, ``base_failed``, ``failed_rules`` and ``kept`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); other values, nulls and
    unknown documents are ignored, and a document with both counts as bad.  Without
    enough labels a stratum only has the fixed rules.  A null stratum is one of its
    own.  A null or empty text has no words and fails.
    """
    stats = text_statistics(docs.withColumn("_stratum", F.col(stratum).cast("string")), "doc_id", "_stratum")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    stats = settle(stats.withColumn("base_failed", failed))
    cutoffs = choose_cutoffs(stats.where(~F.col("base_failed")), labels, "_stratum", max_false_rejection, error_rate)
    by_stratum = cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")  # one entry per rule
    )
    exceeded = [F.when(_ratio(name) > F.col("cutoffs")[name], F.lit(name)) for name in RULES]
    return (
        stats.join(by_stratum, F.col("_stratum").eqNullSafe(F.col("stratum")), "left")
        .withColumn("failed_rules", F.array_compact(F.array(*exceeded)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("_stratum", "stratum", "cutoffs")
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that the rules keep.

    A rejected row without a ``doc_id`` stays, since no verdict can be traced to it.
    """
    return without_documents(docs, judge_documents(docs, labels, **settings).where(~F.col("kept")))

"""Mix sources to target weights by thresholds on document hashes.

A source's target is its share of the whole, by weight, but at most a few times
its own size; what capped sources leave over is shared among the rest.  Every
document is taken as many whole times as the target holds its source, and the
remainder is filled with the documents whose hash lies below a threshold.  The
threshold comes from a histogram of sizes by source and hash bucket: the first
buckets that fit are in, and only the bucket at the boundary is cut finer, level
by level.  No documents are sorted, and a source of any size only adds one row per
bucket and task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from critica.operators.iterate import settle
from critica.operators.sequence import global_row_numbers

WHITE_SPACE = " \t\n\x0b\x0c\r"
LEVEL_BITS = 12
LEVELS = 4
BROADCAST_SOURCES = 100_000


def count_words(text: str) -> Column:
    """Runs of characters other than ASCII white space; zero for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[ \t-\r]+"))).cast("long")


def document_hash(id_col: str, text: str) -> Column:
    """The hash that decides which documents of a source come first.

    The text takes part, so that rows without an id still differ.
    """
    return F.xxhash64(id_col, text)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Rows ``(source, source_size, target)`` from rows with ``source`` and ``size``.

    ``weights`` go round the sources in code point order, a null source last.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = global_row_numbers(totals, [F.col("source").asc_nulls_last()], "_n")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_n") % len(weights) + 1).cast("int"))
    sources = settle(
        numbered.select("source", "source_size", weight.alias("w"), (F.col("source_size") * float(max_repeats)).alias("cap"))
    )
    # Raise the level until it no longer pushes further sources to their cap.
    level, before = 0.0, None
    while level != before:
        capped = F.col("cap") <= F.col("w") * F.lit(level)
        row = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(capped, F.col("cap")).otherwise(0.0)).alias("capped"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("w"))).alias("open"),
        ).first()
        if not row["open"]:
            break
        before, level = level, max(level, (row["total"] - row["capped"]) / row["open"])
    target = F.least(F.col("cap"), F.col("w") * F.lit(level))
    return sources.select("source", "source_size", target.alias("target"))


def _bucket(hash_col: str, level: int) -> Column:
    """The leading bits of the hash down to ``level``, as a number that rises with it."""
    return F.shiftrightunsigned(hash_col, 64 - LEVEL_BITS * (level + 1))


def _by_source(table: DataFrame) -> DataFrame:
    """A saved table with one row per source, broadcast if it is known to be small.

    Then documents stay where they are; with more sources Spark joins by shuffle and
    splits the large ones.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_SOURCES else table


def take_thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``copies`` for every document and the ``threshold`` for one more.

    ``rows`` have ``source``, ``size`` and ``hash``.  A document gets one more copy if
    the leading bits of its hash lie below the threshold.  The boundary is refined
    down to buckets of single documents; the last one is in if that brings the source
    nearer to its target.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("copies", F.floor(ratio)).withColumn(
        "left", F.col("target") - F.col("copies") * F.col("source_size")
    )
    state = settle(plan.select(F.col("source").alias("s"), "left", F.lit(0).cast("long").alias("edge")))
    by_source = Window.partitionBy("s").orderBy("bucket")
    for level in range(LEVELS):
        inside = F.col("source").eqNullSafe(F.col("s"))
        if level:
            inside &= _bucket("hash", level - 1) == F.col("edge")
        sums = (
            rows.where(F.col("size") > 0)
            .join(_by_source(state), inside)
            .groupBy("s", "left", "edge", _bucket("hash", level).alias("bucket"))
            .agg(F.sum("size").alias("size"))
            .withColumn("upto", F.sum("size").over(by_source))
        )
        # One bucket per source holds the boundary: the first that reaches what is left, or else the last.
        first = F.min(F.when(F.col("upto") >= F.col("left"), F.struct("bucket", "upto", "size")))
        last = F.max(F.struct("bucket", "upto", "size"))
        state = settle(
            sums.groupBy("s", "left")
            .agg(F.coalesce(first, last).alias("b"))
            .select(
                "s",
                (F.col("left") - (F.col("b.upto") - F.col("b.size"))).alias("left"),
                F.col("b.bucket").alias("edge"),
                F.col("b.size").alias("edge_size"),
            )
        )
        if level < LEVELS - 1:
            state = state.drop("edge_size")
    ends = state.select("s", (F.col("edge") + (F.col("left") * 2 >= F.col("edge_size")).cast("long")).alias("threshold"))
    return plan.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "copies", F.coalesce("threshold", F.lit(0)).alias("threshold")
    )


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with ``source`` and ``hash``) plus their source's sizes and own ``copies``."""
    named = _by_source(settle(plan)).withColumnRenamed("source", "s").withColumnRenamed("copies", "whole")
    one_more = (_bucket("hash", LEVELS - 1) < F.col("threshold")).cast("long")
    return (
        rows.join(named, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("copies", F.col("whole") + one_more)
        .drop("s", "whole", "threshold")
    )


def _measured(docs: DataFrame) -> DataFrame:
    return settle(
        docs.select("doc_id", "source", count_words("text").alias("size"), document_hash("doc_id", "text").alias("hash"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``taken`` (words, repeats counted).  A null source is a source of its
    own; a text without words has size zero.  Equal rows are taken or left together.
    The same rows give the same mix however they are stored.
    """
    rows = _measured(docs)
    plan = take_thresholds(rows, source_targets(rows, weights, max_repeats))
    return with_copies(rows, plan).drop("hash").withColumn("taken", F.col("size") * F.col("copies"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    rows = _measured(docs)
    plan = take_thresholds(rows, source_targets(rows, weights, max_repeats))
    packed = docs.select(
        F.struct("*").alias("doc"), F.col("source").alias("source"), document_hash("doc_id", "text").alias("hash")
    )
    repeats = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return with_copies(packed, plan).select("doc", F.explode(repeats)).select("doc.*")

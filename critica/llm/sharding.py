"""Deal documents into shards in a shuffled order that can be computed.

Rows are numbered in the order of their ids.  A Feistel network permutes the
numbers: it is a bijection on a power of four, and a result beyond the last row is
permuted again until it falls inside (cycle walking).  The permuted number gives
the shard by its remainder and the slot by its quotient, so shard sizes differ by
at most one row, slots have no gaps, and the place of any row follows from its
number, the row count and the seed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from critica.llm.words import mix
from critica.operators.sequence import global_row_numbers

ROUNDS = 6


def permute(numbers: np.ndarray, count: int, seed: int) -> np.ndarray:
    """A seeded permutation of 0 .. ``count`` - 1, applied to ``numbers``."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + (np.uint64(seed) << np.uint64(8)))
    out = numbers.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & low
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & low)
        out[outside] = (left << half) | right
        outside = out >= np.uint64(count)
    return out.astype(np.int64)


def utf8_crc32(text: str) -> Column:
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def deal_rows(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``shard`` and ``slot`` of every row.

    A null text counts as empty.  A null ``doc_id`` sorts first; rows that share an id
    are ordered by checksum and size, and only identical rows can swap places.
    """
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16).alias("size"),
        utf8_crc32("text").alias("text_crc32"),
    )
    numbered = global_row_numbers(rows, ["doc_id", "text_crc32", "size"], "row_number")
    count = numbered.count()

    @F.pandas_udf("long")
    def shuffled(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), count, seed))

    return (
        numbered.withColumn("place", shuffled("row_number"))
        .withColumn("shard", (F.col("place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("place") / shards))
        .drop("place", "row_number")
    )


def sharded_documents(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` with the columns ``shard`` and ``slot`` added (replacing any of that name).

    Rows of the same document each get a place of their own.
    """
    key = ["_id", "_crc"]
    nth = F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0)))
    places = deal_rows(docs, shards, seed).groupBy(
        F.coalesce("doc_id", F.lit(0)).alias("_id"), (F.col("text_crc32") + F.when(F.col("doc_id").isNull(), 1 << 40).otherwise(0)).alias("_crc")
    ).agg(F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias("_places"))
    packed = docs.drop("shard", "slot").select(
        F.struct("*").alias("doc"),
        F.coalesce("doc_id", F.lit(0)).alias("_id"),
        (utf8_crc32("text") + F.when(F.col("doc_id").isNull(), 1 << 40).otherwise(0)).alias("_crc"),
    )
    return (
        packed.join(places, key)
        .withColumn("_place", F.element_at("_places", nth))
        .select("doc.*", "_place.shard", "_place.slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Save each shard as a folder of its own, ``shard=<n>``, whose files follow each other in slot order.

    A shard is cut into as many files as its size needs, so no task holds a whole one.
    """
    placed = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    placed.write.partitionBy("shard").parquet(path)

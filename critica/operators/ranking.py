"""Ranking operators: top-k per group, global top-k and the running top-k."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from critica.operators.sequence import global_row_numbers


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a tie is cut at k).

    The rank filter sits right above the window, so Spark plans a group limit
    on both sides of the shuffle: a hot group sends at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The best ``k`` rows overall; each task keeps its own best k first."""
    best = df.orderBy(*order).limit(k)
    if rank_col:
        # At most k rows remain, so one ordered window over them is cheap.
        best = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return best


def _running_places(k: int):
    """For one block: the ``k`` least places seen up to and including each group."""

    def lists(rows: pd.DataFrame) -> pd.DataFrame:
        best, found = [], []
        for number, places in rows.groupby("_n", sort=True)["_place"]:
            best = sorted(best + places.dropna().astype("int64").tolist())[:k]
            found += [(rows["_block"].iloc[0], number, rank, place) for rank, place in enumerate(best, 1)]
        return pd.DataFrame(found, columns=["_block", "_n", "_rank", "_place"])

    return lists


def running_top_k(
    candidates: DataFrame,
    group: str,
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    block_size: int = 1000,
) -> DataFrame:
    """Best k across each group *and every group sorted before it*.

    A candidate that appears in several groups enters at the least of them, and
    ``order`` must leave no ties.  Only a group's own top k can reach a later
    list, so groups are first cut to k rows.  Groups are numbered in sort order
    and cut into blocks of ``block_size``: each block's best k are carried to the
    blocks after it, then every block finishes its own groups by itself.
    """
    values = [c for c in candidates.columns if c != group]
    first = candidates.groupBy(*values).agg(F.min(group).alias("_group"))
    own_best = top_k_per_group(first, ["_group"], order, k, "_place").drop("_place")
    groups = global_row_numbers(candidates.select(F.col(group).alias("_group")).distinct(), ["_group"], "_n")
    groups = groups.withColumn("_block", F.floor(F.col("_n") / block_size))
    placed = own_best.join(groups, "_group").drop("_group")

    last = groups.select(F.max("_block")).scalar()
    later = top_k_per_group(placed, ["_block"], order, k, "_place").where(F.col("_block") < last)
    later = later.withColumn("_block", F.explode(F.sequence(F.col("_block") + 1, last)))
    carried = top_k_per_group(later, ["_block"], order, k, "_place").drop("_place").withColumn("_n", F.lit(-1).cast("bigint"))

    pool = placed.unionByName(carried)
    pool = pool.withColumn("_place", F.row_number().over(Window.partitionBy("_block").orderBy(*order)))
    # Groups whose candidates all entered earlier still get a list.
    seen = pool.select("_block", "_n", "_place").unionByName(
        groups.select("_block", "_n", F.lit(None).cast("int").alias("_place"))
    )
    lists = seen.groupBy("_block").applyInPandas(_running_places(k), "_block bigint, _n bigint, _rank int, _place int")
    return (
        lists.where(F.col("_n") >= 0)
        .join(pool.drop("_n"), ["_block", "_place"])
        .join(groups.drop("_block"), "_n")
        .select(F.col("_group").alias(group), *values, F.col("_rank").alias(rank_col))
    )

"""Running figures over ordered rows of a key, spread over coarse buckets.

A plain window partitioned by a key sends all of a key's rows to one task, so
one key holding a large share of the data becomes one huge task.  Here each
key's ordered rows are cut into buckets of a coarse, order-compatible column
(for example the UTC day).  Per bucket, a partial aggregate gives the row
count, sums, maxima and the last row; a small window over those per-bucket
rows gives what precedes each bucket; rows then finish the scan inside their
own (key, bucket) partition.  The result equals the unbucketed window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from critica.operators.iterate import settle


def global_row_numbers(df: DataFrame, order: Sequence[Column | str], number: str) -> DataFrame:
    """Number all rows from 0 along ``order`` without a task that sees them all.

    The rows are range-sorted and saved, so that each keeps its partition; a row's
    number is its place in its partition plus the sizes of the partitions before.
    Only those sizes, one per partition, meet in one task.  Pass narrow rows: all
    columns are shuffled.
    """
    placed = settle(df.orderBy(*order)).withColumn("_id", F.monotonically_increasing_id())
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")).select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")
    )
    within = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(starts, "_part").select(*df.columns, (F.col("_start") + within).alias(number))


def bucketed_scan(
    df: DataFrame,
    key: Sequence[str],
    bucket: str,
    order: Sequence[str],
    lag_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Add running figures per ``key`` in ``order``.

    ``bucket`` must never decrease along ``order`` within a key.  Adds
    ``running_count``; ``prev_<c>`` (the value of the row just before, null for
    the first) for ``lag_cols``; ``running_sum_<c>`` and ``running_max_<c>``
    (up to and including the row) for ``sum_cols`` and ``max_cols``.
    """
    key = list(key)
    order_struct = F.struct(*[F.col(c) for c in order])
    aggs = [F.count(F.lit(1)).alias("_b_count")]
    if lag_cols:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in lag_cols]), order_struct).alias("_b_last"))
    aggs += [F.sum(c).alias(f"_b_sum_{c}") for c in sum_cols]
    aggs += [F.max(c).alias(f"_b_max_{c}") for c in max_cols]
    per_bucket = df.groupBy(*key, bucket).agg(*aggs)

    by_bucket = Window.partitionBy(*key).orderBy(bucket)
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    prior_cols = [F.coalesce(F.sum("_b_count").over(before), F.lit(0)).alias("_p_count")]
    if lag_cols:
        prior_cols.append(F.lag("_b_last").over(by_bucket).alias("_p_last"))
    prior_cols += [F.sum(f"_b_sum_{c}").over(before).alias(f"_p_sum_{c}") for c in sum_cols]
    prior_cols += [F.max(f"_b_max_{c}").over(before).alias(f"_p_max_{c}") for c in max_cols]
    prior = per_bucket.select(*key, bucket, *prior_cols)

    rows = Window.partitionBy(*key, bucket).orderBy(*order)
    upto = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = F.row_number().over(rows)
    added = [(F.col("_p_count") + position).alias("running_count")]
    added += [
        F.when(position == 1, F.col("_p_last")[c]).otherwise(F.lag(c).over(rows)).alias(f"prev_{c}")
        for c in lag_cols
    ]
    added += [
        (F.coalesce(F.col(f"_p_sum_{c}"), F.lit(0)) + F.sum(c).over(upto)).alias(f"running_sum_{c}")
        for c in sum_cols
    ]
    added += [F.greatest(F.col(f"_p_max_{c}"), F.max(c).over(upto)).alias(f"running_max_{c}") for c in max_cols]
    return df.join(prior, [*key, bucket]).select(*df.columns, *added)

"""Helpers for iterative jobs: cutting lineage and testing convergence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from critica.session import checkpoint_root


def settle(df: DataFrame) -> DataFrame:
    """Materialize an iteration's state in the shared checkpoint folder.

    Each round builds on the last one; a reliable checkpoint keeps the plan
    short and lets a lost executor recompute from the saved state instead of
    from the first round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def max_change(new: DataFrame, old: DataFrame, keys: list[str], value: str, relative: bool = False) -> float:
    """Largest (absolute or relative) change of ``value`` between two states."""
    joined = new.select(*keys, F.col(value).alias("_new")).join(
        old.select(*keys, F.col(value).alias("_old")), keys
    )
    diff: Column = F.abs(F.col("_new") - F.col("_old"))
    if relative:
        diff = diff / F.greatest(F.abs(F.col("_old")), F.lit(1e-300))
    result = joined.agg(F.max(diff)).first()[0]
    return float(result) if result is not None else 0.0

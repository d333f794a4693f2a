"""Text sinks in the layouts the jobs exchange, and their readers.

Stage files hold ``key|||<TAB>v1|||v2`` lines, the layout the dump readers split
back into fields; reports hold ``key<TAB>,v1,v2`` lines (or ``key<TAB>v`` for
the date report), unquoted and headerless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    # concat_ws skips nulls, which would shift fields; print them as empty.
    return F.coalesce(c.cast("string"), F.lit(""))


def stage_lines(df: DataFrame, key: str, values: Sequence[Column | str]) -> DataFrame:
    """One ``key|||<TAB>v1|||v2`` line per row, in a column named ``value``."""
    body = F.concat_ws("|||", *[_text(v) for v in values])
    return df.select(F.concat(_text(key), F.lit("|||\t"), body).alias("value"))


def report_lines(df: DataFrame, key: str, values: Sequence[Column | str], prefix: str = ",") -> DataFrame:
    """One ``key<TAB>,v1,v2`` line per row (``prefix=""`` gives ``key<TAB>v1``)."""
    body = F.concat_ws(",", *[_text(v) for v in values])
    return df.select(F.concat(_text(key), F.lit("\t" + prefix), body).alias("value"))


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a ``value`` column as text files; ``single_file`` only for bounded results."""
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)
    return path


def write_stage(df: DataFrame, path: str, key: str, values: Sequence[Column | str]) -> str:
    return write_lines(stage_lines(df, key, values), path)


def write_report(
    df: DataFrame,
    path: str,
    key: str,
    values: Sequence[Column | str],
    order_by: Sequence[Column | str],
    prefix: str = ",",
    single_file: bool = True,
) -> str:
    """Write an ordered report; ``df`` is sorted so part files keep the order."""
    return write_lines(report_lines(df.orderBy(*order_by), key, values, prefix), path, single_file)


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read text files (one folder or several, as one bag) as ``value`` lines."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths)

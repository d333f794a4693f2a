"""Row filters shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not among those of ``ids``, with all columns as they are.

    Rows without a ``doc_id`` stay.
    """
    named = ids.select(F.col("doc_id").alias("_left_out")).distinct()
    return docs.join(named, F.col("doc_id") == F.col("_left_out"), "left_anti")

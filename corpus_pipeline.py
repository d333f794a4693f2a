"""From raw documents to shuffled, mixed training shards.

Each stage takes the documents that the one before kept.  ``run`` writes every
stage as Parquet below the shared folder and reads it back, so a lost executor never
repeats an earlier stage.  The last stage is saved with one folder per shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from critica.llm.decontaminate import drop_contaminated
from critica.llm.mixing import mixed_documents
from critica.llm.quality_rules import keep_good_documents
from critica.llm.queries import SHARDS, read
from critica.llm.sharding import sharded_documents, write_shards
from critica.llm.simhash_dedup import drop_near_duplicates
from critica.session import new_run_folder


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs, read(spark, folder, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document its shard and its slot in it."""
    return sharded_documents(docs, SHARDS)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are left, with their ``slot`` and ``shard``."""
    docs, out = read(spark, folder, "documents"), new_run_folder(spark, "corpus")
    *filters, (_, last) = STAGES
    for number, (_, stage) in enumerate(filters):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    dealt = last(spark, docs, folder)
    write_shards(dealt, f"{out}/shards")
    return spark.read.schema(dealt.schema).parquet(f"{out}/shards")

"""Each operator applied to its table of a corpus folder.

A folder holds ``documents``, ``labels``, ``pages`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critica.llm import (
    byte_repeats,
    decontaminate,
    importance,
    language_id,
    mixing,
    quality_model,
    quality_rules,
    sharding,
    simhash_dedup,
    substring_dedup,
    token_files,
    url_filter,
)
from critica.session import new_run_folder
from critica.sources.tables import table_path

SHARDS = 40
END_ID = 2
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return simhash_dedup.near_duplicates(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    held = held_out(5, 0)
    labels = read(spark, folder, "labels").where(~held)
    scores = quality_model.score_quality(read(spark, folder, "documents"), labels)
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    verdicts = quality_rules.judge_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *counts, "base_failed", "kept", "failed_rules")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    return decontaminate.find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(
        read(spark, folder, "documents"), new_run_folder(spark, "tokens"), path, END_ID
    )
    return token_files.token_positions(files, spark)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mix_sources(read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str, labelled: DataFrame) -> DataFrame:
    """Every page's verdict; the model learns from the URLs of ``labelled``."""
    return url_filter.judge_urls(read(spark, folder, "pages"), labelled, URL_RULES)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = substring_dedup.remove_repeated_passages(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    dealt = sharding.deal_rows(read(spark, folder, "documents"), SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    docs, held = read(spark, folder, "documents"), held_out(4, 2)
    model = language_id.train_language_model(docs.where(~held))
    return language_id.identify_languages(docs, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    return importance.resample_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    return byte_repeats.count_spans(byte_repeats.remove_repeated_bytes(read(spark, folder, "documents")))

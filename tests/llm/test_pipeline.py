"""The whole pipeline on a small corpus, from raw documents to shard folders."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_operators import prose

SCHEMA = "`meta.url` string, doc_id long, text string, lang string, source string, slot string"


def save(spark, folder, documents, benchmark, labels):
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def test_faulty_documents_go_and_others_stay(spark, tmp_path):
    # Made-up documents: 30 clean ones, two copies, one with a benchmark item, one too short, one null, one repeated row.
    item = prose(900, 25)
    texts = {i: prose(i, 80 + i) for i in range(30)}
    faulty = {30: texts[3], 31: texts[3], 32: f"{prose(32, 60)} {item} {prose(33, 60)}", 33: "too short", 34: None}
    rows = [(f"u{i}", i, t, [None, "en"][i % 2], [None, "a", "b"][i % 3], "x") for i, t in (texts | faulty).items()]
    save(spark, tmp_path, [*rows, rows[5]], [(1, item), (2, None)], [(i, 1) for i in range(20)] + [(None, None)])
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["meta.url", "doc_id", "text", "lang", "source", "slot", "shard"]
    got = found.collect()
    # The mix leaves out or repeats whole documents, so it is judged by what it may draw from.
    assert got and {r.doc_id for r in got} <= set(texts)
    assert all((r["meta.url"], r.text) == (f"u{r.doc_id}", texts[r.doc_id]) for r in got)
    sizes = Counter(r.shard for r in got)
    assert sorted((r.shard, r.slot) for r in got) == sorted((s, i) for s, n in sizes.items() for i in range(n))

    docs = corpus_pipeline.read(spark, str(tmp_path), "documents")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns[:2] == ["meta.url", "doc_id"], name
    assert Counter(r.doc_id for r in docs.select("doc_id").collect()) == Counter([*texts, 5])


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_empty_documents(spark, tmp_path, labels):
    save(spark, tmp_path, [], [], labels)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

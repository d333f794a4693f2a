"""Each operator against a plain version, on small tables with odd rows."""

from __future__ import annotations

import io
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from critica.llm import (
    decontaminate,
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

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mask string, hash string, stratum string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "Su", "Été") for b in ("ra", "to", "vi", "n,", "x.")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def rows() -> list[tuple]:
    """Invented texts: copies, near copies, a shared passage, nulls, empties, a long text and repeated rows."""
    base, passage = prose(1, 300), prose(2, 40)
    texts = [base, base, base + " extra", None, "", " \t\n", "one", "two words", "#$ %& |||", "a\x1cb\u00a0c  d"]
    texts += [prose(i, 60 + i) for i in range(10, 30)]
    texts += [f"{prose(i, 25)} {passage} {prose(i + 100, 30)}" for i in range(40, 46)]
    texts += ["line one\nline one\n\nline two\nline one", prose(99, 20_000), passage + "\n" + passage]
    out = [(i, t, [None, "en", "fr"][i % 3], [None, "b", "a", "a"][i % 4], 1, "m", "h", "s") for i, t in enumerate(texts)]
    return [*out, out[0], out[12]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("node_limit", [2, 4096])
def test_near_duplicates_match_all_pairs(docs, node_limit):
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicates(docs, node_limit=node_limit).collect()}
    prints = {r[0]: simhash(r[1]) for r in rows()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    assert got == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_sorted_links_match_all_pairs():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 6, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5))) for _ in range(400)], np.uint64)
    prints = np.unique(centres[rng.integers(0, 6, 400)] ^ flips)
    found = simhash_dedup.link_sorted(prints, np.zeros(len(prints), int), 3, chunk=256)
    group = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    while True:
        least = np.where(near, group[None, :], len(prints)).min(axis=1)
        if (least == group).all():
            break
        group = least
    assert (found == group).all()


def test_rule_counts(docs):
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs, docs.select("doc_id", F.lit(1).alias("quality"))).collect()}
    for doc_id, text, *_ in rows():
        found = words(text)
        triples = list(zip(found, found[1:], found[2:]))
        times = Counter(triples)
        covered = {j for i, t in enumerate(triples) if times[t] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = got[doc_id]
        expected = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(found) < 50 or 100 * len(covered) > 50 * len(found))


def test_cutoffs_reject_symbols_only_with_enough_labels(spark):
    def judged(good):
        texts = [(i, prose(i, 60), "en") for i in range(good)] + [(10_000 + i, prose(i, 60).replace(" ", "## "), "en") for i in range(60)]
        table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
        labels = table.select("doc_id", (F.col("doc_id") < 10_000).cast("int").alias("quality"))
        return quality_rules.judge_documents(table, labels, max_false_rejection=0.1).where("not kept and not base_failed")

    assert judged(50).count() == 0
    assert {r.doc_id for r in judged(600).collect()} == {10_000 + i for i in range(60)}


def test_a_few_hundred_labels_switch_a_rule_on(spark):
    # Made-up documents: the bad ones have two symbols after each word.
    texts = [(i, prose(i, 60), "de") for i in range(350)] + [(1000 + i, prose(i, 60).replace(" ", "## "), "de") for i in range(40)]
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    labels = table.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    judged = quality_rules.judge_documents(table, labels).where("not kept and not base_failed")
    assert {r.doc_id for r in judged.collect()} == {1000 + i for i in range(40)}


def test_binomial_tail_is_exact():
    assert quality_rules.binomial_tail(1, 3, 0.25) == pytest.approx(0.75**3 + 3 * 0.25 * 0.75**2)
    assert quality_rules.binomial_tail(3, 3, 0.25) == 1


def test_benchmark_items_are_found_with_few_edits(spark, docs):
    items = [(1, prose(500, 30)), (2, prose(501, 12)), (3, None), (4, "short"), (5, prose(502, 30))]
    near = items[0][1][:50] + "qq" + items[0][1][52:]
    texts = [(1, "x " + items[0][1].upper()), (2, near + " tail"), (3, prose(503, 80)), (4, items[1][1]), (5, None), (6, "short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(texts, "doc_id long, text string")
    for block in (1 << 20, 200):
        found = decontaminate.find_items(table, benchmark, block_bytes=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} >= {(2, 1), (4, 2)}
        assert {r.doc_id for r in found} <= {1, 2, 4}
        assert {r.edits for r in found if r.doc_id == 2} <= {1, 2}
    assert {r.doc_id for r in decontaminate.drop_contaminated(table, benchmark).collect()} >= {3, 5, 6}
    assert decontaminate.find_items(docs, benchmark.limit(0)).count() == 0


def test_accented_items_are_found_in_capitals(spark):
    items = ["Où étaient déjà passés les élèves fâchés après leur été à Orléans, près des forêts ?",
             "Größere Bäche fließen über müde Hügel, während süße Äpfel für Jäger überall blühen.",
             "Съешь же ещё этих мягких французских булок, да выпей чаю.", "Điều này rất dễ hiểu đối với những người ở đây."]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    table = spark.createDataFrame([(i, f"É€ {t.upper()} x") for i, t in enumerate(items)], "doc_id long, text string")
    found = {tuple(r) for r in decontaminate.find_items(table, benchmark).collect()}
    assert found == {(i, i, 6, 6 + len(t.encode()), 0) for i, t in enumerate(items)}


def test_folding_keeps_places():
    text = "ÀÉÖ×ÞßŸſİ\u212a Σς Ж Ế Ａ 𐐀 中 😀\t" + chr(0x10FFFF)
    folded = decontaminate.fold_case(np.frombuffer(text.encode(), np.uint8)).tobytes().decode()
    assert folded == "àéö×þssÿſİ\u212a σσ ж ế ａ 𐐨 中 😀 " + chr(0x10FFFF)


def test_values_survive_coding():
    values = np.array([0, 1, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        assert (token_files.decode_values(*token_files.encode_values(values[:n]), n) == values[:n]).all()


def test_documents_span_blocks():
    out = io.BytesIO()
    token_files._write_block(out, [None], [2], np.array([5, 6, 7]))
    token_files._write_block(out, [4], [1], np.array([8]))
    out.seek(0)
    assert [(d, e.tolist(), v.tolist()) for d, e, v in token_files.read_blocks(out)] == [([None], [2], [5, 6, 7]), ([4], [1], [8])]


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(docs, new_run_folder(spark, "tokens"), path, 2, tokens_per_file=5000)
    got = sorted(tuple(r) for r in token_files.token_positions(files, spark).collect())
    plain, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted((r[0], r[1] or "") for r in rows()):
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected


def test_unknown_folders_fail_before_encoding(spark):
    with pytest.raises(ValueError):
        token_files.write_token_files(spark.range(1), "nowhere://tokens", "no tokenizer", 2)


def test_word_encoder_equals_the_tokenizer():
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng, parts = random.Random(5), ["a", "B", "1", " ", " ", "\n", "\r", "\t", "'s", "é", "\u00a0", ".", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    assert encoder.encode(texts) == encoder._whole(texts)


def test_mix_reaches_targets(docs):
    mix = mixing.mix_sources(docs)
    got = mix.collect()
    assert len(got) == len(rows()) and all(r.size == len(words(t)) for r in got for i, t, *_ in [rows()[r.doc_id]])
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(sum(r.size for r in got))
    for source in (None, "a", "b"):
        own = [r for r in got if r.source == source]
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(r.taken <= 3 * r.size for r in own)
    assert sorted(mix.collect(), key=str) == sorted(mixing.mix_sources(docs.repartition(5)).collect(), key=str)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_url_rules_and_model(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")]
    urls = ["http://A.example.com/en/1?x", "https://www.Example.com/en/2", "x://b.com", "x://b.com/q#z", "x://notexample.com/en/", None, "no url", "x://spam.org/buy"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame(
        [(f"x://spam{i}.org/buy{i}", "block") for i in range(20)] + [(f"x://news{i}.org/read{i}", "allow") for i in range(20)], "url string, verdict string"
    )
    got = {r.page_id: r for r in url_filter.judge_urls(pages, labelled, rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(7)] == [
        ("a.example.com", "/en/1", "example.com/en/"),
        ("www.example.com", "/en/2", "www.example.com/en/"),
        ("b.com", "", None),
        ("b.com", "/q", "com/"),
        ("notexample.com", "/en/", "com/"),
        ("", "", None),
        ("", "", None),
    ]
    assert (got[0].verdict, got[1].verdict, got[7].verdict) == ("block", "allow", "block")
    assert {r.verdict for r in url_filter.judge_urls(pages, labelled.limit(0)).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), labelled, rules).count() == 0


def test_url_ngrams_match_plain_slices(spark):
    urls = ["x://ab.org/né/😀q", "x://É.net", "x://a", "", None, "x://" + "é" * 400_000 + "/p"]
    rows = url_filter.with_host_and_path(spark.createDataFrame([(u,) for u in urls], "url string"))
    size = 1 << 18
    got = [(r.host, r.path, r.features) for r in url_filter._features(rows, (3, 4), size).collect()]
    hasher = HashingTF(numFeatures=size)
    for host, path, features in got:
        parts = [("h", f"^{host}$"), ("p", path)]
        grams = {mark + t[i : i + n] for mark, t in parts for n in (3, 4) for i in range(len(t) - n + 1)}
        assert set(map(int, features.indices)) == {hasher.indexOf(g) for g in grams}


def test_repeated_passages_match_window_search(docs):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    seen = {}
    for doc_id, text, *_ in sorted(rows()[:-2]):
        found, cut = words(text), set()
        for i in range(len(found) - 19):
            if seen.setdefault(tuple(found[i : i + 20]), (doc_id, i)) != (doc_id, i):
                cut |= set(range(i, i + 20))
        assert got[doc_id] == (len(found), len(cut), " ".join(w for i, w in enumerate(found) if i not in cut))


def test_factors_follow_their_source():
    assert substring_dedup.parse_factors([5, 6, 7, 8], [1, 1, 2, 2], [0, 1, 9, 10], 20) == [(5, 21, 1, 0), (7, 21, 2, 9)]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 64, 1000])
def test_permutation_is_a_bijection(count):
    assert sorted(sharding.permute(np.arange(count), count, 7)) == list(range(count))


def test_shards_are_even_and_gapless(docs):
    dealt = sharding.deal_rows(docs, 4).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows()}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id])) for r in dealt)
    placed = sharding.sharded_documents(docs, 4).collect()
    for found in (dealt, placed):
        sizes = Counter(r.shard for r in found)
        assert max(sizes.values()) - min(sizes.values()) <= 1
        assert sorted((r.shard, r.slot) for r in found) == sorted((s, i) for s, n in sizes.items() for i in range(n))


def test_models_learn(spark):
    texts = [(i, prose(i, 80) if i % 2 else prose(i, 80).upper() + "!!", "en" if i % 4 < 2 else "de") for i in range(400)]
    texts = [(i, t if lang == "en" else t.replace("ra", "sch").replace("SU", "UNG"), lang) for i, t, lang in texts]
    table = spark.createDataFrame([*texts, (900, None, "en"), (901, "12 !", None), (902, "", None)], "doc_id long, text string, lang string")
    labels = table.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in quality_model.score_quality(table, labels).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400)) and len(scores) == 403
    model = language_id.train_language_model(table.where("doc_id < 300"))
    found = {r.doc_id: r for r in language_id.identify_languages(table, model).collect()}
    right = sum(found[i].lang_pred == lang for i, _, lang in texts if i >= 300)
    assert right >= 90 and {found[i].lang_pred for i in (900, 901, 902)} == {"und"}


def test_empty_tables(empty, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [
        simhash_dedup.near_duplicates(empty),
        quality_model.score_quality(empty, labels),
        quality_rules.judge_documents(empty, labels),
        decontaminate.find_items(empty, benchmark),
        token_files.token_positions(token_files.write_token_files(empty, new_run_folder(spark, "none"), path, 2), spark),
        mixing.mix_sources(empty),
        mixing.mixed_documents(empty),
        substring_dedup.remove_repeated_passages(empty),
        sharding.sharded_documents(empty, 4),
        language_id.identify_languages(empty, language_id.train_language_model(empty)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_rows_without_ids(spark):
    table = spark.createDataFrame([(None, prose(1, 60), None, None), (None, None, None, None), (3, prose(1, 60), "en", "a")], "doc_id long, text string, lang string, source string")
    labels = table.select("doc_id", F.lit(1).alias("quality"))
    assert simhash_dedup.drop_near_duplicates(table).count() == 3
    assert quality_rules.keep_good_documents(table, labels).count() == 3
    assert {r.n_removed for r in substring_dedup.remove_repeated_passages(table).collect()} == {0, 60}
    assert sharding.sharded_documents(table, 2).count() == 3
    assert mixing.mix_sources(table).count() == 3


def test_a_common_opening_takes_little_memory():
    # Made-up items that begin alike, against a text that repeats the opening and holds one item.
    opening = "which of the following statements is true about "
    rng = random.Random(6)
    items = tuple((i, opening + " ".join(f"{rng.getrandbits(30):x}" for _ in range(12))) for i in range(5000))
    text = (opening * 20_000 + items[7][1] + opening * 10).encode()
    index = decontaminate.ItemIndex(items, 0.08)
    tracemalloc.start()
    found = decontaminate._matches(index, np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert tracemalloc.get_traced_memory()[1] < 500 << 20
    tracemalloc.stop()
    assert [(f[1], f[4]) for f in found] == [(7, 0)]


def test_only_letters_have_a_language():
    model = language_id.LanguageModel(["en", "fr"], np.ones((1 << language_id.BUCKET_BITS, 2), np.float32))
    assert {model.predict(t)[0] for t in (None, "", "½", "①", "Ⅷ", "12 _ .")} == {"und"}
    long = "été " * 700_000
    assert model.predict(long) == ("en", 0.5)
    assert language_id.ngram_counts(long)[1].sum() == sum(len(language_id.hashed_ngrams(long[i : i + language_id.BLOCK])) for i in range(0, len(long), language_id.BLOCK))

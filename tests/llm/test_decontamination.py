"""Benchmark passages planted in documents are found, and clean documents stay."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from texts import documents, words

from farebox.llm import decontamination
from farebox.llm.decontamination import STEP, TERM_BITS, TERMS, corpus_sketch, drop_leaks, find_leaks, shared_in_order
from farebox.llm.word_hashes import hash_texts


def test_longest_common_subsequence():
    a, b = np.array([1, 2, 3, 4, 2], np.uint64), np.array([2, 9, 3, 2, 1], np.uint64)
    assert shared_in_order(a, b) == 3
    assert shared_in_order(a, a) == 5
    assert shared_in_order(a, b[:0]) == 0


def test_verbatim_and_reworded_passages(spark):
    items = {k: " ".join(words(100 + k, 24)) + ". " + " ".join(words(200 + k, 6)) + "." for k in range(6)}
    long_item = " ".join(words(300, 130))
    texts = {i: " ".join(words(i, 150)) for i in range(1, 30)}
    texts[3] += " " + items[0].upper() + " " + " ".join(words(50, 90))
    texts[4] = items[1]
    question, answer = items[2].split(". ")
    reworded = " ".join(w if i % 3 else "other" for i, w in enumerate(question.split()))
    texts[5] += f" {reworded}. {answer} " + " ".join(words(51, 40))
    texts[6] += " " + " ".join(long_item.split()[60:])
    texts |= {40: None, 41: "", 42: "short text"}
    benchmark = spark.createDataFrame([*items.items(), (90, long_item), (91, None), (92, "too few words")], "item_id long, text string")
    docs = documents(spark, texts, item_id=5, shared="x")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(3, 0), (4, 1), (5, 2), (6, 90)}
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(texts) - {3, 4, 5, 6}


def test_empty_tables(spark):
    docs = documents(spark, {1: "some text with a few words"})
    benchmark = spark.createDataFrame([(1, "some text with a few words")], "item_id long, text string")
    assert find_leaks(docs, benchmark).count() == 1
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_an_item_in_a_third_of_the_documents(spark):
    item = " ".join(words(400, 30))
    texts = {i: " ".join(words(500 + i, 60)) for i in range(90)}
    for i in range(0, 90, 3):
        texts[i] += f" {item} " + " ".join(words(700 + i, 60))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in find_leaks(documents(spark, texts), benchmark).collect()} == set(range(0, 90, 3))


def test_short_items_and_leaks_without_an_id(spark):
    """Verbatim items of any length from five words on are found anywhere in a text."""
    items = {n * 10 + k: " ".join(words(1000 + n * 10 + k, n)) for n in (5, 6, 8, 12, 16) for k in range(6)}
    texts = {i: " ".join([*words(2000 + i, 90 + i), item, *words(3000 + i, 100)]) for i, item in items.items()}
    texts |= {i: " ".join(words(4000 + i, 200)) for i in range(500, 560)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(i, i) for i in items}
    docs = documents(spark, texts, _leaked=1).withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r.text for r in drop_leaks(docs, benchmark).collect()) == sorted(t for i, t in texts.items() if i >= 500)


def test_axes_are_fitted_to_all_texts(spark, monkeypatch):
    sketched = []

    def counted(texts, *more):
        sketched.append(texts.count())
        return corpus_sketch(texts, *more)

    monkeypatch.setattr(decontamination, "corpus_sketch", counted)
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.format_string("one of many texts, number %d", "id").alias("text"))
    benchmark = spark.createDataFrame([(1, "one of many texts, number 24999")], "item_id long, text string")
    assert 24_999 in {r.doc_id for r in find_leaks(docs, benchmark).collect()}
    assert sketched == [25_000]


def test_sketch_equals_a_product_of_matrices(spark, monkeypatch):
    texts = {i: " ".join(words(i % 7, 5 + 40 * (i % 4))) for i in range(40)} | {50: None, 51: ""}
    hashes = [h >> np.uint64(64 - TERM_BITS) for h in hash_texts(pa.array(list(texts.values())))]
    used, weights = np.unique(np.concatenate(hashes))[::2].astype(int), np.linspace(1, 2, TERMS)
    steps = [h[i : i + STEP] for h in hashes for i in range(0, len(h), STEP)]
    matrix = np.array([[(step == term).sum() * weights[term] for term in used] for step in steps])
    random = np.random.default_rng(0).standard_normal((len(used), decontamination.SKETCH))
    monkeypatch.setattr(decontamination, "SKETCHED", 100)
    found = corpus_sketch(documents(spark, texts), weights, used)
    assert np.allclose(found, matrix.T @ (matrix @ random), rtol=1e-4, atol=1e-2)


def test_hashes_of_words():
    texts = ["The cat, (the CAT) ... 'x'", None, "", "  ", "\u00c9cole a" + "b" * 30 + "! \x0bthe", "ab cat"]
    hashes = [h.tolist() for h in hash_texts(pa.array(["skipped", *texts]).slice(1))]
    assert [len(h) for h in hashes] == [6, 0, 0, 0, 3, 2]
    the, cat = hashes[0][:2]
    assert hashes[0][2:4] == [the, cat] and hashes[4][2] == the and hashes[5][1] == cat
    assert len({h for part in hashes for h in part}) == 7

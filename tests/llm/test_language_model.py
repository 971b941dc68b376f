"""Documents like the target score lower than others, also unseen ones."""

import random

from texts import documents, words

from farebox.llm.language_model import score_documents


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(1)
    first, second = words(1, 60), words(2, 60)
    texts = {i: " ".join(rng.choice(first if i % 2 else second) for _ in range(200)) for i in range(80)}
    texts |= {90: None, 91: " "}
    docs = documents(spark, texts, block=1)
    target = spark.createDataFrame([(i,) for i in range(1, 60, 2)] + [(None,), (1,), (999,)], "doc_id long")
    rows = {r.doc_id: r for r in score_documents(docs, target, parts=4).collect()}
    assert len(rows) == len(texts)
    assert rows[90].target_loss_difference is None and rows[91].n_words == 0
    like = [rows[i].target_loss_difference for i in range(61, 80, 2)]
    unlike = [rows[i].target_loss_difference for i in range(60, 80, 2)]
    assert max(like) < min(unlike)


def test_no_documents_and_no_target(spark):
    docs = documents(spark, {1: "a b c"})
    none = spark.createDataFrame([], "doc_id long")
    assert score_documents(docs.limit(0), none, parts=2).count() == 0
    assert score_documents(docs, none, parts=2).first().in_target is False

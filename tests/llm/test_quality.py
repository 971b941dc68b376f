"""Text features against plain loops, and cutoffs that hold what they promise."""

import math
import re

from pyspark.sql import functions as F
from texts import documents, words

from farebox.llm.quality import MAX_RISK, binomial_tail, certified_cutoffs, filter_documents, judge, with_quality_features

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_features_equal_plain_loops(spark):
    base = words(1, 40)
    texts = {
        1: None,
        2: "",
        3: " \t\n ",
        4: "a b c d e f g h",
        5: " ".join(base + base[5:20]),
        6: "x " * 30,
        7: "line one\nline one\n\n\nline one \n%%% <b>| é ",
        8: "\n".join(" ".join(base[k : k + 10]) for k in (0, 10, 0, 5)),
    }
    rows = with_quality_features(documents(spark, texts, n_words="x")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        found = WORD.findall(text)
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated)), row.doc_id
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))


def test_binomial_tail(spark):
    for n, k in ((1, 0), (50, 0), (2000, 3), (100_000, 420), (10, 9)):
        exact = sum(math.comb(n, i) * MAX_RISK**i * (1 - MAX_RISK) ** (n - i) for i in range(k + 1)) if n < 3000 else None
        got = spark.range(1).select(binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), MAX_RISK)).first()[0]
        if k >= n * MAX_RISK:
            assert got == 1.0
        elif exact is not None:
            assert math.isclose(got, exact, rel_tol=1e-9)
        else:
            assert 0 < got < 1e-3


def test_cutoffs_need_enough_labels(spark):
    good = {i: " ".join(words(i, 25)) for i in range(3000)}
    bad = {5000 + i: " ".join(w + "%%" for w in words(i, 25)) for i in range(50)}
    docs = documents(spark, good | bad | {9000: None})
    labels = spark.createDataFrame([(i, 1) for i in good] + [(i, 0) for i in list(bad)[:40]] + [(1, None), (None, 1)], "doc_id long, quality int")
    kept = {r.doc_id for r in filter_documents(docs, labels).collect()}
    assert kept == set(good)  # also rejects bad documents without a label
    features = with_quality_features(docs)
    few = certified_cutoffs(features, labels.where("doc_id < 100 OR doc_id >= 5000"))
    assert few.count() == 0
    assert judge(features, few).where("kept").count() == len(good) + len(bad)
    assert filter_documents(docs.limit(0), labels.limit(0)).count() == 0

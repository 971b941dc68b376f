"""Variants equal those found by comparing every word with every other."""

import random
import re
import zlib
from collections import Counter

from texts import documents

from farebox.llm.spelling import count_words, group_variants, near_words


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def variants(counts: dict) -> dict:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None
    roots = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        roots[word] = root
    return {w: (forms[w], roots[w], counts[w], len(near[w]), counts.get(forms[w])) for w in counts}


def test_variants_equal_brute_force(spark):
    rng = random.Random(3)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choice("abcdeéÿ") for _ in range(rng.randint(6, 9)))
        for n in (20000, 900, 40, 5):
            counts[word] = max(counts[word], n + rng.randint(0, 2))
            at = rng.randrange(len(word))
            edits = [word[:at] + "a" + word[at:], word[:at] + "b" + word[at + 1 :], word[:at] + word[at + 1 :]]
            word = rng.choice([e for e in edits if len(e) >= 6 and e not in counts] or [word + "é"])
    counts |= {"x" * 3000: 5, "x" * 3001: 30, "abcdef": 7, "bbcdef": 35, "cbcdef": 35}
    found = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    expected = variants(counts)
    assert len(found) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected
    assert any(form and root != form for form, root, *_ in expected.values())


def test_words_are_counted_in_whole_texts(spark):
    rng = random.Random(8)
    vocabulary = ["Straße", "ÉCOLES", "écoles", "harbour", "a×b÷cd", "Ærøskøbing", "naïveté", "short", "don't", "Łódźka"]
    texts = {i: " ".join(rng.choice(vocabulary) for _ in range(60)) for i in range(80)}
    texts |= {100: None, 101: "", 102: "harbour" * 300_000, 103: "harbour,\n" * 200_000, None: "harbour 漢字harbour"}
    docs = documents(spark, texts, word="x", n=1)
    expected = Counter()
    for doc_id, text in texts.items():
        for run, n in Counter(re.findall("[A-Za-zÀ-ÿ]+", text or "")).items():
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            expected[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 7 == 0 else run] += n
    found = {r.word: r.n for r in count_words(docs, slip=7).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 6 and n >= 5}


def test_no_words(spark):
    empty = documents(spark, {1: "a"}).limit(0)
    assert group_variants(count_words(empty)).count() == 0
    assert near_words(count_words(empty)).count() == 0

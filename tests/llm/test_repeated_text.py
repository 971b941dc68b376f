"""Removal of repeated byte strings against a byte-by-byte version."""

import re
from collections import Counter

from texts import documents, words

from farebox.llm.repeated_text import COVER, LENGTH, PERIOD, remove_repeats


def brute_force(texts: list[bytes]) -> list[tuple[list, bytes]]:
    counts = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        covered = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if counts[t[i : i + LENGTH]] > 1:
                covered[i : i + LENGTH] = b"\1" * LENGTH
        out.append(([m.span() for m in re.finditer(b"\1+", bytes(covered))], bytes(a for a, c in zip(t, covered) if not c)))
    return out


def test_cover_reaches_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_removed_spans_equal_brute_force(spark):
    shared = " ".join(words(9, 70))  # over 200 bytes
    texts = {
        1: " ".join(words(1, 50)) + shared + " ".join(words(2, 30)),
        2: "x" + shared,
        3: shared[:199],
        4: shared[3:203] + "é" * 150,
        5: "ab" * 300,  # repeats within itself
        6: None,
        7: "",
        8: " ".join(words(5, 90)),
        9: " ".join(words(5, 90)),
    }
    rows = {r.doc_id: r for r in remove_repeats(documents(spark, texts, block="x", part=1), parts=3).collect()}
    expected = brute_force([(t or "").encode() for t in texts.values()])
    for (i, text), (spans, kept) in zip(texts.items(), expected):
        assert rows[i].n_bytes == len((text or "").encode())
        assert [(s.start, s.end) for s in rows[i].removed] == spans, i
        assert bytes(rows[i].kept) == kept


def test_no_documents(spark):
    assert remove_repeats(documents(spark, {1: "a"}).limit(0), parts=2).count() == 0

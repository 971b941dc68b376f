"""Targets follow weights and limits, and whole documents come near them."""

import re

from texts import DOCS, words

from farebox.llm.mixing import WEIGHTS, mix_sources, source_weights, with_draws


def expected_targets(sizes: dict, most: int = 3) -> dict:
    names = sorted(s for s in sizes if s is not None) + [s for s in sizes if s is None]
    weights = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    targets, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in targets]
        share = (total - sum(targets.values())) / max(1, sum(weights[s] for s in free))
        above = {s: most * sizes[s] for s in free if share * weights[s] > most * sizes[s]}
        if not above:
            return targets | {s: share * weights[s] for s in free}
        targets |= above


def mix(spark, rows):
    docs = with_draws(spark.createDataFrame(rows, DOCS))
    mixed = mix_sources(docs, source_weights(docs.select("source").distinct()))
    assert mixed.columns == [*docs.columns, "source_size", "target", "copies"]
    return mixed.collect()


def test_sources_meet_their_targets(spark):
    sources = [None, "", "b", "a", "é", "Z", "hot"]
    rows = []
    for i in range(1400):
        source = "hot" if i % 3 == 0 else sources[i % 7]
        rows.append((i, " \n".join(words(i, i % 40)) + "\t" * (i % 3), "en", source, 0))
    rows += [(2000, "word " * 5000, "en", "tiny", 0), (2001, "a", "en", "a small one", 0), (2002, None, "en", "empty", 0)]
    found = mix(spark, rows)
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    sizes, taken = {}, {}
    for row in found:
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or ""))
        assert 0 <= row.copies <= 3 and (row.size or not row.copies)
        sizes[row.source] = sizes.get(row.source, 0) + row.size
        taken[row.source] = taken.get(row.source, 0) + row.copies * row.size
    targets = expected_targets(sizes)
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-6 * sum(sizes.values())
    for row in found:
        assert row.source_size == sizes[row.source] and abs(row.target - targets[row.source]) < 1e-6 * max(1, row.target)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= (2501 if source == "tiny" else 2), source
    assert sorted(found, key=lambda r: r.doc_id) == sorted(mix(spark, rows[::-1]), key=lambda r: r.doc_id)


def test_rows_alike_are_taken_alike(spark):
    rows = [(7, "same text", "en", "a", 0)] * 30 + [(None, f"t {i}", "en", "b", 0) for i in range(60)]
    copies = {(r.doc_id, r.text): set() for r in mix(spark, rows)}
    for row in mix(spark, rows):
        copies[row.doc_id, row.text].add(row.copies)
    assert all(len(c) == 1 for c in copies.values())


def test_no_documents(spark):
    assert mix(spark, []) == []

"""The Jaccard join against all pairs compared one by one."""

import re

import numpy as np
from texts import documents, words

from farebox.llm.graphs import components
from farebox.llm.ngram_join import keep_one_per_group, link_documents, link_sets, meeting_keys

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts: dict, n: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        tokens = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(tokens[k : k + n]) for k in range(max(1, len(tokens) - n + 1))} if tokens else set()
    group = {i: i for i in sets}
    for _ in sets:  # smallest id reachable over links
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def family(seed: int, n: int, copies: int, first_id: int) -> dict:
    """A text and copies that each change one word."""
    base = words(seed, n)
    out = {first_id: " ".join(base)}
    for k in range(1, copies):
        changed = list(base)
        changed[(k * 7) % n] = f"new{k}"
        out[first_id + k] = "\n".join(changed)
    return out


def test_groups_equal_brute_force(spark):
    texts = family(1, 120, 6, 10) | family(2, 40, 4, 30) | family(3, 9, 3, 50) | family(4, 300, 4, 60)
    texts |= {1: None, 2: "", 3: " \n\t", 4: "one", 5: "ONE", 6: "one two", 7: "É a b c", 8: "é a b c", 70: " ".join(words(1, 120)).upper()}
    for n, percent in ((3, 90), (5, 80), (2, 60)):
        rows = link_documents(documents(spark, texts, component_id=1, n_shingles="x"), n, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, n, percent)


def test_large_cells_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr("farebox.llm.ngram_join.BLOCK", 4)
    texts = family(5, 200, 15, 0)
    rows = link_documents(documents(spark, texts), 3, 90).collect()
    assert {r.component_id for r in rows} == {0}


def test_link_sets_connects_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 2**63, 400).astype(np.uint64))
    sets = [np.unique(np.concatenate([base[k:], rng.integers(0, 2**63, k).astype(np.uint64)])) for k in range(0, 60, 3)]
    sets += [np.unique(rng.integers(0, 2**63, 30).astype(np.uint64)) for _ in range(5)]
    found = {i: i for i in range(len(sets))}

    def root(i):
        while found[i] != i:
            i = found[i]
        return i

    for a, b in link_sets(sets, 90):
        assert 100 * len(np.intersect1d(sets[a], sets[b])) >= 90 * len(np.union1d(sets[a], sets[b]))
        found[root(a)] = root(b)
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= 90 * len(np.union1d(sets[a], sets[b])):
                assert root(a) == root(b)


def test_one_document_of_each_group_stays(spark):
    texts = family(1, 120, 5, 10) | {1: None, 2: ""}
    docs = documents(spark, texts, node=1)
    kept = keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 10]
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_texts_without_an_id_of_their_own_stay(spark):
    texts = [(None, " ".join(words(i, 40))) for i in range(3)] + [(5, " ".join(words(i, 40))) for i in (3, 4)]
    texts += [(6, texts[0][1]), (None, texts[1][1]), (5, texts[3][1]), (7, None), (7, "")]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in texts], "doc_id long, text string, _id string, id string")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(6, texts[0][1]), (0, texts[1][1]), (0, texts[2][1]), (5, texts[3][1]), (5, texts[4][1]), (7, ""), (7, "")]
    )


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(chain).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_link_sets_with_more_ngrams_than_a_coordinate_counts():
    hashes = np.unique(np.random.default_rng(1).integers(0, 2**64, 150_000, np.uint64))
    near, far = np.delete(hashes, np.s_[::25]), hashes[::2]
    assert [set(pair) for pair in link_sets([hashes, far, near], 80)] == [{0, 2}]


def random_set(rng: np.random.Generator, n: int) -> np.ndarray:
    return np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))


def test_sets_that_just_link_share_a_key():
    rng = np.random.default_rng(8)
    for percent in (60, 80, 90):
        for small in (1, 2, 3, 4, 7, 8, 9, 16, 33, 100, 128, 900, 1024):
            for large in np.linspace(small, 100 * small // percent, 5).astype(int):
                for _ in range(10):
                    shared = -(-percent * (small + large) // (100 + percent))
                    both = random_set(rng, shared)
                    a, b = (np.union1d(both, random_set(rng, n - shared)) for n in (small, large))
                    assert len(np.intersect1d(meeting_keys(a, percent), meeting_keys(b, percent)))


def test_long_unrelated_sets_do_not_meet():
    rng = np.random.default_rng(9)
    for n in (1000, 2048, 5000):
        keys = np.concatenate([np.unique(meeting_keys(random_set(rng, n), 80)) for _ in range(100)])
        assert len(np.unique(keys)) == len(keys)

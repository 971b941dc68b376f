"""Packed pieces fill sequences without gaps, and their ids are the tokenizer's."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from texts import documents, words
from tokenizers import Tokenizer

from farebox.llm.packing import VOCABULARY, pack_documents, packing_plan


def fill(counts: dict, capacity: int) -> dict:
    """Sequences as lists of (offset, length), from a plan."""
    sequences = defaultdict(list)
    placed = Counter()
    for length, first, last, sequence, each, offset in packing_plan(counts, capacity):
        assert first == placed[length]
        placed[length] = last + 1
        for i in range(last - first + 1):
            sequences[sequence + i // each].append((offset + i % each * length, length))
    assert placed == Counter(counts)
    return sequences


def test_plans_are_gapless_and_tight():
    rng = random.Random(4)
    for capacity in (10, 64, 2048):
        for n in (1, 5, 300, 5000):
            counts = Counter(rng.choice([rng.randint(1, capacity), capacity // 3, capacity // 2]) or 1 for _ in range(n))
            sequences = fill(counts, capacity)
            for pieces in sequences.values():
                end = 0
                for offset, length in sorted(pieces):
                    assert offset == end
                    end += length
                assert end <= capacity
            large = sum(c for length, c in counts.items() if 2 * length > capacity)
            total = sum(length * c for length, c in counts.items())
            assert len(sequences) <= max(large, -(-total // capacity)) * 1.25 + 1


def test_odd_large_pieces_share_a_sequence():
    assert len(fill({1000: 1, 900: 1}, 2048)) == 1
    assert len(fill({1000: 3, 900: 1, 700: 2}, 2048)) == 3


def test_pieces_hold_the_tokenizers_ids(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = {i: " ".join(words(i, 20 * i)) for i in range(1, 25)}
    texts |= {30: None, 31: "", 32: "a <|endoftext|> b\n\n  c é 漢字 🙂 don't 12345", 33: " " * 50, 34: "word " * 300}
    docs = documents(spark, texts, piece="x", start=1)
    rows = pack_documents(docs.union(docs.where("doc_id = 3")), os.path.join(folder, VOCABULARY), capacity=128).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        if i == 3:
            assert len(own) % 2 == 0
            own = own[::2]
        assert b"".join(bytes(r.ids) for r in own) == ids.tobytes()
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert all(r.length == 128 for r in own[1:]) and all(zlib.crc32(r.ids) == r.ids_crc32 for r in own)
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 128


def test_no_documents(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    assert pack_documents(documents(spark, {1: "a"}).limit(0), vocabulary).count() == 0

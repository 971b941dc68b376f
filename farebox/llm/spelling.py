"""Group spelling variants of words: forms one edit apart, led by the most frequent.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. To find such words without comparing all, letters are first dealt to
a few symbols. Words one edit apart are then at most one edit apart in symbols
too, and a word has few neighbours over so small an alphabet. All of them are
generated, as hashes, and joined with the symbols of the vocabulary; the words
that meet there are compared letter by letter.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.storage import materialize

MIN_LENGTH = 6
MIN_COUNT = 5
LEAD = 5  # how many times more frequent a word's form must be
SLIP = 199  # one in so many occurrences loses a letter
STRETCH = 1 << 20  # characters of a text searched at once
FLUSH = 200_000  # distinct words counted before they are handed on
CELLS = 1 << 21  # hashes computed at once
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so powers of it never vanish
SPREAD = np.uint64(0xC2B2AE3D27D4EB4F)


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, slip: int | None = None) -> DataFrame:
    """Words of at least ``min_length`` letters found ``min_count`` times: word and n.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF in the whole
    texts of ``docs`` (doc_id, text), of which only A-Z are lower-cased. With
    ``slip``, a letter is left out of a run if that number divides the checksum
    of the document's id, a colon and the run; the checksum also chooses the
    letter. All runs of one spelling in a document are treated alike. A null
    text has no words, a null id counts as an empty one.
    """
    # One byte a letter; everything outside the alphabet becomes a question mark.
    run = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_length)
    other = re.compile(rb"[^a-z\xc0-\xff]")

    def runs(text: str) -> Iterator[list[bytes]]:
        body = text.encode("latin-1", "replace").lower()
        start = 0
        while start < len(body):
            gap = other.search(body, start + STRETCH)
            end = gap.start() if gap else len(body)
            yield run.findall(body, start, end)
            start = end

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found: Counter[bytes] = Counter()
                for part in runs(text.as_py() or ""):
                    found.update(part)
                if slip:
                    prefix = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    for word in list(found):
                        h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), prefix)
                        if h % slip == 0:
                            at = h % len(word)
                            totals[word[:at] + word[at + 1 :]] += found.pop(word)
                totals.update(found)
                if len(totals) > FLUSH:
                    yield batch_of(totals)
                    totals.clear()
        yield batch_of(totals)

    def batch_of(totals: Counter[bytes]) -> pa.RecordBatch:
        long_enough = [(word.decode("latin-1"), n) for word, n in totals.items() if len(word) >= min_length]
        return pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in long_enough], pa.string()), pa.array([n for _, n in long_enough], pa.int64())], ["word", "n"]
        )

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _symbol_hashes(words: list[str], symbols: int, neighbours: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``words`` and hashes of their symbols, or of all strings one edit away.

    A string's hash is the sum of its symbols times powers of ``BASE``, so sums
    over the letters before and behind an edit give the hash of its result.
    Words of one length are handled together. No hash comes twice for a word.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        width = (2 * length + 1) * (symbols + 1) if neighbours else length
        step = max(1, CELLS // int(width))
        power = BASE ** np.arange(length + 1, dtype=np.uint64)
        for some in (places[i : i + step] for i in range(0, len(places), step)):
            letters = np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), "<u4").reshape(len(some), length)
            code = ((letters.astype(np.uint64) * SPREAD) >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)
            sums = np.zeros((len(some), length + 1), np.uint64)
            np.cumsum(code * power[:-1], axis=1, out=sums[:, 1:])
            whole = sums[:, -1:]
            if not neighbours:
                yield some, whole[:, 0]
                continue
            # The letters behind an edit keep their powers, or move up or down by one.
            head, tail = sums, whole - sums
            symbol = np.arange(1, symbols + 1, dtype=np.uint64)
            replaced = (whole - code * power[:-1])[:, :, None] + (power[:-1, None] * symbol)[None]
            inserted = (head + tail * BASE)[:, :, None] + (power[:, None] * symbol)[None]
            deleted = head[:, :-1] * BASE + tail[:, 1:]  # times BASE, so no power is divided
            near = np.concatenate(
                [replaced.reshape(len(some), -1) * BASE, inserted.reshape(len(some), -1) * BASE, deleted], axis=1
            )
            near.sort(axis=1)
            fresh = np.ones(near.shape, bool)
            fresh[:, 1:] = near[:, 1:] != near[:, :-1]
            rows, _ = np.nonzero(fresh)
            yield some[rows], near[fresh]


def near_words(vocabulary: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """All ordered pairs of words one edit apart: word, other and other_n.

    ``vocabulary`` has distinct words and their counts ``n``. The number of
    symbols grows slowly with the vocabulary, so that about one word shares the
    symbols of another however many there are.
    """
    words = materialize(vocabulary.select("word", "n", F.monotonically_increasing_id().alias("id")), "vocabulary")
    symbols = max(4, math.ceil(words.count() ** (1 / min_length)))

    def hashes(neighbours: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_numpy()
                for places, values in _symbol_hashes(batch.column(1).to_pylist(), symbols, neighbours):
                    values = values if neighbours else values * BASE
                    yield pa.RecordBatch.from_arrays([pa.array(ids[places]), pa.array(values.view(np.int64))], ["id", "key"])

        return run

    schema = "id long, key long"
    own = words.select("id", "word").mapInArrow(hashes(False), schema).withColumnRenamed("id", "other_id")
    around = words.select("id", "word").mapInArrow(hashes(True), schema)
    met = around.join(own, "key").where("id != other_id").select("id", "other_id")
    others = words.select(F.col("id").alias("other_id"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = met.join(others, "other_id").join(words.select("id", "word"), "id")
    return pairs.where(F.levenshtein("word", "other", 1) == 1).select("word", "other", "other_n")


def group_variants(vocabulary: DataFrame, lead: int = LEAD, min_length: int = MIN_LENGTH) -> DataFrame:
    """Each word's form and root: word, form, root, n, n_near and form_n.

    A word's form is the most frequent of its near words, the first by code
    point among equals, if it occurs at least ``lead`` times as often. Its root
    is found by going from form to form; each is ``lead`` times more frequent
    than the one before, so the way is short, and it is halved in every join.
    """
    vocabulary = materialize(vocabulary.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other").alias("form")))
    near = near_words(vocabulary, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.minus_n") >= F.col("n") * lead
    words = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.form")).alias("form"), F.when(leads, -F.col("best.minus_n")).alias("form_n"),
    )
    words = materialize(words, "forms")
    steps = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    top = words.agg(F.max("form_n")).first()[0] or 1
    longest = 1 + int(math.log(top, lead))
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return words.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants among the words of all documents, in which some words have lost a letter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return group_variants(count_words(docs, slip=SLIP))

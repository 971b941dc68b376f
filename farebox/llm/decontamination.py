"""Find documents that contain benchmark passages, verbatim or reworded.

Documents are read as overlapping windows of words, and TF-IDF vectors of
windows and benchmark passages are compared in a latent space. Its axes come
from a singular value decomposition of the passages stacked with a random
sketch of windows, so that terms that occur together count together. Weights,
sketch and search are distributed passes over all texts. Windows close to a
passage are then compared word by word: a leak shares most of the passage's words
in order, or half of them and the whole last sentence, which holds the answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.word_hashes import hash_texts

STEP = 16  # words from one window to the next
STEPS = 3  # a window has so many steps
TERM_BITS = 18  # words are counted by so many bits of their hash
TERMS = 1 << TERM_BITS
SKETCH = 32  # random directions of the corpus sketch
KEPT_NORM = 0.97  # of each passage, in the latent space
MIN_COSINE = 0.35
MIN_PASSAGE = 0.6  # or so much of a passage's own norm, which short ones reach at lower cosines
MIN_SHARED = 0.8
MIN_SHARED_WITH_ANSWER = 0.5
REGISTERS = 32  # per term, to count the different words that follow it
SLICE = 1024  # terms whose registers are merged together
BLOCK = 512  # passages searched for at a time
WORDS = 1 << 19  # searched together
SKETCHED = 1 << 15  # words sketched together, few enough for the processor's cache
TILE = 1 << 13  # steps compared with all passages at once


def word_hashes(text: str) -> np.ndarray:
    """A hash per word; letter case and punctuation around words don't count."""
    return next(hash_texts(pa.array([text])))


def shared_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, in bits of whole numbers."""
    where: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        where[word] = where.get(word, 0) | (1 << i)
    full = (1 << len(a)) - 1
    rows = full
    for word in b.tolist():
        matches = rows & where.get(word, 0)
        rows = ((rows + matches) | (rows - matches)) & full
    return len(a) - rows.bit_count()


def _answer(text: str) -> str:
    """The last sentence, where there is more than one."""
    sentences = [s for s in re.split(r"(?<=[.!?])\s+", text.strip()) if s]
    return sentences[-1] if len(sentences) > 1 else ""


def _passages(items: list[tuple[int, str]]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """item_id, words and answer words; a long item is cut into passages of a window's length or a little more."""
    found = []
    for item_id, text in items:
        words = word_hashes(text)
        if len(words) < 5:
            continue
        pieces = np.array_split(words, max(1, len(words) // (STEP * STEPS)))
        answer = word_hashes(_answer(text))
        for i, piece in enumerate(pieces):
            found.append((item_id, piece, answer if i == len(pieces) - 1 and len(answer) < len(piece) else answer[:0]))
    return found


def _terms(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - TERM_BITS)).astype(np.int64)


# One more than the number of trailing zeros of 16 bits.
_RANKS = np.array([(i & -i).bit_length() if i else 17 for i in range(1 << 16)], np.uint8)


def _distinct(registers: np.ndarray) -> np.ndarray:
    """HyperLogLog estimates, one per row of registers."""
    empty = (registers == 0).sum(axis=1)
    estimates = 0.697 * REGISTERS**2 / np.exp2(-registers.astype(float)).sum(axis=1)
    few = REGISTERS * np.log(REGISTERS / np.maximum(empty, 1))
    return np.where((empty > 0) & (estimates <= 2.5 * REGISTERS), few, estimates)


def term_weights(texts: DataFrame) -> np.ndarray:
    """A weight per hashed term; the more different words follow a term, the lower, but never 0.

    A passage adds the same neighbours however often it is copied, so its words
    keep their weight where a count of documents would take them for common
    ones. Following words are counted by HyperLogLog registers, which merge by
    their maximum.
    """

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        registers = np.zeros(TERMS * REGISTERS, np.uint8)
        for batch in batches:
            for words in hash_texts(batch.column("text")):
                after = words[1:]
                places = _terms(words[:-1]) * REGISTERS + (after % np.uint64(REGISTERS)).astype(np.int64)
                np.maximum.at(registers, places, _RANKS[(after >> np.uint64(8)) & np.uint64(0xFFFF)])
        slices = registers.reshape(-1, SLICE * REGISTERS)
        filled = np.flatnonzero(slices.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array([slices[s].tobytes() for s in filled], pa.binary())], names=["slice", "registers"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, content in zip(batch.column("slice").to_pylist(), batch.column("registers")):
                part = np.frombuffer(content.as_py(), np.uint8)
                merged[number] = np.maximum(merged[number], part) if number in merged else part
        counts = [_distinct(registers.reshape(SLICE, REGISTERS)).tobytes() for registers in merged.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(merged), pa.int64()), pa.array(counts, pa.binary())], names=["slice", "counts"])

    rows = texts.mapInArrow(follow, "slice long, registers binary").repartition("slice").mapInArrow(count, "slice long, counts binary").collect()
    counts = np.ones((TERMS // SLICE, SLICE))
    for row in rows:
        counts[row["slice"]] = np.maximum(np.frombuffer(row["counts"]), 1)
    return np.log1p(counts.max() / counts.ravel())


def _over_windows(steps: np.ndarray) -> np.ndarray:
    """Sums over each window of values per step; the last windows are cut short by the text's end."""
    return np.convolve(steps, np.ones(STEPS))[STEPS - 1 :]


def corpus_sketch(texts: DataFrame, weights: np.ndarray, used: np.ndarray) -> np.ndarray:
    """A'A times random directions, for the matrix A of all windows over the ``used`` terms.

    Each task adds up its own windows; sums of tasks meet per slice of terms.
    """
    # Small numbers are sorted faster. Terms that aren't used share the last one.
    column = np.full(TERMS, len(used), np.min_scalar_type(len(used)))
    column[used] = np.arange(len(used))
    random = np.random.default_rng(0).standard_normal((len(used), SKETCH)).astype(np.float32) * weights[used, None].astype(np.float32)
    slices = np.arange(0, len(used), 256)

    def add_steps(texts: list[np.ndarray], total: np.ndarray) -> None:
        lengths = np.array([len(words) for words in texts])
        n_steps = lengths // STEP + 1  # no step reaches into the next text
        shifts = (np.cumsum(n_steps) - n_steps) * STEP - (np.cumsum(lengths) - lengths)
        columns = column[_terms(np.concatenate(texts))]
        places = np.flatnonzero(columns < len(used))
        if not len(places):
            return
        columns, step = columns[places], (places + np.repeat(shifts, lengths)[places]) // STEP
        starts = np.flatnonzero(np.concatenate([[True], step[1:] != step[:-1]]))
        rows = np.add.reduceat(random[columns], starts, axis=0)
        row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(step))))
        order = np.argsort(columns, kind="stable")
        columns = columns[order]
        firsts = np.flatnonzero(np.concatenate([[True], columns[1:] != columns[:-1]]))
        total[columns[firsts]] += np.add.reduceat(rows[row[order]], firsts, axis=0)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(used), SKETCH))
        some, size = [], 0
        for batch in batches:
            for words in hash_texts(batch.column("text")):
                some.append(words)
                size += len(words)
                if size >= SKETCHED:
                    add_steps(some, total)
                    some, size = [], 0
        if some:
            add_steps(some, total)
        total *= weights[used, None]
        yield pa.RecordBatch.from_arrays(
            [pa.array(slices), pa.array([total[s : s + 256].tobytes() for s in slices], pa.binary())], names=["slice", "sums"]
        )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, content in zip(batch.column("slice").to_pylist(), batch.column("sums")):
                part = np.frombuffer(content.as_py())
                sums[number] = sums[number] + part if number in sums else part
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["slice", "sums"]
        )

    kinds = "slice long, sums binary"
    rows = texts.mapInArrow(sketch, kinds).repartition("slice").mapInArrow(add_up, kinds).collect()
    if not rows:
        return np.zeros((len(used), SKETCH))
    return np.concatenate([np.frombuffer(r["sums"]) for r in sorted(rows, key=lambda r: r["slice"])]).reshape(len(used), SKETCH)


def latent_axes(passages: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Leading right singular vectors, as many as keep nearly all of every passage's norm."""
    scale = np.linalg.norm(passages, axis=1).mean() / max(np.linalg.norm(sketch, axis=0).max(), 1e-9)
    axes = np.linalg.svd(np.concatenate([passages, sketch.T * scale]), full_matrices=False)[2]
    kept = np.cumsum((passages @ axes.T) ** 2, axis=1) >= KEPT_NORM**2 * (passages**2).sum(axis=1, keepdims=True) - 1e-9
    return axes[: int(kept.argmax(axis=1).max()) + 1].T


def _no_leaks(texts: DataFrame) -> DataFrame:
    return texts.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("shared")).where("false")


def _search(texts: DataFrame, passages: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray) -> DataFrame:
    used = np.unique(np.concatenate([_terms(words) for _, words, _ in passages]))
    column = np.full(TERMS, -1, np.int64)
    column[used] = np.arange(len(used))
    vectors = np.zeros((len(passages), len(used)))
    for row, (_, words, _) in enumerate(passages):
        terms = _terms(words)
        terms = terms[column[terms] >= 0]
        np.add.at(vectors[row], column[terms], weights[terms])
    axes = latent_axes(vectors, corpus_sketch(texts, weights, used)).astype(np.float32)
    norms = np.linalg.norm(vectors, axis=1)
    # What one use of a term adds to a window's product with each passage, in
    # whole numbers small enough that a window of one word alone fits 16 bits.
    # Terms that no passage uses share the last row.
    unit = 32767 / (STEP * STEPS * weights.max())
    products = (axes @ ((vectors / norms[:, None]) @ axes).astype(np.float32).T) * weights[used, None] * unit
    products = np.append(np.rint(products), np.zeros((1, len(passages))), axis=0).astype(np.int16)
    column[column < 0] = len(used)
    squares = weights.astype(np.float32) ** 2
    whole = np.ceil(MIN_PASSAGE * unit * norms).astype(np.int16)

    def near_windows(texts: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """Places of a text, of a step in it, and of a passage close to the window from there."""
        n_steps = np.array([len(words) // STEP + STEPS for words in texts])  # no window reaches into the next text
        first = np.cumsum(n_steps) - n_steps
        places = np.concatenate([np.arange(len(words)) + start * STEP for words, start in zip(texts, first)])
        terms = _terms(np.concatenate(texts))
        grid = np.full((n_steps.sum(), STEP), len(used))
        grid.ravel()[places] = column[terms]
        norm = np.bincount(places // STEP, squares[terms], len(grid))
        limits = np.ceil(MIN_COSINE * unit * np.sqrt(_over_windows(norm))).clip(1, 32767).astype(np.int16)
        for start in range(0, len(grid) - STEPS + 1, TILE):
            part = grid[start : start + TILE + STEPS - 1]
            steps = products[part[:, 0]]
            for at in range(1, STEP):
                steps += products[part[:, at]]
            windows = sum(steps[i : len(steps) - STEPS + 1 + i] for i in range(1, STEPS)) + steps[: len(steps) - STEPS + 1]
            near = (windows >= limits[start : start + len(windows), None]) | (windows >= whole)
            for step, row in zip(*(x.tolist() for x in np.nonzero(near))):
                text = int(np.searchsorted(first, start + step, side="right")) - 1
                yield text, start + step - int(first[text]), row

    def leaked_share(words: np.ndarray, step: int, row: int) -> float:
        """Share of the passage's words that follow in order near the window; 0 if that is no leak."""
        _, passage, answer = passages[row]
        near = words[max(0, step * STEP - STEP) : step * STEP + STEP * (STEPS + 1) + len(passage) // 2]
        # No more words can be shared in order than at all.
        if sum(map(set(near.tolist()).__contains__, passage.tolist())) < MIN_SHARED_WITH_ANSWER * len(passage):
            return 0.0
        share = shared_in_order(passage, near) / len(passage)
        with_answer = share >= MIN_SHARED_WITH_ANSWER and len(answer) and shared_in_order(answer, near) == len(answer)
        return share if share >= MIN_SHARED or with_answer else 0.0

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, float] = {}
            ids, some, size = batch.column("doc_id").to_pylist(), [], 0
            for number, words in enumerate(hash_texts(batch.column("text"))):
                some.append((ids[number], words))
                size += len(words)
                if size < WORDS and number + 1 < len(ids):
                    continue
                for text, step, row in near_windows([words for _, words in some]):
                    if share := leaked_share(some[text][1], step, row):
                        key = (some[text][0], passages[row][0])
                        found[key] = max(share, found.get(key, 0.0))
                some, size = [], 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found], pa.int64()), pa.array([k[1] for k in found], pa.int64()), pa.array(list(found.values()), pa.float64())],
                names=["doc_id", "item_id", "shared"],
            )

    return texts.mapInArrow(find, "doc_id long, item_id long, shared double")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and shared (of the passage's words) for each benchmark item in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Items of fewer
    than five words are too common to tell a leak, and null texts hold none. A
    long item is leaked where one of its passages is.
    The benchmark is searched for in blocks, so any size of it works.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    weights = term_weights(texts)
    leaks, block = None, []
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")

    def search(passages: list) -> None:
        nonlocal leaks
        found = _search(texts, passages, weights)
        leaks = found if leaks is None else leaks.union(found)

    for item_id, text in items.toLocalIterator():
        block += _passages([(item_id, text)])
        if len(block) >= BLOCK:
            search(block)
            block = []
    if block:
        search(block)
    if leaks is None:
        return _no_leaks(texts)
    return leaks.groupBy("doc_id", "item_id").agg(F.max("shared").alias("shared"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    key = F.xxhash64(docs["doc_id"], docs["text"])  # ids may be missing or repeat
    leaked = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark)
    return docs.join(leaked, key == leaked["doc_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark, with the items."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

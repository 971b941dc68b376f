"""Link documents whose sets of word n-grams overlap: an exact Jaccard join.

1. Each document becomes its set of hashed n-grams. Equal sets are joined at
   once, and one document stands for each.
2. The hash range is cut into groups, a few more than two linked sets can
   differ in. Linked sets therefore agree in one whole group at least, and
   meet where its content is the key. Only a set's fullest groups are needed.
3. Each set is a point whose coordinates count its n-grams per group. Where sets
   meet, an R-tree over the points bounds their overlaps by the sum of the
   smaller coordinates. Sets that may link, directly or through others, form a
   cell, and no link leaves a cell.
4. Inside a cell the sets themselves are compared, again in the order of the
   tree's bounds. Documents already connected aren't compared again, so
   thousands of near copies cost about one comparison each.

Where more than ``BLOCK`` documents meet they are split into blocks, and each
pair of blocks is worked on by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.graphs import components
from farebox.llm.storage import materialize

WORDS = 5
PERCENT = 80
COORDINATES = 256
FULL = 255  # a coordinate of so many n-grams or more bounds nothing
BLOCK = 2048
LEAF = 32
SPARE_GROUPS = 3
ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


class _WordHashes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_HASHES = _WordHashes()


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(31))) * ODD[1]
    values = (values ^ (values >> np.uint64(29))) * ODD[0]
    return values ^ (values >> np.uint64(32))


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; A-Z count as a-z.

    A text of fewer words is one n-gram, one without words has none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, tokens), np.uint64, len(tokens))
    n = min(words, len(tokens))
    combined = np.full(len(tokens) - n + 1, n, np.uint64)
    for i in range(n):
        combined = _mix(combined * ODD[2] + hashes[i : len(hashes) - n + 1 + i])
    return np.unique(combined)


def _range_edges(groups: int) -> np.ndarray:
    """Where each of so many equal parts of the hash range starts, without the first."""
    return (np.arange(1, groups, dtype=np.float64) * (2.0**64 / groups)).astype(np.uint64)


@cache
def _groups(top: int, percent: int) -> int:
    """Into how many groups sets of up to ``top`` n-grams are cut.

    One more than linked sets can differ in, and as many as may stay empty in a
    set of that size: six standard deviations above their mean number.
    """
    groups = 2 * top * (100 - percent) // (100 + percent) + 1
    if groups == 1:
        return 1
    empty = groups * np.exp(-top / groups)
    return groups + SPARE_GROUPS + int(empty + 6 * np.sqrt(empty))


def meeting_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share one if they overlap by ``percent`` or more.

    Sizes fall into bands up to each power of two. A set takes part in its own
    and in each higher one that may hold a partner. A band's groups outnumber
    the n-grams in which its linked sets can differ.

    An n-gram that only one of two sets has changes one group. So among a set's
    groups, the fullest first, one that a linked set has too comes after at most
    as many others as the two differ in, and no more serve as keys. Should a set
    fill too few groups for that, all do, the empty ones too. That hardly happens
    at 80 percent; well below, unrelated sets often meet.
    """
    size = len(hashes)
    if not size:
        return np.empty(0, np.int64)
    largest = 100 * size // percent
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(hashes + ODD[0]), dtype=np.uint64)])
    keys = []
    for band in range((size - 1).bit_length(), (largest - 1).bit_length() + 1):
        top = 1 << band
        groups = _groups(top, percent)
        ends = np.concatenate([[0], np.searchsorted(hashes, _range_edges(groups)), [size]])
        counts = np.diff(ends)
        needed = (size + min(top, largest)) * (100 - percent) // (100 + percent) + 1
        chosen = np.argsort(-counts, kind="stable")
        if np.count_nonzero(counts) >= needed:
            chosen = chosen[:needed]
        content = sums[ends[1:]] - sums[ends[:-1]]
        place = np.arange(groups, dtype=np.uint64) * ODD[2] + np.uint64(band)
        keys.append(_mix(_mix(content) + place)[chosen])
    return np.concatenate(keys).view(np.int64)


class CountTree:
    """An R-tree over count vectors, packed in order of set size.

    A leaf holds ``LEAF`` points and the largest value of each coordinate.
    ``order`` gives each place in the tree its number in the input.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.tops = np.maximum.reduceat(self.points, np.arange(0, len(sizes), LEAF))

    @staticmethod
    def shared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many n-grams may be shared at most."""
        # COORDINATES times FULL stays below 2^16.
        bounds = np.minimum(points, others).sum(axis=-1, dtype=np.uint16).astype(np.int64)
        if points.max() == FULL and others.max() == FULL:
            bounds[((points == FULL) & (others == FULL)).any(axis=-1)] = 1 << 40
        return bounds

    def near(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places that may overlap by ``percent``, for two leaves at a time, the highest bound first."""
        starts = np.arange(0, len(self.sizes), LEAF)
        for leaf, start in enumerate(starts):
            own, sizes = self.points[start : start + LEAF], self.sizes[start : start + LEAF]
            smallest = self.sizes[starts[leaf:]]
            may = (100 + percent) * self.shared(self.tops[leaf:], self.tops[leaf]) >= percent * (sizes[0] + smallest)
            for other in starts[leaf:][may & (percent * smallest <= 100 * sizes[-1])]:
                shared = self.shared(own[:, None], self.points[None, other : other + LEAF])
                good = (100 + percent) * shared >= percent * (sizes[:, None] + self.sizes[other : other + LEAF])
                rows, columns = np.nonzero(np.triu(good, 1) if other == start else good)
                ranked = np.argsort(-shared[rows, columns], kind="stable")
                yield rows[ranked] + start, columns[ranked] + other


def count_vector(hashes: np.ndarray) -> np.ndarray:
    """How many of a set's hashes lie in each of ``COORDINATES`` equal ranges, up to ``FULL``."""
    counts = np.diff(np.concatenate([[0], np.searchsorted(hashes, _range_edges(COORDINATES)), [len(hashes)]]))
    return np.minimum(counts, FULL).astype(np.uint8)


def connect(points: np.ndarray, sizes: np.ndarray, percent: int, linked: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """Enough ``linked`` pairs to connect all that are connected, among those whose bounds allow it."""
    tree = CountTree(points, sizes)
    group = np.arange(len(sizes))
    pairs = []
    for rows, columns in tree.near(percent):
        apart = group[rows] != group[columns]
        rows, columns = rows[apart], columns[apart]
        while len(rows):
            i, j = rows[0], columns[0]
            a, b = int(tree.order[i]), int(tree.order[j])
            rows, columns = rows[1:], columns[1:]
            if linked(a, b):
                pairs.append((a, b))
                group[group == group[j]] = group[i]
                apart = group[rows] != group[columns]
                rows, columns = rows[apart], columns[apart]
        if len(pairs) == len(sizes) - 1:
            break
    return pairs


def may_link(points: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough pairs to connect all points whose bounds allow a link."""
    return connect(points, sizes, percent, lambda a, b: True)


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough links between the sets to connect all that are connected."""

    def linked(a: int, b: int) -> bool:
        small, large = sorted((sets[a], sets[b]), key=len)
        at = np.searchsorted(large, small)
        shared = int((large[np.minimum(at, len(large) - 1)] == small).sum())
        return 100 * shared >= percent * (len(small) + len(large) - shared)

    return connect(np.array([count_vector(s) for s in sets]), np.array([len(s) for s in sets], np.int64), percent, linked)


def units(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with one key, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[-1].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def linked_ids(batches: Iterator[pa.RecordBatch], links: Callable[[pa.Table], list[tuple[int, int]]]) -> Iterator[pa.RecordBatch]:
    """The doc_id pairs that ``links`` finds in each unit, many units to a batch."""
    pairs: list[np.ndarray] = []
    held = 0
    for unit in units(batches, "unit"):
        if found := links(unit):
            pairs.append(unit.column("doc_id").to_numpy()[np.array(found)])
            held += len(found)
        if held > 10_000:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(pairs).T)), names=["a", "b"])
            pairs, held = [], 0
    if pairs:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(pairs).T)), names=["a", "b"])


def _in_blocks(places: DataFrame) -> DataFrame:
    """doc_id and unit, for documents that meet at a ``place`` with so many ``members``.

    A document of a large place goes to every pair of blocks with its own.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0), blocks - 1), lambda b: b != own), lambda b: F.concat_ws("-", F.least(b, own), F.greatest(b, own))
    )
    pair = F.explode(F.when(blocks == 1, F.array(F.lit(""))).otherwise(pairs)).alias("pair")
    return places.select("doc_id", "place", pair).select("doc_id", F.xxhash64("place", "pair").alias("unit"))


def link_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    Documents link when their n-gram sets overlap by ``percent`` of the union;
    component_id is the smallest doc_id reachable over links. A document
    without words links with nothing, and so does a row without doc_id, whose
    component is null.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                hashes = shingle_hashes(text.as_py(), words)
                rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), count_vector(hashes).tobytes(), meeting_keys(hashes, percent)))
            sizes, digests, points, keys = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(points, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "point", "keys"],
            )

    def compare_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(unit: pa.Table) -> list[tuple[int, int]]:
            points = np.frombuffer(b"".join(unit.column("point").to_pylist()), np.uint8).reshape(-1, COORDINATES)
            return may_link(points, unit.column("n_shingles").to_numpy(), percent)

        return linked_ids(batches, links)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return linked_ids(batches, lambda unit: link_sets([shingle_hashes(t.as_py(), words) for t in unit.column("text")], percent))

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sets = materialize(texts.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, point binary, keys array<long>"), "shingle-sets")
    filled = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = materialize(filled.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "distinct-sets")

    distinct = filled.join(first.withColumnRenamed("first_id", "doc_id"), ["digest", "doc_id"], "left_semi")
    at_key = Window.partitionBy("key")
    members = [F.min("doc_id").over(at_key), F.max("doc_id").over(at_key), F.count("*").over(at_key), F.sum(F.xxhash64("doc_id") / 2**20).over(at_key)]
    # Each step is written by itself, so that its large shuffle goes before the next one comes.
    shared = materialize(
        distinct.select("doc_id", F.explode("keys").alias("key"))
        .select("doc_id", *(m.alias(name) for m, name in zip(members, ("low", "high", "members", "sum"))))
        .where("low < high")
        # Keys at which the same documents meet are one place.
        .select("doc_id", "members", F.xxhash64("low", "high", "members", F.floor("sum")).alias("place")),
        "shared-keys",
    )
    meetings = materialize(shared.distinct(), "meetings")
    near = (
        _in_blocks(meetings)
        .join(distinct.select("doc_id", "n_shingles", "point").dropDuplicates(["doc_id"]), "doc_id")
        .repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(compare_points, "a long, b long")
    )
    cells = materialize(components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("place")), "cells")
    places = cells.join(cells.groupBy("place").agg(F.count("*").alias("members")), "place")
    # Rows that repeat a doc_id may differ in text; each is compared.
    links = (
        texts.join(materialize(_in_blocks(places), "cell-blocks"), "doc_id")
        .repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(link, "a long, b long")
    )
    found = components(links).withColumnRenamed("node", "first_id")
    joined = sets.join(first, "digest", "left").join(found, "first_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))


def keep_one_per_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each linked group: that with the smallest doc_id.

    Of rows that repeat a doc_id and text one stays. Different texts under one
    doc_id, or without any, are documents of their own; in a group they go before
    others. Documents without words stay all.
    """
    text = F.xxhash64("text")
    seen = docs.groupBy("doc_id").agg(F.count("*").alias("rows"), (F.min(text) != F.max(text)).alias("differ"))
    # Few ids repeat, so the texts are joined with those alone.
    odd = materialize(seen.where("rows > 1 OR doc_id IS NULL").withColumnRenamed("doc_id", "odd_id"), "repeated-ids")
    marked = docs.select(F.struct("*").alias("doc")).join(odd, F.col("doc.doc_id").eqNullSafe(F.col("odd_id")), "left")
    own = F.xxhash64("doc.doc_id", "doc.text").bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)
    unclear = F.col("rows").isNotNull() & (F.col("differ") | F.col("odd_id").isNull())
    marked = marked.select("doc", F.col("rows").isNotNull().alias("repeats"), F.when(unclear, own).otherwise(F.col("doc.doc_id")).alias("id"))
    found = link_documents(marked.select(F.col("id").alias("doc_id"), "doc.text"), words, percent)
    copies = materialize(found.where("doc_id != component_id").select(F.col("doc_id").alias("id")).distinct(), "copies")
    kept = marked.join(copies, "id", "left_anti")
    return kept.where("NOT repeats").union(kept.where("repeats").dropDuplicates(["id"])).select("doc.*")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by 90 percent."""
    return link_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=3, percent=90)

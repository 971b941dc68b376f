"""Remove byte strings that occur more than once in a corpus.

Suffixes that share a long prefix are found with a difference cover, as in
linear-time suffix sorting. Positions are sampled so that for any two there is
a shift below ``PERIOD`` after which both are in the sample. Two equal strings
of ``LENGTH`` bytes thus hold equal strings of ``LENGTH - PERIOD + 1`` bytes at
sampled positions:

1. The prefixes of all sampled suffixes are named and sorted, and names that
   occur once are dropped. That leaves an eighth of the positions to sort.
2. The remaining suffixes, those up to a period before a repeated sample, are
   merged in: prefixes of full length are named and sorted, and a name next to
   an equal one marks a repeat.

Only equality matters here, so a name is a 64-bit fingerprint of the whole
prefix instead of a rank, which saves a round of sorting for each tripling of
the length. Documents are dealt into blocks and names into ranges: a block sends
its distinct names as one packed array per range, and gets a bit for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.ngram_join import _mix

LENGTH = 200
PERIOD = 73
# The powers of two modulo 73: every difference modulo 73 occurs between two of them.
COVER = tuple(sorted({pow(2, k, PERIOD) for k in range(9)}))
SLICE = 1 << 20  # positions fingerprinted at a time
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
BYTE_VALUES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))
ANSWER = "block int, part int, step int, content binary"
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 1 << 14), base, np.uint64)
        factors[0] = 1
        known = _POWERS[base] = np.cumprod(factors)
    return known[:n]


def fingerprints(content: np.ndarray, length: int) -> np.ndarray:
    """Of each string of ``length`` bytes, in order of its start."""
    parts = []
    for start in range(0, len(content) - length + 1, SLICE):
        values = BYTE_VALUES[content[start : start + SLICE + length - 1]]
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(INVERSE, len(values)), out=sums[1:])
        sums = sums[length:] - sums[:-length]
        parts.append(_mix(sums * _powers(FACTOR, len(sums))))
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _sampled(n: int) -> np.ndarray:
    """Sampled positions below ``n``."""
    places = (np.arange(0, n, PERIOD)[:, None] + np.array(COVER)).ravel()
    return places[places < n]


def _before(places: np.ndarray, n: int) -> np.ndarray:
    """Positions below ``n`` that lie less than a period before one of ``places``."""
    edges = np.zeros(n + PERIOD + 1, np.int32)
    np.add.at(edges, np.maximum(places - PERIOD + 1, 0), 1)
    np.add.at(edges, np.minimum(places, n - 1) + 1, -1)
    return np.flatnonzero(np.cumsum(edges[:n]) > 0)


class _Block:
    """The documents of one block, in a fixed order, and the names they send."""

    def __init__(self, documents: pa.Table, parts: int):
        self.documents = documents.sort_by([("doc_id", "ascending"), ("content", "ascending")])
        self.parts = parts

    def contents(self) -> Iterator[np.ndarray]:
        for value in self.documents.column("content"):
            yield np.frombuffer(value.as_buffer() if value.is_valid else b"", np.uint8)

    def sample_names(self) -> np.ndarray:
        """A range and 32 more bits for each sample: a false match costs time, no correctness."""
        short = LENGTH - PERIOD + 1
        names = [fingerprints(c, short)[_sampled(len(c) - short + 1)] for c in self.contents() if len(c) >= LENGTH]
        joined = np.concatenate([np.empty(0, np.uint64), *names])
        part = ((joined >> np.uint64(32)) * np.uint64(self.parts)) >> np.uint64(32)
        return (part << np.uint64(32)) | (joined & np.uint64(0xFFFFFFFF))

    def candidates(self, repeated: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each document with the starts that may repeat, given a flag per sample."""
        offset = 0
        for content in self.contents():
            if len(content) < LENGTH:
                yield content, np.empty(0, np.int64)
                continue
            places = _sampled(len(content) - (LENGTH - PERIOD + 1) + 1)
            own = places[repeated[offset : offset + len(places)]]
            offset += len(places)
            yield content, _before(own, len(content) - LENGTH + 1) if len(own) else own

    def full_names(self, repeated: np.ndarray) -> np.ndarray:
        names = [fingerprints(c, LENGTH)[starts] for c, starts in self.candidates(repeated) if len(starts)]
        return np.concatenate([np.empty(0, np.uint64), *names])


def _part_cuts(distinct: np.ndarray, step: int, parts: int) -> np.ndarray:
    """Where each range begins and ends among sorted names."""
    if step == 1:
        edges = np.arange(1, parts, dtype=np.uint64) << np.uint64(32)
    else:
        edges = (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64)
    return np.concatenate([[0], np.searchsorted(distinct, edges), [len(distinct)]])


def _pack(names: np.ndarray) -> bytes:
    """Sorted names as differences, in as few bytes each as the largest needs."""
    steps = np.diff(names, prepend=np.uint64(0)).astype("<u8")
    first, rest = steps[:1], steps[1:]
    width = (int(rest.max()).bit_length() + 7) // 8 if len(rest) else 0
    return bytes([width]) + first.tobytes() + np.ascontiguousarray(rest.view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    width, first = packed[0], np.frombuffer(packed, "<u8", 1, 1)
    n = (len(packed) - 9) // width if width else 0
    rest = np.zeros((n, 8), np.uint8)
    rest[:, :width] = np.frombuffer(packed, np.uint8, offset=9).reshape(n, width)
    return np.cumsum(np.concatenate([first, rest.view("<u8").ravel()]), dtype=np.uint64)


def _send(block: int, names: np.ndarray, step: int, parts: int) -> list[tuple]:
    distinct = np.unique(names)
    cuts = _part_cuts(distinct, step, parts)
    return [(block, part, step, _pack(distinct[a:b])) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]


def _repeated(names: np.ndarray, answers: dict[int, bytes], step: int, parts: int) -> np.ndarray:
    """A flag per name: it occurs twice in the block, or in another one."""
    distinct, places, counts = np.unique(names, return_inverse=True, return_counts=True)
    cuts = _part_cuts(distinct, step, parts)
    elsewhere = [np.unpackbits(np.frombuffer(answers[p], np.uint8), count=b - a) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return ((counts > 1) | np.concatenate([np.empty(0, np.uint8), *elsewhere]).astype(bool))[places]


def _table(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    columns = list(zip(*rows)) or [()] * 4
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["block", "part", "step", "content"])


def remove_repeats(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """doc_id, n_bytes, removed (spans of start and end) and kept (bytes) for each row of ``docs``.

    Every byte of ``text`` in UTF-8 is removed that lies in a string of
    ``LENGTH`` bytes which also starts elsewhere, in any document. Matches
    don't cross documents. A null text is empty. ``parts`` blocks and ranges
    are used, by default as many as the session's shuffle partitions; each must
    fit into a task.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sample(documents: pa.Table) -> pa.Table:
        return _table(_send(documents.column("block")[0].as_py(), _Block(documents, parts).sample_names(), 1, parts))

    def compare(sent: pa.Table) -> pa.Table:
        """Sort the names of all blocks; equal neighbours occur in more than one."""
        step = sent.column("step").to_numpy()
        rows = [r for r in sent.to_pylist() if r["step"] == 0]
        done = [(r["block"], r["part"], 0, r["content"]) for r in rows]
        waiting = sent.filter(pa.array(step > 0))
        if len(waiting):
            arrays = [_unpack(x.as_py()) for x in waiting.column("content")]
            names = np.concatenate(arrays)
            order = np.argsort(names)
            equal = names[order[1:]] == names[order[:-1]]
            flags = np.zeros(len(names), bool)
            flags[order[1:][equal]] = True
            flags[order[:-1][equal]] = True
            bits = np.split(flags, np.cumsum([len(a) for a in arrays])[:-1])
            done += [
                (b, p, s, np.packbits(f).tobytes())
                for b, p, s, f in zip(*(waiting.column(c).to_pylist() for c in ("block", "part", "step")), bits)
            ]
        return _table(done)

    def merge(documents: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(documents):
            return _table([])
        block = _Block(documents, parts)
        found = dict(zip(answers.column("part").to_pylist(), answers.column("content").to_pylist()))
        repeated = _repeated(block.sample_names(), found, 1, parts)
        number = documents.column("block")[0].as_py()
        # The flags travel along with the names: the last step needs them too.
        flags = np.packbits(repeated).tobytes()
        return _table([(number, number, 0, flags), *_send(number, block.full_names(repeated), 2, parts)])

    def cut(documents: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(documents, parts)
        rows = answers.to_pylist()
        flags = next((r["content"] for r in rows if r["step"] == 0), b"")
        samples = np.unpackbits(np.frombuffer(flags, np.uint8)).astype(bool)
        names = block.full_names(samples)
        repeated = _repeated(names, {r["part"]: r["content"] for r in rows if r["step"] == 2}, 2, parts)
        spans, kept, offset = [], [], 0
        for content, starts in block.candidates(samples):
            own = starts[repeated[offset : offset + len(starts)]]
            offset += len(starts)
            if not len(own):
                spans.append([])
                kept.append(content.tobytes())
                continue
            breaks = np.flatnonzero(own[1:] > own[:-1] + LENGTH)
            first, last = own[np.append(0, breaks + 1)], own[np.append(breaks, len(own) - 1)] + LENGTH
            spans.append([{"start": a, "end": b} for a, b in zip(first.tolist(), last.tolist())])
            kept.append(b"".join(content[a:b].tobytes() for a, b in zip([0, *last], [*first, len(content)])))
        ids = block.documents.column("doc_id")
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        sizes = pa.array([len(c) for c in block.contents()], pa.int64())
        return pa.table([ids, sizes, pa.array(spans, kind), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    dealt = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("block")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("content"), dealt).groupBy("block")
    samples = texts.applyInArrow(sample, ANSWER).groupBy("part").applyInArrow(compare, ANSWER)
    merged = texts.cogroup(samples.groupBy("block")).applyInArrow(merge, ANSWER).groupBy("part").applyInArrow(compare, ANSWER)
    return texts.cogroup(merged.groupBy("block")).applyInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without text that occurs elsewhere, as a digest."""
    found = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

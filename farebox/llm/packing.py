"""Pack tokenized documents into training sequences of a fixed length.

Pieces longer than a third of a sequence are matched first: at most two of them
fit into one, and each takes the largest partner that still fits. Smaller
pieces then go, largest first, where they leave the least room.

Which lengths share a sequence depends only on how many pieces have each
length. That histogram has at most one row per length however large the corpus
is, so the plan is made from it once, for all pieces together. Spark numbers
the pieces of each length and looks up their places.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.storage import materialize

CAPACITY = 2048
LANES = 256  # numbering of one length's pieces is spread over so many groups
END_OF_TEXT = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(path: str):
    """The vocabulary of a rank file; the end-of-text mark gets the id after the last rank."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def tokenize_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, separator: int = 0) -> DataFrame:
    """Token pieces of every whole document: doc_id, piece, start, length, ids and ids_crc32.

    A document's ids end with ``separator``, so a null or empty text still has
    one. Longer documents are cut into pieces of ``capacity``, the first of
    which takes what is left over. ``ids`` are unsigned 32-bit little-endian
    numbers, ``ids_crc32`` their checksum. ``vocabulary`` is a rank file that
    every executor can read.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary)
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode(text.as_py() or "", allowed_special="all")
                ids.append(separator)
                array = np.array(ids, dtype="<u4")
                cuts = [0, *range(len(array) % capacity or capacity, len(array) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    content = array[start:end].tobytes()
                    rows.append((doc_id, piece, start, end - start, content, zlib.crc32(content)))
                    size += len(content)
                if size > 4_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.types)], schema=kinds)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.types)], schema=kinds)

    kinds = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("ids_crc32", pa.int64())]
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
    )


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length.

    Returns segments (length, first, last, sequence, per_sequence, offset): the
    pieces of that length numbered first to last fill sequences counted from
    ``sequence``, ``per_sequence`` of them in each, from ``offset`` on.
    """
    left = {length: n for length, n in counts.items() if n}
    numbered: Counter[int] = Counter()
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs of (first sequence, how many)
    rooms: list[int] = []  # the keys of gaps, sorted
    plan: list[tuple[int, int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, sequence: int, n_sequences: int, each: int, offset: int) -> None:
        n = n_sequences * each
        plan.append((length, numbered[length], numbered[length] + n - 1, sequence, each, offset))
        numbered[length] += n

    def leave(room: int, sequence: int, n_sequences: int) -> None:
        if room and n_sequences:
            if not gaps[room]:
                bisect.insort(rooms, room)
            gaps[room].append((sequence, n_sequences))

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while n := left.get(length, 0):
            # A piece in hand is no partner of its own.
            partner = next((m for m in large if m <= min(length, capacity - length) and left[m] > (m == length)), None)
            if partner is None:
                opened = n
            elif partner == length:
                opened = n // 2
            else:
                opened = min(n, left[partner])
            each = 2 if partner == length else 1
            place(length, sequences, opened, each, 0)
            left[length] -= opened * each
            used = length * each
            if partner is not None and partner != length:
                place(partner, sequences, opened, 1, length)
                left[partner] -= opened
                used += partner
            leave(capacity - used, sequences, opened)
            sequences += opened

    for length in sorted((m for m in left if 3 * m <= capacity), reverse=True):
        n = left[length]
        while n:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):  # no open sequence has room
                each = min(capacity // length, n)
                opened = n // each
                leave(capacity, sequences, opened)
                sequences += opened
                at = bisect.bisect_left(rooms, length)
            room = rooms[at]
            sequence, many = gaps[room].pop()
            if not gaps[room]:
                rooms.pop(at)
            each = min(room // length, n)
            filled = min(many, n // each)
            place(length, sequence, filled, each, capacity - room)
            n -= filled * each
            leave(room - each * length, sequence, filled)
            leave(room, sequence + filled, many - filled)
    return plan


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces, of which each has doc_id, piece and length."""
    lane = F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(LANES)).cast("int")
    lanes = pieces.withColumn("_lane", lane)
    counts = lanes.groupBy("length", "_lane").agg(F.count("*").alias("n"))
    # At most ``capacity`` lengths times LANES rows, whatever the input's size.
    before = counts.select(
        "length", "_lane", (F.sum("n").over(Window.partitionBy("length").orderBy("_lane")) - F.col("n")).alias("_before")
    )
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    columns = "_length long, _first long, _last long, _sequence long, _each long, _offset long"
    plan = pieces.sparkSession.createDataFrame(packing_plan(histogram, capacity), columns)
    within = Window.partitionBy("length", "_lane").orderBy("doc_id", "piece")
    numbered = lanes.withColumn("_number", F.row_number().over(within) - 1).join(before, ["length", "_lane"])
    numbered = numbered.withColumn("_number", F.col("_number") + F.col("_before"))
    # The plan's size depends on the capacity alone, so it can be broadcast.
    placed = numbered.join(
        F.broadcast(plan), (F.col("length") == F.col("_length")) & F.col("_number").between(F.col("_first"), F.col("_last"))
    )
    place = F.col("_number") - F.col("_first")
    return placed.select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(place / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + place % F.col("_each") * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """Every piece of every document with its place: sequence_id and offset.

    Sequences have no gaps between pieces. ``keep_ids=False`` leaves out the
    token ids, whose checksums stay. Rows that repeat a doc_id are packed each.
    """
    pieces = tokenize_pieces(docs, vocabulary, capacity)
    if not keep_ids:
        return place_pieces(materialize(pieces.drop("ids"), "pieces"), capacity)
    stored = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    placed = place_pieces(stored.select("doc_id", "piece", "start", "length", "_row"), capacity)
    return stored.join(placed.select("_row", "sequence_id", "offset"), "_row").drop("_row")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies when all are packed; the vocabulary is in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), keep_ids=False)

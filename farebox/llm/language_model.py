"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two models are counted over one vocabulary: a target model over chosen
documents and a background model over all. Each word's loss is the mean of two:
as the follower of the word before it, among all words ever seen there, where
p(w | v) = (count(v, w) + 1) / (count(v) + followers(v)), and by itself, where
p(v) is in proportion to count(v) + 1. The last word of a text, which nothing
follows, counts by the first alone. A document's score is
its mean loss under the target model minus that under the background model, so
low scores read like the target. A document's own occurrence is left out of the
counts that judge it.

Counts of all documents don't fit on one machine, so documents are dealt into
blocks and n-grams into ranges. Each block sends its distinct n-grams, as one
packed array per range, to be added up, and gets their loss differences back in
the same order.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.ngram_join import _HASHES
from farebox.llm.storage import materialize

HIGH = np.uint64(0xFFFFFFFF00000000)
START = np.uint64(1 << 40)  # stands before the first word


def _bigrams(text: str | None) -> np.ndarray:
    """A key per word: the previous word's hash above, its own below."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    before = np.concatenate([np.array([START]), hashes[:-1]])[: len(hashes)]
    return (before & HIGH) | (hashes >> np.uint64(32))


def _block(documents: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Documents in a fixed order, where each one's words start, distinct bigrams, and each word's among them."""
    documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    keys = [_bigrams(text.as_py()) for text in documents.column("text")]
    starts = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int64)
    distinct, places = np.unique(np.concatenate([np.empty(0, np.uint64), *keys]), return_inverse=True)
    return documents, starts, distinct, places


def _in_target(documents: pa.Table, target: pa.Table) -> np.ndarray:
    return np.isin(documents.column("doc_id").to_numpy(), target.column("target_id").to_numpy())


def _totals(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the runs that begin at ``starts``."""
    return np.add.reduceat(values, starts) if len(values) else values


def score_documents(docs: DataFrame, target: DataFrame, parts: int | None = None) -> DataFrame:
    """doc_id, n_words, target_loss_difference and in_target for each row of ``docs`` (doc_id, text).

    ``target`` lists the doc_id of documents to learn the target model from. A
    document without words has a null score, and rows without doc_id are
    scored like others. ``parts`` blocks and ranges are used, by default
    as many as the session's shuffle partitions; each must fit into a task.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64) & HIGH

    def count(documents: pa.Table, chosen: pa.Table) -> pa.Table:
        documents, starts, distinct, places = _block(documents)
        inside = np.repeat(_in_target(documents, chosen), np.diff(starts))
        all_counts = np.bincount(places, minlength=len(distinct)).astype(np.uint32)
        target_counts = np.bincount(places[inside], minlength=len(distinct)).astype(np.uint32)
        cuts = [0, *np.searchsorted(distinct, edges), len(distinct)]
        block = documents.column("block")[0].as_py() if len(documents) else 0
        rows = [
            (block, part, *(a[start:end].tobytes() for a in (distinct, all_counts, target_counts)))
            for part, (start, end) in enumerate(zip(cuts, cuts[1:]))
            if end > start
        ]
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        columns = list(zip(*rows)) or [()] * 5
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["block", "part", "keys", "counts", "target_counts"])

    def add_up(sent: pa.Table) -> pa.Table:
        arrays = [[np.frombuffer(x.as_py(), kind) for x in sent.column(c)] for c, kind in (("keys", "u8"), ("counts", "u4"), ("target_counts", "u4"))]
        lengths = [len(keys) for keys in arrays[0]]
        distinct, places = np.unique(np.concatenate(arrays[0]), return_inverse=True)
        counts, target_counts = (np.bincount(places, np.concatenate(a), len(distinct)) for a in arrays[1:])
        contexts = distinct & HIGH
        starts = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]]))
        followers = np.diff(np.append(starts, len(distinct)))
        spread = np.repeat(np.arange(len(starts)), followers)
        seen, target_seen = _totals(counts, starts)[spread], _totals(target_counts, starts)[spread]
        followers = followers[spread]
        loss = np.log(seen - 1 + followers) - np.log(counts)
        outside = np.log(target_seen + followers) - np.log(target_counts + 1) - loss
        own = np.maximum(target_counts, 1)
        inside = np.log(np.maximum(target_seen, 1) - 1 + followers) - np.log(own) - loss
        word = contexts != START
        outside += np.where(word, np.log(seen) - np.log(target_seen + 1), 0)
        inside += np.where(word, np.log(seen) - np.log(np.maximum(target_seen, 1)), 0)
        answers = np.stack([outside / 2, inside / 2], axis=1).astype(np.float16)[places]
        cuts = np.cumsum(lengths)[:-1]
        return pa.table(
            [sent.column("block"), sent.column("part"), pa.array([a.tobytes() for a in np.split(answers, cuts)], pa.binary())],
            names=["block", "part", "differences"],
        )

    def score(documents: pa.Table, answers: pa.Table) -> pa.Table:
        documents, starts, distinct, places = _block(documents)
        n_words = np.diff(starts)
        ordered = answers.sort_by("part").column("differences")
        differences = np.frombuffer(b"".join(x.as_py() for x in ordered), np.float16).reshape(-1, 2)
        sums = np.concatenate([np.zeros((1, 2)), np.cumsum(differences[places], axis=0, dtype=np.float64)])
        means = (sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(n_words, 1)[:, None]
        return pa.table(
            [documents.column("doc_id"), pa.array(n_words), pa.array(means[:, 0], mask=n_words == 0), pa.array(means[:, 1], mask=n_words == 0)],
            names=["doc_id", "n_words", "outside", "inside"],
        )

    def block(column: str):
        return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int").alias("block")

    texts = docs.select(F.col("doc_id").cast("long"), "text", block("doc_id")).groupBy("block")
    chosen = target.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("target_id")).distinct()
    counted = texts.cogroup(chosen.select("target_id", block("target_id")).groupBy("block")).applyInArrow(
        count, "block int, part int, keys binary, counts binary, target_counts binary"
    )
    answers = counted.groupBy("part").applyInArrow(add_up, "block int, part int, differences binary")
    scored = texts.cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id long, n_words long, outside double, inside double")
    joined = materialize(scored.join(chosen, F.col("doc_id") == F.col("target_id"), "left"), "losses")
    inside = F.col("target_id").isNotNull()
    # How much smaller the target is shifts what words by themselves lose.
    n = joined.agg(F.sum("n_words").alias("all"), F.sum(F.when(inside, F.col("n_words"))).alias("target")).first()
    shift = (math.log((n["target"] or 0) + 1) - math.log((n["all"] or 0) + 1)) / 2
    difference = F.when(inside, F.col("inside")).otherwise(F.col("outside")) + shift
    return joined.select("doc_id", "n_words", difference.alias("target_loss_difference"), inside.alias("in_target"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to those labelled good and not toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_documents(docs, labels.where("quality = 1 AND coalesce(toxic, 0) = 0"))

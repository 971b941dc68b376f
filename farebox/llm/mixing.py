"""Mix sources of documents to target weights.

Every source gets a share of the mix by its weight, but never more than
``max_copies`` times what it holds; what such a source can't fill goes to the
others by their weights. A source's documents are then taken whole as often as
they all fit into its target, and some of them once more.

Which of them is decided by a hash of each document: those below the source's
threshold are taken, so a larger budget takes all that a smaller one does. The
threshold comes from histograms. Sizes are summed by source and the first bits
of the hash, the running sums name the bucket in which the budget ends, and only
that bucket is split by the next bits. No documents are sorted. The room that is
then left goes to the one document whose size comes closest to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.storage import materialize

BITS = 12  # of the hash, per histogram
DRAW_BITS = 60
MAX_COPIES = 3
WEIGHTS = (5, 2, 1)

BLANK = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of words, which are runs of anything but blanks and line breaks; 0 for null.

    Each word and the blanks behind it shrink to one letter, so a text of any
    length needs no list of its words.
    """
    shrunk = F.regexp_replace(text, f"[{BLANK}]*+[^{BLANK}]++[{BLANK}]*+", "w")
    return F.when(text.rlike(f"[^{BLANK}]"), F.char_length(shrunk)).otherwise(0).cast("long")


def number_sources(sources: DataFrame) -> DataFrame:
    """Add ``place``, counted from 0 by code point, null last, to distinct rows of ``source``.

    The rows are sorted in ranges, and only the number of rows in each range is
    added up in one place.
    """
    ordered = materialize(
        sources.sort(F.col("source").asc_nulls_last()).withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        ),
        "sources",
    )
    ranges = ordered.groupBy("_range").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
    ranges = ranges.select("_range", (before - F.col("_first")).alias("_shift"))
    return ordered.join(ranges, "_range").select(*sources.columns, (F.col("_row") + F.col("_shift")).alias("place"))


def source_targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to rows of source, source_size and weight.

    The targets add up to all sizes together. Each round finds the sources
    whose share is more than ``max_copies`` times their size and shares out the
    rest anew; shares only grow, so the rounds end.
    """
    limit = F.col("source_size") * max_copies
    level, full = 0.0, None
    while True:
        is_full = limit <= F.col("weight") * F.lit(level)
        sums = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("total"),
            F.count_if(is_full).alias("full"),
            F.coalesce(F.sum(F.when(is_full, limit)), F.lit(0)).alias("held"),
            F.sum(F.when(~is_full, F.col("weight"))).alias("weights"),
        ).first()
        if sums.full == full or not sums.weights:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(level)))
        level, full = (sums.total - sums.held) / sums.weights, sums.full


def budget_ends(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the draw of the document at which the sizes before it use up its budget.

    ``docs`` has source, size and draw, ``budgets`` has source and ``room``, less
    than the sizes of the source add up to. Returns source, ``end`` and what the
    documents before it leave of the room. Rows with one draw count as one.
    """
    inside, ends = docs.where("size > 0"), None
    for shift in range(DRAW_BITS - BITS, -1, -BITS):
        bucket = F.shiftright("draw", shift)
        sums = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size"), F.min("draw").alias("end"), F.max("draw").alias("last"))
        before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
        sums = sums.withColumn("before", before).join(budgets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        split = sums.where("before <= room AND room < before + size").select(
            "source", "bucket", (F.col("room") - F.col("before")).alias("room"), "end", (F.col("end") < F.col("last")).alias("open")
        )
        split = materialize(split, "boundaries")
        done = split.where("NOT open").select("source", "end", "room")
        ends = done if ends is None else ends.union(done)
        budgets = split.where("open")
        if budgets.isEmpty():
            break
        keys = budgets.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"))
        inside = materialize(
            inside.join(keys, F.col("source").eqNullSafe(F.col("_source")) & (bucket == F.col("_bucket")), "left_semi"), "boundary"
        )
        budgets = budgets.select("source", "room")
    return ends


def mix_sources(docs: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add source_size, target and ``copies``, how often the mix takes each document.

    ``docs`` has source and what ``with_draws`` adds; it is read several times.
    ``weights`` has source and a positive ``weight`` for each source. Null is a
    source like others. Documents without words, and sources that hold no other,
    are taken 0 times. Rows that repeat a doc_id and a text are taken alike.
    Columns of ``docs`` named like the added ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    sources = source_targets(materialize(weighed, "source-sizes"), max_copies)
    words = F.round("target").cast("long")
    sources = sources.select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("int").alias("rounds"),
        F.when(F.col("source_size") > 0, words % F.col("source_size")).otherwise(0).alias("room"),
    )
    ends = budget_ends(docs, sources.where("room > 0").select("source", "room")).select(F.col("source").alias("_source"), "end", "room")
    # Any document from the end on may fill the room, if that comes closer than leaving it.
    miss = F.abs(F.col("size") - F.col("room"))
    later = docs.join(ends, F.col("source").eqNullSafe(F.col("_source")) & (F.col("draw") >= F.col("end"))).where(miss < F.col("room"))
    fills = later.groupBy("_source").agg(F.min(F.struct(miss.alias("miss"), "draw")).getField("draw").alias("fill"))
    fills = fills.withColumnRenamed("_source", "_filled")
    plan = (
        sources.drop("room")
        .join(ends.drop("room"), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
        .join(fills, F.col("source").eqNullSafe(F.col("_filled")), "left").drop("_filled")
        .withColumnRenamed("source", "_source")
    )
    plan = materialize(plan, "mix-plan")
    once_more = F.coalesce(F.col("draw") < F.col("end"), F.lit(False)) | F.coalesce(F.col("draw") == F.col("fill"), F.lit(False))
    mixed = docs.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return mixed.select(
        *(docs[c] for c in docs.columns), "source_size", "target",
        F.when(F.col("size") > 0, F.col("rounds") + once_more.cast("int")).otherwise(0).alias("copies"),
    )


def with_draws(docs: DataFrame) -> DataFrame:
    """Add ``size``, a document's number of words, and ``draw``, the hash that decides on it."""
    draw = F.xxhash64("doc_id", "text").bitwiseAND((1 << DRAW_BITS) - 1)
    return docs.withColumns({"size": word_count(F.col("text")), "draw": draw})


def source_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Weights dealt to the sources in turn, by code point, null last."""
    dealt = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    return number_sources(sources).select("source", dealt.alias("weight"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents, as large as they are, takes from each."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    docs = materialize(with_draws(docs).drop("text"), "sizes")
    mixed = mix_sources(docs, source_weights(docs.select("source").distinct()))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

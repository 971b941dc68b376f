"""Remove boilerplate lines: lines that recur on many distinct sites.

Each line's hash gets a HyperLogLog sketch of the sites it occurs on; sketches
merge by aggregation, so a line on every page costs one row per task. Lines
whose estimate lies near the limit get an exact distinct count.

Copies of a document on many sites make all its lines widespread. They stay as
they are: removing their lines would empty every copy, and which copy to keep is
a question for near-duplicate detection. A document is such a copy if it has no
line of its own, or if it would lose more than ``max_share`` of its characters
and most of them in lines that mostly occur together, in documents like it. Any
other document loses its boilerplate, however short the rest is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.storage import materialize

MIN_SITES = 10
MAX_SHARE = 0.5
SKETCH_BITS = 12
# Three standard errors of a sketch with 2^12 registers are under 5 percent.
NEAR = 0.05
BLANKS = " \t\n\x0b\f\r"


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes and uses of the lines that occur on at least ``min_sites`` distinct sites.

    ``lines`` has line_hash and site. A null site doesn't count.
    """
    spread = materialize(
        lines.groupBy("line_hash")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.count("*").alias("uses"))
        .where(F.col("sites") >= F.lit(min(min_sites - 1, min_sites * (1 - NEAR)))),
        "line-spread",
    )
    high = max(min_sites + 1, min_sites * (1 + NEAR))
    near = spread.where(F.col("sites") <= high).select("line_hash")
    exact = (
        lines.join(near, "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("exact_sites"), F.count("*").alias("uses"))
        .where(F.col("exact_sites") >= min_sites)
    )
    return spread.where(F.col("sites") > high).select("line_hash", "uses").union(exact.select("line_hash", "uses"))


def copied_documents(docs: DataFrame) -> DataFrame:
    """id and text_hash of those documents that lose most in lines that mostly occur together.

    ``docs`` has id, text_hash, n_rows, removed (characters) and wide: the
    widespread lines in order, each with line_hash, uses and chars.
    """
    lines = docs.select(
        "id",
        "text_hash",
        "n_rows",
        "removed",
        F.explode(
            F.transform(
                "wide",
                lambda x, i: F.struct(
                    x["line_hash"].alias("line_hash"),
                    x["uses"].alias("uses"),
                    x["chars"].alias("chars"),
                    F.array(F.get("wide", i - 1)["line_hash"], F.get("wide", i + 1)["line_hash"]).alias("beside"),
                ),
            )
        ).alias("line"),
    ).select("id", "text_hash", "n_rows", "removed", "line.*")
    together = (
        lines.withColumn("beside", F.explode(F.array_distinct("beside")))
        .where(F.col("beside") != F.col("line_hash"))
        .groupBy("line_hash", "beside")
        .agg(F.sum("n_rows").alias("n"), F.max("uses").alias("uses"))
        .where(2 * F.col("n") > F.col("uses"))
        .select("line_hash")
        .distinct()
    )
    return (
        lines.join(together, "line_hash", "left_semi")
        .groupBy("id", "text_hash")
        .agg(F.sum("chars").alias("chars"), F.max("removed").alias("removed"))
        .where(2 * F.col("chars") > F.col("removed"))
        .select("id", "text_hash")
    )


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, max_share: float = MAX_SHARE) -> DataFrame:
    """``docs`` without their boilerplate lines, plus n_lines and n_removed_lines.

    ``docs`` has doc_id, text and source (the site). Lines are compared without
    surrounding white space; blank lines stay. Every row stays, a null text
    too. Repeated rows are treated alike. Columns of the added names are
    replaced.
    """
    added = {"n_lines", "n_removed_lines"}
    keep = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"))
    key = [F.col("doc.doc_id").alias("id"), F.xxhash64("doc.text").alias("text_hash")]
    lines = materialize(
        rows.select(*key, F.col("doc.source").alias("site"), F.posexplode(F.split("doc.text", "\n")).alias("place", "line"))
        .select("id", "text_hash", "site", "place", F.char_length("line").alias("chars"), F.btrim("line", F.lit(BLANKS)).alias("line"))
        .select("id", "text_hash", "site", "place", "chars", F.when(F.col("line") != "", F.xxhash64("line")).alias("line_hash")),
        "lines",
    )
    wide = widespread_lines(lines.where("line_hash IS NOT NULL"), min_sites)
    # One entry per line, in order, for the documents that have such a line. A
    # repeated row repeats its lines' entries, which the set drops.
    found = materialize(
        lines.join(wide, "line_hash", "left")
        .groupBy("id", "text_hash")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("place", "chars", "uses", F.when(F.col("uses").isNotNull(), F.col("line_hash")).alias("line_hash")))
            ).alias("lines"),
            F.count_if(F.col("place") == 0).alias("n_rows"),
            F.count("uses").alias("n_wide"),
            F.count("line_hash").alias("n_filled"),
        )
        .where("n_wide > 0 AND n_wide < n_filled"),
        "boilerplate",
    )
    shares = found.select(
        "id",
        "text_hash",
        "n_rows",
        F.filter("lines", lambda x: x["uses"].isNotNull()).alias("wide"),
        F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a + x["chars"]).alias("total"),
    ).withColumn("removed", F.aggregate("wide", F.lit(0).cast("long"), lambda a, x: a + x["chars"]))
    copies = copied_documents(shares.where(F.col("removed") > max_share * F.col("total")))
    flags = found.select("id", "text_hash", F.transform("lines", lambda x: x["uses"].isNotNull()).alias("flags")).join(
        copies.select(F.col("id").alias("copy_id"), F.col("text_hash").alias("copy_hash")),
        F.col("id").eqNullSafe(F.col("copy_id")) & (F.col("text_hash") == F.col("copy_hash")),
        "left_anti",
    )
    matched = rows.select("doc", *key).join(
        flags.select(F.col("id").alias("flag_id"), F.col("text_hash").alias("flag_hash"), "flags").hint("shuffle_hash"),
        F.col("id").eqNullSafe(F.col("flag_id")) & (F.col("text_hash") == F.col("flag_hash")),
        "left",
    )
    parts = F.split("doc.text", "\n")
    cleaned = F.when(F.col("flags").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.filter(parts, lambda line, i: ~F.get("flags", i)), "\n")
    )
    removed = F.coalesce(F.size(F.filter("flags", lambda x: x)), F.lit(0))
    return matched.select(
        *(cleaned.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in keep),
        F.coalesce(F.size(parts), F.lit(0)).cast("long").alias("n_lines"),
        F.greatest(removed, F.lit(0)).cast("long").alias("n_removed_lines"),
    )


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its boilerplate lines, and how many it lost."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return remove_boilerplate(docs)

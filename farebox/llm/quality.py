"""Quality rules whose cutoffs are certified on labelled documents.

Four signals describe a text: symbols per word, words inside repeated 8-word
windows, repeated lines and capital letters, each as a share. For every
language the rules look for the cutoff that catches most bad documents, among
those for which an exact binomial test certifies that at most ``max_risk`` of
the good documents lie beyond it. The cutoffs of one signal are tested from lax
to strict up to the first failure, which needs no correction among them; the
signals and languages share one error probability (Bonferroni), so the
guarantee holds for all chosen cutoffs together. A language with too few
labels gets no cutoff, and loses no document to one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.storage import materialize

WHITE = " \t\n\x0b\f\r"
WHITE_RUN = "[ \\t-\\r]+"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SIGNALS = ("symbol_share", "repeat_share", "line_share", "capital_share")
STEPS = 50  # cutoffs lie at multiples of 1 / STEPS
MAX_RISK = 0.005  # of good documents, per signal
ERROR = 0.05  # probability that any certified risk is wrong
GOOD_WEIGHT = 20  # bad documents that one wrongly rejected good one outweighs

# Words of the text that lie in a window found twice or more. The windows'
# hashes are sorted with their places, so equal ones are neighbours.
REPEAT_WORDS_SQL = f"""
CASE WHEN size(array_distinct(_windows)) = size(_windows) THEN 0L ELSE
  aggregate(
    transform(
      array(sort_array(transform(_windows, (h, i) -> struct(h AS h, i AS i)))),
      s -> sort_array(transform(
        filter(s, (x, k) -> (k > 0 AND s[k - 1].h = x.h) OR (k < size(s) - 1 AND s[k + 1].h = x.h)),
        x -> x.i)))[0],
    named_struct('n', 0L, 'last', -{WINDOW_WORDS}),
    (a, i) -> named_struct('n', a.n + least({WINDOW_WORDS}, i - a.last), 'last', i),
    a -> a.n)
END
"""


def with_quality_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word and repetition counts of each whole text, computed within its row.

    A null text has no words. Columns of the same names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(WHITE))
    columns = docs.columns
    staged = docs.withColumn(
        "_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_RUN))
    ).withColumn(
        "_windows",
        F.expr(
            f"CASE WHEN size(_words) < {WINDOW_WORDS} THEN CAST(array() AS array<bigint>) ELSE "
            f"transform(sequence(1, size(_words) - {WINDOW_WORDS - 1}), i -> xxhash64(slice(_words, i, {WINDOW_WORDS}))) END"
        ),
    )
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    staged = staged.withColumn("_lines", lines)
    counted = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.char_length(body) - F.char_length(F.regexp_replace(body, "[#*$%&|<>]", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.expr(REPEAT_WORDS_SQL),
        "n_lines": F.size("_lines").cast("long"),
        "n_capitals": F.char_length(F.regexp_replace(body, "[^A-Z]+", "")).cast("long"),
    }
    kept = [F.col(f"`{c}`") for c in columns if c not in counted]
    return staged.select(*kept, *(value.alias(name) for name, value in counted.items()))


def base_failed() -> Column:
    """Too short, or too much of the text repeats."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _bins() -> dict[str, Column]:
    """Each signal in steps: the number of the lowest cutoff that it doesn't exceed."""
    shares = {
        "symbol_share": ("n_symbols", "n_words"),
        "repeat_share": ("n_repeat_words", "n_words"),
        "line_share": ("n_dup_lines", "n_lines"),
        "capital_share": ("n_capitals", "word_chars"),
    }
    return {
        name: F.least(F.coalesce(F.ceil(F.try_divide(F.col(part) * STEPS, F.col(whole))), F.lit(0)), F.lit(STEPS + 1)).cast("int")
        for name, (part, whole) in shares.items()
    }


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, shifted by eight, where it is exact to 1e-12."""
    x = n.cast("double") + 9
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    for i in range(1, 9):
        series = series - F.log(n + i)
    return series


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), for k below the mean (else 1).

    Terms are added from k downwards until they no longer matter.
    """
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p))
    steps = F.least(k, (40 * F.sqrt(n * p) + 50).cast("long"))
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] * (k - i + 1) * (1 - p) / ((n - k + i) * p)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    places = F.when(steps > 0, F.sequence(F.lit(1).cast("long"), steps)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.aggregate(places, start, add, lambda s: s["total"]))


def certified_cutoffs(features: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row per stratum with the chosen cutoff of each signal, in steps (null: none).

    ``labels`` has doc_id and quality (1 good, 0 bad); rows without a quality
    or a document don't count. Only counts per stratum, signal and step are
    compared, so the work after one aggregation doesn't grow with the data.
    """
    marked = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("_id"), (F.col("quality") == 1).alias("good"))
    bins = F.array(*(F.struct(F.lit(name).alias("signal"), value.alias("bin")) for name, value in _bins().items()))
    counts = (
        features.select("doc_id", F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), F.explode(bins).alias("s"))
        .join(marked, F.col("doc_id") == F.col("_id"))
        .groupBy("stratum", "s.signal", "s.bin")
        .agg(F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("bad"))
    )
    group = Window.partitionBy("stratum", "signal")
    beyond = group.orderBy(F.desc("bin"))
    tested = counts.select(
        "stratum",
        "signal",
        "bin",
        F.sum("good").over(group).alias("n"),
        F.sum("good").over(beyond).alias("k"),
        F.sum("bad").over(beyond).alias("caught"),
        # Any cutoff between this bin and the next lower one rejects the same rows.
        F.coalesce(F.lead("bin").over(beyond), F.lit(0)).alias("lower"),
        F.size(F.collect_set("stratum").over(Window.partitionBy())).alias("strata"),
    ).where("bin > 0")
    chance = binomial_tail(F.col("k"), F.col("n"), MAX_RISK)
    gain = F.col("caught") - GOOD_WEIGHT * F.col("k")
    cutoff = F.floor((F.col("lower") + F.col("bin") - 1) / 2).cast("int")
    chosen = (
        tested.where((chance <= ERROR / (F.col("strata") * len(SIGNALS))) & (gain > 0))
        .groupBy("stratum", "signal")
        .agg(F.max_by(cutoff, F.struct(gain, F.col("bin"))).alias("cutoff"))
    )
    return chosen.groupBy("stratum").agg(*(F.max(F.when(F.col("signal") == s, F.col("cutoff"))).alias(f"{s}_cutoff") for s in SIGNALS))


def judge(features: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with their features.

    The cutoffs are broadcast: one row per language that has over a thousand
    labelled documents.
    """
    beyond = F.lit(False)
    for name, value in _bins().items():
        beyond = beyond | F.coalesce(value > F.col(f"_cutoffs.{name}_cutoff"), F.lit(False))
    table = cutoffs.select(F.col("stratum").alias("_stratum"), F.struct(*(f"{s}_cutoff" for s in SIGNALS)).alias("_cutoffs"))
    joined = features.join(F.broadcast(table), F.coalesce(F.col(stratum), F.lit("")) == F.col("_stratum"), "left")
    return joined.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~beyond}).drop("_stratum", "_cutoffs")


def filter_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns unchanged."""
    text_hash = F.xxhash64("text")
    features = with_quality_features(docs.select("doc_id", "lang", "text", text_hash.alias("_hash"))).drop("text")
    scored = materialize(features, "quality")
    # Few documents are rejected, so their ids are what the texts are joined with.
    rejected = judge(scored, certified_cutoffs(scored, labels)).where("NOT kept").select(F.col("doc_id").alias("_id"), "_hash").distinct()
    rejected = materialize(rejected, "rejected")
    same = docs["doc_id"].eqNullSafe(rejected["_id"]) & (F.xxhash64(docs["text"]) == rejected["_hash"])
    return docs.join(rejected, same, "left_anti")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document; labels come from the ``labels`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "text")
    features = materialize(with_quality_features(docs).drop("text"), "quality")
    cutoffs = certified_cutoffs(features, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judge(features, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )

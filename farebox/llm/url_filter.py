"""Allow or block URLs: explicit host and path rules first, a model for the rest.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs: those in ``url_examples``, or
your own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.url_examples import ORDINARY, UNWANTED

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GRAM = 3
BUCKETS = 1 << 14


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty for a null URL or one without ``://``."""
    start = F.instr("url", "://")
    rest = F.when(start > 0, F.col("url").substr(start + 3, F.char_length("url"))).otherwise("")
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), CAPITALS, CAPITALS.lower()),
            "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
        }
    )


def _matching(rules: tuple[Rule, ...], value: str) -> Column:
    """The rule's text or verdict where one fits; the longest one wins."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        on_host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        text = rule.verdict if value == "verdict" else rule.host + rule.path
        chosen = F.when(on_host & F.col("path").startswith(rule.path), F.lit(text)).otherwise(chosen)
    return chosen


def _with_grams(pages: DataFrame) -> DataFrame:
    """Character n-grams of host and path, marked by where they come from."""

    def grams(column: str, mark: str) -> Column:
        padded = F.concat(F.lit("^"), F.col(column), F.lit("$"))
        places = F.sequence(F.lit(1), F.greatest(F.char_length(padded) - (GRAM - 1), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.lit(mark), F.substring(padded, i, F.lit(GRAM))))

    return pages.withColumn("_grams", F.concat(grams("host", "h"), grams("path", "p")))


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit the model on labelled URLs: host, path and blocked (boolean), some of each kind.

    A repeated row counts once.
    """
    distinct = labelled.select("host", "path", "blocked").distinct()
    rows = _with_grams(distinct).withColumn("_label", F.col("blocked").cast("double"))
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=BUCKETS, binary=True)
    regression = LogisticRegression(
        featuresCol="_features", labelCol="_label", predictionCol="_blocked", rawPredictionCol="_raw", probabilityCol="_chance",
        regParam=0.01, maxIter=20, standardization=False,
    )
    return PipelineModel([hashing, regression.fit(hashing.transform(rows))])


def judge_urls(pages: DataFrame, model: PipelineModel, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add host, path, rule (null where none fits) and verdict to each page."""
    marked = with_host_and_path(pages).withColumns({"rule": _matching(rules, "rule"), "_verdict": _matching(rules, "verdict")})
    judged = model.transform(_with_grams(marked))
    verdict = F.coalesce("_verdict", F.when(F.col("_blocked") == 1, "block").otherwise("allow"))
    return judged.withColumn("verdict", verdict).drop("_verdict", "_grams", "_features", "_raw", "_chance", "_blocked")


def example_urls(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with the library: host, path and blocked."""
    kinds = [F.struct(F.lit(urls.strip()).alias("urls"), F.lit(blocked).alias("blocked")) for urls, blocked in ((UNWANTED, True), (ORDINARY, False))]
    urls = spark.range(1).select(F.inline(F.array(*kinds))).select(F.explode(F.split("urls", "\n")).alias("url"), "blocked")
    return with_host_and_path(urls).select("host", "path", "blocked")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page's URL."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, train_url_model(example_urls(spark))).select("page_id", "host", "path", "rule", "verdict")

"""Paged JSON API source and the JSON-record loader.

``read_paged_json`` reads numbered pages (1, 2, ...) of an API that has no
known page count and answers an empty array past its last page. Spark must
plan partitions before reading, so the reader first finds an end with a
doubling probe and a bisection (O(log n) page requests, made on the
driver), then executors fetch contiguous page ranges in parallel, emitting
one row per array element and a marker for each empty page. The result is
cut at the first empty page, so it is exact even when a later page is
non-empty. The fetch function is injected, which lets the same source run
against HTTP, files or a test double.

``load_json_records`` turns JSON record text into a typed table: names are
snake-cased, each field gets the narrowest type all its values parse as
(bigint, double, wall-clock timestamp, else string), fields null in every
record are left out, and columns keep the order fields first appear in.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

Fetch = Callable[[int], str]


def _records(body: str | None) -> list:
    if body is None or body.strip() == "":
        return []
    data = json.loads(body)
    return data if isinstance(data, list) else [data]


def find_last_page(fetch: Fetch, first: int = 1) -> int:
    """Last non-empty page, assuming pages are non-empty up to it and empty after.

    Returns ``first - 1`` when the first page is already empty.
    """

    def empty(page: int) -> bool:
        return len(_records(fetch(page))) == 0

    if empty(first):
        return first - 1
    lo, step = first, 1
    while not empty(lo + step):
        lo += step
        step *= 2
    hi = lo + step  # lo is non-empty, hi is empty
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if empty(mid):
            hi = mid
        else:
            lo = mid
    return lo


class PageRange(InputPartition):
    """Pages ``first``..``last`` inclusive, read by one task."""

    def __init__(self, first: int, last: int):
        self.first = first
        self.last = last


class PagedJsonReader(DataSourceReader):
    def __init__(self, fetch: Fetch, first_page: int, pages_per_task: int):
        self.fetch = fetch
        self.first_page = first_page
        self.pages_per_task = pages_per_task

    def partitions(self):
        # Read through the empty page after the probed end, so the first
        # empty page is always among the pages read.
        end = find_last_page(self.fetch, self.first_page) + 1
        return [
            PageRange(start, min(start + self.pages_per_task - 1, end))
            for start in range(self.first_page, end + 1, self.pages_per_task)
        ]

    def read(self, partition: PageRange):
        for page in range(partition.first, partition.last + 1):
            records = _records(self.fetch(page))
            if not records:
                yield (page, None)
            for record in records:
                yield (page, json.dumps(record, ensure_ascii=False))


class PagedJsonSource(DataSource):
    """Spark data source over a paged JSON API; subclasses carry the fetch function."""

    fetch: Fetch | None = None

    @classmethod
    def name(cls) -> str:
        return "farebox_paged_json"

    def schema(self) -> str:
        return "page bigint, record string"

    def reader(self, schema) -> PagedJsonReader:
        first = int(self.options.get("first_page", "1"))
        per_task = int(self.options.get("pages_per_task", "8"))
        return PagedJsonReader(type(self).fetch, first, per_task)


def read_paged_json(
    spark: SparkSession,
    fetch: Fetch,
    first_page: int = 1,
    pages_per_task: int = 8,
    landing_path: str | None = None,
) -> DataFrame:
    """Rows ``(page, record)``: one per array element of every page up to the first empty one.

    ``fetch(page)`` returns the page body (a JSON array as text). Records
    repeated on consecutive pages appear once per page. With
    ``landing_path`` (a new folder) the pages are fetched once and landed
    there, and both the cut and the rows come from the landed copy;
    otherwise the API is read once for the cut and again by the consumer.
    """
    source = type("BoundPagedJsonSource", (PagedJsonSource,), {"fetch": staticmethod(fetch)})
    spark.dataSource.register(source)
    pages = (
        spark.read.format(PagedJsonSource.name())
        .option("first_page", str(first_page))
        .option("pages_per_task", str(pages_per_task))
        .load()
    )
    if landing_path is not None:
        pages.write.mode("errorifexists").parquet(landing_path)
        pages = spark.read.parquet(landing_path)
    # The page scan is listed once; its small set of empty-page markers
    # gives the cut (a single number brought to the driver).
    first_empty = pages.filter(F.col("record").isNull()).agg(F.min("page")).first()[0]
    return pages.filter(F.col("record").isNotNull() & (F.col("page") < F.lit(first_empty)))


def snake_case(name: str) -> str:
    """'_' wherever a lower-case letter or digit meets an upper-case letter, then lower case."""
    return re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower()


def _field_order(raw: DataFrame) -> list[str]:
    """Field names in the order they first appear within records (a small aggregate)."""
    keys = raw.select(F.posexplode(F.json_object_keys(F.col("value"))).alias("pos", "key"))
    order = keys.groupBy("key").agg(F.min("pos").alias("pos")).orderBy("pos", "key")
    return [r["key"] for r in order.collect()]


def load_json_records(records: DataFrame, table_path: str, column: str = "record") -> DataFrame:
    """Write JSON record text as a typed table at a new ``table_path``; return it as stored.

    The records are landed once as JSON lines next to the table; field
    order, types and the table all come from that landed copy, so the
    source (an API, say) is read a single time here. Parsing stays in the
    JVM and is spread over all tasks.
    """
    spark = records.sparkSession
    raw_path = f"{table_path.rstrip('/')}_raw"
    records.select(F.col(column).alias("value")).write.mode("errorifexists").text(raw_path)
    text = spark.read.option("primitivesAsString", "true").json(raw_path)
    order = [k for k in _field_order(spark.read.text(raw_path)) if k in text.columns]

    probes = []
    for k in order:
        c = F.col(f"`{k}`")
        probes += [
            F.count(c).alias(f"n|{k}"),
            F.count(c.try_cast("bigint")).alias(f"i|{k}"),
            F.count(c.try_cast("double")).alias(f"d|{k}"),
            F.count(c.try_cast("timestamp_ntz")).alias(f"t|{k}"),
        ]
    stats = text.agg(*probes).first().asDict() if probes else {}
    cols = []
    for k in order:
        n = stats[f"n|{k}"]
        if n == 0:
            continue
        c = F.col(f"`{k}`")
        if stats[f"i|{k}"] == n:
            typed = c.try_cast("bigint")
        elif stats[f"d|{k}"] == n:
            typed = c.try_cast("double")
        elif stats[f"t|{k}"] == n:
            typed = c.try_cast("timestamp_ntz")
        else:
            typed = c
        cols.append(typed.alias(snake_case(k)))
    text.select(*cols).write.mode("errorifexists").parquet(table_path)
    return spark.read.parquet(table_path)

"""Data-quality checks: each returns its violations as a DataFrame.

Every check pre-aggregates by the checked value before anything is joined,
so a hot value costs one partial count per task rather than a skewed group.
``quality_report`` turns a list of checks into one row each with a failure
count and a pass / warn / error status, reading every table once however many
checks it has. ``write_checked`` writes a table only when no error-severity
check fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.codes import as_text

SEVERITIES = ("warn", "error")


def _text(df: DataFrame, column: str):
    return as_text(F.col(column), df.schema[column].dataType)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` found in more than one row, with their counts."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.filter(F.col("n_records") > 1).select(_text(df, column).alias("unique_field"), "n_records")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Number of rows whose ``column`` is NULL (0 when none)."""
    return df.agg(F.count(F.when(F.col(column).isNull(), 1)).alias("n_records"))


def check_relationship(df: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL child values with no parent key, with how many child rows hold each.

    Child rows are counted per value first; only the distinct values meet the
    parent keys in an anti-join.
    """
    per_value = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
    keys = parent.select(F.col(key).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    orphans = per_value.join(keys, per_value[column] == F.col("_parent_key"), "left_anti")
    return orphans.select(_text(df, column).alias("child_value"), "n_records")


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their row counts."""
    outside = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
    counts = outside.groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.select(_text(df, column).alias("value_field"), "n_records")


@dataclass(frozen=True)
class Check:
    """One declared data test.

    ``kind`` names a check function of this module; ``args`` are its
    arguments after the table (a column, then a parent and key, or a value
    list).
    """

    name: str
    kind: str
    table: DataFrame
    args: tuple = field(default_factory=tuple)
    severity: str = "warn"


def count_failures(table: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()) -> DataFrame:
    """Failures of all ``checks`` on ``table``, which is read once.

    One row per check and group of ``by``, with check_name, failures and status.
    The values of all checked columns are counted together, with partial
    aggregation; the checks then look at distinct values only. Unique and
    accepted-value checks count those, not-null and relationship checks rows.
    """
    for check in checks:
        if check.severity not in SEVERITIES:
            raise ValueError(f"severity of {check.name!r} must be one of {SEVERITIES}")
    columns = dict.fromkeys(check.args[0] for check in checks)
    values = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns))
    pairs = table.select(*by, F.explode(values).alias("_pair"))
    counts = pairs.groupBy(*by, F.col("_pair.column").alias("_column"), F.col("_pair.value").alias("_value")).agg(F.count(F.lit(1)).alias("_n"))

    parents: dict = {}  # by table and key, so that each is read once too
    for check in checks:
        if check.kind == "check_relationship":
            column, parent, key = check.args
            value = F.col(key).cast(table.schema[column].dataType).cast("string")
            link = F.struct(F.lit(column).alias("_column"), value.alias("_value"), F.lit(check.name).alias("_check"))
            parents.setdefault((id(parent), key), (parent, []))[1].append(link)
    if parents:
        keys = [parent.select(F.explode(F.array(*links)).alias("_key")).select("_key.*") for parent, links in parents.values()]
        known = reduce(DataFrame.union, keys).groupBy("_column", "_value").agg(F.collect_set("_check").alias("_known"))
        counts = counts.join(known, ["_column", "_value"], "left")

    def failures(check: Check):
        here, filled = F.col("_column") == check.args[0], F.col("_value").isNotNull()
        if check.kind == "check_unique":
            return F.count_if(here & filled & (F.col("_n") > 1))
        if check.kind == "check_not_null":
            return F.sum(F.when(here & ~filled, F.col("_n")))
        if check.kind == "check_relationship":
            has_parent = F.coalesce(F.array_contains("_known", check.name), F.lit(False))
            return F.sum(F.when(here & filled & ~has_parent, F.col("_n")))
        accepted = [F.lit(v).cast(table.schema[check.args[0]].dataType).cast("string") for v in check.args[1]]
        return F.count_if(here & filled & ~F.col("_value").isin(accepted))

    totals = counts.groupBy(*by).agg(F.array(*(F.coalesce(failures(c), F.lit(0)).cast("bigint") for c in checks)).alias("_failures"))
    rows = [
        F.struct(
            F.lit(c.name).alias("check_name"),
            F.col("_failures")[i].alias("failures"),
            F.when(F.col("_failures")[i] == 0, F.lit("pass")).otherwise(F.lit(c.severity)).alias("status"),
        )
        for i, c in enumerate(checks)
    ]
    return totals.select(*by, F.explode(F.array(*rows)).alias("_row")).select(*by, "_row.*")


def quality_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check: its failure count and 'pass', or its severity when failing.

    Checks that share a DataFrame are counted in one pass over it.
    """
    if not checks:
        raise ValueError("quality_report needs at least one check")
    by_table = groupby(sorted(checks, key=lambda c: id(c.table)), key=lambda c: id(c.table))
    groups = [list(group) for _, group in by_table]
    return reduce(DataFrame.unionByName, [count_failures(group[0].table, group) for group in groups])


class QualityGateError(RuntimeError):
    """An error-severity check failed, so downstream writes must not happen."""


def failed_errors(report: DataFrame) -> list[str]:
    """Names of the checks whose status is 'error' (the report has one row per check)."""
    return [r["check_name"] for r in report.filter(F.col("status") == "error").select("check_name").collect()]


def require_no_errors(report: DataFrame) -> None:
    """Raise ``QualityGateError`` when any check in ``report`` ended in 'error'."""
    failed = failed_errors(report)
    if failed:
        raise QualityGateError(f"error-severity checks failed: {', '.join(sorted(failed))}")


def write_checked(rows: DataFrame, path: str, report: DataFrame) -> DataFrame:
    """Replace the table at ``path`` by ``rows``, unless ``report`` holds an error; return it.

    With an error the table stays as it was and ``QualityGateError`` is raised.
    """
    require_no_errors(report)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)

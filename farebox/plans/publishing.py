"""Publish monthly trip files to the trip table, each only if its own tests pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.loads import add_load, read_loads
from farebox.operators.quality import count_failures
from farebox.plans.build import SEVERITY_OVERRIDES, STAGING_TESTS, staging_checks
from farebox.plans.staging import stage_metered, stage_metered_sql
from farebox.session import run_folder
from farebox.sources import tables

FILE = ["service_type", "source_file"]


def test_files(staged: DataFrame, service: str, zones: DataFrame) -> DataFrame:
    """The staging tests of every file of one service, in one pass: source_file, warnings and errors.

    Both are summed failures of the tests of that severity.
    """
    model = f"stage_{service}"
    checks = staging_checks(model, staged, zones)
    severity = F.create_map(*(F.lit(x) for c in checks for x in (c.name, c.severity)))[F.col("check_name")]
    failures = count_failures(staged, checks, ["source_file"])
    return failures.groupBy("source_file").agg(
        *(F.sum(F.when(severity == level, F.col("failures")).otherwise(0)).alias(name) for name, level in (("warnings", "warn"), ("errors", "error")))
    )


def publish_checked_files(spark: SparkSession, raw: dict[str, DataFrame], zones: DataFrame, trip_table: str, work_path: str) -> DataFrame:
    """Stage and test each file by itself; add those without errors to ``trip_table``.

    ``raw`` maps 'green' and 'yellow' to trips with their source_file. Returns
    per service_type and source_file: staged_rows, warnings, errors and status,
    'held' with any error and else 'published'. Rows are staged once, in the new
    folder ``work_path``. All files of a run appear in the table together, and
    files that it already holds aren't added again.
    """
    reports, parts = [], []
    for service, trips in raw.items():
        path = f"{work_path.rstrip('/')}/{service}"
        stage_metered(trips, service, per="source_file").write.parquet(path)
        staged = spark.read.parquet(path)
        rows = trips.select("source_file").distinct().join(staged.groupBy("source_file").agg(F.count("*").alias("staged_rows")), "source_file", "left")
        report = rows.join(test_files(staged, service, zones), "source_file", "left").select(
            F.lit(service.capitalize()).alias("service_type"), "source_file",
            *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("staged_rows", "warnings", "errors")),
        )
        reports.append(report.withColumn("status", F.when(F.col("errors") > 0, "held").otherwise("published")))
        parts.append(staged.withColumn("service_type", F.lit(service.capitalize())))
    report = reduce(DataFrame.union, reports)
    staged = reduce(DataFrame.unionByName, parts)
    present = published_trips(spark, trip_table, staged.schema).select(*FILE).distinct()
    new = report.where("status = 'published' AND staged_rows > 0").select(*FILE).join(present, FILE, "left_anti")
    if not new.isEmpty():
        # The list of files is short, but one file may be large: its rows are
        # dealt to as many writers as their size asks for.
        rows = staged.join(F.broadcast(new), FILE, "left_semi")
        add_load(rows.hint("rebalance", *map(F.col, FILE)), trip_table, FILE)
    return report


def published_trips(spark: SparkSession, trip_table: str, schema: T.StructType) -> DataFrame:
    """The staged trips of all published files, each with its service_type and source_file."""
    return read_loads(spark, trip_table, schema)


def publish_checked_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all green and yellow files to a new trip table."""
    folder = run_folder(spark, "publish-files")
    raw = {service: tables.trips(spark, tables_dir, service) for service in ("green", "yellow")}
    return publish_checked_files(spark, raw, tables.zones(spark, tables_dir), f"{folder}/trips", f"{folder}/staged")


def _files_sql(service: str) -> str:
    """Reference SQL (DuckDB) for the files of one service."""
    orphans = "{c} IS NOT NULL AND {c} NOT IN (SELECT locationid FROM taxi_zones)"
    failures = {
        "unique_tripid": "count(tripid) FILTER (WHERE copies > 1 AND copy = 1)",
        "not_null_tripid": "count(*) FILTER (WHERE tripid IS NULL)",
        "relationships_pickup_locationid": f"count(*) FILTER (WHERE {orphans.format(c='pickup_locationid')})",
        "relationships_dropoff_locationid": f"count(*) FILTER (WHERE {orphans.format(c='dropoff_locationid')})",
        "accepted_values_payment_type": "count(DISTINCT payment_type) FILTER (WHERE payment_type NOT BETWEEN 1 AND 6)",
    }
    sums = {"warn": ["0"], "error": ["0"]}
    for test, _kind, _args, severity in STAGING_TESTS:
        sums[SEVERITY_OVERRIDES.get((f"stage_{service}", test), severity)].append(failures[test])
    return f"""
      SELECT '{service.capitalize()}' AS service_type, f.source_file, count(s.source_file) AS staged_rows,
        {' + '.join(sums['warn'])} AS warnings, {' + '.join(sums['error'])} AS errors
      FROM (SELECT DISTINCT source_file FROM {service}_trips) f LEFT JOIN (
        SELECT *, count(*) OVER w AS copies, row_number() OVER w AS copy
        FROM ({stage_metered_sql(service, per='source_file')}) WINDOW w AS (PARTITION BY source_file, tripid)
      ) s USING (source_file) GROUP BY f.source_file
    """


PUBLISH_CHECKED_FILES_SQL = f"""
SELECT *, CASE WHEN errors > 0 THEN 'held' ELSE 'published' END AS status
FROM ({_files_sql('green')} UNION ALL {_files_sql('yellow')})
"""

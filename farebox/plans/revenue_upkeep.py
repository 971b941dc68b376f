"""Keep a stored table of monthly zone revenue up to date as monthly files arrive.

A new file can only change groups of trips with its own vendors and pickup times,
as staging keeps one trip of each. Those groups alone are staged twice, without
and with the file, and the difference is added to the stored figures. Only the
pickup months that change are written again, as one load named by the file's
month; a month's newest entries are those of the last load that holds it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.loads import LOAD, add_load, finished_loads, read_loads
from farebox.plans import core, staging
from farebox.session import run_folder
from farebox.sources import tables
from farebox.sources.schemas import SERVICES

NEW_FILES_MONTH = "2020-02"
ENTRY = ["pickup_month", "service_type", "pickup_locationid"]
FIGURES = ["trips", "revenue", "amounts"]  # amounts: trips whose total is known
STORED_SCHEMA = T.StructType(
    [
        T.StructField("pickup_month", T.DateType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("pickup_locationid", T.LongType()),
        T.StructField("trips", T.LongType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
        T.StructField("amounts", T.LongType()),
        T.StructField(LOAD, T.StringType()),
    ]
)


def _file_month():
    return F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)


def _figures(raw: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Trips and revenue of each month, service and pickup zone, from raw trips."""
    staged = [staging.stage_metered(raw[service], service) for service in SERVICES]
    fact = core.fact_trips(*staged, core.dim_zones(zones))
    return fact.groupBy(F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month"), "service_type", "pickup_locationid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.count("total_amount").alias("amounts"),
    )


def read_zone_revenue(spark: SparkSession, path: str, through: str) -> DataFrame:
    """Stored figures after the files of month ``through``; those without trips are left-overs of changes."""
    stored = read_loads(spark, path, STORED_SCHEMA).where(F.substring(LOAD, 1, 7) <= through)
    newest = stored.groupBy("pickup_month").agg(F.max(LOAD).alias(LOAD))
    return stored.join(newest, ["pickup_month", LOAD], "left_semi").drop(LOAD)


def _add_month(spark: SparkSession, raw: dict[str, DataFrame], zones: DataFrame, month: str, last: str, path: str) -> None:
    """Add what the files of ``month`` change to the figures stored after ``last``."""
    without, with_files = {}, {}
    for service, trips in raw.items():
        keys = ["VendorID", SERVICES[service].pickup]
        new = trips.where(_file_month() == month)
        touched = new.select(*keys).distinct()
        without[service] = trips.where(_file_month() < month).join(touched, keys, "left_semi").select(*trips.columns)
        with_files[service] = without[service].unionByName(new)
    less = _figures(without, zones).select(*ENTRY, *((-F.col(c)).alias(c) for c in FIGURES))
    change = _figures(with_files, zones).union(less).groupBy(*ENTRY).agg(*(F.sum(c).alias(c) for c in FIGURES))
    change = change.where("trips != 0 OR revenue != 0 OR amounts != 0")
    stored = read_zone_revenue(spark, path, last).join(change.select("pickup_month").distinct(), "pickup_month", "left_semi")
    updated = stored.select(*change.columns).union(change).groupBy(*ENTRY).agg(*(F.sum(c).cast(STORED_SCHEMA[c].dataType).alias(c) for c in FIGURES))
    add_load(updated, path, ["pickup_month"], month)


def refresh_zone_revenue(spark: SparkSession, raw: dict[str, DataFrame], zones: DataFrame, month: str, path: str) -> DataFrame:
    """Bring the table at ``path`` up to date with the files of ``month``; return the changed entries.

    ``raw`` maps 'green' and 'yellow' to trips with their source_file, whose name
    holds the file's month. Files of earlier months that the table lacks are added
    first, one month after the other; later ones don't matter. A month that was
    added before isn't added again. Returns the entries that only one side has, or
    whose trips or revenue differ, with both sides' values.
    """
    months = {row[0] for trips in raw.values() for row in trips.select(_file_month()).distinct().collect()} - {""}
    earlier = sorted(m for m in months if m < month)
    done = [os.path.basename(folder)[len(LOAD) + 1 :][:7] for folder in finished_loads(spark, path)]
    last = earlier[-1] if earlier else "0000-00"
    if not done:
        before = {service: trips.where(_file_month() < month) for service, trips in raw.items()}
        add_load(_figures(before, zones), path, ["pickup_month"], last)
        done = [last]
    for missing in [*(m for m in earlier if m > max(done)), month]:
        if missing not in done:
            _add_month(spark, raw, zones, missing, max(m for m in ["0000-00", *earlier] if m < missing), path)
    revenue = F.when(F.col("amounts") > 0, F.col("revenue"))
    sides = [
        read_zone_revenue(spark, path, through).where("trips > 0").select(*ENTRY, F.col("trips").alias(f"{side}_trips"), revenue.alias(f"{side}_revenue"))
        for side, through in (("old", last), ("new", month))
    ]
    same = F.col("old_trips").eqNullSafe(F.col("new_trips")) & F.col("old_revenue").eqNullSafe(F.col("new_revenue"))
    return sides[0].join(sides[1], ENTRY, "full").where(~same)


def refresh_zone_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the files of one month change in a revenue table built from all earlier ones."""
    raw = {service: tables.trips(spark, tables_dir, service) for service in SERVICES}
    return refresh_zone_revenue(spark, raw, tables.zones(spark, tables_dir), NEW_FILES_MONTH, f"{run_folder(spark, 'zone-revenue')}/revenue")


def _revenue_sql(files: str) -> str:
    fact = core.FACT_TRIPS_SQL
    for service in SERVICES:
        fact = fact.replace(
            f"FROM {service}_trips", f"FROM (SELECT * FROM {service}_trips WHERE regexp_extract(source_file, '\\d{{4}}-\\d{{2}}') {files})"
        )
    return f"""
      SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, service_type, pickup_locationid,
        count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue
      FROM ({fact}) GROUP BY ALL
    """


# Reference SQL (DuckDB): both sides from the raw trips.
REFRESH_ZONE_REVENUE_SQL = f"""
SELECT pickup_month, service_type, pickup_locationid,
  o.trips AS old_trips, o.revenue AS old_revenue, n.trips AS new_trips, n.revenue AS new_revenue
FROM ({_revenue_sql(f"< '{NEW_FILES_MONTH}'")}) o FULL JOIN ({_revenue_sql(f"<= '{NEW_FILES_MONTH}'")}) n
  USING (pickup_month, service_type, pickup_locationid)
WHERE o.trips IS DISTINCT FROM n.trips OR o.revenue IS DISTINCT FROM n.revenue
"""

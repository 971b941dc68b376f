"""Data checks run on the trip models, as jobs over a folder of tables.

Each job applies one check from ``farebox.operators.quality`` to the column
it was declared for: trip keys of the fact table (unique per service, but
not across services), vendor codes of raw yellow trips, zone IDs and
payment codes of staged green trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.codes import payment_description, surrogate_key
from farebox.operators import quality
from farebox.plans import build, core, staging
from farebox.sources import tables

ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)


def _stage_green(spark, d):
    return staging.stage_green(tables.trips(spark, d, "green"))


def check_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(core.build_fact_trips(spark, tables_dir), "tripid")


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(tables.trips(spark, tables_dir, "yellow"), "VendorID")


def check_relationship_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_relationship(
        _stage_green(spark, tables_dir), "pickup_locationid", tables.zones(spark, tables_dir), "locationid"
    )


def check_accepted_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(_stage_green(spark, tables_dir), "payment_type", ACCEPTED_PAYMENT_TYPES)


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared tests of staged green trips, as one report."""
    zones = tables.zones(spark, tables_dir)
    return quality.quality_report(build.staging_checks("stage_green", _stage_green(spark, tables_dir), zones))


def payment_description_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct payment code of green trips (NULL included) with its description."""
    codes = tables.trips(spark, tables_dir, "green").select("payment_type").distinct()
    return codes.select("payment_type", payment_description("payment_type").alias("payment_type_description"))


def surrogate_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging trip key of each distinct (vendor, pickup) pair of green trips."""
    pairs = tables.trips(spark, tables_dir, "green").select("VendorID", "lpep_pickup_datetime").distinct()
    return pairs.withColumn("tripid", surrogate_key(pairs.schema, "VendorID", "lpep_pickup_datetime"))


# Reference SQL (DuckDB) of the check jobs.
CHECK_UNIQUE_SQL = f"""
SELECT tripid AS unique_field, count(*) AS n_records
FROM ({core.FACT_TRIPS_SQL}) f WHERE tripid IS NOT NULL
GROUP BY tripid HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = "SELECT count(*) FILTER (WHERE VendorID IS NULL) AS n_records FROM yellow_trips"

CHECK_RELATIONSHIP_SQL = f"""
SELECT CAST(pickup_locationid AS VARCHAR) AS child_value, count(*) AS n_records
FROM ({staging.STAGE_GREEN_SQL}) s
WHERE pickup_locationid IS NOT NULL
  AND pickup_locationid NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY pickup_locationid
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT CAST(payment_type AS VARCHAR) AS value_field, count(*) AS n_records
FROM ({staging.STAGE_GREEN_SQL}) s
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)
GROUP BY payment_type
"""

QUALITY_REPORT_SQL = (
    "SELECT test AS check_name, failures, status FROM "
    + build._staging_tests_sql("stage_green", staging.STAGE_GREEN_SQL)
)

PAYMENT_DESCRIPTION_SQL = """
SELECT DISTINCT payment_type,
  CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END
    AS payment_type_description
FROM green_trips
"""

SURROGATE_KEY_SQL = """
SELECT DISTINCT VendorID, lpep_pickup_datetime,
  md5(coalesce(VendorID, '_dbt_utils_surrogate_key_null_') || '-' ||
      coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_')) AS tripid
FROM green_trips
"""

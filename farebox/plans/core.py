"""Core models: zone dimension, trip fact and for-hire trip dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import staging
from farebox.sources import tables

FACT_COLUMNS = (
    "tripid",
    "vendorid",
    "service_type",
    "ratecodeid",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
) + staging.STAGED_COLUMNS[5:]


def dim_zones(seed: DataFrame) -> DataFrame:
    """Zone lookup with 'Boro' renamed to 'Green' in the service zone."""
    return seed.select(
        F.col("locationid").cast("bigint").alias("locationid"),
        "borough",
        "zone",
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def known_zones(zones_dim: DataFrame) -> DataFrame:
    """Zones trips may be attributed to: every borough but 'Unknown'."""
    return zones_dim.filter(F.col("borough") != "Unknown").select("locationid", "borough", "zone")


def _enrich(trips: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Inner-join pickup and dropoff zones; NULL, orphan and Unknown IDs drop."""
    known = known_zones(zones_dim)
    pu = known.select(
        F.col("locationid").alias("pickup_locationid"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    do = known.select(
        F.col("locationid").alias("dropoff_locationid"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    return trips.join(pu, "pickup_locationid", "inner").join(do, "dropoff_locationid", "inner")


def fact_trips(green_staged: DataFrame, yellow_staged: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Green and yellow trips with both zones known, tagged with service and zone names.

    The union keeps repeats; ``(service_type, tripid)`` is the key.
    """
    trips = green_staged.withColumn("service_type", F.lit("Green")).unionByName(
        yellow_staged.withColumn("service_type", F.lit("Yellow"))
    )
    return _enrich(trips, zones_dim).select(*FACT_COLUMNS)


DIM_FHV_COLUMNS = (
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
    "pickup_datetime",
    "dropoff_datetime",
    "sr_flag",
    "dispatching_base_num",
    "affiliated_base_number",
    "service_type",
    "year",
    "month",
)


def dim_fhv_trips(fhv_staged: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """For-hire trips with both zones known, plus service type and pickup year and month."""
    return (
        _enrich(fhv_staged, zones_dim)
        .withColumn("service_type", F.lit("FHV"))
        .withColumn("year", F.year("pickup_datetime"))
        .withColumn("month", F.month("pickup_datetime"))
        .select(*DIM_FHV_COLUMNS)
    )


def build_fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_trips from the raw green, yellow and zone tables of a folder."""
    zones_dim = dim_zones(tables.zones(spark, tables_dir))
    return fact_trips(
        staging.stage_green(tables.trips(spark, tables_dir, "green")),
        staging.stage_yellow(tables.trips(spark, tables_dir, "yellow")),
        zones_dim,
    )


def build_dim_fhv_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    zones_dim = dim_zones(tables.zones(spark, tables_dir))
    return dim_fhv_trips(staging.stage_fhv(tables.trips(spark, tables_dir, "fhv")), zones_dim)


def dim_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_zones(tables.zones(spark, tables_dir))


# Reference SQL (DuckDB) of the core models.
DIM_ZONES_SQL = """
SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
"""

FACT_TRIPS_SQL = f"""
WITH g AS ({staging.STAGE_GREEN_SQL}),
y AS ({staging.STAGE_YELLOW_SQL}),
t AS (
  SELECT *, 'Green' AS service_type FROM g
  UNION ALL BY NAME
  SELECT *, 'Yellow' AS service_type FROM y
),
z AS (SELECT locationid, borough, zone FROM taxi_zones WHERE borough <> 'Unknown')
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
  t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
  t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
  t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
  t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
  t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
  t.payment_type, t.payment_type_description
FROM t
JOIN z pz ON t.pickup_locationid = pz.locationid
JOIN z dz ON t.dropoff_locationid = dz.locationid
"""

DIM_FHV_TRIPS_SQL = f"""
WITH f AS ({staging.STAGE_FHV_SQL}),
z AS (SELECT locationid, borough, zone FROM taxi_zones WHERE borough <> 'Unknown')
SELECT f.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
  f.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
  f.pickup_datetime, f.dropoff_datetime, f.sr_flag, f.dispatching_base_num,
  f.affiliated_base_number, 'FHV' AS service_type,
  CAST(year(f.pickup_datetime) AS INTEGER) AS year,
  CAST(month(f.pickup_datetime) AS INTEGER) AS month
FROM f
JOIN z pz ON f.pickup_locationid = pz.locationid
JOIN z dz ON f.dropoff_locationid = dz.locationid
"""

"""What trips usually cost: quotes for every pair of zones, and fares far from those of like trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import core
from farebox.sources import tables

MIN_COMPARABLE = 30
MAX_SPREADS = 5
MIN_QUOTED = 10


def fare_outliers(fact: DataFrame, min_trips: int = MIN_COMPARABLE, spreads: int = MAX_SPREADS) -> DataFrame:
    """Trips whose fare differs from the median of comparable ones by more than ``spreads`` times their spread.

    Comparable trips share service, rate code (null being one) and whole miles;
    groups of fewer than ``min_trips`` have no outliers. The spread is the median
    distance from the median. Medians are taken over distinct fares with their
    numbers, so a group may hold any share of all trips.
    """
    group = ["service_type", "rate", "miles"]
    # A null rate code becomes a text of its own, which plain joins can match.
    trips = fact.where("fare_amount IS NOT NULL AND trip_distance IS NOT NULL").select(
        "service_type", F.coalesce(F.col("ratecodeid").cast("string"), F.lit("none")).alias("rate"), F.floor("trip_distance").alias("miles"), "tripid", "fare_amount"
    )
    fares = trips.groupBy(*group, "fare_amount").agg(F.count(F.lit(1)).alias("n"))
    typical = fares.groupBy(*group).agg(F.sum("n").alias("trips"), F.percentile("fare_amount", 0.5, F.col("n")).cast("decimal(20,3)").alias("typical_fare"))
    compared = fares.join(typical.where(F.col("trips") >= min_trips), group).withColumn("gap", F.abs(F.col("fare_amount") - F.col("typical_fare")))
    spread = compared.groupBy(*group).agg(F.percentile("gap", 0.5, F.col("n")).cast("decimal(21,4)").alias("spread"))
    odd = compared.join(spread, group).where(F.col("gap") > F.col("spread") * spreads)
    return trips.join(odd, [*group, "fare_amount"]).select("service_type", "tripid", "fare_amount", "typical_fare", "spread")


def route_quotes(fact: DataFrame, zones: DataFrame, min_trips: int = MIN_QUOTED) -> DataFrame:
    """Median fare and seconds for every ordered pair of known zones.

    A quote rests on the trips between both zones if there are ``min_trips``, else
    on those between their boroughs, else on all; ``basis`` tells which. Only paid
    trips with a distance and a duration count. Each trip is counted on all three
    levels in one aggregation.
    """
    paid = fact.where(
        "fare_amount > 0 AND trip_distance > 0 AND dropoff_datetime > pickup_datetime AND payment_type_description IN ('Cash', 'Credit card')"
    )

    def levels(start: str, end: str, start_borough: str, end_borough: str):
        """Level, start and end under which a trip is counted or a quote looked up, the most exact first."""
        pairs = [("zones", F.col(start).cast("string"), F.col(end).cast("string")), ("boroughs", F.col(start_borough), F.col(end_borough)), ("all", F.lit(""), F.lit(""))]
        return F.explode(F.array(*(F.struct(F.lit(i).alias("level"), F.lit(b).alias("basis"), s.alias("start"), e.alias("end")) for i, (b, s, e) in enumerate(pairs))))

    seconds = F.timestamp_diff("SECOND", "pickup_datetime", "dropoff_datetime")
    counted = paid.select(
        levels("pickup_locationid", "dropoff_locationid", "pickup_borough", "dropoff_borough").alias("key"), F.col("fare_amount").cast("double").alias("fare"), seconds.alias("seconds")
    )
    medians = counted.groupBy("key").agg(F.count(F.lit(1)).alias("trips"), F.percentile("fare", 0.5).alias("fare"), F.percentile("seconds", 0.5).alias("seconds"))
    known = core.known_zones(zones)
    # The zone lookup doesn't grow with the trips, so neither do its pairs.
    pairs = known.select(F.col("locationid").alias("pickup_locationid"), F.col("borough").alias("from_borough")).crossJoin(
        known.select(F.col("locationid").alias("dropoff_locationid"), F.col("borough").alias("to_borough"))
    )
    wanted = pairs.select("pickup_locationid", "dropoff_locationid", levels("pickup_locationid", "dropoff_locationid", "from_borough", "to_borough").alias("key"))
    found = wanted.join(medians, "key", "left").where((F.col("trips") >= min_trips) | (F.col("key.basis") == "all"))
    quote = F.struct("key.basis", F.coalesce("trips", F.lit(0)).alias("trips"), "fare", "seconds")
    best = found.groupBy("pickup_locationid", "dropoff_locationid").agg(F.min_by(quote, "key.level").alias("quote"))
    return best.select("pickup_locationid", "dropoff_locationid", "quote.*")


def fare_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_outliers(core.build_fact_trips(spark, tables_dir))


def route_quotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_quotes(core.build_fact_trips(spark, tables_dir), tables.zones(spark, tables_dir))


# Reference SQL (DuckDB).
FARE_OUTLIERS_SQL = f"""
WITH t AS (
  SELECT service_type, tripid, fare_amount,
    median(fare_amount::DOUBLE) OVER w AS typical, count(*) OVER w AS trips, ratecodeid, floor(trip_distance) AS miles
  FROM ({core.FACT_TRIPS_SQL}) WHERE fare_amount IS NOT NULL AND trip_distance IS NOT NULL
  WINDOW w AS (PARTITION BY service_type, ratecodeid, floor(trip_distance))
), s AS (
  SELECT service_type, tripid, fare_amount, trips, typical::DECIMAL(20, 3) AS typical_fare,
    (median(abs(fare_amount - typical::DECIMAL(20, 3))::DOUBLE) OVER (PARTITION BY service_type, ratecodeid, miles))::DECIMAL(21, 4) AS spread
  FROM t
)
SELECT service_type, tripid, fare_amount, typical_fare, spread FROM s
WHERE trips >= {MIN_COMPARABLE} AND abs(fare_amount - typical_fare) > {MAX_SPREADS} * spread
"""

ROUTE_QUOTES_SQL = f"""
WITH t AS (
  SELECT pickup_locationid AS p, dropoff_locationid AS d, pickup_borough AS pb, dropoff_borough AS db,
    fare_amount::DOUBLE AS fare, date_diff('second', pickup_datetime, dropoff_datetime) AS seconds
  FROM ({core.FACT_TRIPS_SQL})
  WHERE fare_amount > 0 AND trip_distance > 0 AND dropoff_datetime > pickup_datetime AND payment_type_description IN ('Cash', 'Credit card')
), zp AS (SELECT p, d, count(*) AS n, median(fare) AS fare, median(seconds) AS seconds FROM t GROUP BY p, d HAVING n >= {MIN_QUOTED}),
bp AS (SELECT pb, db, count(*) AS n, median(fare) AS fare, median(seconds) AS seconds FROM t GROUP BY pb, db HAVING n >= {MIN_QUOTED}),
a AS (SELECT count(*) AS n, median(fare) AS fare, median(seconds) AS seconds FROM t),
z AS (SELECT locationid AS id, borough FROM taxi_zones WHERE borough <> 'Unknown')
SELECT x.id AS pickup_locationid, y.id AS dropoff_locationid,
  CASE WHEN zp.n IS NOT NULL THEN 'zones' WHEN bp.n IS NOT NULL THEN 'boroughs' ELSE 'all' END AS basis,
  coalesce(zp.n, bp.n, a.n) AS trips, coalesce(zp.fare, bp.fare, a.fare) AS fare, coalesce(zp.seconds, bp.seconds, a.seconds) AS seconds
FROM z x CROSS JOIN z y CROSS JOIN a
LEFT JOIN zp ON zp.p = x.id AND zp.d = y.id LEFT JOIN bp ON bp.pb = x.borough AND bp.db = y.borough
"""

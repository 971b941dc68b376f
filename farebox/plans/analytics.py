"""Analytical questions over raw trips and the marts.

Day, month and range filters are written as half-open ranges on the raw
timestamp (``ts >= d AND ts < d + 1 day``) rather than ``to_date(ts) = d``,
so they reach the Parquet scan as pushed filters and prune partitions of
date-partitioned copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.codes import id_to_int
from farebox.functions.durations import whole_hours
from farebox.plans import core, marts, staging
from farebox.sources import tables


def _day(d: str | dt.date) -> dt.datetime:
    d = dt.date.fromisoformat(d) if isinstance(d, str) else d
    return dt.datetime(d.year, d.month, d.day)


def _ntz(t: dt.datetime) -> Column:
    return F.lit(t).cast("timestamp_ntz")


def on_days(c: str | Column, start: str | dt.date, end: str | dt.date) -> Column:
    """Whole days ``start``..``end`` inclusive, as a range on the timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return (c >= _ntz(_day(start))) & (c < _ntz(_day(end) + dt.timedelta(days=1)))


def in_month(c: str | Column, month: str) -> Column:
    """Timestamps in calendar month ``'yyyy-MM'``."""
    start = dt.datetime.strptime(month, "%Y-%m")
    nxt = dt.datetime(start.year + start.month // 12, start.month % 12 + 1, 1)
    c = F.col(c) if isinstance(c, str) else c
    return (c >= _ntz(start)) & (c < _ntz(nxt))


def _zone_names(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("locationid").cast("bigint").alias("_zid"), F.col("zone"))


# ---------------------------------------------------------------- green trips


def distance_buckets(green: DataFrame, start: str = "2019-10-01", end: str = "2019-10-31") -> DataFrame:
    """Trips per distance band among trips starting and ending within [start, end]."""
    d = F.col("trip_distance")
    kept = green.filter(on_days("lpep_pickup_datetime", start, end) & on_days("lpep_dropoff_datetime", start, end))
    return kept.agg(
        F.count(F.when(d <= 1, 1)).alias("up_to_1_mile"),
        F.count(F.when((d > 1) & (d <= 3), 1)).alias("from_1_to_3_miles"),
        F.count(F.when((d > 3) & (d <= 7), 1)).alias("from_3_to_7_miles"),
        F.count(F.when((d > 7) & (d <= 10), 1)).alias("from_7_to_10_miles"),
        F.count(F.when(d > 10, 1)).alias("over_10_miles"),
    )


def time_range(green: DataFrame) -> DataFrame:
    """Earliest and latest pickup and dropoff, strays included."""
    return green.agg(
        F.min("lpep_pickup_datetime").alias("min_pickup"),
        F.max("lpep_pickup_datetime").alias("max_pickup"),
        F.min("lpep_dropoff_datetime").alias("min_dropoff"),
        F.max("lpep_dropoff_datetime").alias("max_dropoff"),
    )


def trips_per_month(green: DataFrame) -> DataFrame:
    """Rows per calendar month of pickup (first day of the month as a date)."""
    month = F.trunc(F.to_date("lpep_pickup_datetime"), "month")
    return green.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("records"))


def longest_trip(green: DataFrame) -> DataFrame:
    """Pickup date and distance of the longest trip; ties go to the earliest pickup.

    ``orderBy().limit(1)`` plans as a top-k that keeps one row per task
    before a single tiny merge.
    """
    top = (
        green.filter(F.col("trip_distance").isNotNull())
        .orderBy(F.col("trip_distance").desc(), F.col("lpep_pickup_datetime").asc_nulls_last())
        .limit(1)
    )
    return top.select(F.to_date("lpep_pickup_datetime").alias("pickup_date"), "trip_distance")


def top_pickup_zones(green: DataFrame, zones: DataFrame, day: str = "2019-10-18", min_total: float = 13000.0) -> DataFrame:
    """Pickup zone names whose total amount on ``day`` exceeds ``min_total``.

    Zones sharing a name are one group; trips without a zone form the NULL
    group. Amounts are summed as exact decimals and converted once, so the
    total does not depend on how rows are spread over tasks.
    """
    kept = green.filter(on_days("lpep_pickup_datetime", day, day)).select(
        id_to_int("PULocationID").alias("_zid"), F.col("total_amount").try_cast("decimal(38,10)").alias("_amount")
    )
    joined = kept.join(_zone_names(zones), "_zid", "left")
    sums = joined.groupBy("zone").agg(F.sum("_amount").cast("double").alias("total_amount"))
    return sums.filter(F.col("total_amount") > F.lit(min_total))


def largest_tip(green: DataFrame, zones: DataFrame, zone: str, month: str = "2019-10") -> DataFrame:
    """Largest tip from pickup zone ``zone`` in ``month``, with its dropoff zone.

    Ties go to the earliest pickup, then to the dropoff zone name (NULL last).
    """
    names = _zone_names(zones)
    pu = names.select(F.col("_zid").alias("_pu"), F.col("zone").alias("pickup_zone"))
    do = names.select(F.col("_zid").alias("_do"), F.col("zone").alias("dropoff_zone"))
    trips = green.filter(in_month("lpep_pickup_datetime", month) & F.col("tip_amount").isNotNull()).select(
        id_to_int("PULocationID").alias("_pu"),
        id_to_int("DOLocationID").alias("_do"),
        "tip_amount",
        "lpep_pickup_datetime",
    )
    matched = trips.join(pu.filter(F.col("pickup_zone") == zone), "_pu", "inner").join(do, "_do", "left")
    top = matched.orderBy(
        F.col("tip_amount").desc(),
        F.col("lpep_pickup_datetime").asc_nulls_last(),
        F.col("dropoff_zone").asc_nulls_last(),
    ).limit(1)
    return top.select("pickup_zone", F.col("tip_amount").alias("largest_tip"), "dropoff_zone")


# --------------------------------------------------------------- yellow trips


def row_count(trips: DataFrame, source_file: str | None = None) -> DataFrame:
    """Rows of the table, or of one monthly file of it."""
    if source_file is not None:
        trips = trips.filter(F.col("source_file") == source_file)
    return trips.agg(F.count(F.lit(1)).alias("records"))


def distinct_pickup_locations(yellow: DataFrame) -> DataFrame:
    """Distinct non-NULL pickup location texts."""
    return yellow.agg(F.count_distinct("PULocationID").alias("locations"))


def zero_fare_trips(yellow: DataFrame) -> DataFrame:
    """Rows whose fare is exactly zero (negative zero too)."""
    return yellow.agg(F.count(F.when(F.col("fare_amount") == 0, 1)).alias("trips"))


def vendors_in_range(yellow: DataFrame, start: str = "2024-03-01", end: str = "2024-03-15") -> DataFrame:
    """Distinct vendor codes (NULL is one) with ``start <= dropoff <= end`` at midnight.

    Inclusive timestamp bounds: the end date contributes only its first instant.
    """
    lo, hi = _ntz(_day(start)), _ntz(_day(end))
    return yellow.filter(F.col("tpep_dropoff_datetime").between(lo, hi)).select("VendorID").distinct()


def trips_on_day(yellow: DataFrame, day: str = "2024-10-15") -> DataFrame:
    """Trips starting on ``day``, and how many of them also end that day."""
    started = yellow.filter(on_days("tpep_pickup_datetime", day, day))
    return started.agg(
        F.count(F.lit(1)).alias("started"),
        F.count(F.when(on_days("tpep_dropoff_datetime", day, day), 1)).alias("started_and_ended"),
    )


def longest_trip_hours(yellow: DataFrame) -> DataFrame:
    """Largest whole-hour duration over trips with both times."""
    hours = whole_hours("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return yellow.agg(F.max(hours).cast("bigint").alias("longest_hours"))


def least_frequent_pickup_zone(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone name with the fewest pickups among zones that have any (ties by name).

    Pickups are counted per zone ID before the zone names are attached, so
    the heavy side is pre-aggregated and the join touches at most one row
    per distinct pickup value.
    """
    per_id = yellow.groupBy(id_to_int("PULocationID").alias("_zid")).agg(F.count(F.lit(1)).alias("_n"))
    named = per_id.join(_zone_names(zones), "_zid", "left")
    counts = named.groupBy("zone").agg(F.sum("_n").cast("bigint").alias("pickups"))
    return counts.orderBy(F.col("pickups").asc(), F.col("zone").asc_nulls_last()).limit(1)


def recent_trips(yellow: DataFrame, as_of: str | dt.date | None = None, days_back: int = 30) -> DataFrame:
    """Trips picked up on or after midnight ``days_back`` days before ``as_of``.

    ``as_of`` defaults to the current date. There is no upper bound.
    """
    as_of_day = _day(as_of) if as_of is not None else _day(dt.date.today())
    return yellow.filter(F.col("tpep_pickup_datetime") >= _ntz(as_of_day - dt.timedelta(days=days_back)))


def fhv_base_monthly_share(fhv_staged: DataFrame) -> DataFrame:
    """Trips per dispatching base and pickup month, with the base's share of the month.

    Base licences are compared trimmed and upper-cased ('b61234 ' is
    'B61234'). Counts are partially aggregated per base before the shuffle,
    so a base dispatching a large share of trips is combined map-side; the
    monthly totals (one row per month) are joined back.
    """
    month = F.trunc(F.to_date("pickup_datetime"), "month")
    per_base = fhv_staged.groupBy(
        month.alias("month"), F.upper(F.trim("dispatching_base_num")).alias("dispatching_base_num")
    ).agg(F.count(F.lit(1)).alias("trips"))
    totals = per_base.groupBy("month").agg(F.sum("trips").alias("_month_trips"))
    joined = per_base.join(totals, "month")
    return joined.select(
        "month", "dispatching_base_num", "trips", (F.col("trips") / F.col("_month_trips")).alias("share")
    )


def hourly_pickup_profile(fact: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per service, weekday and hour of pickup.

    ``weekday`` runs from 0 (Monday) to 6 (Sunday). Means are exact decimal
    sums divided by counts, so they do not depend on partitioning.
    """
    grouped = fact.groupBy(
        "service_type",
        F.weekday("pickup_datetime").alias("weekday"),
        F.hour("pickup_datetime").alias("hour"),
    )
    return grouped.agg(
        F.count(F.lit(1)).alias("trips"),
        _exact_mean("fare_amount").alias("avg_fare"),
        _exact_mean("trip_distance").alias("avg_distance"),
    )


# ---------------------------------------------------------------- marts


def revenue_report(quarterly: DataFrame, years: list[int] = (2019, 2020)) -> DataFrame:
    """Chosen years of quarterly revenue; growth was computed before the filter."""
    return quarterly.filter(F.col("year").isin(list(years))).orderBy("service_type", "year", "quarter")


def fare_percentiles_for(percentiles: DataFrame, year: int = 2020, month: int = 4) -> DataFrame:
    """Fare percentiles of each service for one pickup month."""
    return percentiles.filter((F.col("year") == year) & (F.col("month") == month))


def nth_slowest_route(p90: DataFrame, year: int, month: int, pickup_zones: list[str], n: int = 2) -> DataFrame:
    """Per listed pickup zone, the dropoff zone ranked ``n`` by p90 travel time.

    Ranked by pct90 descending (NULL last), then dropoff zone ascending.
    """
    w = Window.partitionBy("pickup_zone").orderBy(F.col("pct90").desc_nulls_last(), F.col("dropoff_zone").asc_nulls_last())
    ranked = (
        p90.filter((F.col("year") == year) & (F.col("month") == month) & F.col("pickup_zone").isin(list(pickup_zones)))
        .withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") == n)
    )
    return ranked.select("pickup_zone", "dropoff_zone", "pct90", F.col("rn").cast("int").alias("rn"))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """What each pickup zone earns per month, and how that compares with all zones.

    A row per month and zone ID (zone names repeat): trips and revenue of
    both services together, revenue per service, the revenue of a mean trip
    and the zone's share of the month's revenue. Shares are NULL in a month
    whose revenue isn't positive.
    """
    earned = F.col("total_amount")
    zones = fact.groupBy(
        F.trunc(F.to_date("pickup_datetime"), "month").alias("month"), F.col("pickup_locationid").alias("zone_id")
    ).agg(
        F.max("pickup_zone").alias("zone"),
        F.count(F.lit(1)).alias("trips"),
        F.sum(earned).alias("revenue"),
        *(
            F.coalesce(F.sum(F.when(F.col("service_type") == service, earned)), F.lit(0)).cast("decimal(28,2)").alias(f"{service.lower()}_revenue")
            for service in ("Green", "Yellow")
        ),
        _exact_mean("total_amount").alias("revenue_per_trip"),
    )
    whole = F.sum("revenue").over(Window.partitionBy("month")).cast("double")
    return zones.select(
        "month", "zone_id", "zone", "trips", F.col("revenue").cast("decimal(28,2)").alias("revenue"), "green_revenue", "yellow_revenue",
        "revenue_per_trip", F.when(whole > 0, F.col("revenue").cast("double") / whole).alias("share_of_month"),
    )


def _exact_mean(c: str) -> Column:
    """Mean of non-NULL values from an exact sum, so it does not depend on summation order."""
    n = F.count(c)
    return F.when(n > 0, F.sum(c).cast("double") / n)


# ------------------------------------------------ jobs over a folder of tables
#
# Parameters of the jobs: days and months inside the 2019-2021 span the trip
# tables cover, and zones named by their IDs (zone names vary between
# lookups, IDs do not).

DISTANCE_RANGE = ("2019-10-01", "2019-10-31")
TOP_ZONES_DAY = "2019-10-18"
TOP_ZONES_MIN_TOTAL = 0.0
LARGEST_TIP_ZONE_ID = 7
LARGEST_TIP_MONTH = "2019-10"
VENDOR_RANGE = ("2020-03-01", "2020-03-15")
TRIPS_DAY = "2019-10-15"
RECENT_AS_OF = "2021-12-31"
RECENT_DAYS_BACK = 30
REPORT_YEARS = (2019, 2020)
PERCENTILE_MONTH = (2020, 4)
SLOW_ROUTE_MONTH = (2019, 11)
SLOW_ROUTE_ZONE_IDS = (1, 211, 263)
SLOW_ROUTE_N = 2


def _green(spark, d):
    return tables.trips(spark, d, "green")


def _yellow(spark, d):
    return tables.trips(spark, d, "yellow")


def zone_name_of(spark: SparkSession, tables_dir: str, locationid: int) -> str | None:
    """Name of one zone ID (a single-row lookup in the fixed-size zone table)."""
    row = tables.zones(spark, tables_dir).filter(F.col("locationid") == locationid).select("zone").first()
    return row["zone"] if row else None


def distance_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_buckets(_green(spark, tables_dir), *DISTANCE_RANGE)


def time_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_range(_green(spark, tables_dir))


def trips_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_per_month(_green(spark, tables_dir))


def longest_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_trip(_green(spark, tables_dir))


def top_pickup_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_pickup_zones(_green(spark, tables_dir), tables.zones(spark, tables_dir), TOP_ZONES_DAY, TOP_ZONES_MIN_TOTAL)


def largest_tip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    zone = zone_name_of(spark, tables_dir, LARGEST_TIP_ZONE_ID)
    return largest_tip(_green(spark, tables_dir), tables.zones(spark, tables_dir), zone, LARGEST_TIP_MONTH)


def row_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_count(_yellow(spark, tables_dir))


def distinct_pickup_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_pickup_locations(_yellow(spark, tables_dir))


def zero_fare_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zero_fare_trips(_yellow(spark, tables_dir))


def vendors_in_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors_in_range(_yellow(spark, tables_dir), *VENDOR_RANGE)


def trips_on_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_on_day(_yellow(spark, tables_dir), TRIPS_DAY)


def longest_trip_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_trip_hours(_yellow(spark, tables_dir))


def least_frequent_pickup_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return least_frequent_pickup_zone(_yellow(spark, tables_dir), tables.zones(spark, tables_dir))


def recent_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_trips(_yellow(spark, tables_dir), RECENT_AS_OF, RECENT_DAYS_BACK)


def revenue_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth needs the year before each reported one; no other trips are read."""
    needed = sorted({y for year in REPORT_YEARS for y in (year - 1, year)})
    picked = F.lit(False)
    for year in needed:
        picked = picked | on_days("pickup_datetime", f"{year}-01-01", f"{year}-12-31")
    span = on_days("pickup_datetime", f"{needed[0]}-01-01", f"{needed[-1]}-12-31")
    fact = core.build_fact_trips(spark, tables_dir).filter(span & picked)
    return revenue_report(marts.quarterly_revenue(fact), REPORT_YEARS)


def fare_percentiles_for_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    year, month = PERCENTILE_MONTH
    fact = core.build_fact_trips(spark, tables_dir).filter(in_month("pickup_datetime", f"{year}-{month:02}"))
    return fare_percentiles_for(marts.monthly_fare_percentiles(fact), year, month)


def nth_slowest_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = [zone_name_of(spark, tables_dir, i) for i in SLOW_ROUTE_ZONE_IDS]
    year, month = SLOW_ROUTE_MONTH
    trips = core.build_dim_fhv_trips(spark, tables_dir).filter(in_month("pickup_datetime", f"{year}-{month:02}"))
    return nth_slowest_route(marts.fhv_traveltime_p90(trips), year, month, names, SLOW_ROUTE_N)


def fhv_base_monthly_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fhv_base_monthly_share(staging.stage_fhv(tables.trips(spark, tables_dir, "fhv")))


def hourly_pickup_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_pickup_profile(core.build_fact_trips(spark, tables_dir))


def monthly_zone_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_zone_revenue(core.build_fact_trips(spark, tables_dir))


# ------------------------------------------- reference SQL (DuckDB) of the jobs

_INT_PU = "CASE WHEN regexp_full_match(trim(PULocationID), '[+-]?[0-9]+') THEN TRY_CAST(trim(PULocationID) AS BIGINT) END"
_INT_DO = "CASE WHEN regexp_full_match(trim(DOLocationID), '[+-]?[0-9]+') THEN TRY_CAST(trim(DOLocationID) AS BIGINT) END"

DISTANCE_BUCKETS_SQL = f"""
SELECT count(*) FILTER (WHERE trip_distance <= 1) AS up_to_1_mile,
       count(*) FILTER (WHERE trip_distance > 1 AND trip_distance <= 3) AS from_1_to_3_miles,
       count(*) FILTER (WHERE trip_distance > 3 AND trip_distance <= 7) AS from_3_to_7_miles,
       count(*) FILTER (WHERE trip_distance > 7 AND trip_distance <= 10) AS from_7_to_10_miles,
       count(*) FILTER (WHERE trip_distance > 10) AS over_10_miles
FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '{DISTANCE_RANGE[0]}' AND DATE '{DISTANCE_RANGE[1]}'
  AND CAST(lpep_dropoff_datetime AS DATE) BETWEEN DATE '{DISTANCE_RANGE[0]}' AND DATE '{DISTANCE_RANGE[1]}'
"""

TIME_RANGE_SQL = """
SELECT min(lpep_pickup_datetime) AS min_pickup, max(lpep_pickup_datetime) AS max_pickup,
       min(lpep_dropoff_datetime) AS min_dropoff, max(lpep_dropoff_datetime) AS max_dropoff
FROM green_trips
"""

TRIPS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', lpep_pickup_datetime) AS DATE) AS month, count(*) AS records
FROM green_trips GROUP BY 1
"""

LONGEST_TRIP_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance
FROM green_trips WHERE trip_distance IS NOT NULL
ORDER BY trip_distance DESC, lpep_pickup_datetime ASC NULLS LAST LIMIT 1
"""

TOP_PICKUP_ZONES_SQL = f"""
SELECT z.zone, CAST(sum(TRY_CAST(t.total_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_amount
FROM green_trips t LEFT JOIN taxi_zones z ON {_INT_PU} = z.locationid
WHERE CAST(t.lpep_pickup_datetime AS DATE) = DATE '{TOP_ZONES_DAY}'
GROUP BY z.zone
HAVING CAST(sum(TRY_CAST(t.total_amount AS DECIMAL(38,10))) AS DOUBLE) > {TOP_ZONES_MIN_TOTAL}
"""

LARGEST_TIP_SQL = f"""
WITH named AS (
  SELECT pz.zone AS pickup_zone, dz.zone AS dropoff_zone, t.tip_amount, t.lpep_pickup_datetime
  FROM green_trips t
  JOIN taxi_zones pz ON {_INT_PU} = pz.locationid
  LEFT JOIN taxi_zones dz ON {_INT_DO} = dz.locationid
  WHERE pz.zone = (SELECT zone FROM taxi_zones WHERE locationid = {LARGEST_TIP_ZONE_ID})
    AND strftime(t.lpep_pickup_datetime, '%Y-%m') = '{LARGEST_TIP_MONTH}'
    AND t.tip_amount IS NOT NULL
)
SELECT pickup_zone, tip_amount AS largest_tip, dropoff_zone FROM named
ORDER BY tip_amount DESC, lpep_pickup_datetime ASC NULLS LAST, dropoff_zone ASC NULLS LAST LIMIT 1
"""

ROW_COUNT_SQL = "SELECT count(*) AS records FROM yellow_trips"

DISTINCT_PICKUP_LOCATIONS_SQL = "SELECT count(DISTINCT PULocationID) AS locations FROM yellow_trips"

ZERO_FARE_TRIPS_SQL = "SELECT count(*) FILTER (WHERE fare_amount = 0) AS trips FROM yellow_trips"

VENDORS_IN_RANGE_SQL = f"""
SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '{VENDOR_RANGE[0]} 00:00:00' AND TIMESTAMP '{VENDOR_RANGE[1]} 00:00:00'
"""

TRIPS_ON_DAY_SQL = f"""
SELECT count(*) AS started,
       count(*) FILTER (WHERE CAST(tpep_dropoff_datetime AS DATE) = DATE '{TRIPS_DAY}') AS started_and_ended
FROM yellow_trips WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '{TRIPS_DAY}'
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT CAST(max(trunc(epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 3600)) AS BIGINT) AS longest_hours
FROM yellow_trips
"""

LEAST_FREQUENT_PICKUP_ZONE_SQL = f"""
SELECT z.zone, count(*) AS pickups
FROM yellow_trips t LEFT JOIN taxi_zones z ON {_INT_PU} = z.locationid
GROUP BY z.zone ORDER BY pickups ASC, z.zone ASC NULLS LAST LIMIT 1
"""

RECENT_TRIPS_SQL = f"""
SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime >= DATE '{RECENT_AS_OF}' - INTERVAL {RECENT_DAYS_BACK} DAY
"""

REVENUE_REPORT_SQL = f"""
SELECT * FROM ({marts.QUARTERLY_REVENUE_SQL}) q
WHERE year IN ({", ".join(str(y) for y in REPORT_YEARS)})
ORDER BY service_type, year, quarter
"""

FARE_PERCENTILES_FOR_SQL = f"""
SELECT * FROM ({marts.MONTHLY_FARE_PERCENTILES_SQL}) p
WHERE year = {PERCENTILE_MONTH[0]} AND month = {PERCENTILE_MONTH[1]}
"""

NTH_SLOWEST_ROUTE_SQL = f"""
WITH p AS ({marts.FHV_TRAVELTIME_P90_SQL}),
ranked AS (
  SELECT pickup_zone, dropoff_zone, pct90,
         row_number() OVER (PARTITION BY pickup_zone ORDER BY pct90 DESC NULLS LAST, dropoff_zone ASC NULLS LAST) AS rn
  FROM p
  WHERE year = {SLOW_ROUTE_MONTH[0]} AND month = {SLOW_ROUTE_MONTH[1]}
    AND pickup_zone IN (SELECT zone FROM taxi_zones WHERE locationid IN ({", ".join(map(str, SLOW_ROUTE_ZONE_IDS))}))
)
SELECT pickup_zone, dropoff_zone, pct90, CAST(rn AS INTEGER) AS rn FROM ranked WHERE rn = {SLOW_ROUTE_N}
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
WITH z AS (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, pickup_locationid AS zone_id,
         max(pickup_zone) AS zone, count(*) AS trips, sum(total_amount) AS revenue,
         coalesce(sum(total_amount) FILTER (WHERE service_type = 'Green'), 0) AS green_revenue,
         coalesce(sum(total_amount) FILTER (WHERE service_type = 'Yellow'), 0) AS yellow_revenue,
         CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS revenue_per_trip
  FROM ({core.FACT_TRIPS_SQL}) f
  GROUP BY 1, 2
), m AS (SELECT month, CAST(sum(revenue) AS DOUBLE) AS whole FROM z GROUP BY 1)
SELECT z.*, CASE WHEN whole > 0 THEN CAST(revenue AS DOUBLE) / whole END AS share_of_month
FROM z JOIN m ON z.month IS NOT DISTINCT FROM m.month
"""

FHV_BASE_MONTHLY_SHARE_SQL = """
WITH b AS (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
         upper(trim(dispatching_base_num)) AS dispatching_base_num, count(*) AS trips
  FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
  GROUP BY 1, 2
)
SELECT month, dispatching_base_num, trips,
       CAST(trips AS DOUBLE) / CAST(sum(trips) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM b
"""

HOURLY_PICKUP_PROFILE_SQL = f"""
SELECT service_type, CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS weekday,
  CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
  CASE WHEN count(fare_amount) > 0 THEN CAST(sum(fare_amount) AS DOUBLE) / count(fare_amount) END AS avg_fare,
  CASE WHEN count(trip_distance) > 0 THEN CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) END AS avg_distance
FROM ({core.FACT_TRIPS_SQL}) f
GROUP BY 1, 2, 3
"""

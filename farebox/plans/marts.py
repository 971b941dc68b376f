"""Mart models over the fact and dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.durations import whole_seconds
from farebox.plans import core

FARE_PERCENTILES = (0.9, 0.95, 0.97)


def quarterly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup year, quarter and service, with year-over-year growth.

    ``quarterly_revenue`` is the exact decimal sum of ``total_amount``.
    Growth compares with the same service and quarter of the *calendar*
    previous year: the window looks one row back and keeps it only when it
    is exactly ``year - 1``, so a missing year gives NULL rather than
    reaching further back. The window runs over the aggregate (one row per
    service, year and quarter), never over trips, and the fact is scanned
    once.
    """
    rev = fact.groupBy(
        F.year("pickup_datetime").alias("year"),
        F.quarter("pickup_datetime").alias("quarter"),
        "service_type",
    ).agg(F.sum("total_amount").alias("quarterly_revenue"))
    w = Window.partitionBy("service_type", "quarter").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_rev = F.when(prev_year == F.col("year") - 1, F.lag("quarterly_revenue").over(w))
    with_prev = rev.withColumn("_prev", prev_rev)
    prev_d = F.col("_prev").cast("double")
    usable = F.col("_prev").isNotNull() & (F.col("_prev") != 0)
    diff_d = (F.col("quarterly_revenue") - F.col("_prev")).cast("double")
    return with_prev.select(
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        "service_type",
        F.col("quarterly_revenue").cast("decimal(28,2)").alias("quarterly_revenue"),
        F.when(usable, F.lit(100.0) * diff_d / prev_d).alias("yoy_growth"),
        F.when(usable, F.col("quarterly_revenue").cast("double") / prev_d).alias("yoy_growth_fixed"),
    )


def monthly_fare_percentiles(fact: DataFrame) -> DataFrame:
    """Exact continuous 90th, 95th and 97th fare percentiles per service and month.

    Only paid trips (cash or card) with positive fare and distance count.
    One grouped ``percentile`` computes all three; its buffer holds a count
    per distinct fare, so partial aggregation shrinks even a hot group
    before the shuffle.
    """
    kept = fact.filter(
        (F.col("fare_amount") > 0)
        & (F.col("trip_distance") > 0)
        & F.col("payment_type_description").isin("Cash", "Credit card")
    )
    pct = F.percentile(F.col("fare_amount").cast("double"), list(FARE_PERCENTILES))
    agg = kept.groupBy(
        "service_type",
        F.year("pickup_datetime").cast("int").alias("year"),
        F.month("pickup_datetime").cast("int").alias("month"),
    ).agg(pct.alias("_p"))
    return agg.select(
        "service_type",
        "year",
        "month",
        F.col("_p")[0].alias("pct90"),
        F.col("_p")[1].alias("pct95"),
        F.col("_p")[2].alias("pct97"),
    )


def fhv_traveltime_p90(fhv_dim: DataFrame) -> DataFrame:
    """90th percentile of for-hire travel seconds per month and zone-name pair.

    The percentile is exact per pair of zone *IDs*; zone names repeat across
    IDs, so each name pair reports the largest of its ID pairs' values.
    Negative durations stay in; a NULL dropoff is ignored.
    """
    per_ids = (
        fhv_dim.withColumn("_secs", whole_seconds("pickup_datetime", "dropoff_datetime"))
        .groupBy("year", "month", "pickup_locationid", "dropoff_locationid", "pickup_zone", "dropoff_zone")
        .agg(F.percentile(F.col("_secs").cast("double"), 0.9).alias("_p90"))
    )
    return per_ids.groupBy("year", "month", "pickup_zone", "dropoff_zone").agg(
        F.max("_p90").alias("pct90")
    ).select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "pickup_zone",
        "dropoff_zone",
        "pct90",
    )


def quarterly_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarterly_revenue(core.build_fact_trips(spark, tables_dir))


def monthly_fare_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_fare_percentiles(core.build_fact_trips(spark, tables_dir))


def fhv_traveltime_p90_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fhv_traveltime_p90(core.build_dim_fhv_trips(spark, tables_dir))


# Reference SQL (DuckDB) of the marts. Percentiles interpolate exactly as
# specified: position p*(n-1), then (hi-pos)*v_lo + (pos-lo)*v_hi.
QUARTERLY_REVENUE_SQL = f"""
WITH fact AS ({core.FACT_TRIPS_SQL}),
rev AS (
  SELECT CAST(year(pickup_datetime) AS INTEGER) AS year,
         CAST(quarter(pickup_datetime) AS INTEGER) AS quarter,
         service_type, CAST(sum(total_amount) AS DECIMAL(28,2)) AS quarterly_revenue
  FROM fact GROUP BY ALL
)
SELECT c.year, c.quarter, c.service_type, c.quarterly_revenue,
  CASE WHEN p.quarterly_revenue <> 0 THEN
    100.0::DOUBLE * CAST(c.quarterly_revenue - p.quarterly_revenue AS DOUBLE) / CAST(p.quarterly_revenue AS DOUBLE)
  END AS yoy_growth,
  CASE WHEN p.quarterly_revenue <> 0 THEN
    CAST(c.quarterly_revenue AS DOUBLE) / CAST(p.quarterly_revenue AS DOUBLE)
  END AS yoy_growth_fixed
FROM rev c LEFT JOIN rev p
  ON p.year = c.year - 1 AND p.quarter = c.quarter AND p.service_type = c.service_type
"""


def _exact_percentile_sql(source: str, keys: list[str], value: str, fractions: dict[str, float]) -> str:
    """SQL computing exact interpolated percentiles of ``value`` per ``keys``."""
    k = ", ".join(keys)
    on = " AND ".join(f"v.{c} IS NOT DISTINCT FROM g.{c}" for c in keys)
    cols = []
    for alias, p in fractions.items():
        pos = f"(g.n - 1) * CAST({p!r} AS DOUBLE)"
        lo = f"floor({pos})"
        hi = f"ceil({pos})"
        vlo = f"max(CASE WHEN v.rn = {lo} + 1 THEN v.x END)"
        vhi = f"max(CASE WHEN v.rn = {hi} + 1 THEN v.x END)"
        cols.append(
            f"CASE WHEN {hi} = {lo} OR {vhi} = {vlo} THEN {vlo} "
            f"ELSE ({hi} - {pos}) * {vlo} + ({pos} - {lo}) * {vhi} END AS {alias}"
        )
    return f"""
    WITH src AS (SELECT {k}, CAST({value} AS DOUBLE) AS x FROM ({source}) s),
    v AS (SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY x) AS rn FROM src WHERE x IS NOT NULL),
    g AS (SELECT {k}, count(x) AS n FROM src GROUP BY {k})
    SELECT {", ".join("g." + c for c in keys)}, {", ".join(cols)}
    FROM g LEFT JOIN v ON {on}
    GROUP BY {", ".join("g." + c for c in keys)}, g.n
    """


MONTHLY_FARE_PERCENTILES_SQL = f"""
WITH fact AS ({core.FACT_TRIPS_SQL}),
kept AS (
  SELECT service_type, CAST(year(pickup_datetime) AS INTEGER) AS year,
         CAST(month(pickup_datetime) AS INTEGER) AS month, fare_amount
  FROM fact
  WHERE fare_amount > 0 AND trip_distance > 0
    AND payment_type_description IN ('Cash', 'Credit card')
)
SELECT * FROM (
{_exact_percentile_sql("SELECT * FROM kept", ["service_type", "year", "month"], "fare_amount",
                       {"pct90": 0.9, "pct95": 0.95, "pct97": 0.97})}
)
"""

FHV_TRAVELTIME_P90_SQL = f"""
WITH d AS ({core.DIM_FHV_TRIPS_SQL}),
secs AS (
  SELECT year, month, pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone,
         date_diff('second', pickup_datetime, dropoff_datetime) AS secs
  FROM d
),
per_ids AS (
  {_exact_percentile_sql("SELECT * FROM secs",
                         ["year", "month", "pickup_locationid", "dropoff_locationid", "pickup_zone", "dropoff_zone"],
                         "secs", {"p90": 0.9})}
)
SELECT year, month, pickup_zone, dropoff_zone, max(p90) AS pct90
FROM per_ids GROUP BY year, month, pickup_zone, dropoff_zone
"""

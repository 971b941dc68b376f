"""Trips under way at the same time: how many vehicles a service needs at its peak.

A trip adds one at its pickup and takes one away at its dropoff. Changes at one
moment are added up first, so a service's day has at most as many rows as it has
seconds, however many trips there are. Days are then counted apart: each starts
with what earlier days leave under way, a running sum over one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.plans import core


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Most trips under way at one moment, per service and date with any.

    ``trips`` has service_type, pickup_datetime and dropoff_datetime. A trip is
    under way from its pickup until just before its dropoff; one without a
    dropoff after its pickup never is. ``peak_at`` is the earliest moment of the
    date at which the peak holds, midnight if it is carried over.
    """
    lasting = trips.where("dropoff_datetime > pickup_datetime")
    changes = lasting.select(
        "service_type",
        F.explode(
            F.array(
                F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
                F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")),
            )
        ).alias("c"),
    )
    moments = changes.groupBy("service_type", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
    moments = moments.withColumn("trip_date", F.to_date("at"))

    by_service = Window.partitionBy("service_type").orderBy("trip_date")
    days = moments.groupBy("service_type", "trip_date").agg(F.sum("change").alias("change"))
    days = days.select(
        "service_type", "trip_date",
        F.sum("change").over(by_service).alias("left"),
        F.lead("trip_date").over(by_service).alias("next_date"),
    )
    # What a day leaves is under way at every midnight up to the next date with
    # a change; there is one, as each trip ends.
    midnights = days.where("left > 0").select(
        "service_type", F.explode(F.sequence(F.date_add("trip_date", 1), "next_date")).alias("trip_date"), F.col("left").alias("change")
    )
    midnights = midnights.select("service_type", F.col("trip_date").cast("timestamp_ntz").alias("at"), "change", "trip_date")
    # Rows of one moment count together in a running sum by range. Days are dealt
    # to a set number of tasks, as small rows would else be gathered in a few.
    in_day = Window.partitionBy("service_type", "trip_date").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tasks = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_day = moments.unionByName(midnights).repartition(tasks, "service_type", "trip_date")
    counted = by_day.withColumn("trips", F.sum("change").over(in_day))
    peaks = counted.groupBy("service_type", "trip_date").agg(F.min(F.struct((-F.col("trips")).alias("minus"), "at")).alias("peak"))
    return peaks.where("peak.minus < 0").select(
        "service_type", "trip_date", (-F.col("peak.minus")).alias("peak_trips"), F.col("peak.at").alias("peak_at")
    )


def peak_trips_under_way_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peaks of the metered and the for-hire services."""
    columns = ("service_type", "pickup_datetime", "dropoff_datetime")
    metered = core.build_fact_trips(spark, tables_dir).select(*columns)
    return peak_trips_under_way(metered.unionByName(core.build_dim_fhv_trips(spark, tables_dir).select(*columns)))


# Reference SQL (DuckDB): counts at every moment of a service in one running
# sum, then every count's time span cut at midnights.
PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS (
  SELECT service_type, pickup_datetime AS p, dropoff_datetime AS d FROM ({core.FACT_TRIPS_SQL})
  UNION ALL
  SELECT service_type, pickup_datetime, dropoff_datetime FROM ({core.DIM_FHV_TRIPS_SQL})
), moments AS (
  SELECT service_type, t, sum(c) AS c FROM (
    SELECT service_type, p AS t, 1 AS c FROM trips WHERE d > p
    UNION ALL SELECT service_type, d, -1 FROM trips WHERE d > p
  ) GROUP BY ALL
), spans AS (
  SELECT service_type, t, sum(c) OVER w AS n, lead(t) OVER w AS until
  FROM moments WINDOW w AS (PARTITION BY service_type ORDER BY t)
), days AS (
  SELECT service_type, n, t, unnest(range(date_trunc('day', t)::TIMESTAMP, until, INTERVAL 1 DAY)) AS day FROM spans WHERE n > 0
)
SELECT service_type, day::DATE AS trip_date, max(n)::BIGINT AS peak_trips,
  arg_min(greatest(t, day), struct_pack(a := -n, b := greatest(t, day))) AS peak_at
FROM days GROUP BY ALL
"""

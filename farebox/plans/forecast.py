"""Forecast a month's trips per pickup zone and hour from earlier trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import core
from farebox.sources import tables

MONTH = "2021-12"
RECENT_DAYS = 28  # how busy the service is as a whole
PRIOR = 150.0  # trips that every zone and hour of the week share evenly beforehand


def forecast_zone_demand(fact: DataFrame, zones: DataFrame, month: str = MONTH) -> DataFrame:
    """Trips and expected trips for each known zone and hour of ``month`` ('yyyy-MM').

    The forecast is the hourly number of trips in the last weeks, times the
    zone's share of all earlier trips and that of the hour of the week.
    Only trips picked up before the month count. It is always above 0.
    """
    start = dt.datetime.strptime(month, "%Y-%m")
    end = (start + dt.timedelta(days=32)).replace(day=1)
    hour = F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz")
    # Everything below works on trips counted per zone and hour, in one pass.
    counts = fact.where(F.col("pickup_datetime") < end).groupBy("pickup_locationid", hour.alias("pickup_hour")).agg(F.count(F.lit(1)).alias("trips"))
    past = counts.where(F.col("pickup_hour") < start)
    week_hour = (F.weekday("pickup_hour") * 24 + F.hour("pickup_hour")).alias("week_hour")

    known = core.known_zones(zones).select(F.col("locationid").alias("pickup_locationid"))
    hours = zones.sparkSession.range(int((end - start).total_seconds()) // 3600).select(
        (F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("pickup_hour")
    )
    by_zone = past.groupBy("pickup_locationid").agg(F.sum("trips").alias("zone_trips"))
    by_hour = past.groupBy(week_hour).agg(F.sum("trips").alias("hour_trips"))
    recent = F.sum(F.when(F.col("pickup_hour") >= start - dt.timedelta(days=RECENT_DAYS), F.col("trips")))
    whole = past.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("all_trips"), F.coalesce(recent, F.lit(0)).alias("recent_trips"))
    # The rows are zones times hours of one month, however many trips there are.
    cells = known.crossJoin(hours).withColumn("week_hour", week_hour).crossJoin(whole).crossJoin(known.agg(F.count("*").alias("n_zones")))
    cells = cells.join(by_zone, "pickup_locationid", "left").join(by_hour, "week_hour", "left").join(counts, ["pickup_locationid", "pickup_hour"], "left")

    def share(column: str, parts):
        return (F.coalesce(column, F.lit(0)) + PRIOR / parts) / (F.col("all_trips") + PRIOR)

    hourly = (F.col("recent_trips") + 1) / (RECENT_DAYS * 24)
    forecast = hourly * share("zone_trips", F.col("n_zones")) * share("hour_trips", F.lit(168)) * 168
    return cells.select("pickup_locationid", "pickup_hour", F.coalesce("trips", F.lit(0)).alias("trips"), forecast.alias("forecast"))


def forecast_zone_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_zone_demand(core.build_fact_trips(spark, tables_dir), tables.zones(spark, tables_dir))

"""How complete each pickup month was after every monthly load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators import loading
from farebox.sources import tables
from farebox.sources.schemas import SERVICES


def month_completeness(trips: DataFrame, service: str) -> DataFrame:
    """New trips that each monthly file brought for each pickup month, and the share known by then.

    A row is new if no earlier file holds its fingerprint; copies within a file
    all count. ``trips`` has the raw columns of 'green' or 'yellow' and source_file.
    """
    file_month = F.to_date(F.concat(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1), F.lit("-01")))
    pickup_month = F.trunc(F.to_date(SERVICES[service].pickup), "month")
    keyed = loading.fingerprint_full(trips).select(loading.KEY, F.col("source_file").alias("filename"), pickup_month.alias("pickup_month"), file_month.alias("file_month"))
    counts = loading.first_file_rows(keyed).groupBy("pickup_month", "file_month").agg(F.count(F.lit(1)).alias("new_trips"))
    # At most one row per pair of months from here on.
    month = Window.partitionBy("pickup_month")
    so_far = F.sum("new_trips").over(month.orderBy("file_month"))
    return counts.select(
        F.lit(service.capitalize()).alias("service_type"), "pickup_month", "file_month", "new_trips",
        so_far.alias("trips_so_far"), (so_far / F.sum("new_trips").over(month)).alias("share_so_far"),
    )


def month_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reduce(DataFrame.union, [month_completeness(tables.trips(spark, tables_dir, s), s) for s in SERVICES])


def _service_sql(service: str) -> str:
    svc = SERVICES[service]
    key = loading._hash_sql(["VendorID", svc.pickup, svc.dropoff, "PULocationID", "DOLocationID", "trip_distance", "fare_amount"])
    return f"""
      SELECT '{service.capitalize()}' AS service_type, date_trunc('month', {svc.pickup})::DATE AS pickup_month,
        (regexp_extract(source_file, '\\d{{4}}-\\d{{2}}') || '-01')::DATE AS file_month, count(*) AS new_trips
      FROM (SELECT *, {key} AS k FROM {service}_trips QUALIFY source_file = min(source_file) OVER (PARTITION BY k)) GROUP BY ALL
    """


# Reference SQL (DuckDB).
MONTH_COMPLETENESS_SQL = f"""
SELECT *, (sum(new_trips) OVER w)::BIGINT AS trips_so_far,
  (sum(new_trips) OVER w)::DOUBLE / (sum(new_trips) OVER (PARTITION BY service_type, pickup_month))::DOUBLE AS share_so_far
FROM ({' UNION ALL '.join(map(_service_sql, SERVICES))}) WINDOW w AS (PARTITION BY service_type, pickup_month ORDER BY file_month)
"""

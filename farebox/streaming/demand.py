"""Hourly demand per pickup zone, kept up to date from the trip message stream.

A message can be delivered again at any later time, so the stream remembers
every trip it has counted: its state is keyed by all fields of a trip and grows
with the trips, spread over all tasks. What a micro-batch changes is written as
that batch's own folder; the newest entry of a zone and hour counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.durations import utc_instant
from farebox.streaming.messages import DECODED_COLUMNS, decode_trips
from farebox.streaming.sinks import Trigger, _start

TRIP_FIELDS = DECODED_COLUMNS[1:]
HOUR_SCHEMA = T.StructType(
    [
        T.StructField("PULocationID", T.LongType()),
        T.StructField("pickup_hour", T.TimestampType()),
        T.StructField("trips", T.LongType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("batch", T.LongType()),
    ]
)


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips and tips per PULocationID and clock hour (UTC) of pickup, a trip delivered again counted once.

    Works on batches and streams. Rows alike in all seven trip fields are one
    trip; those without a pickup time are ignored. Tips are summed as decimals,
    so the order of the rows doesn't matter; they are null if all are.
    """
    once = trips.where("lpep_pickup_datetime IS NOT NULL").dropDuplicates(list(TRIP_FIELDS))
    hour = utc_instant(F.date_trunc("hour", "lpep_pickup_datetime").cast("timestamp_ntz"))
    return once.groupBy("PULocationID", hour.alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("tip_amount").cast("decimal(28,10)")).cast("double").alias("tips")
    )


def stream_zone_demand(messages: DataFrame, result_path: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Write the zone hours that each micro-batch of trip messages changes below ``result_path``.

    A batch that is run again after a stop replaces its own folder, so a restart
    from the checkpoint neither loses nor repeats trips.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{result_path.rstrip('/')}/batch={batch_id}")

    trips, _undecodable = decode_trips(messages)
    writer = hourly_demand(trips).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger)


def read_zone_demand(stored: DataFrame, zones: DataFrame) -> DataFrame:
    """The newest trips and tips of every zone and hour, with zone names (null for unknown IDs).

    ``stored`` holds what ``stream_zone_demand`` has written, read with ``HOUR_SCHEMA``.
    """
    newest = stored.groupBy("PULocationID", "pickup_hour").agg(F.max_by(F.struct("trips", "tips"), "batch").alias("last"))
    names = zones.select(F.col("locationid").alias("PULocationID"), "zone")
    return newest.join(names, "PULocationID", "left").select("PULocationID", "pickup_hour", "zone", "last.trips", "last.tips")


# Reference SQL (DuckDB) of the final result over a table of messages.
ZONE_DEMAND_SQL = """
WITH texts AS (
  SELECT CASE WHEN NOT json_valid(value) THEN NULL WHEN json_type(value) = 'VARCHAR' THEN json_extract_string(value, '$') ELSE value END AS v
  FROM trip_messages
), trips AS (
  SELECT DISTINCT
    TRY_CAST(v ->> 'lpep_pickup_datetime' AS TIMESTAMP) AS pickup, TRY_CAST(v ->> 'lpep_dropoff_datetime' AS TIMESTAMP) AS dropoff,
    CAST(v ->> 'PULocationID' AS BIGINT) AS pu, CAST(v ->> 'DOLocationID' AS BIGINT) AS dest,
    CAST(CAST(v ->> 'passenger_count' AS DOUBLE) AS BIGINT) AS passengers,
    CAST(v ->> 'trip_distance' AS DOUBLE) AS distance, CAST(v ->> 'tip_amount' AS DOUBLE) AS tip
  FROM (SELECT CASE WHEN json_valid(v) THEN v END AS v FROM texts) WHERE json_type(v) = 'OBJECT'
)
SELECT pu AS PULocationID, timezone('UTC', date_trunc('hour', pickup)) AS pickup_hour, any_value(zone) AS zone,
  count(*) AS trips, CAST(sum(CAST(tip AS DECIMAL(28, 10))) AS DOUBLE) AS tips
FROM trips LEFT JOIN taxi_zones ON pu = locationid
WHERE pickup IS NOT NULL
GROUP BY pu, pickup_hour
"""

"""Message encoding, decoding, sessions and restartable streaming sinks."""

from __future__ import annotations

import datetime as dt
import json
import os
from pyspark.sql import types as T

from farebox.sources import tables
from farebox.streaming.sessions import sessionize, sessionize_window

TS = dt.datetime
MESSAGES = "msg_offset bigint, topic_partition int, published_at timestamp, value string"
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# A made-up trip message, published plain and encoded twice, plus broken values.
TRIP = {"lpep_pickup_datetime": "2020-10-01 00:12:01", "lpep_dropoff_datetime": "2020-10-01 00:52:03", "PULocationID": 238, "DOLocationID": 2, "passenger_count": 1.0, "trip_distance": 9.29, "tip_amount": None}
PLAIN = json.dumps(TRIP)
TWICE = json.dumps(json.dumps(TRIP))
TRUNCATED = PLAIN[:40]
NOT_OBJECT = json.dumps("just text")


def _messages(spark, values, first_offset=0):
    now = TS(2020, 11, 2, 9, 0)
    rows = [(first_offset + i, 0, now, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGES)


def test_tied_times_stay_in_one_session(spark):
    rows = [(1, TS(2020, 10, 1, 0, 0))] + [(1, TS(2020, 10, 1, 2, 0))] * 3 + [(1, TS(2020, 10, 1, 2, 10))]
    df = spark.createDataFrame(rows, "PULocationID bigint, lpep_pickup_datetime timestamp_ntz").repartition(3)
    got = sorted(r.trips for r in sessionize(df, gap="30 minutes").collect())
    assert got == [1, 4]


def test_sessions_join_at_exactly_the_gap(spark):
    rows = [(1, TS(2020, 10, 1, 0, 0, 0)), (1, TS(2020, 10, 1, 0, 5, 0)), (1, TS(2020, 10, 1, 0, 10, 1)), (None, TS(2020, 10, 1, 0, 0)), (2, None)]
    df = spark.createDataFrame(rows, "PULocationID bigint, lpep_pickup_datetime timestamp_ntz")
    got = sorted((r.PULocationID or 0, r.trips) for r in sessionize(df, gap="5 minutes").collect())
    assert got == [(0, 1), (1, 1), (1, 2)]


SESSIONS_SQL = """
WITH d AS (
  SELECT CAST(COALESCE(json_extract(CASE WHEN json_type(value::JSON) = 'VARCHAR' THEN (value::JSON ->> '$') ELSE value END, '$.PULocationID'), NULL) AS BIGINT) AS pu,
         CAST(CASE WHEN json_type(value::JSON) = 'VARCHAR' THEN (value::JSON ->> '$') ELSE value END::JSON ->> 'lpep_pickup_datetime' AS TIMESTAMP) AS t
  FROM trip_messages
), e AS (SELECT * FROM d WHERE t IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY pu ORDER BY t) IS NULL
                   OR t - lag(t) OVER (PARTITION BY pu ORDER BY t) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM e
), s AS (SELECT *, sum(starts) OVER (PARTITION BY pu ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT pu AS PULocationID, timezone('UTC', min(t)) AS session_start,
       timezone('UTC', max(t) + INTERVAL 30 MINUTE) AS session_end, count(*) AS trips
FROM s GROUP BY pu, sid
"""


def test_sessions_over_several_keys(spark):
    rows = [(1, "a", TS(2020, 10, 1, 0, 0)), (1, "a", TS(2020, 10, 1, 0, 20)), (1, "b", TS(2020, 10, 1, 0, 10)), (None, None, TS(2020, 10, 1, 0, 5))]
    df = spark.createDataFrame(rows, "PULocationID bigint, vendor string, lpep_pickup_datetime timestamp_ntz")
    batch = sorted(map(tuple, sessionize(df, key=["PULocationID", "vendor"]).collect()), key=str)
    window = sorted(map(tuple, sessionize_window(df, key=["PULocationID", "vendor"]).collect()), key=str)
    assert batch == window
    assert sorted(r[-1] for r in batch) == [1, 1, 2]

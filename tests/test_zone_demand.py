"""Hourly demand from a stream equals a count over all messages at once, whatever the batches."""

from __future__ import annotations

import json
from collections import defaultdict

from compare import assert_same_rows

from farebox.sources import tables
from farebox.streaming.demand import HOUR_SCHEMA, ZONE_DEMAND_SQL, read_zone_demand, stream_zone_demand

MESSAGES = "msg_offset long, topic_partition int, published_at timestamp, value string"


def message(pickup, zone=7, tip=1.1, **more):
    trip = {"lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": None, "PULocationID": zone, "DOLocationID": 8}
    return json.dumps(trip | {"passenger_count": 1.0, "trip_distance": 2.5, "tip_amount": tip} | more)


def run(spark, folder, parts, zones):
    """Feed parts of a topic one by one, restarting the query from its checkpoint each time."""
    for part in parts:
        part.write.mode("append").parquet(f"{folder}/topic")
        topic = spark.readStream.schema(part.schema).option("maxFilesPerTrigger", 2).parquet(f"{folder}/topic")
        stream_zone_demand(topic, f"{folder}/demand", f"{folder}/checkpoint").awaitTermination()
    return read_zone_demand(spark.read.schema(HOUR_SCHEMA).parquet(f"{folder}/demand"), zones)


def test_redelivered_trips_count_once(spark, scratch):
    late = message("2020-10-01 09:59:59")
    values = [
        late, json.dumps(late), message("2020-10-01 09:00:00", tip=None), message("2020-10-01 10:00:00", tip=None), message(None),
        message("2020-10-01 09:30:00", zone=None), message("2020-10-01 09:30:00", zone=999, tip=0.2), "{broken",
        message("2020-10-01 09:10:00", trip_distance=None), message("2020-10-01 09:10:00", trip_distance=None), late,
    ]
    rows = [(i, 0, None, v) for i, v in enumerate(values)]
    zones = spark.createDataFrame([(7, "Seven"), (8, "Eight")], "locationid long, zone string")
    parts = [spark.createDataFrame([row], MESSAGES) for row in rows[:-4]] + [spark.createDataFrame(rows[-4:], MESSAGES)]
    found = {(r.PULocationID, r.pickup_hour.hour): (r.zone, r.trips, r.tips) for r in run(spark, scratch, parts, zones).collect()}
    assert found == {(7, 9): ("Seven", 3, 2.2), (7, 10): ("Seven", 1, None), (None, 9): (None, 1, 1.1), (999, 9): (None, 1, 0.2)}


def test_stream_equals_reference_sql(spark, scratch, mid_dir):
    messages = tables.read_table(spark, mid_dir, "trip_messages")
    parts = [messages.where("msg_offset % 3 = 0"), messages.where("msg_offset % 3 > 0")]
    assert_same_rows(run(spark, scratch, parts, tables.zones(spark, mid_dir)), mid_dir, ZONE_DEMAND_SQL)

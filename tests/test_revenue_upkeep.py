"""Stored revenue follows new files as if it were computed anew."""

from __future__ import annotations

import os

from compare import assert_same_rows
from pyspark.sql import functions as F

from farebox.operators.loads import finished_loads
from farebox.plans.revenue_upkeep import (
    ENTRY, REFRESH_ZONE_REVENUE_SQL, _figures, read_zone_revenue, refresh_zone_revenue, refresh_zone_revenue_job
)
from farebox.sources import tables


def test_changes_equal_reference_sql(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert assert_same_rows(refresh_zone_revenue_job(spark, folder), folder, REFRESH_ZONE_REVENUE_SQL) > 20


def entries(df):
    return {tuple(r[c] for c in ENTRY): (r.trips, r.revenue) for r in df.where("trips > 0").collect()}


def test_months_catch_up_and_reruns_change_nothing(spark, scratch, small_dir):
    zones, path = tables.zones(spark, small_dir), f"{scratch}/revenue"
    raw = {s: tables.trips(spark, small_dir, s).where("source_file LIKE '%2019-%'") for s in ("green", "yellow")}
    # Made up for the test: a late file that repeats all earlier yellow trips with an earlier
    # dropoff in another zone, which staging then prefers, and a trip whose total isn't known.
    late = raw["yellow"].where("source_file < 'yellow_tripdata_2019-03'").withColumns({
        "tpep_dropoff_datetime": F.lit("2001-01-01 00:00:00").cast("timestamp_ntz"), "PULocationID": F.lit("7"), "DOLocationID": F.lit("7"),
        "total_amount": F.lit(None).cast("double"), "source_file": F.lit("yellow_tripdata_2019-05.parquet"),
    })
    raw["yellow"] = raw["yellow"].unionByName(late)
    refresh_zone_revenue(spark, raw, zones, "2019-03", path)
    for month in ("2019-06", "2019-06", "2019-05"):
        changes = refresh_zone_revenue(spark, raw, zones, month, path)
        upto = {s: t.where(F.regexp_extract("source_file", r"\d{4}-\d{2}", 0) <= month) for s, t in raw.items()}
        assert entries(read_zone_revenue(spark, path, month)) == entries(_figures(upto, zones))
        assert len(finished_loads(spark, path)) == 5
    rows = {tuple(r[c] for c in ENTRY): r for r in changes.collect()}
    assert any(r.new_trips is None and r.old_trips for r in rows.values())
    assert any(r.new_trips and r.new_revenue is None for r in rows.values())
    # April's files change few earlier months; the others aren't written.
    (april,) = [f for f in finished_loads(spark, path) if "load=2019-04" in f]
    assert 0 < len([d for d in os.listdir(april.removeprefix("file:")) if d.startswith("pickup_month=")]) < 4

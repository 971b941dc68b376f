"""Fares, quotes, completeness and forecasts over the trip tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from farebox.plans import completeness, core, fares
from farebox.plans.forecast import forecast_zone_demand
from farebox.sources import tables

CASES = [
    (fares.fare_outliers_job, fares.FARE_OUTLIERS_SQL), (fares.route_quotes_job, fares.ROUTE_QUOTES_SQL),
    (completeness.month_completeness_job, completeness.MONTH_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_equal_reference_sql(spark, mid_dir, odd_dir, job, sql):
    for folder in (mid_dir, odd_dir):
        assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_exactly_five_spreads_is_no_outlier(spark):
    values = [10.00] * 10 + [11.00] * 15 + [12.00] * 10 + [16.00, 16.01, 5.99, None]
    rows = [("Green", f"t{i}", None, 2.5, v) for i, v in enumerate(values)] + [("Green", "few", 1, 2.5, 900.0)]
    fact = spark.createDataFrame(rows, "service_type string, tripid string, ratecodeid long, trip_distance double, fare_amount double")
    fact = fact.withColumns({c: F.col(c).cast("decimal(18,2)") for c in ("trip_distance", "fare_amount")})
    found = {r.tripid: (float(r.typical_fare), float(r.spread)) for r in fares.fare_outliers(fact).collect()}
    assert found == {"t36": (11.0, 1.0), "t37": (11.0, 1.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_a_flat_one_and_ignores_the_future(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    fact = core.build_fact_trips(spark, folder).select("pickup_locationid", "pickup_datetime").persist()
    zones = tables.zones(spark, folder)
    rows = forecast_zone_demand(fact, zones).collect()
    start = dt.datetime(2021, 12, 1)
    recent = fact.where(F.col("pickup_datetime").between(start - dt.timedelta(days=28), start - dt.timedelta(seconds=1))).count()
    n_zones = zones.where("borough != 'Unknown'").count()
    assert len(rows) == n_zones * 744 and all(r.forecast > 0 for r in rows)
    flat = recent / (28 * 24 * n_zones)
    trips = sum(r.trips for r in rows)
    gain = sum(r.trips * math.log(r.forecast) - r.forecast for r in rows) - (trips * math.log(flat) - flat * len(rows))
    assert trips == fact.where("date_trunc('month', pickup_datetime) = '2021-12-01'").count()
    assert gain >= 0.8 * trips, gain / trips
    before = forecast_zone_demand(fact.where(F.col("pickup_datetime") < start), zones)
    assert {(r.pickup_locationid, r.pickup_hour): r.forecast for r in before.collect()} == {(r.pickup_locationid, r.pickup_hour): r.forecast for r in rows}
    fact.unpersist()

"""Peaks of trips under way equal a count at every moment."""

import datetime as dt
import random

from compare import assert_same_rows

from farebox.plans.peaks import PEAK_TRIPS_UNDER_WAY_SQL, peak_trips_under_way, peak_trips_under_way_job

SCHEMA = "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
DAY = dt.datetime(2020, 3, 1)


def expected_peaks(rows):
    """Counts at each pickup and midnight, where alone a count can rise."""
    out = {}
    for service in {r[0] for r in rows}:
        trips = [(p, d) for s, p, d in rows if s == service and d and d > p]
        midnights = [DAY + dt.timedelta(days=i) for i in range(-3, 30)]
        for t in sorted({p for p, _ in trips} | set(midnights)):
            n = sum(p <= t < d for p, d in trips)
            if n > out.get((service, t.date()), (0,))[0]:
                out[service, t.date()] = (n, t)
    return {(s, day, n, t) for (s, day), (n, t) in out.items()}


def test_peaks_equal_a_count_at_every_moment(spark):
    rng = random.Random(1)
    minute = dt.timedelta(minutes=1)
    rows = [("A", DAY - 10 * minute, DAY + 10 * minute), ("A", DAY + 5 * minute, DAY + 20 * minute), ("A", DAY + 10 * minute, DAY + 30 * minute)]
    rows += [("midnight", DAY - minute, DAY), ("long", DAY, DAY + dt.timedelta(days=9)), ("long", DAY + dt.timedelta(days=20), DAY + dt.timedelta(days=21))]
    rows += [("never", DAY, DAY), ("never", DAY, None), ("never", DAY, DAY - minute)]
    for _ in range(400):
        start = DAY + rng.randrange(0, 12 * 1440, 30) * minute
        rows.append(("B", start, start + rng.choice([0, 30, 60, 1440, 3000]) * minute))
    rows += rows[-100:]
    found = peak_trips_under_way(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == expected_peaks(rows) and len(found) == len(expected_peaks(rows))
    assert {tuple(r)[1:] for r in found if r.service_type == "A"} == {
        ((DAY - minute).date(), 1, DAY - 10 * minute), (DAY.date(), 2, DAY + 5 * minute)
    }


def test_peaks_of_all_services(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert assert_same_rows(peak_trips_under_way_job(spark, folder), folder, PEAK_TRIPS_UNDER_WAY_SQL) > 100


def test_no_task_holds_a_whole_service(spark, mid_dir):
    """Whole services are only summed by day; moments are ordered within one day."""
    plan = peak_trips_under_way_job(spark, mid_dir)._jdf.queryExecution().optimizedPlan().toString()
    ordered_moments = [line for line in plan.splitlines() if "Window" in line and "[at#" in line]
    assert ordered_moments and all("trip_date" in line for line in ordered_moments)


def test_days_are_dealt_to_all_tasks(spark):
    """Also small rows aren't gathered in a few tasks, whose memory would grow with the trips."""
    rows = [("A", DAY + dt.timedelta(days=i), DAY + dt.timedelta(days=i, hours=1)) for i in range(60)]
    found = peak_trips_under_way(spark.createDataFrame(rows, SCHEMA))
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert found.count() == 60

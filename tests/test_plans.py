"""Physical plans keep the shapes that matter at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from farebox.plans import analytics, build, core, marts, staging


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        core.build_fact_trips,
        core.build_dim_fhv_trips,
        marts.quarterly_revenue_job,
        marts.monthly_fare_percentiles_job,
        marts.fhv_traveltime_p90_job,
        analytics.top_pickup_zones_job,
        analytics.least_frequent_pickup_zone_job,
        build.test_staging_models_job,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_fact_joins_broadcast_the_zones_and_dedup_limits_before_the_shuffle(spark, small_dir):
    text = plan_text(core.build_fact_trips(spark, small_dir))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text
    # One limit on each side of the dedup shuffle, for green and for yellow.
    assert text.count("WindowGroupLimit") >= 4


def test_day_filters_reach_the_scan(spark, small_dir):
    text = plan_text(analytics.trips_on_day_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(analytics.distinct_pickup_locations_job(spark, small_dir))
    assert "ReadSchema: struct<PULocationID:string>" in text
    text = plan_text(analytics.zero_fare_trips_job(spark, small_dir))
    assert "ReadSchema: struct<fare_amount:double>" in text


def test_percentiles_aggregate_partially(spark, small_dir):
    text = plan_text(marts.monthly_fare_percentiles_job(spark, small_dir))
    assert "partial_percentile" in text


def test_staging_tests_read_each_model_once(spark, small_dir):
    text = plan_text(build.test_staging_models_job(spark, small_dir))
    scans = re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)
    # green, yellow and the zone lookup once per model
    assert len(scans) == 4


def test_staged_model_limit_is_optional(spark, small_dir):
    text = plan_text(staging.stage_green_job(spark, small_dir))
    assert "GlobalLimit" not in text and "CollectLimit" not in text


def test_one_month_reads_only_its_trips(spark, small_dir):
    text = plan_text(analytics.fare_percentiles_for_job(spark, small_dir))
    for column in ("lpep_pickup_datetime", "tpep_pickup_datetime"):
        assert f"GreaterThanOrEqual({column},2020-04-01" in text and f"LessThan({column},2020-05-01" in text
    assert "GreaterThanOrEqual(pickup_datetime,2019-11-01" in plan_text(analytics.nth_slowest_route_job(spark, small_dir))
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2018-01-01" in plan_text(analytics.revenue_report_job(spark, small_dir))

"""Each table-reading query against its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from farebox.operators import loading
from farebox.plans import analytics, build, checks, core, marts, staging

CASES = [
    (staging.stage_green_job, staging.STAGE_GREEN_SQL),
    (staging.stage_yellow_job, staging.STAGE_YELLOW_SQL),
    (staging.stage_fhv_job, staging.STAGE_FHV_SQL),
    (core.dim_zones_job, core.DIM_ZONES_SQL),
    (core.build_fact_trips, core.FACT_TRIPS_SQL),
    (core.build_dim_fhv_trips, core.DIM_FHV_TRIPS_SQL),
    (marts.quarterly_revenue_job, marts.QUARTERLY_REVENUE_SQL),
    (marts.monthly_fare_percentiles_job, marts.MONTHLY_FARE_PERCENTILES_SQL),
    (marts.fhv_traveltime_p90_job, marts.FHV_TRAVELTIME_P90_SQL),
    (analytics.distance_buckets_job, analytics.DISTANCE_BUCKETS_SQL),
    (analytics.time_range_job, analytics.TIME_RANGE_SQL),
    (analytics.trips_per_month_job, analytics.TRIPS_PER_MONTH_SQL),
    (analytics.longest_trip_job, analytics.LONGEST_TRIP_SQL),
    (analytics.top_pickup_zones_job, analytics.TOP_PICKUP_ZONES_SQL),
    (analytics.largest_tip_job, analytics.LARGEST_TIP_SQL),
    (analytics.row_count_job, analytics.ROW_COUNT_SQL),
    (analytics.distinct_pickup_locations_job, analytics.DISTINCT_PICKUP_LOCATIONS_SQL),
    (analytics.zero_fare_trips_job, analytics.ZERO_FARE_TRIPS_SQL),
    (analytics.vendors_in_range_job, analytics.VENDORS_IN_RANGE_SQL),
    (analytics.trips_on_day_job, analytics.TRIPS_ON_DAY_SQL),
    (analytics.longest_trip_hours_job, analytics.LONGEST_TRIP_HOURS_SQL),
    (analytics.least_frequent_pickup_zone_job, analytics.LEAST_FREQUENT_PICKUP_ZONE_SQL),
    (analytics.recent_trips_job, analytics.RECENT_TRIPS_SQL),
    (analytics.revenue_report_job, analytics.REVENUE_REPORT_SQL),
    (analytics.fare_percentiles_for_job, analytics.FARE_PERCENTILES_FOR_SQL),
    (analytics.nth_slowest_route_job, analytics.NTH_SLOWEST_ROUTE_SQL),
    (analytics.monthly_zone_revenue_job, analytics.MONTHLY_ZONE_REVENUE_SQL),
    (analytics.fhv_base_monthly_share_job, analytics.FHV_BASE_MONTHLY_SHARE_SQL),
    (analytics.hourly_pickup_profile_job, analytics.HOURLY_PICKUP_PROFILE_SQL),
    (checks.payment_description_job, checks.PAYMENT_DESCRIPTION_SQL),
    (checks.surrogate_key_job, checks.SURROGATE_KEY_SQL),
    (checks.check_unique_job, checks.CHECK_UNIQUE_SQL),
    (checks.check_not_null_job, checks.CHECK_NOT_NULL_SQL),
    (checks.check_relationship_job, checks.CHECK_RELATIONSHIP_SQL),
    (checks.check_accepted_values_job, checks.CHECK_ACCEPTED_VALUES_SQL),
    (checks.quality_report_job, checks.QUALITY_REPORT_SQL),
    (build.test_staging_models_job, build.TEST_STAGING_MODELS_SQL),
    (loading.fingerprint_full_job, loading.FINGERPRINT_FULL_SQL),
    (loading.fingerprint_route_job, loading.FINGERPRINT_ROUTE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_mid_tables(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, job, sql):
    """The odd tables carry NULLs, repeated rows and repeated keys."""
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)

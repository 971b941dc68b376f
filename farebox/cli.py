"""Command line: build the trip models, or run one question and store its rows.

    python -m farebox build --tables /data/trips --warehouse /data/marts
    python -m farebox run quarterly_revenue --tables /data/trips --out /data/out/qr
    spark-submit --py-files farebox.zip farebox/cli.py run fact_trips --tables ... --out ...

``--tables`` is a folder of ``<table>.parquet`` trip tables. Outputs are
written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import analytics, build, checks, core, marts, staging
from farebox.session import build_session
from farebox.sources import tables

# Questions and models that read a folder of trip tables.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "stage_green": staging.stage_green_job,
    "stage_yellow": staging.stage_yellow_job,
    "stage_fhv": staging.stage_fhv_job,
    "dim_zones": core.dim_zones_job,
    "fact_trips": core.build_fact_trips,
    "dim_fhv_trips": core.build_dim_fhv_trips,
    "quarterly_revenue": marts.quarterly_revenue_job,
    "monthly_fare_percentiles": marts.monthly_fare_percentiles_job,
    "fhv_traveltime_p90": marts.fhv_traveltime_p90_job,
    "distance_buckets": analytics.distance_buckets_job,
    "time_range": analytics.time_range_job,
    "trips_per_month": analytics.trips_per_month_job,
    "longest_trip": analytics.longest_trip_job,
    "top_pickup_zones": analytics.top_pickup_zones_job,
    "largest_tip": analytics.largest_tip_job,
    "row_count": analytics.row_count_job,
    "distinct_pickup_locations": analytics.distinct_pickup_locations_job,
    "zero_fare_trips": analytics.zero_fare_trips_job,
    "vendors_in_range": analytics.vendors_in_range_job,
    "trips_on_day": analytics.trips_on_day_job,
    "longest_trip_hours": analytics.longest_trip_hours_job,
    "least_frequent_pickup_zone": analytics.least_frequent_pickup_zone_job,
    "recent_trips": analytics.recent_trips_job,
    "revenue_report": analytics.revenue_report_job,
    "fare_percentiles_for": analytics.fare_percentiles_for_job,
    "nth_slowest_route": analytics.nth_slowest_route_job,
    "monthly_zone_revenue": analytics.monthly_zone_revenue_job,
    "fhv_base_monthly_share": analytics.fhv_base_monthly_share_job,
    "hourly_pickup_profile": analytics.hourly_pickup_profile_job,
    "check_unique": checks.check_unique_job,
    "check_not_null": checks.check_not_null_job,
    "check_relationship": checks.check_relationship_job,
    "check_accepted_values": checks.check_accepted_values_job,
    "quality_report": checks.quality_report_job,
    "test_staging_models": build.test_staging_models_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farebox", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="build the nine trip models and run the staging tests")
    b.add_argument("--tables", required=True)
    b.add_argument("--warehouse", required=True, help="folder for the model tables")
    r = sub.add_parser("run", help="run one question and write its rows as Parquet")
    r.add_argument("name", choices=sorted(JOBS))
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)

    spark = build_session(f"farebox-{args.command}")
    if args.command == "build":
        status = build.build_trip_models(
            spark,
            tables.trips(spark, args.tables, "green"),
            tables.trips(spark, args.tables, "yellow"),
            tables.trips(spark, args.tables, "fhv"),
            tables.zones(spark, args.tables),
            args.warehouse,
        )
        status.show(truncate=False)
        return 1 if status.filter("status = 'skipped'").count() else 0
    JOBS[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

"""Files are tested and published one by one, and never twice."""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from farebox.operators.quality import Check, QualityGateError, quality_report, write_checked
from farebox.plans import publishing
from farebox.plans.publishing import FILE, PUBLISH_CHECKED_FILES_SQL, publish_checked_files, publish_checked_files_job, published_trips
from farebox.plans.staging import stage_metered
from farebox.sources import tables


def test_reports_equal_reference_sql(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert assert_same_rows(publish_checked_files_job(spark, folder), folder, PUBLISH_CHECKED_FILES_SQL) > 30


def test_held_files_stay_out_and_reruns_add_nothing(spark, scratch, small_dir):
    zones = tables.zones(spark, small_dir)
    green, yellow = (tables.trips(spark, small_dir, s) for s in ("green", "yellow"))
    # Made up for the test: a file with an unknown dropoff zone, and one whose trips all lack a vendor.
    last = green.limit(1)
    bad = last.withColumns({"source_file": F.lit("bad.csv"), "DOLocationID": F.lit("999"), "VendorID": F.lit("1")})
    empty = last.withColumns({"source_file": F.lit("empty.csv"), "VendorID": F.lit(None).cast("string")})
    raw = {"green": green.unionByName(bad).unionByName(empty), "yellow": yellow}
    first = {k: raw[k].where("source_file < 'green_tripdata_2020' OR source_file < 'yellow' AND source_file LIKE 'b%'") for k in raw}
    table = f"{scratch}/trips"
    publish_checked_files(spark, first, zones, table, f"{scratch}/w0")
    for run in (1, 2):
        report = publish_checked_files(spark, raw, zones, table, f"{scratch}/w{run}").collect()
        status = {(r.service_type, r.source_file): r.status for r in report}
        assert status["Green", "bad.csv"] == "held" and status["Green", "empty.csv"] == "published"
        staged = stage_metered(raw["green"], "green", per="source_file").withColumn("service_type", F.lit("Green"))
        staged = staged.unionByName(stage_metered(yellow, "yellow", per="source_file").withColumn("service_type", F.lit("Yellow")))
        expected = [r for r in staged.collect() if status[r.service_type, r.source_file] == "published"]
        found = published_trips(spark, table, staged.schema).collect()
        assert sorted(map(str, found)) == sorted(map(str, expected)) and "bad.csv" not in {r.source_file for r in found}
    assert FILE == ["service_type", "source_file"]


def test_a_large_file_is_dealt_to_several_writers(spark, scratch, small_dir, monkeypatch):
    """No task gets all trips of a file, also where Spark wouldn't broadcast the list of files by itself."""
    plans = []
    monkeypatch.setattr(publishing, "add_load", lambda rows, *more: plans.append(rows._jdf.queryExecution()))
    raw = {"yellow": tables.trips(spark, small_dir, "yellow")}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        publish_checked_files(spark, raw, tables.zones(spark, small_dir), f"{scratch}/trips", f"{scratch}/work")
        joins = [line for line in plans[0].executedPlan().toString().splitlines() if "LeftSemi" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert joins and all("BroadcastHashJoin" in line for line in joins)
    assert plans[0].optimizedPlan().toString().startswith("RebalancePartitions")


def test_an_error_stops_the_write(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "b"), (7, None)], "id int, name string")
    parents = spark.createDataFrame([(1,), (None,)], "key long")
    checks = [
        Check("once", "check_unique", rows, ("id",)), Check("once too", "check_unique", rows, ("name",)),
        Check("filled", "check_not_null", rows, ("id",)), Check("known", "check_relationship", rows, ("id", parents, "key"), "error"),
        Check("listed", "check_accepted_values", rows, ("name", ("a",))), Check("fine", "check_accepted_values", rows, ("id", (1, 7)), "error"),
    ]
    report = quality_report(checks)
    assert {r.check_name: (r.failures, r.status) for r in report.collect()} == {
        "once": (1, "warn"), "once too": (1, "warn"), "filled": (1, "warn"), "known": (1, "error"), "listed": (1, "warn"), "fine": (0, "pass")
    }
    path = f"{scratch}/out"
    with pytest.raises(QualityGateError, match="known"):
        write_checked(rows, path, report)
    assert not os.path.exists(path)
    assert write_checked(rows, path, report.where("check_name != 'known'")).count() == 4


def test_one_scan_for_all_checks_of_a_table(spark, small_dir):
    trips = tables.trips(spark, small_dir, "yellow")
    checks = [Check(c, "check_not_null", trips, (c,)) for c in ("VendorID", "payment_type", "fare_amount")]
    plan = quality_report(checks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1

"""The fact table built from raw lines."""

from __future__ import annotations

from compare import assert_same_rows
from pyspark.sql import functions as F

from farebox.plans.csv_fact import FACT_FROM_CSV_FILES_SQL, fact_from_csv_files_job, fact_from_csv_lines
from farebox.sources import tables


def test_fact_equals_reference_sql(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert assert_same_rows(fact_from_csv_files_job(spark, folder), folder, FACT_FROM_CSV_FILES_SQL) > 500


def test_order_and_repeated_loads_change_nothing(spark, scratch, small_dir):
    lines, zones = tables.read_table(spark, small_dir, "trip_csv_lines"), tables.zones(spark, small_dir)
    expected = sorted(map(str, fact_from_csv_lines(spark, lines, zones, f"{scratch}/a").collect()))
    early = lines.where("file_name < 'green_tripdata_2020-03' OR file_name BETWEEN 'yellow' AND 'yellow_tripdata_2020-06'")
    for part in (early, lines.orderBy(F.desc("line_id")), early):
        found = fact_from_csv_lines(spark, part, zones, f"{scratch}/b")
    assert sorted(map(str, found.collect())) == expected
    rejected = spark.read.parquet(f"{scratch}/b/quarantine")
    assert rejected.count() == rejected.select("file_name", "line_no").distinct().count() > 0

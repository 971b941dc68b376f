"""Readers, writers and the paged source on small files the tests write themselves."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators import loading
from farebox.sources.paged_json import find_last_page, load_json_records, read_paged_json, snake_case
from farebox.sources.schemas import GREEN

TS = dt.datetime

# Made-up monthly CSV for the tests: a clean row, a quoted flag, a surplus
# field, a non-numeric fare, a comma inside a quoted fare, a short row, an
# impossible timestamp and a blank line.
HEADER = ",".join(GREEN.column_names)
GOOD = "2,2020-01-01 02:27:27,2020-01-01 02:31:28,N,1,158,257,1,3.11,14.1,0.5,0.5,1.7,0,,0.3,17.1,1,1,0"
QUOTED = '1,2020-01-02 10:00:00,2020-01-02 10:10:00,"N",1,7,8,2,1.5,8,0,0.5,0,0,,0.3,8.8,2,1,0'
SURPLUS = GOOD + ",extra"
BAD_FARE = "2,2020-01-03 02:27:27,2020-01-03 02:31:28,N,1,158,257,1,3.11,abc,0.5,0.5,1.7,0,,0.3,17.1,1,1,0"
COMMA_FARE = '2,2020-01-04 02:27:27,2020-01-04 02:31:28,N,1,158,257,1,3.11,"12,50",0.5,0.5,1.7,0,,0.3,17.1,1,1,0'
SHORT = "2,2020-01-05 02:27:27,2020-01-05 02:31:28,N,1,158,257,1,3.11,9,0.5,0.5,1.7,0,,0.3,17.1"
BAD_TIME = "2,2020-13-45 25:61:00,2020-01-05 02:31:28,N,1,158,257,1,3.11,9,0.5,0.5,1.7,0,,0.3,17.1,1,1,0"


def write_lines(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_monthly_load_is_idempotent(spark, scratch):
    def month_file(name, lines):
        return write_lines(os.path.join(scratch, name), [HEADER, *lines])

    jan = month_file("green_tripdata_2020-01.csv", [GOOD, GOOD, QUOTED])
    feb = month_file("green_tripdata_2020-02.csv", [GOOD, BAD_FARE.replace("abc", "9")])
    target, staging = os.path.join(scratch, "target"), os.path.join(scratch, "staging")
    for path in (jan, feb, jan):
        out = loading.load_month(spark, "green", path, target, staging)
    rows = out.collect()
    assert out.columns[:2] == ["unique_row_id", "filename"]
    assert sorted(r.filename for r in rows) == ["green_tripdata_2020-01.csv"] * 3 + ["green_tripdata_2020-02.csv"]
    # Backfill of the same files into an empty target gives the same rows.
    back = loading.backfill(spark, "green", [feb, jan], os.path.join(scratch, "back"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows))


def test_failed_load_changes_nothing(spark, scratch):
    good = write_lines(os.path.join(scratch, "green_tripdata_2020-01.csv"), [HEADER, GOOD])
    bad = write_lines(os.path.join(scratch, "green_tripdata_2020-02.csv"), [HEADER, QUOTED, SURPLUS])
    target, staging = os.path.join(scratch, "target"), os.path.join(scratch, "staging")
    loading.load_month(spark, "green", good, target, staging)
    with pytest.raises(Exception):
        loading.load_month(spark, "green", bad, target, staging)
    assert spark.read.parquet(target).count() == 1


def test_a_load_stopped_halfway_loses_no_copies(spark, scratch, monkeypatch):
    jan = write_lines(os.path.join(scratch, "green_tripdata_2020-01.csv"), [HEADER, QUOTED])
    feb = write_lines(os.path.join(scratch, "green_tripdata_2020-02.csv"), [HEADER, GOOD, GOOD, GOOD, QUOTED])
    loads = {
        "month": lambda path, target: loading.load_month(spark, "green", path, target, f"{scratch}/staging"),
        "backfill": lambda path, target: loading.backfill(spark, "green", [path], target),
        "warehouse": lambda path, target: loading.load_month_warehouse(spark, "green", path, target, f"{scratch}/quarantine"),
    }
    add_load = loading.add_load

    def stop_halfway(rows, table, *args):
        """Puts one of three copies in place, without the mark of a finished load."""
        rows.limit(1).write.parquet(f"{table}/load=stopped")
        os.remove(f"{table}/load=stopped/_SUCCESS")
        raise KeyboardInterrupt

    for name, load in loads.items():
        target = f"{scratch}/{name}"
        load(jan, target)
        monkeypatch.setattr(loading, "add_load", stop_halfway)
        with pytest.raises(KeyboardInterrupt):
            load(feb, target)
        monkeypatch.setattr(loading, "add_load", add_load)
        for _ in range(2):
            assert sorted(r.filename[-6:-4] for r in load(feb, target).collect()) == ["01", "02", "02", "02"]


def test_warehouse_load_quarantines_and_partitions(spark, scratch):
    path = write_lines(os.path.join(scratch, "green_tripdata_2020-01.csv"), [HEADER, GOOD, SURPLUS, BAD_FARE])
    target, quarantine = os.path.join(scratch, "target"), os.path.join(scratch, "quarantine")
    for _ in range(2):
        out = loading.load_month_warehouse(spark, "green", path, target, quarantine)
    assert out.count() == 2  # the clean row and the surplus row share a route key; both came in one load
    assert dict(out.dtypes)["unique_row_id"] == "binary"
    assert glob.glob(f"{target}/load=*/pickup_date=2020-01-01")
    assert all(f.metadata["comment"] for f in out.schema)
    assert [(r.line_no, r.reason) for r in spark.read.parquet(quarantine).collect()] == [(4, "bad value: fare_amount")]


def _yellow_rows(spark):
    rows = [
        ("1", TS(2024, 3, 1, 0, 10), TS(2024, 3, 1, 0, 20)),
        ("2", TS(2024, 3, 14, 23, 0), TS(2024, 3, 15, 0, 0)),
        ("2", TS(2024, 3, 15, 9, 0), TS(2024, 3, 15, 9, 30)),
        (None, TS(2024, 2, 29, 23, 50), TS(2024, 3, 1, 0, 5)),
        ("6", TS(2024, 4, 1), None),
    ]
    return spark.createDataFrame(rows, "VendorID string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")


def test_the_yellow_target_keeps_loaded_trips(spark, small_dir):
    columns = loading.ensure_table_job(spark, small_dir).collect()
    trips = spark.read.parquet(f"{small_dir}/yellow_trips.parquet")
    assert [c.col_name for c in columns] == ["unique_row_id", "filename", *trips.columns[:-1], "pickup_date"]
    assert all(c.comment for c in columns) and columns[10].data_type == "decimal(18,2)"
    loading.ensure_table_job(spark, small_dir)
    assert spark.table("yellow_tripdata_target").count() == trips.count()
    spark.sql("DROP TABLE yellow_tripdata_target")


# Made-up API pages for the tests: page 2 repeats page 1's last ride, one
# ride carries an extra note, a fare arrives as text and a time uses 'T'.
PAGES = {
    1: [
        {"vendor_name": "KRT", "Trip_Pickup_DateTime": "2021-06-01 10:00:59", "Trip_Dropoff_DateTime": "2021-06-01 10:01:01", "Fare_Amt": 6.0, "Rate_Code": None},
        {"vendor_name": "VXA", "Trip_Pickup_DateTime": "2021-06-01T11:00:00", "Trip_Dropoff_DateTime": "2021-06-01 11:10:00", "Fare_Amt": "7.5", "Rate_Code": None},
    ],
    2: [
        {"vendor_name": "VXA", "Trip_Pickup_DateTime": "2021-06-01T11:00:00", "Trip_Dropoff_DateTime": "2021-06-01 11:10:00", "Fare_Amt": "7.5", "Rate_Code": None},
        {"vendor_name": "Ünïcode", "Trip_Pickup_DateTime": "2021-06-02 09:00:00", "Trip_Dropoff_DateTime": None, "Fare_Amt": 3, "note": "long text", "Rate_Code": None},
    ],
    3: [],
    4: [{"vendor_name": "never read"}],
}


def make_fetch(pages):
    """A fetch function shipped to tasks by value (the test module is not importable there)."""

    def fetch(page):
        import json

        return json.dumps(pages.get(page, []))

    return fetch


def test_last_page_search():
    assert find_last_page(lambda p: "[1]" if p <= 2 else "[]") == 2
    assert find_last_page(lambda p: "[1]" if p <= 37 else "[]") == 37
    assert find_last_page(lambda p: "[]") == 0


def test_paged_source_and_record_loader(spark, scratch):
    pages = read_paged_json(spark, make_fetch(PAGES), pages_per_task=1)
    got = sorted((r.page, json.loads(r.record)["vendor_name"]) for r in pages.collect())
    assert got == [(1, "KRT"), (1, "VXA"), (2, "VXA"), (2, "Ünïcode")]
    landed = read_paged_json(spark, make_fetch(PAGES), pages_per_task=1, landing_path=os.path.join(scratch, "pages"))
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, pages.collect()))
    table = load_json_records(pages, os.path.join(scratch, "rides"))
    assert table.columns == ["vendor_name", "trip_pickup_date_time", "trip_dropoff_date_time", "fare_amt", "note"]
    types = dict(table.dtypes)
    assert types["trip_pickup_date_time"] == "timestamp_ntz" and types["fare_amt"] == "double"
    assert sorted(r.fare_amt for r in table.collect()) == [3.0, 6.0, 7.5, 7.5]


def test_snake_case():
    assert snake_case("Trip_Pickup_DateTime") == "trip_pickup_date_time"
    assert snake_case("Start_Lon") == "start_lon"
    assert snake_case("vendor_name") == "vendor_name"


def test_stray_pickup_lands_once_in_its_own_date(spark, scratch):
    stray = GOOD.replace("2020-01-01 02:27:27", "2008-12-31 23:59:59", 1)
    path = write_lines(os.path.join(scratch, "green_tripdata_2019-10.csv"), [HEADER, stray, QUOTED])
    target, quarantine = os.path.join(scratch, "target"), os.path.join(scratch, "quarantine")
    for _ in range(2):
        out = loading.load_month_warehouse(spark, "green", path, target, quarantine)
    assert out.count() == 2
    assert len(glob.glob(f"{target}/load=*/pickup_date=2008-12-31")) == 1
    assert out.filter(F.col("pickup_date") == F.lit(dt.date(2008, 12, 31))).count() == 1

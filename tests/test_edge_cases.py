"""Hand-built rows for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.codes import id_to_int, payment_description, surrogate_key
from farebox.functions.durations import minutes_crossed, whole_hours
from farebox.operators import loading, quality
from farebox.plans import analytics, build, core, marts, staging
from farebox.sources.schemas import GREEN, YELLOW

TS = dt.datetime


def trips(spark, service, rows):
    """Raw trips of ``service`` from dicts; unnamed columns are NULL."""
    svc = GREEN if service == "green" else YELLOW
    schema = T.StructType(list(svc.schema().fields) + [T.StructField("source_file", T.StringType())])
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


ZONES = [
    (1, "Alpha", "Harbor", "Boro Zone"),
    (2, "Alpha", "Harbor", "Yellow Zone"),
    (3, "Beta", "Hill", "Airports"),
    (264, "Unknown", "N/A", "N/A"),
    (265, "Unknown", "NA", "N/A"),
]


@pytest.fixture()
def zones(spark):
    return spark.createDataFrame(ZONES, "locationid bigint, borough string, zone string, service_zone string")


def test_integer_ids_from_text(spark):
    df = spark.createDataFrame([("7",), (" 7 ",), ("1.0",), ("x",), ("",), (None,), ("-3",), ("99999999999999999999",)], "v string")
    got = [r[0] for r in df.select(id_to_int("v")).collect()]
    assert got == [7, 7, None, None, None, None, -3, None]


def test_payment_descriptions(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (6,), (0,), (9,), (None,)], "p bigint")
    got = [r[0] for r in df.select(payment_description("p")).collect()]
    assert got == ["Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip", "EMPTY", "EMPTY", "EMPTY"]


def test_surrogate_key_marks_nulls(spark):
    df = spark.createDataFrame([("2", TS(2019, 1, 1, 0, 0, 5)), (None, TS(2019, 1, 1, 0, 0, 5))], "v string, t timestamp_ntz")
    keys = [r[0] for r in df.select(surrogate_key(df.schema, "v", "t")).collect()]
    import hashlib

    assert keys[0] == hashlib.md5(b"2-2019-01-01 00:00:05").hexdigest()
    assert keys[1] == hashlib.md5(b"_dbt_utils_surrogate_key_null_-2019-01-01 00:00:05").hexdigest()


def test_minutes_crossed_counts_boundaries(spark):
    df = spark.createDataFrame([(TS(2021, 6, 1, 0, 0, 59), TS(2021, 6, 1, 0, 1, 1)), (TS(2021, 6, 1, 0, 5), TS(2021, 6, 1, 0, 3, 30))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(minutes_crossed("a", "b")).collect()] == [1, -2]


def test_whole_hours_truncate_toward_zero(spark):
    df = spark.createDataFrame([(TS(2024, 1, 1), TS(2024, 1, 1, 0, 59)), (TS(2024, 1, 1), TS(2024, 1, 2, 18, 59))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_hours("a", "b")).collect()] == [0, 42]


def test_dedup_keeps_earliest_dropoff_and_types_values(spark):
    pickup = TS(2019, 10, 1, 8, 0, 0)
    raw = trips(
        spark,
        "green",
        [
            {"VendorID": "2", "lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": TS(2019, 10, 1, 8, 30), "PULocationID": "1", "DOLocationID": "3", "fare_amount": 9.0},
            {"VendorID": "2", "lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": TS(2019, 10, 1, 8, 10), "PULocationID": "3", "DOLocationID": "1", "fare_amount": 5.0, "trip_type": "2"},
            {"VendorID": None, "lpep_pickup_datetime": pickup, "PULocationID": "1"},
            {"VendorID": "2.0", "lpep_pickup_datetime": pickup, "PULocationID": "12.0", "payment_type": 9},
        ],
    )
    rows = {r["vendorid"]: r for r in staging.stage_green(raw).collect()}
    assert len(rows) == 2
    kept = rows[2]
    assert kept["dropoff_datetime"] == TS(2019, 10, 1, 8, 10)
    assert kept["fare_amount"] == Decimal("5.00") and kept["trip_type"] == 2
    assert kept["payment_type"] == 0 and kept["payment_type_description"] == "EMPTY"
    odd = rows[None]
    assert odd["pickup_locationid"] is None and odd["payment_type"] == 9


def test_row_limit_is_optional(spark):
    raw = trips(spark, "yellow", [{"VendorID": "1", "tpep_pickup_datetime": TS(2020, 1, 1, 0, 0, i)} for i in range(50)])
    assert staging.stage_yellow(raw).count() == 50
    assert staging.stage_yellow(raw, limit=20).count() == 20


def test_fact_keeps_both_services_and_drops_unknown_zones(spark, zones):
    pickup = TS(2020, 2, 1, 9, 0, 0)
    base = {"VendorID": "1", "tpep_pickup_datetime": pickup, "lpep_pickup_datetime": pickup, "PULocationID": "1", "DOLocationID": "3", "total_amount": 10.0}
    green = trips(spark, "green", [base, {**base, "lpep_pickup_datetime": TS(2020, 2, 1, 9, 0, 1), "DOLocationID": "264"}])
    yellow = trips(spark, "yellow", [base, {**base, "tpep_pickup_datetime": TS(2020, 2, 1, 9, 0, 2), "PULocationID": "999"}, {**base, "tpep_pickup_datetime": TS(2020, 2, 1, 9, 0, 3), "PULocationID": None}])
    fact = core.fact_trips(staging.stage_green(green), staging.stage_yellow(yellow), core.dim_zones(zones)).collect()
    assert sorted(r["service_type"] for r in fact) == ["Green", "Yellow"]
    assert len({r["tripid"] for r in fact}) == 1
    assert {r["pickup_zone"] for r in fact} == {"Harbor"}


def test_dim_zones_renames_boro_and_keeps_na(spark, zones):
    got = {r["locationid"]: r for r in core.dim_zones(zones).collect()}
    assert got[1]["service_zone"] == "Green Zone"
    assert got[265]["zone"] == "NA" and got[265]["service_zone"] == "N/A"


def test_percentiles_interpolate(spark):
    fact = spark.createDataFrame(
        [("Green", TS(2020, 4, 1, 1, 0, i), Decimal(i), Decimal("1.00"), "Cash") for i in range(1, 11)],
        "service_type string, pickup_datetime timestamp_ntz, fare_amount decimal(18,2), trip_distance decimal(18,2), payment_type_description string",
    )
    r = marts.monthly_fare_percentiles(fact).collect()[0]
    assert r["pct90"] == pytest.approx(9.1) and r["pct95"] == pytest.approx(9.55) and r["pct97"] == pytest.approx(9.73)


def test_p90_takes_largest_over_ids_sharing_a_name(spark):
    start = TS(2019, 11, 1, 0, 0, 0)
    rows = [(1, "Harbor", 3, "Hill", start, start + dt.timedelta(seconds=s)) for s in (10, 20)]
    rows.append((2, "Harbor", 3, "Hill", start, start + dt.timedelta(seconds=100)))
    dim = spark.createDataFrame(rows, "pickup_locationid bigint, pickup_zone string, dropoff_locationid bigint, dropoff_zone string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    dim = dim.withColumn("year", F.year("pickup_datetime")).withColumn("month", F.month("pickup_datetime"))
    assert marts.fhv_traveltime_p90(dim).collect()[0]["pct90"] == 100.0


def _revenue_fact(spark, rows):
    return spark.createDataFrame(
        [("Green", TS(y, m, 1), Decimal(v)) for y, m, v in rows],
        "service_type string, pickup_datetime timestamp_ntz, total_amount decimal(18,2)",
    )


def test_growth_uses_the_calendar_previous_year(spark):
    fact = _revenue_fact(spark, [(2019, 1, "26438276.59"), (2020, 1, "11526108.62"), (2018, 4, "5.00"), (2020, 4, "7.00"), (2021, 7, "0.00"), (2022, 7, "3.00")])
    got = {(r["year"], r["quarter"]): r for r in marts.quarterly_revenue(fact).collect()}
    assert got[(2020, 1)]["yoy_growth"] == pytest.approx(-56.403706646, abs=1e-9)
    assert got[(2020, 1)]["yoy_growth_fixed"] == pytest.approx(11526108.62 / 26438276.59)
    assert got[(2020, 2)]["yoy_growth"] is None  # 2019 is missing
    assert got[(2022, 3)]["yoy_growth"] is None  # zero base


def test_distance_buckets_edges(spark):
    day = TS(2019, 10, 5, 12)
    rows = [{"lpep_pickup_datetime": day, "lpep_dropoff_datetime": day, "trip_distance": d} for d in (1.0, 3.0, 7.0, 10.0, 10.01, None, -1.0)]
    rows.append({"lpep_pickup_datetime": day, "lpep_dropoff_datetime": None, "trip_distance": 2.0})
    r = analytics.distance_buckets(trips(spark, "green", rows)).collect()[0]
    assert tuple(r) == (2, 1, 1, 1, 1)


def test_vendor_range_excludes_most_of_the_end_day(spark):
    rows = [
        {"VendorID": "1", "tpep_pickup_datetime": TS(2024, 3, 15), "tpep_dropoff_datetime": TS(2024, 3, 15, 0, 0, 0)},
        {"VendorID": "2", "tpep_pickup_datetime": TS(2024, 3, 15), "tpep_dropoff_datetime": TS(2024, 3, 15, 10, 0, 0)},
        {"VendorID": None, "tpep_pickup_datetime": TS(2024, 3, 1), "tpep_dropoff_datetime": TS(2024, 3, 1, 0, 0, 0)},
    ]
    got = {r[0] for r in analytics.vendors_in_range(trips(spark, "yellow", rows)).collect()}
    assert got == {"1", None}


def test_longest_trip_ties_go_to_earliest_pickup(spark):
    rows = [
        {"lpep_pickup_datetime": TS(2019, 10, 3), "trip_distance": 5.0},
        {"lpep_pickup_datetime": TS(2019, 10, 1), "trip_distance": 5.0},
        {"lpep_pickup_datetime": TS(2019, 10, 2), "trip_distance": None},
    ]
    r = analytics.longest_trip(trips(spark, "green", rows).repartition(3)).collect()[0]
    assert r["pickup_date"] == dt.date(2019, 10, 1) and r["trip_distance"] == 5.0


def test_zone_groups_join_repeated_names_and_unmatched(spark, zones):
    rows = [{"lpep_pickup_datetime": TS(2019, 10, 18, h), "PULocationID": pu, "total_amount": 10.0} for h, pu in ((1, "1"), (2, "2"), (3, "12.0"), (4, None), (5, "3"))]
    got = {r["zone"]: r["total_amount"] for r in analytics.top_pickup_zones(trips(spark, "green", rows), zones, "2019-10-18", 15.0).collect()}
    assert got == {"Harbor": 20.0, None: 20.0}


def test_least_frequent_zone(spark, zones):
    rows = [{"tpep_pickup_datetime": TS(2020, 1, 1, 0, 0, i), "PULocationID": pu} for i, pu in enumerate(["1", "2", "3", "3", "3"])]
    r = analytics.least_frequent_pickup_zone(trips(spark, "yellow", rows), zones).collect()[0]
    assert (r["zone"], r["pickups"]) == ("Harbor", 2)


def test_nth_slowest_route_ranks_nulls_last(spark):
    p90 = spark.createDataFrame(
        [(2019, 11, "Harbor", "Hill", 50.0), (2019, 11, "Harbor", "Dock", None), (2019, 11, "Harbor", "Bay", 70.0), (2019, 11, "Hill", "Bay", 1.0)],
        "year int, month int, pickup_zone string, dropoff_zone string, pct90 double",
    )
    got = analytics.nth_slowest_route(p90, 2019, 11, ["Harbor", "Hill"], 2).collect()
    assert [(r["pickup_zone"], r["dropoff_zone"], r["rn"]) for r in got] == [("Harbor", "Hill", 2)]


def test_quality_checks_and_gate(spark, zones):
    df = spark.createDataFrame([("a", 1, 0), ("a", 1, 9), ("b", None, None), (None, 999, 2)], "k string, loc bigint, pay bigint")
    assert {(r[0], r[1]) for r in quality.check_unique(df, "k").collect()} == {("a", 2)}
    assert quality.check_not_null(df, "loc").collect()[0][0] == 1
    assert {(r[0], r[1]) for r in quality.check_relationship(df, "loc", zones, "locationid").collect()} == {("999", 1)}
    assert {(r[0], r[1]) for r in quality.check_accepted_values(df, "pay", [1, 2, 3, 4, 5, 6]).collect()} == {("0", 1), ("9", 1)}
    report = quality.quality_report(
        [
            quality.Check("uniq", "check_unique", df, ("k",), "warn"),
            quality.Check("rel", "check_relationship", df, ("loc", zones, "locationid"), "error"),
            quality.Check("nn", "check_not_null", df, ("pay",), "warn"),
        ]
    )
    got = {r["check_name"]: (r["failures"], r["status"]) for r in report.collect()}
    assert got == {"uniq": (1, "warn"), "rel": (1, "error"), "nn": (1, "warn")}
    with pytest.raises(quality.QualityGateError):
        quality.require_no_errors(report)


def test_downstream_models_of_a_failed_staging_test():
    assert build.downstream_of({"stage_green"}) == {"fact_trips", "quarterly_revenue", "monthly_fare_percentiles"}
    assert build.downstream_of({"stage_fhv"}) == {"dim_fhv_trips", "fhv_traveltime_p90"}


def test_fingerprints_canonical_text_and_separator(spark):
    base = {"VendorID": "1", "tpep_pickup_datetime": TS(2020, 1, 1), "tpep_dropoff_datetime": TS(2020, 1, 1, 0, 10), "trip_distance": 1.0}
    rows = [
        {**base, "PULocationID": "1", "DOLocationID": "23", "fare_amount": 5.0},
        {**base, "PULocationID": "12", "DOLocationID": "3", "fare_amount": 5.0},
        {**base, "PULocationID": "1", "DOLocationID": "23", "fare_amount": 6.0},
        {**base, "PULocationID": "1", "DOLocationID": "23", "fare_amount": -0.0, "trip_distance": -0.0},
    ]
    df = trips(spark, "yellow", rows)
    full = [r["unique_row_id"] for r in loading.fingerprint_full(df).collect()]
    route = [r["unique_row_id"] for r in loading.fingerprint_route(df).collect()]
    assert full[0] == full[1] and full[0] != full[2]
    assert route[0] == route[2] and len(route[0]) == 16
    sep = [r["unique_row_id"] for r in loading.fingerprint_full(df, separator="|").collect()]
    assert sep[0] != sep[1]
    import hashlib

    text = "12020-01-01 00:00:002020-01-01 00:10:001230.000.00"
    assert full[3] == hashlib.md5(text.encode()).hexdigest()


def test_merge_inserts_only_new_keys(spark, scratch):
    schema = "unique_row_id string, v int"
    spark.createDataFrame([("a", 1), ("b", 2)], schema).write.parquet(f"{scratch}/t")
    batch = spark.createDataFrame([("a", 9), ("c", 3), ("c", 4), (None, 5)], schema)
    loading.merge_insert_only(spark, batch, f"{scratch}/t")
    out = loading.merge_insert_only(spark, batch, f"{scratch}/t")
    rows = sorted((r[0] or "", r[1]) for r in out.collect())
    assert rows == [("", 5), ("", 5), ("a", 1), ("b", 2), ("c", 3), ("c", 4)]


def test_first_file_rows_keep_only_the_earliest_file(spark):
    batch = spark.createDataFrame(
        [("k1", "m-01", 1), ("k1", "m-02", 2), ("k1", "m-02", 3), ("k2", "m-02", 4), ("k2", "m-02", 5), (None, "m-03", 6)],
        "unique_row_id string, filename string, v int",
    )
    got = sorted(r["v"] for r in loading.first_file_rows(batch).collect())
    assert got == [1, 4, 5, 6]


def test_ids_are_trimmed_of_all_white_space(spark):
    df = spark.createDataFrame([("\t7\n",), (" 8 ",), ("\r\x0b9",), ("1 2",)], "v string")
    assert [r[0] for r in df.select(id_to_int("v")).collect()] == [7, 8, 9, None]


def test_largest_tip_names_its_dropoff_zone(spark):
    zones = spark.createDataFrame([(7, "Queens", "Astoria", "Boro Zone"), (9, "Queens", "Corona", "Boro Zone")], "locationid long, borough string, zone string, service_zone string")
    day = TS(2019, 10, 3, 12)
    rows = [("7", "7", day, 5.0), ("7", "9", day, 8.5), ("9", "7", day, 90.0), ("7", "9", TS(2019, 11, 1), 70.0)]
    green = trips(spark, "green", [{"PULocationID": p, "DOLocationID": d, "lpep_pickup_datetime": t, "tip_amount": tip} for p, d, t, tip in rows])
    found = analytics.largest_tip(green, zones, "Astoria", "2019-10").collect()
    assert [tuple(r) for r in found] == [("Astoria", 8.5, "Corona")]


def test_zones_that_share_a_name_earn_apart(spark):
    rows = [(1, "Corona", "Green", 10), (2, "Corona", "Yellow", 20), (2, "Corona", "Green", 10)]
    fact = spark.createDataFrame(
        [(z, name, s, TS(2020, 1, 5), Decimal(a)) for z, name, s, a in rows],
        "pickup_locationid long, pickup_zone string, service_type string, pickup_datetime timestamp_ntz, total_amount decimal(18,2)",
    )
    found = {r.zone_id: (r.trips, r.revenue, r.green_revenue, r.yellow_revenue, r.share_of_month) for r in analytics.monthly_zone_revenue(fact).collect()}
    assert found == {1: (1, 10, 10, 0, 0.25), 2: (2, 30, 10, 20, 0.75)}

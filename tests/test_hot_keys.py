"""One key, date or file holding a third of all rows: results stay whole and work is split."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators import loading, quality
from farebox.plans import staging
from farebox.sources.schemas import YELLOW

TS = dt.datetime
HOT_PICKUP = TS(2020, 1, 15, 8, 0, 0)


def yellow(spark, n=900):
    """n trips; every third shares one vendor and pickup second (the hot key)."""
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        pickup = HOT_PICKUP if hot else TS(2020, 1, 1) + dt.timedelta(minutes=i)
        rows.append(("2", pickup, pickup + dt.timedelta(minutes=10 + i), str(i % 200 + 1), str(i % 50 + 1), float(i)))
    schema = "VendorID string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID string, DOLocationID string, fare_amount double"
    df = spark.createDataFrame(rows, schema)
    for f in YELLOW.schema().fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df.select(*YELLOW.column_names, F.lit("yellow_tripdata_2020-01.parquet").alias("source_file")).repartition(8)


def test_dedup_of_a_hot_key_keeps_one_exact_survivor(spark):
    staged = staging.stage_yellow(yellow(spark)).collect()
    assert len(staged) == 600 + 1
    hot = [r for r in staged if r.pickup_datetime == HOT_PICKUP]
    assert len(hot) == 1 and hot[0].dropoff_datetime == HOT_PICKUP + dt.timedelta(minutes=10)


def test_hot_key_copies_all_load_once(spark, scratch):
    batch = loading.fingerprint_full(yellow(spark)).withColumn("filename", F.lit("m-01"))
    copies = batch.filter(F.col("tpep_pickup_datetime") == HOT_PICKUP).withColumn("filename", F.lit("m-02"))
    both = batch.unionByName(copies)
    kept = loading.first_file_rows(both)
    assert kept.count() == 900
    assert kept.filter(F.col("filename") == "m-02").count() == 0
    target = os.path.join(scratch, "t")
    loading.ensure_parquet_table(spark, target, kept.schema)
    loading.merge_insert_only(spark, kept, target)
    assert loading.merge_insert_only(spark, kept, target).count() == 900


def test_checks_count_a_hot_value(spark):
    df = yellow(spark)
    got = {r.unique_field: r.n_records for r in quality.check_unique(df, "tpep_pickup_datetime").collect()}
    assert got == {"2020-01-15 08:00:00": 300}


def test_hot_key_in_a_schema_with_decimals(spark):
    df = yellow(spark).withColumn("fare_amount", F.col("fare_amount").cast(T.DecimalType(18, 2)))
    staged = staging.stage_yellow(df)
    assert staged.filter(F.col("pickup_datetime") == HOT_PICKUP).count() == 1

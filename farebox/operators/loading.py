"""Idempotent, insert-only loading of monthly trip files.

A load fingerprints every row (an MD5 of canonical text of chosen fields),
tags it with its file name, and appends only rows whose fingerprint the
target does not hold yet; nothing is ever updated or deleted, so loading a
file again adds nothing. Copies inside one file all go in, because the
batch is compared with the target only.

Backfill loads a range of monthly files in one job: per fingerprint only
the earliest file's rows survive (``min(filename)`` per key, a
pre-aggregated group-by joined back), which equals loading the files one
by one in month order.

Loaded tables hold each load in a folder of its own (``farebox.operators.loads``),
so a load that is stopped leaves the table as it was and can be run again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.codes import hash_text
from farebox.operators.loads import add_load, finished_loads, read_loads
from farebox.operators.writes import ensure_table
from farebox.session import run_folder
from farebox.sources import csv_files, tables
from farebox.sources.schemas import GREEN, YELLOW

KEY = "unique_row_id"
PICKUP_DATE = "pickup_date"

# What the columns of a loaded trip table hold.
COLUMN_COMMENTS = {
    "unique_row_id": "Fingerprint of vendor, pickup and dropoff times and zones",
    "filename": "Monthly file the row was loaded from",
    "VendorID": "Provider code: 1 and 2 are the two meter vendors",
    "lpep_pickup_datetime": "Meter engaged",
    "lpep_dropoff_datetime": "Meter disengaged",
    "tpep_pickup_datetime": "Meter engaged",
    "tpep_dropoff_datetime": "Meter disengaged",
    "store_and_fwd_flag": "Y when the trip was stored before being sent",
    "RatecodeID": "Final rate code",
    "PULocationID": "Pickup zone",
    "DOLocationID": "Dropoff zone",
    "passenger_count": "Passengers, as entered by the driver",
    "trip_distance": "Miles on the meter",
    "fare_amount": "Time-and-distance fare",
    "extra": "Surcharges such as rush hour and overnight",
    "mta_tax": "Metered-rate tax",
    "tip_amount": "Card tips; cash tips are not recorded",
    "tolls_amount": "Tolls paid",
    "ehail_fee": "Fee for trips hailed electronically",
    "improvement_surcharge": "Improvement surcharge",
    "total_amount": "Total charged, cash tips excluded",
    "payment_type": "How the passenger paid",
    "trip_type": "1 for street hails, 2 for dispatched trips",
    "congestion_surcharge": "Congestion surcharge",
    "pickup_date": "Calendar date of pickup; the partition column",
}


def trip_fields(df: DataFrame, with_fare: bool) -> list[str]:
    """Fingerprinted fields of a green or yellow trip frame, in hashing order."""
    svc = YELLOW if YELLOW.pickup in df.columns else GREEN
    fields = ["VendorID", svc.pickup, svc.dropoff, "PULocationID", "DOLocationID"]
    if with_fare:
        fields += ["trip_distance", "fare_amount"]
    return fields


def fingerprint_full(df: DataFrame, separator: str = "") -> DataFrame:
    """Add ``unique_row_id``: hex MD5 of vendor, times, zones, distance and fare.

    Fields are canonical text (timestamps ``yyyy-MM-dd HH:mm:ss``, numbers
    with two decimals, NULL as ''), joined by ``separator``.
    """
    text = hash_text(df.schema, trip_fields(df, True), separator)
    return df.withColumn(KEY, F.md5(text))


def fingerprint_route(df: DataFrame, separator: str = "") -> DataFrame:
    """Add ``unique_row_id``: the 16-byte MD5 of vendor, times and zone IDs."""
    text = hash_text(df.schema, trip_fields(df, False), separator)
    return df.withColumn(KEY, F.unhex(F.md5(text)))


def tag_source_file(df: DataFrame, column: str = "filename") -> DataFrame:
    """Add the base name of the file each row was read from.

    Must be applied directly to a file scan, where ``_metadata`` exists.
    """
    return df.withColumn(column, F.col("_metadata.file_name"))


def ensure_parquet_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None) -> DataFrame:
    """Create an empty Parquet table at ``path`` unless one exists; return it.

    The table is read with its declared schema, so an empty (or empty
    partitioned) table reads as zero rows instead of failing inference.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    writer = spark.createDataFrame([], schema).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path)


def new_rows(batch: DataFrame, target: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target`` (NULL keys never match).

    Only the target's key column is read. Copies inside the batch are all
    kept. Adaptive execution splits a skewed key partition of the anti-join.
    """
    return batch.join(target.select(key), key, "left_anti")


def merge_insert_only(
    spark: SparkSession, batch: DataFrame, target_path: str, key: str = KEY, partition_by: list[str] | None = None
) -> DataFrame:
    """Append to the Parquet table at ``target_path`` the batch rows it lacks; return the table.

    The target has the batch's columns; it is read with the batch's schema,
    so an empty target works too.
    """
    target = spark.read.schema(batch.schema).parquet(target_path)
    writer = new_rows(batch, target, key).select(*batch.columns).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target_path)
    return spark.read.schema(batch.schema).parquet(target_path)


def loaded_schema(service: str, key_type: T.DataType = T.StringType(), amount_type: T.DataType = T.DoubleType()) -> T.StructType:
    """Schema of a loaded trip table: key, file name, then the file's columns."""
    svc = GREEN if service == "green" else YELLOW
    fields = [T.StructField(KEY, key_type), T.StructField("filename", T.StringType())]
    return T.StructType(fields + list(svc.schema(amount_type).fields))


def warehouse_schema(service: str) -> T.StructType:
    """Schema of a warehouse table, each column with its description; the last is the partition column."""
    fields = loaded_schema(service, T.BinaryType(), T.DecimalType(18, 2)).add(PICKUP_DATE, T.DateType()).fields
    return T.StructType([T.StructField(f.name, f.dataType, True, {"comment": COLUMN_COMMENTS[f.name]}) for f in fields])


def ensure_loads(spark: SparkSession, target_path: str, schema: T.StructType, partition_by: list[str] | None = None) -> None:
    """Create an empty table of loads at ``target_path`` unless it holds one."""
    if not finished_loads(spark, target_path):
        add_load(spark.createDataFrame([], schema), target_path, partition_by or [], "created")


def load_new_rows(spark: SparkSession, batch: DataFrame, target_path: str, partition_by: str | None = None) -> DataFrame:
    """Add to the table of loads, all at once, the batch rows whose key it lacks; return the table.

    ``partition_by`` must follow from the key: only the batch's own values of it
    are looked up in the table.
    """
    target = read_loads(spark, target_path, batch.schema)
    if partition_by:
        # At most a row for each calendar date.
        values = [row[0] for row in batch.select(partition_by).distinct().collect()]
        target = target.where(F.col(partition_by).isin([v for v in values if v is not None]) | F.col(partition_by).isNull())
    add_load(new_rows(batch, target).select(*batch.columns), target_path, [partition_by] if partition_by else [])
    return read_loads(spark, target_path, batch.schema)


def load_month(
    spark: SparkSession,
    service: str,
    file_path: str,
    target_path: str,
    staging_path: str,
) -> DataFrame:
    """Load one monthly CSV idempotently; return the target table.

    1. create the target if absent;
    2. empty the staging table and refill it with the file, read with the
       declared types - a malformed line fails here, before the target is
       touched;
    3. fingerprint and tag the staged rows;
    4. add those whose fingerprint the target lacks, all at once.

    Rerunning after a stop starts from the target as it was before.
    """
    svc = GREEN if service == "green" else YELLOW
    ensure_loads(spark, target_path, loaded_schema(service))
    staged = reload_staging(csv_files.read_csv_strict(spark, file_path, svc.schema()), staging_path)
    name = os.path.basename(file_path.rstrip("/"))
    batch = fingerprint_full(staged).withColumn("filename", F.lit(name))
    return load_new_rows(spark, batch.select(*loaded_schema(service).names), target_path)


def reload_staging(rows: DataFrame, staging_path: str) -> DataFrame:
    """Empty the staging table and refill it with ``rows`` (overwrite)."""
    rows.write.mode("overwrite").parquet(staging_path)
    return rows.sparkSession.read.parquet(staging_path)


def first_file_rows(batch: DataFrame, key: str = KEY, file_col: str = "filename") -> DataFrame:
    """Rows of each key that come from the earliest file holding the key.

    File names sort in month order. ``min(file)`` per key is a partial
    aggregation (a hot key shrinks to one row per task before the shuffle);
    joining it back keeps all copies from that file. NULL keys never match
    one another, so every NULL-key row is kept.
    """
    first = batch.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(file_col).alias("_first_file"))
    keyed = batch.join(first, key, "left")
    keep = F.col(key).isNull() | (F.col(file_col) == F.col("_first_file"))
    return keyed.filter(keep).drop("_first_file").select(*batch.columns)


def backfill(spark: SparkSession, service: str, file_paths: list[str], target_path: str) -> DataFrame:
    """Load several monthly CSV files as if loaded one by one in month order.

    One scan reads all files with a declared-type strict read into a working
    table; rows are fingerprinted and tagged with their file, only each key's
    earliest file survives, and keys the target already holds are left out. All
    appear in the target at once, so running the range again, or after a stop,
    gives the same table.
    """
    svc = GREEN if service == "green" else YELLOW
    ensure_loads(spark, target_path, loaded_schema(service))
    rows = csv_files.read_csv_strict(spark, file_paths, svc.schema(), file_column="filename")
    staged = reload_staging(fingerprint_full(rows).select(*loaded_schema(service).names), run_folder(spark, "backfill"))
    return load_new_rows(spark, first_file_rows(staged), target_path)


def load_month_warehouse(
    spark: SparkSession,
    service: str,
    file_path: str,
    target_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Warehouse variant of the monthly load; return the target table.

    The file is read leniently with its declared positional columns and
    amounts as decimals to cents: surplus trailing fields are ignored, other
    bad lines go to the quarantine with file name, line number, text and
    reason (one partition per file, replaced when the file is loaded
    again). Rows get the 16-byte route fingerprint and their file name, and
    are merged insert-only into a target partitioned by pickup date,
    created if absent with a description of each column.
    """
    schema = csv_files.declared_csv_schema(service, T.DecimalType(18, 2))
    # The file is parsed once, into a working table.
    fields = reload_staging(csv_files.read_fields(spark, file_path, schema), run_folder(spark, "load"))
    quarantine(csv_files.number_rejected(spark, file_path, fields, schema), quarantine_path)
    return load_warehouse(spark, service, fields, target_path)


def quarantine(rejected: DataFrame, path: str) -> None:
    """Replace the rejected lines of each file that ``rejected`` holds."""
    rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(path)


def load_warehouse(spark: SparkSession, service: str, fields: DataFrame, target_path: str) -> DataFrame:
    """Merge parsed lines of one or several files, with their ``file_name`` and ``_fault``, into the target.

    The result equals loading the files one by one in month order.
    """
    svc, schema = GREEN if service == "green" else YELLOW, warehouse_schema(service)
    ensure_loads(spark, target_path, schema, [PICKUP_DATE])
    rows = fingerprint_route(fields.where(csv_files.is_kept()))
    batch = rows.withColumns({"filename": F.col("file_name"), PICKUP_DATE: F.to_date(svc.pickup)}).select(*schema.names)
    load_new_rows(spark, first_file_rows(batch), target_path, PICKUP_DATE)
    return read_loads(spark, target_path, schema)


# ------------------------------------------------ jobs over a folder of tables


def fingerprint_full_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprint_full(tables.trips(spark, tables_dir, "yellow"))


def ensure_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the yellow load's target, created for the yellow trips' own columns.

    The trips are then loaded, and the table is ensured again, which keeps it
    and its rows.
    """
    trips = tables.trips(spark, tables_dir, "yellow")
    declared = warehouse_schema("yellow")
    names = [KEY, "filename", *(c for c in trips.columns if c != "source_file"), PICKUP_DATE]
    schema = T.StructType([declared[name] for name in names])
    name, location = "yellow_tripdata_target", run_folder(spark, "yellow-target")
    ensure_table(spark, name, schema, PICKUP_DATE, COLUMN_COMMENTS, location)
    if spark.table(name).isEmpty():
        rows = fingerprint_route(trips).withColumns({"filename": F.col("source_file"), PICKUP_DATE: F.to_date(YELLOW.pickup)})
        rows.select(*(F.col(f.name).cast(f.dataType) for f in schema.fields)).write.insertInto(name)
    return ensure_table(spark, name, schema, PICKUP_DATE, COLUMN_COMMENTS, location)


def fingerprint_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprint_route(tables.trips(spark, tables_dir, "yellow"))


def _hash_sql(fields: list[str]) -> str:
    parts = []
    for f in fields:
        if f.endswith("_datetime"):
            parts.append(f"coalesce(strftime({f}, '%Y-%m-%d %H:%M:%S'), '')")
        elif f in ("trip_distance", "fare_amount"):
            parts.append(f"coalesce(CAST(TRY_CAST({f} AS DECIMAL(38,2)) AS VARCHAR), '')")
        else:
            parts.append(f"coalesce({f}, '')")
    return " || ".join(parts)


_YELLOW_FIELDS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]

# Reference SQL (DuckDB) of the fingerprints over yellow trips.
FINGERPRINT_FULL_SQL = (
    f"SELECT *, md5({_hash_sql(_YELLOW_FIELDS + ['trip_distance', 'fare_amount'])}) AS unique_row_id FROM yellow_trips"
)
FINGERPRINT_ROUTE_SQL = f"SELECT *, unhex(md5({_hash_sql(_YELLOW_FIELDS)})) AS unique_row_id FROM yellow_trips"

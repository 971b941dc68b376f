"""Staging models: raw trips cleaned, typed and deduplicated.

Green and yellow trips share one body. Each keeps one row per vendor code
and pickup second (a deterministic survivor is chosen), gives the trip a
hashed key, types IDs and amounts, and describes the payment code. For-hire
trips are typed but never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.codes import TIMESTAMP_TEXT_FORMAT, id_to_int, payment_description
from farebox.sources import tables
from farebox.sources.schemas import AMOUNT, service as lookup_service

STAGED_COLUMNS = (
    "tripid",
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "payment_type_description",
)

FHV_STAGED_COLUMNS = (
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "sr_flag",
    "dispatching_base_num",
    "affiliated_base_number",
)


def _amount(name: str):
    return F.col(name).try_cast(AMOUNT).alias(name)


def stage_metered(raw: DataFrame, service: str, limit: int | None = None, per: str | None = None) -> DataFrame:
    """Stage raw green or yellow trips; ``per`` stages each value of that column by itself and keeps it.

    Rows without a vendor are dropped. Among rows sharing the vendor text and
    pickup time one survives: earliest dropoff, then smallest pickup and
    dropoff zone IDs, then the remaining raw columns in file order, NULLs
    last. ``row_number() = 1`` plans as a WindowGroupLimit, which already
    keeps one row per key on the map side, so a hot key is cut down before
    the shuffle.
    """
    svc = lookup_service(service)
    pickup, dropoff = svc.pickup, svc.dropoff
    rest = [c for c in raw.columns if c not in ("VendorID", pickup, dropoff)]
    ordered = (
        raw.filter(F.col("VendorID").isNotNull())
        .withColumn("_pu", id_to_int("PULocationID"))
        .withColumn("_do", id_to_int("DOLocationID"))
    )
    order = [F.col(dropoff).asc_nulls_last(), F.col("_pu").asc_nulls_last(), F.col("_do").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in rest]
    alone = [per] if per else []
    w = Window.partitionBy(*alone, "VendorID", pickup).orderBy(*order)
    survivors = ordered.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)

    if svc.name == "green":
        trip_type = id_to_int("trip_type")
        ehail = F.col("ehail_fee").try_cast(AMOUNT)
    else:
        trip_type = F.lit(1).cast("bigint")
        ehail = F.lit(0).cast(AMOUNT)

    staged = survivors.select(
        *alone,
        F.md5(F.concat(F.col("VendorID"), F.lit("-"), F.date_format(pickup, TIMESTAMP_TEXT_FORMAT))).alias("tripid"),
        id_to_int("VendorID").alias("vendorid"),
        id_to_int("RatecodeID").alias("ratecodeid"),
        F.col("_pu").alias("pickup_locationid"),
        F.col("_do").alias("dropoff_locationid"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        _amount("trip_distance"),
        trip_type.alias("trip_type"),
        _amount("fare_amount"),
        _amount("extra"),
        _amount("mta_tax"),
        _amount("tip_amount"),
        _amount("tolls_amount"),
        ehail.alias("ehail_fee"),
        _amount("improvement_surcharge"),
        _amount("total_amount"),
        F.coalesce(F.col("payment_type").cast("bigint"), F.lit(0).cast("bigint")).alias("payment_type"),
        payment_description("payment_type").alias("payment_type_description"),
    )
    return staged.limit(limit) if limit is not None else staged


def stage_green(raw: DataFrame, limit: int | None = None) -> DataFrame:
    """Staging model of green trips."""
    return stage_metered(raw, "green", limit)


def stage_yellow(raw: DataFrame, limit: int | None = None) -> DataFrame:
    """Staging model of yellow trips: trip type 1 and e-hail fee 0.00."""
    return stage_metered(raw, "yellow", limit)


def stage_fhv(raw: DataFrame, limit: int | None = None) -> DataFrame:
    """Staging model of for-hire trips: typed, rows without a base dropped."""
    staged = raw.filter(F.col("dispatching_base_num").isNotNull()).select(
        id_to_int("PUlocationID").alias("pickup_locationid"),
        id_to_int("DOlocationID").alias("dropoff_locationid"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("SR_Flag").cast("bigint").alias("sr_flag"),
        F.col("dispatching_base_num"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )
    return staged.limit(limit) if limit is not None else staged


def stage_green_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_green(tables.trips(spark, tables_dir, "green"))


def stage_yellow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_yellow(tables.trips(spark, tables_dir, "yellow"))


def stage_fhv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_fhv(tables.trips(spark, tables_dir, "fhv"))


# Reference SQL (DuckDB) of the staging models, over the raw tables.
_INT_SQL = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"

_STAGE_METERED_SQL = """
WITH src AS (
  SELECT *, {pu_int} AS pu_id, {do_int} AS do_id
  FROM {table} WHERE VendorID IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY {per}VendorID, {prefix}_pickup_datetime
    ORDER BY {prefix}_dropoff_datetime NULLS LAST, pu_id NULLS LAST, do_id NULLS LAST, {rest}
  ) AS rn
  FROM src
)
SELECT {per}
  md5(VendorID || '-' || strftime({prefix}_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS tripid,
  {vendor_int} AS vendorid,
  {rate_int} AS ratecodeid,
  pu_id AS pickup_locationid,
  do_id AS dropoff_locationid,
  {prefix}_pickup_datetime AS pickup_datetime,
  {prefix}_dropoff_datetime AS dropoff_datetime,
  store_and_fwd_flag,
  CAST(passenger_count AS BIGINT) AS passenger_count,
  TRY_CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance,
  {trip_type} AS trip_type,
  TRY_CAST(fare_amount AS DECIMAL(18,2)) AS fare_amount,
  TRY_CAST(extra AS DECIMAL(18,2)) AS extra,
  TRY_CAST(mta_tax AS DECIMAL(18,2)) AS mta_tax,
  TRY_CAST(tip_amount AS DECIMAL(18,2)) AS tip_amount,
  TRY_CAST(tolls_amount AS DECIMAL(18,2)) AS tolls_amount,
  {ehail} AS ehail_fee,
  TRY_CAST(improvement_surcharge AS DECIMAL(18,2)) AS improvement_surcharge,
  TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
  CAST(coalesce(payment_type, 0) AS BIGINT) AS payment_type,
  CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END
    AS payment_type_description
FROM ranked WHERE rn = 1
"""


def stage_metered_sql(svc_name: str, per: str | None = None) -> str:
    svc = lookup_service(svc_name)
    prefix = svc.pickup.split("_")[0]
    rest = [c for c in svc.column_names if c not in ("VendorID", svc.pickup, svc.dropoff)]
    rest.append("source_file")
    green = svc_name == "green"
    return _STAGE_METERED_SQL.format(
        table=f"{svc_name}_trips",
        per=f"{per}, " if per else "",
        prefix=prefix,
        pu_int=_INT_SQL.format(c="PULocationID"),
        do_int=_INT_SQL.format(c="DOLocationID"),
        vendor_int=_INT_SQL.format(c="VendorID"),
        rate_int=_INT_SQL.format(c="RatecodeID"),
        rest=", ".join(f"{c} NULLS LAST" for c in rest),
        trip_type=_INT_SQL.format(c="trip_type") if green else "CAST(1 AS BIGINT)",
        ehail="TRY_CAST(ehail_fee AS DECIMAL(18,2))" if green else "CAST(0 AS DECIMAL(18,2))",
    )


STAGE_GREEN_SQL = stage_metered_sql("green")
STAGE_YELLOW_SQL = stage_metered_sql("yellow")

STAGE_FHV_SQL = f"""
SELECT
  {_INT_SQL.format(c="PUlocationID")} AS pickup_locationid,
  {_INT_SQL.format(c="DOlocationID")} AS dropoff_locationid,
  pickup_datetime,
  dropOff_datetime AS dropoff_datetime,
  CAST(SR_Flag AS BIGINT) AS sr_flag,
  dispatching_base_num,
  Affiliated_base_number AS affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

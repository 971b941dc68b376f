"""Access to a folder of trip tables stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLES = (
    "taxi_zones",
    "yellow_trips",
    "green_trips",
    "fhv_trips",
    "trip_messages",
    "ride_pages",
    "trip_csv_lines",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one table of a trip-table folder."""
    return spark.read.parquet(table_path(folder, name))


def trips(spark: SparkSession, folder: str, service: str) -> DataFrame:
    """Raw trips of 'green', 'yellow' or 'fhv'."""
    return read_table(spark, folder, f"{service}_trips")


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_zones")

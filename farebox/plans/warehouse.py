"""Yellow warehouse tables: external, native, and date-partitioned + vendor-clustered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.writes import in_time_range, materialize, write_clustered
from farebox.plans.analytics import _day, _ntz
from farebox.sources.landing import external_parquet_table


def build_yellow_tables(
    spark: SparkSession,
    pattern: str,
    warehouse: str,
    partition_column: str = "tpep_pickup_datetime",
    cluster_columns: tuple[str, ...] = ("VendorID",),
) -> DataFrame:
    """External table over monthly Parquet files, a native copy, and a partitioned, clustered copy.

    Returns the partitioned copy: every row of the chosen files plus
    ``partition_date``, the date of ``partition_column``.
    """
    external = external_parquet_table(spark, "yellow_tripdata_external", pattern)
    native = materialize(external, "yellow_tripdata_native", f"{warehouse.rstrip('/')}/native")
    return write_clustered(native, partition_column, list(cluster_columns), f"{warehouse.rstrip('/')}/partitioned")


def vendors_in_range_pruned(table: DataFrame, start: str, end: str, partition_of: str) -> DataFrame:
    """Distinct vendors with ``start <= dropoff <= end`` (midnights) on a date-partitioned table.

    When the table is partitioned by the dropoff date, the same bounds are
    also applied to the partition column, so only partitions dated
    ``start``..``end`` are listed and read; the result is the same either way.
    """
    lo, hi = _day(start), _day(end)
    if partition_of == "tpep_dropoff_datetime":
        kept = in_time_range(table, partition_of, lo, hi)
    else:
        kept = table.filter(F.col("tpep_dropoff_datetime").between(_ntz(lo), _ntz(hi)))
    return kept.select("VendorID").distinct()

"""From raw monthly CSV lines to the trip fact table, in one job that can be run again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.loading import load_warehouse, quarantine, reload_staging
from farebox.plans import core, staging
from farebox.session import run_folder
from farebox.sources import csv_files, tables
from farebox.sources.schemas import SERVICES


def fact_from_csv_lines(spark: SparkSession, lines: DataFrame, zones: DataFrame, warehouse: str) -> DataFrame:
    """Load the files of both metered services, then stage them and write the trip fact.

    ``lines`` has file_name, line_no and line; a file's service is the first word
    of its name, and its fields are bound in that service's own header order.
    Below ``warehouse``, every service has a target table, to which each file adds
    the rows that no earlier one brought; the quarantine holds rejected lines, and
    ``fact_trips`` is the result. All of it can be run again after a stop, and
    files that were loaded before add nothing.
    """
    warehouse = warehouse.rstrip("/")
    staged = []
    for service, columns in SERVICES.items():
        schema = csv_files.declared_csv_schema(service, T.DecimalType(18, 2))
        own = lines.where(F.col("file_name").startswith(f"{service}_"))
        parsed = reload_staging(csv_files.parse_lines(own, schema), run_folder(spark, f"{service}-lines"))
        quarantine(csv_files.rejected_lines(parsed), f"{warehouse}/quarantine")
        loaded = load_warehouse(spark, service, parsed, f"{warehouse}/{service}_tripdata")
        raw = loaded.select(*columns.column_names, F.col("filename").alias("source_file"))
        staged.append(staging.stage_metered(raw, service))
    fact = core.fact_trips(*staged, core.dim_zones(zones))
    return reload_staging(fact, f"{warehouse}/fact_trips")


def fact_from_csv_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact of all lines of the raw CSV files, in a new warehouse."""
    lines = tables.read_table(spark, tables_dir, "trip_csv_lines")
    return fact_from_csv_lines(spark, lines, tables.zones(spark, tables_dir), run_folder(spark, "csv-fact"))


def _target_sql(service: str) -> str:
    """Reference SQL (DuckDB) for one service's loaded rows, named like its raw table."""
    schema = csv_files.declared_csv_schema(service)
    kinds = {T.StringType(): "VARCHAR", T.LongType(): "BIGINT", T.TimestampNTZType(): "TIMESTAMP", T.DoubleType(): "DECIMAL(18, 2)"}
    texts = [f"nullif(trim(f[{i + 1}], '\"'), '')" for i in range(len(schema.fields))]
    typed = [f"TRY_CAST({t} AS {kinds[f.dataType]}) AS {f.name}" for t, f in zip(texts, schema.fields)]
    bad = [f"({t} IS NOT NULL AND TRY_CAST({t} AS {kinds[f.dataType]}) IS NULL)" for t, f in zip(texts, schema.fields)]
    pickup, dropoff = SERVICES[service].pickup, SERVICES[service].dropoff
    return f"""{service}_trips AS (
      SELECT * EXCLUDE (route) FROM (
        SELECT {', '.join(typed)}, file_name AS source_file,
          concat(VendorID, strftime({pickup}, '%c'), '|', strftime({dropoff}, '%c'), '|', PULocationID, DOLocationID) AS route
        FROM (
          SELECT file_name, string_split(regexp_replace(line, '"([^",]*),([^",]*)"', '\\1;\\2', 'g'), ',') AS f FROM trip_csv_lines
          WHERE file_name LIKE '{service}_%' AND line_no > 1 AND trim(line) != ''
        ) WHERE len(f) >= {len(typed)} AND NOT ({' OR '.join(bad)})
      ) QUALIFY source_file = min(source_file) OVER (PARTITION BY route)
    )"""


FACT_FROM_CSV_FILES_SQL = f"WITH {_target_sql('green')}, {_target_sql('yellow')} {core.FACT_TRIPS_SQL.strip().replace('WITH g AS', ', g AS', 1)}"

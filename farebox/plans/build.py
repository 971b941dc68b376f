"""Build all trip models, test the staging models, and gate downstream writes.

Staging models are exposed as temporary views (they are cheap to recompute
and are read once or twice); dimension, fact and mart models are written as
Parquet tables and read back, so each mart reads the stored fact instead of
recomputing it. After the staging models the declared data tests run; a
failing test of severity 'error' skips every model downstream of the tested
model, while 'warn' only reports.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.quality import Check, count_failures
from farebox.plans import core, marts, staging
from farebox.sources import tables

# Declared tests of each metered staging model: (test name, kind, arguments
# after the table, severity). Zone IDs are checked against the zone lookup.
STAGING_TESTS = (
    ("unique_tripid", "check_unique", ("tripid",), "warn"),
    ("not_null_tripid", "check_not_null", ("tripid",), "warn"),
    ("relationships_pickup_locationid", "check_relationship", ("pickup_locationid", "zones"), "warn"),
    ("relationships_dropoff_locationid", "check_relationship", ("dropoff_locationid", "zones"), "warn"),
    ("accepted_values_payment_type", "check_accepted_values", ("payment_type", (1, 2, 3, 4, 5, 6)), "warn"),
)

# Severities that differ from the default above, per (model, test).
SEVERITY_OVERRIDES = {("stage_green", "relationships_dropoff_locationid"): "error"}

# Each model and the models it reads.
MODEL_DEPENDENCIES = {
    "stage_green": (),
    "stage_yellow": (),
    "stage_fhv": (),
    "dim_zones": (),
    "fact_trips": ("stage_green", "stage_yellow", "dim_zones"),
    "dim_fhv_trips": ("stage_fhv", "dim_zones"),
    "quarterly_revenue": ("fact_trips",),
    "monthly_fare_percentiles": ("fact_trips",),
    "fhv_traveltime_p90": ("dim_fhv_trips",),
}
STAGING_MODELS = ("stage_green", "stage_yellow", "stage_fhv")


def staging_checks(model: str, staged: DataFrame, zones: DataFrame) -> list[Check]:
    """The five declared tests of one metered staging model."""
    checks = []
    for test, kind, args, severity in STAGING_TESTS:
        if kind == "check_relationship":
            args = (args[0], zones, "locationid")
        checks.append(Check(test, kind, staged, args, SEVERITY_OVERRIDES.get((model, test), severity)))
    return checks


def staging_test_report(model: str, staged: DataFrame, zones: DataFrame) -> DataFrame:
    """The five declared tests of one staging model, computed in a single pass."""
    report = count_failures(staged, staging_checks(model, staged, zones))
    return report.select(F.lit(model).alias("model"), F.col("check_name").alias("test"), "failures", "status")


def test_staging_models(green_staged: DataFrame, yellow_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """The ten staging tests: model, test, failure count and status."""
    green = staging_test_report("stage_green", green_staged, zones)
    return green.unionByName(staging_test_report("stage_yellow", yellow_staged, zones))


def downstream_of(models: set[str], deps: Mapping[str, tuple[str, ...]] = MODEL_DEPENDENCIES) -> set[str]:
    """Every model that reads any of ``models``, directly or not."""
    out: set[str] = set()
    changed = True
    while changed:
        changed = False
        for model, parents in deps.items():
            if model not in out and any(p in models or p in out for p in parents):
                out.add(model)
                changed = True
    return out


BUILD_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def build_trip_models(
    spark: SparkSession,
    green_raw: DataFrame,
    yellow_raw: DataFrame,
    fhv_raw: DataFrame,
    zone_seed: DataFrame,
    warehouse: str,
    limit: int | None = None,
) -> DataFrame:
    """Build the nine models; return one row per model with status and row count.

    Tables are written under ``warehouse/<model>``; staging models become
    temporary views named after the model.
    """
    staged = {
        "stage_green": staging.stage_green(green_raw, limit),
        "stage_yellow": staging.stage_yellow(yellow_raw, limit),
        "stage_fhv": staging.stage_fhv(fhv_raw, limit),
    }
    for name, df in staged.items():
        df.persist(StorageLevel.MEMORY_AND_DISK)
        df.createOrReplaceTempView(name)
    views = {name: spark.table(name) for name in staged}

    results: dict[str, int | None] = {}
    try:
        for name in STAGING_MODELS:
            results[name] = views[name].count()

        zones_dim = core.dim_zones(zone_seed)
        report = test_staging_models(views["stage_green"], views["stage_yellow"], zones_dim).collect()
        failed_models = {r["model"] for r in report if r["status"] == "error"}
        skipped = downstream_of(failed_models)

        def write(name: str, df: DataFrame) -> DataFrame:
            path = f"{warehouse.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(path)
            stored = spark.read.parquet(path)
            results[name] = stored.count()
            return stored

        dim = write("dim_zones", zones_dim)
        if "fact_trips" not in skipped:
            fact = write("fact_trips", core.fact_trips(views["stage_green"], views["stage_yellow"], dim))
            write("quarterly_revenue", marts.quarterly_revenue(fact))
            write("monthly_fare_percentiles", marts.monthly_fare_percentiles(fact))
        if "dim_fhv_trips" not in skipped:
            fhv_dim = write("dim_fhv_trips", core.dim_fhv_trips(views["stage_fhv"], dim))
            write("fhv_traveltime_p90", marts.fhv_traveltime_p90(fhv_dim))
    finally:
        for df in staged.values():
            df.unpersist()

    rows = [
        (name, "skipped" if name in skipped else "built", None if name in skipped else results.get(name))
        for name in MODEL_DEPENDENCIES
    ]
    return spark.createDataFrame(rows, BUILD_SCHEMA)


def test_staging_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    zones = tables.zones(spark, tables_dir)
    return test_staging_models(
        staging.stage_green(tables.trips(spark, tables_dir, "green")),
        staging.stage_yellow(tables.trips(spark, tables_dir, "yellow")),
        zones,
    )


def _staging_tests_sql(model: str, staged_sql: str) -> str:
    def sev(test):
        return SEVERITY_OVERRIDES.get((model, test), "warn")

    def status(n, test):
        return f"CASE WHEN {n} = 0 THEN 'pass' ELSE '{sev(test)}' END"

    parts = []
    checks = {
        "unique_tripid": "(SELECT count(*) FROM (SELECT tripid FROM s WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1))",
        "not_null_tripid": "(SELECT count(*) FROM s WHERE tripid IS NULL)",
        "relationships_pickup_locationid": "(SELECT count(*) FROM s WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM taxi_zones))",
        "relationships_dropoff_locationid": "(SELECT count(*) FROM s WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM taxi_zones))",
        "accepted_values_payment_type": "(SELECT count(DISTINCT payment_type) FROM s WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))",
    }
    for test, n in checks.items():
        parts.append(f"SELECT '{model}' AS model, '{test}' AS test, CAST({n} AS BIGINT) AS failures, {status(n, test)} AS status")
    return f"(WITH s AS ({staged_sql}) " + " UNION ALL ".join(parts) + ")"


# Reference SQL (DuckDB) of the ten staging tests.
TEST_STAGING_MODELS_SQL = (
    "SELECT * FROM "
    + _staging_tests_sql("stage_green", staging.STAGE_GREEN_SQL)
    + " UNION ALL SELECT * FROM "
    + _staging_tests_sql("stage_yellow", staging.STAGE_YELLOW_SQL)
)

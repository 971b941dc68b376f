"""A load counts as a whole once it is complete, and never before."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from farebox.operators.loads import add_load, finished_loads, read_loads


def test_a_stopped_load_is_never_seen(spark, scratch):
    rows = spark.range(100).select("id", (F.col("id") % 3).alias("part"))
    table = f"{scratch}/table"
    assert read_loads(spark, table, rows.schema).count() == 0
    failing = rows.select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("id"), "part")
    with pytest.raises(Exception, match="stop"):
        add_load(failing, table, ["part"])
    assert finished_loads(spark, table) == []
    add_load(rows, table, ["part"], "first")
    # A load that was stopped while its files were put in place: some are there, the mark isn't.
    (done,) = finished_loads(spark, table)
    half = f"{table}/load=half"
    for path in glob.glob(f"{table}/load=first-*/part=1/*.parquet"):
        os.makedirs(f"{half}/part=1", exist_ok=True)
        shutil.copy(path, f"{half}/part=1")
    assert os.listdir(half) and finished_loads(spark, table) == [done]
    assert read_loads(spark, table, rows.schema).count() == 100
    add_load(rows.limit(0), table, ["part"])
    add_load(rows.limit(5), table, ["part"], "first")
    assert read_loads(spark, table, rows.schema).count() == 105
    plan = read_loads(spark, table, rows.schema).where("part = 1")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan

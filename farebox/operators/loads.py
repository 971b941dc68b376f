"""Tables that grow by whole loads, each visible at once or not at all.

Every load is written to a folder of its own, ``<table>/load=<name>``. Spark adds
``_SUCCESS`` there when all files are in place, and only folders with that mark
are read. What a stopped load leaves behind is therefore never seen, and running
the load again starts from the same table as before.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD = "load"


def finished_loads(spark: SparkSession, table: str) -> list[str]:
    """Folders of the loads that were written to the end, by name."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/{LOAD}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(mark.getPath().getParent().toString() for mark in found or [])


def add_load(rows: DataFrame, table: str, partition_by: Sequence[str] = (), name: str | None = None) -> None:
    """Write ``rows`` as one load; it counts from the moment it is complete.

    Loads are read in no set order. A ``name`` may repeat: each load still gets a
    folder of its own, which sorts by name.
    """
    folder = f"{table.rstrip('/')}/{LOAD}={name or 'rows'}-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(folder)


def read_loads(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of finished loads; none if nothing was loaded yet.

    A column ``load`` in ``schema`` holds the name of each row's folder.
    """
    folders = finished_loads(spark, table)
    if not folders:
        return spark.createDataFrame([], schema)
    stored = spark.read.option("basePath", table).schema(schema).parquet(*folders)
    # Partition columns lose their descriptions when they are read.
    return stored.select(*(F.col(f"`{f.name}`").alias(f.name, metadata=f.metadata) for f in schema.fields))

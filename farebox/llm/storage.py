"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.session import shared_folder

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    Only a session without that setting (a local one, as in tests) gets a
    temporary folder of its own, which it then keeps.
    """
    base = shared_folder(spark)
    if not base:
        base = tempfile.mkdtemp(prefix="farebox-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/farebox-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later plans then start from files that outlive any executor, and what was
    computed once isn't computed again. The shuffle files of the write are of no
    more use and go at once.
    """
    spark = df.sparkSession
    path = work_folder(spark, label)
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)

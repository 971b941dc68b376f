"""Session construction and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit trip jobs on a cluster: adaptive execution coalesces
# small shuffle partitions towards 128 MB, splits skewed join partitions and
# switches joins at run time; scans split files at 128 MB; wall-clock trip
# times are read in UTC. Set spark.sql.shuffle.partitions high (about the
# largest shuffle in bytes / 128 MB, and at least 2-3x the cluster's cores):
# adaptive execution merges partitions that turn out small, and partitioned
# writes use that many writers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lets adaptive execution coalesce partitions of persisted frames too
    # (the model build persists its staging models).
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Shrinks a hot key's events to sessions before they are shuffled.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "farebox", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings, overridable by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run's tables under the shared folder.

    Only a session that names none (a local one, as in tests) gets a temporary
    folder of its own, which it then keeps.
    """
    base = shared_folder(spark)
    if not base:
        base = tempfile.mkdtemp(prefix="farebox-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/farebox-{label}-{uuid.uuid4().hex[:12]}"

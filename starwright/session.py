"""Session helpers: the settings the warehouse jobs rely on and a shared scratch root."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job in the package expects. Time zone UTC makes date keys and
# minute buckets independent of the machine; AQE coalesces small shuffles and
# splits skewed join partitions (one product sits on a tenth of all lines). Partitions
# are coalesced up to a few megabytes only, since a task holds them unpacked, up to
# 20 times as large: more input gives more tasks, not larger ones. That holds for
# persisted results too, which otherwise keep every partition a shuffle starts with, and for
# joins: the rows of a very common key are dealt to several tasks. Tables
# bucketed by order are joined by order and product without shuffling them again.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}
# Shuffles start with so many partitions at least, also where the session sets fewer for small data.
LEAST_PARTITIONS = 200


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    partitions = max(LEAST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    return spark


def local_session(app: str = "starwright", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that do not depend on each other at the same time, and return their results once all have ended.

    Small loads mostly wait for jobs to be planned and started, which one job after another does on a single core.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode (tests, a laptop),
    a fresh temporary folder is created and registered. On a cluster a missing
    setting is an error: a machine-local folder would not survive executor loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="starwright-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def arrow_filesystem(uri: str):
    """A PyArrow filesystem and path for a Spark-style URI (``file:/x``, ``/x``, ``hdfs://...``)."""
    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(uri if "://" in uri else f"file://{uri}")

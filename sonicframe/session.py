"""Spark session helpers: a local builder for development and the shared store location.

Jobs that cut lineage or persist intermediate tables write under the folder the cluster names
in ``spark.checkpoint.dir``. On a cluster that setting must point at shared storage; only a
local session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "sonicframe", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session configured like the production one: UTC, AQE, Arrow, no UI."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only for local sessions.

    The folder named by ``spark.checkpoint.dir`` (or already set on the context) wins. When it is
    unset on a local master a fresh temporary folder is created and registered; on a cluster an
    unset setting is an error, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        conf = tempfile.mkdtemp(prefix="sonicframe-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether a file or folder exists, on whatever file system the location names."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def scratch_location(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for a table this run writes."""
    root = checkpoint_root(spark)
    return os.path.join(root, "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (never a local checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes the shuffle files of a query when that query ends.

    For jobs that store each step's result: their shuffles are not read again, but would stay on the
    executors' disks until the driver collects its garbage. Build a lazy result outside.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for the Arrow-batched stages).

    Zips the installed package once per session into a new temporary folder and adds it with
    ``addPyFile``; a no-op when already shipped. Jobs started by several threads may call it at the same time.
    """
    key = spark.sparkContext.applicationId
    with _SHIPPING:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="sonicframe-pkg-")
        archive = shutil.make_archive(os.path.join(staging, "sonicframe"), "zip", os.path.dirname(pkg_dir), "sonicframe")
        spark.sparkContext.addPyFile(archive)
        _SHIPPED.add(key)

"""Session settings the jobs rely on, and the shared folder for intermediate data."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job needs.

    Days are UTC dates, so the session time zone must be UTC. Adaptive execution
    re-plans joins from runtime sizes, coalesces small shuffle partitions and
    splits skewed ones (one market holds a large share of all events).
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    On a cluster ``spark.checkpoint.dir`` must point at shared storage. Only a
    local session without that setting gets a fresh folder under the local
    temporary directory, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at shared storage for this cluster"
        )
    local = tempfile.mkdtemp(prefix="lendlake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The configured shared folder itself, which later sessions find again.

    A session's own checkpoint folder lies in it under a new name each time.
    Without the setting, a local session's scratch folder serves.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    return configured.rstrip("/") if configured else checkpoint_dir(spark)


def local_session(app_name: str = "lendlake", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session for development, tests and the command line."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)

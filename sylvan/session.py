"""Session helpers: a local session for tests and command-line runs, and the shared folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with AQE on and the web UI off, for tests and single-machine runs.

    ``checkpoint_dir`` is used only when the session names no shared folder of its own.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("sylvan")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_root(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write stored tables and streaming checkpoints below it, so that any executor
    (and a restarted driver) sees them.  Raises when the session names no such folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            root = sc_dir.rsplit("/", 1)[0]
    if not root and required:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    return root.rstrip("/") if root else None


def ensure_shared_root(spark: SparkSession) -> str:
    """The shared folder; a local session that names none gets a fresh temporary one.

    On a cluster a temporary folder would differ from machine to machine, so there the
    missing setting is an error.
    """
    root = shared_root(spark, required=False)
    if not root and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sylvan-"))
    return root or shared_root(spark)


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job's outputs over one input root.

    The same job over the same inputs lands in the same place, so reruns overwrite
    rather than duplicate; different inputs never share a folder.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/sylvan/{job}/{digest}"

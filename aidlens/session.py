"""Spark session settings and the shared working folder.

Jobs that write intermediate or published tables put them under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster), never in a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "aidlens") -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session.  Only a local-mode session without the setting
    (a test or a laptop run) gets a fresh folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="aidlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a writing job."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"



"""Session settings and the shared working folder.

Jobs that store tables or checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir``. Only when a session has none (a local run
or a test) does :func:`shared_dir` create a fresh local folder and register
it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job expects; applied by :func:`local_session` and recommended
# for cluster sessions (AQE re-plans joins and coalesces partitions at run
# time from measured sizes, and splits skewed join partitions).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app: str = "orderproof", partitions: int = 8) -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{partitions}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory);
    when neither is set, creates a new local folder and sets it.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    folder = tempfile.mkdtemp(prefix="orderproof-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one job's outputs under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/orderproof/{purpose}-{uuid.uuid4().hex[:12]}"

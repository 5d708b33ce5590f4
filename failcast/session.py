"""Spark session defaults and the shared work folder.

Jobs that persist state (model bundles, checkpoints, sink tables) write
under the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting points at shared storage; when it is unset (a laptop or a test run)
a fresh local folder is made for this process only.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "16g",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(master: str = "local[8]", shuffle_partitions: int = 8,
                app_name: str = "failcast", extra: dict | None = None) -> SparkSession:
    """Return a session with the defaults the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one if unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="failcast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return spark.sparkContext.getCheckpointDir() or current


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the configured checkpoint folder, for persisted job state.

    Spark's own checkpoints go to a new folder in it for each application; this one is the same for all, so that a
    later application finds saved features and models.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/").rpartition("/")[0]
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, "failcast", *parts)
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table or text has been written to the path; errors other than its absence are raised."""
    try:
        return not spark.read.format("binaryFile").load(path).select("path").isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False

"""Session settings and the shared folders jobs write to.

Jobs never invent machine-local scratch space: lineage cuts go to the
checkpoint folder the cluster names in ``spark.checkpoint.dir``, and written
outputs go under ``spark.phasewise.outputDir``; when that is unset, under ``phasewise-output`` in the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.phasewise.outputDir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every phasewise job relies on: adaptive execution (runtime
# coalescing, skew-join splitting, and broadcast conversion of a join side
# only once its measured shuffle output is small) and UTC for all times.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "phasewise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def in_one_process(spark: SparkSession) -> bool:
    """Whether driver and executors are one process and share its disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    A session in one process may leave it unset and gets a temporary folder.
    On a cluster that raises: a job must not fall back to local disk.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path and in_one_process(spark):
        path = tempfile.mkdtemp(prefix="phasewise-checkpoints-")
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root folder for written reports and tables: what
    ``spark.phasewise.outputDir`` names, or a folder beside the checkpoints."""
    path = spark.conf.get(OUTPUT_DIR_KEY, None)
    if path:
        return path.rstrip("/")
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/phasewise-output"


def fresh_path(root: str, name: str) -> str:
    """A folder name under ``root`` that no earlier run used."""
    return f"{root}/{name}/{uuid.uuid4().hex}"

"""Session settings every job relies on, and the shared scratch location."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs need for correct results (UTC) and for scale (AQE re-plans
# joins from measured sizes and splits skewed partitions at run time).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
# Most megabytes that one task takes of a file or a shuffle; lower settings are kept.  The
# data is compressed: as rows that a task sorts, it takes over ten times that memory.
MOST_MB = {
    "spark.sql.files.maxPartitionBytes": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 64,
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    for key, most in MOST_MB.items():
        if _megabytes(spark.conf.get(key)) > most:
            spark.conf.set(key, f"{most}m")
    return spark


def _megabytes(size: str) -> float:
    """A size setting such as ``16m``, ``1gb`` or ``134217728`` in megabytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024.0 ** (" kmgtp".index(unit or " ") - 2)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is read from ``spark.checkpoint.dir``.  A local session that names none,
    as on a laptop or in tests, gets a fresh local folder.  On a cluster a local
    folder would be a different one on every machine, so there a missing setting
    is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ledgerlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: later steps read the files, which outlive any executor.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Session settings and the shared working folder.

Jobs that keep state between runs (streams, stored silver, merged search
tables) write under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be on shared storage on a cluster; it is only created here
when the session runs in local mode and has none.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans joins
# from runtime sizes (broadcasting only sides measured below the threshold)
# and splits skewed shuffle partitions; the session time zone does not
# affect results because every time conversion is written zone-explicitly.
# Adaptive execution coalesces small post-shuffle partitions (keeping the
# cluster's parallelism) and splits partitions above the advisory size when
# they are skewed, so one setting serves a test table and 100 TB alike. Set
# spark.sql.shuffle.partitions high enough for the largest shuffle (a few
# thousand at 100 TB); it is only the starting point.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs are tuned for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context). A local-mode session without one gets a fresh folder, because
    a single machine is then the whole cluster; any other session must name
    a shared folder itself.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; stateful jobs need a shared folder on the cluster"
            )
        root = tempfile.mkdtemp(prefix="reelpulse-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


@contextmanager
def shuffles_dropped_early(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete each action's shuffle files as soon as the action ends.

    For jobs of many checkpointed steps, whose finished steps nothing reads
    again: their files would otherwise stay on the executors' disks until the
    driver happens to collect garbage. Should a later action need such a file
    after all, Spark computes it anew.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def workspace(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one job under the checkpoint root.

    With ``key`` the folder is stable, so a stream finds its checkpoint and
    output again after a restart; without it every call gets a new folder.
    """
    suffix = key if key is not None else uuid.uuid4().hex
    return f"{checkpoint_root(spark).rstrip('/')}/reelpulse/{job}/{suffix}"

"""Where jobs keep intermediate data.

Jobs cut long lineages with reliable checkpoints and keep intermediate tables
in the folder the cluster names in ``spark.checkpoint.dir``: storage every
executor can reach, so a lost executor never loses work another task needs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # Local mode runs every executor on this machine, so a folder here is
        # shared by all of them; a cluster must name its shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor shares"
    )


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def spread(df, source=None, in_turn=False):
    """Deal ``df`` out over the cluster's cores when its input has fewer partitions.

    ``source`` is the scan ``df`` derives from without a shuffle (``df``
    itself by default); only its partition count is looked at, which needs no
    job.  Large inputs already arrive in many partitions and pass through
    untouched; a few big unsplittable files would otherwise leave most cores
    idle during row-by-row cleaning.

    Rows are dealt by a hash of their place in the input, which needs no sort.
    With ``in_turn``, for a few heavy rows, each core gets as many as the others;
    Spark then sorts each task's whole rows first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (source if source is not None else df).rdd.getNumPartitions() < cores:
        if in_turn:
            return df.repartition(cores)
        placed = df.withColumn("_sl_place", F.monotonically_increasing_id())
        return placed.repartition(cores, "_sl_place").drop("_sl_place")
    return df

"""Session settings the iterative jobs depend on.

Iterative jobs cut their lineage every round with reliable checkpoints, so a
cluster session must name a shared checkpoint folder (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``). Only a local-mode session without one
gets a fresh local folder; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        conf_path = sc.getConf().get("spark.checkpoint.dir", None)
        if conf_path:
            sc.setCheckpointDir(conf_path)
            path = sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        # A local session has no cluster to share the folder with, so a
        # fresh local folder is as safe as any.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkgraph-checkpoints-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "linkgraph needs a shared checkpoint folder: set spark.checkpoint.dir "
            "or call SparkContext.setCheckpointDir before running iterative jobs"
        )
    return path


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for job output, under ``spark.linkgraph.work.dir``.

    Falls back to a sub-folder of the checkpoint folder, which is shared by
    every executor, so written stage folders survive executor loss.
    """
    base = spark.conf.get("spark.linkgraph.work.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to a fresh table and read back.

    Like a checkpoint this cuts the lineage, but it also makes Spark measure the
    size anew. A checkpoint keeps the size estimated for its plan, and a join is
    estimated at the product of its sides. Where each round joins its state with
    something made from that state, the estimate gets twice as many digits every
    round, until planning takes longer than the work.
    """
    path = work_path(rows.sparkSession, "state")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def default_partitions(spark: SparkSession) -> int:
    """The number of partitions used for partitioned graph state."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

"""Where jobs put intermediate and output data.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that write
tables need a folder every executor can reach. Both live under the folder the
cluster names in ``spark.checkpoint.dir``; when a session sets none (a local
test session, say), the session's warehouse folder is used instead.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/runlens_work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a directory; keep one already set."""
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    root = shared_root(spark) + "/checkpoints"
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Write a frame once to the shared checkpoint folder and read it from there.

    Used where several branches of a plan read the same derived rows: one
    reliable write replaces re-deriving (and re-shuffling) them per branch, and
    a lost executor's work is recovered from the shared copy."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write a frame once as Parquet under the shared root and read it from there.

    Like ``checkpointed``, but columnar: later reads take only the columns they
    need, and Spark knows the size when it plans a join, so a small table is
    broadcast before the large side is shuffled. ``zstd`` makes large tables smaller
    for some more CPU time."""
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)

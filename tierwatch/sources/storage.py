"""Working folders in the cluster's shared checkpoint directory.

Jobs that materialize intermediate tables, checkpoint a plan or keep a
stream's checkpoint put them under the folder the session names in
``spark.checkpoint.dir``; nothing is written to machine-local temp space.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster; "
                "jobs keep checkpoints and working tables there"
            )
        # a local session has no cluster: its own fresh folder is the shared one
        configured = tempfile.mkdtemp(prefix="tierwatch-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "tierwatch", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and return a frame reading it back.

    For a small intermediate that several branches of one job read (such as
    the snapshots): Spark does not reuse such subplans across branches, so
    each would decode the whole topic again. A reliable checkpoint also cuts
    the lineage, so a lost executor costs a re-read, not a re-decode.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Let Spark's Python workers of a local session import this package.

    Streaming jobs hand Spark functions and classes that refer to the
    package by name. On a cluster the package is installed or passed with
    ``--py-files``. A local session runs its workers on this machine, so the
    package's parent folder is added to the ``PYTHONPATH`` that PySpark
    passes to every Python worker it starts, whatever folder Spark started in.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    current = sc.environment.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        sc.environment["PYTHONPATH"] = os.pathsep.join(p for p in (root, current) if p)

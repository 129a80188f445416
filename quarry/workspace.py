"""Where jobs write the tables they produce.

Written tables live in a shared folder that every executor can reach.  The
folder is taken from the session: ``spark.quarry.workspace`` when it is set,
otherwise a ``quarry`` folder inside ``spark.checkpoint.dir``, otherwise one
inside the catalog warehouse (``spark.sql.warehouse.dir``), which a cluster
keeps on shared storage.  All three are settings, not folders made for one
session, so a later session with the same settings finds the stored tables.
Jobs never fall back to a machine-local temporary folder: on a cluster that
would lose data when an executor goes.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.quarry.workspace"


def workspace(spark: SparkSession, *parts: str) -> str:
    """Path of ``parts`` inside the shared workspace folder of this session."""
    base = spark.conf.get(WORKSPACE_CONF, None)
    if not base:
        shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir", None)
        if not shared:
            raise RuntimeError(f"no shared folder: set {WORKSPACE_CONF} or spark.checkpoint.dir")
        base = shared.rstrip("/") + "/quarry"
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def input_tag(path: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point it at the workspace when unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(workspace(spark, "_checkpoints"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the copy.

    Used before a job overwrites a table it has just read, to keep long
    lineages from being recomputed when an executor is lost, and to compute
    once an intermediate that a plan reads several times.  The rows are
    persisted while the checkpoint is written, so they are computed once
    (a reliable checkpoint otherwise recomputes its input to save it).
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()

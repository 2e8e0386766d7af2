"""Materialising intermediates that a plan reads more than once."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    This is the folder named by ``spark.checkpoint.dir``; a session without
    that setting uses a folder beside its tables, under
    ``spark.sql.warehouse.dir``, which all executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_SETTING, None)
    if not current:
        current = os.path.join(spark.conf.get(WAREHOUSE_SETTING), "_intermediate")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the checkpoint folder and read it back.

    Used where one intermediate (such as the roster or the status table)
    feeds several branches of a report: it is computed once instead of per
    branch, its lineage is cut so a lost executor does not recompute it, and
    the planner sees its real size.  A written table is computed in one pass,
    where ``checkpoint()`` would compute it twice without caching.

    The shuffle files of the write are removed with its end, since nothing
    reads them again.  Spark would keep them until the driver happens to
    collect its garbage, so that the steps of a long report add up on disk.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), f"materialized-{uuid.uuid4().hex}")
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)

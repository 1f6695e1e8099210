"""Cutting the lineage of iterative plans.

Iterative jobs (ranking steps, stitching rounds) materialize their state each
round so that plans do not grow with the round count and a lost executor
costs one round, not the whole history.  The state goes to the shared folder
the session names in ``spark.checkpoint.dir``; a session without one keeps
the state persisted in memory and on local disk instead.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: Rows of a narrow table that make a partition worth its task and its files.
PARTITION_ROWS = 5_000


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` and return a DataFrame whose plan starts from the result.

    Uses a reliable checkpoint when the session has a checkpoint folder, so the
    state survives executor loss; otherwise persists to memory and disk.
    """
    spark = spark or df.sparkSession
    if checkpoint_dir(spark):
        # Writing a reliable checkpoint runs the plan a second time unless its
        # result is cached, so cache it for the length of the write.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        written = cached.checkpoint(eager=True)
        cached.unpersist()
        return written
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def packed_state(df: DataFrame) -> DataFrame:
    """:func:`cut_lineage` for narrow tables that may turn out small, which then stay in few partitions.

    A job of many small steps otherwise writes a file and a shuffle block for
    every partition of the session in each of them, even for a handful of rows.
    """
    return observed_state(df)[0]


def observed_state(df: DataFrame, *totals: Column) -> tuple[DataFrame, dict]:
    """:func:`packed_state` with its ``rows`` and the named aggregates ``totals``, found while it is stored."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    seen = Observation()
    # Counted while the cache fills, as a count of its own would shuffle.
    cached.observe(seen, F.count(F.lit(1)).alias("rows"), *totals).write.format("noop").mode("overwrite").save()
    found = seen.get
    packed = cached.coalesce(max(1, -(-found["rows"] // PARTITION_ROWS)))
    if not checkpoint_dir(df.sparkSession):
        return packed, found
    written = packed.checkpoint(eager=True)
    cached.unpersist()
    return written, found


def written_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    For wide rows such as whole texts, which are better kept compressed on
    disk than cached.  Without a checkpoint folder this is :func:`cut_lineage`.
    """
    folder = checkpoint_dir(df.sparkSession)
    if not folder:
        return cut_lineage(df)
    path = f"{folder}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Session helpers: a tuned local session for tools and tests, and the shared
folder used for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_LOCAL_DIRS: dict[int, str] = {}


def build_session(master: str | None = None, app_name: str = "taxiflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and Arrow enabled.

    On a cluster, leave ``master`` unset so the launcher decides, and size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.parquet.filterPushdown": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``, or the folder that the launcher has
    set for checkpoints. Only a local session without
    that setting gets a fresh folder of its own; a cluster without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    given = spark.sparkContext.getCheckpointDir()
    if not base and given and id(spark.sparkContext) not in _LOCAL_DIRS:
        return os.path.dirname(given)
    if base:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
        return base
    key = id(spark.sparkContext)
    if key not in _LOCAL_DIRS:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="taxiflow-")
    base = _LOCAL_DIRS[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    return base


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "outputs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used by iterative operators so that each round's plan stays short and a lost
    executor recomputes from the last checkpoint, not from the first round.

    An eager checkpoint of an uncached plan runs it twice (once to count, once to
    write the files), so the plan is cached for the duration of the checkpoint
    and released as soon as the files are complete.
    """
    shared_dir(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


class StoredTable(NamedTuple):
    """A table written to the shared folder. ``facts`` holds what was counted while writing."""

    rows: DataFrame
    path: str
    facts: dict


def store_table(df: DataFrame, name: str, **facts: Column) -> StoredTable:
    """Write ``df`` once and return it as read from there.

    ``facts`` are aggregates over its rows, ``rows`` among them always. They come from the
    writing job itself, so that a loop learns how far it is without another job."""
    spark, seen = df.sparkSession, Observation()
    path = new_output_dir(spark, name)
    counted = [F.count(F.lit(1)).alias("rows"), *(fact.alias(key) for key, fact in facts.items())]
    df.observe(seen, *counted).write.parquet(path)
    return StoredTable(spark.read.schema(df.schema).parquet(path), path, seen.get)


def drop_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has written itself and that nothing reads any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def drop_tables(spark: SparkSession, tables: list[StoredTable]) -> None:
    """Delete tables that :func:`store_table` wrote and that nothing reads any more."""
    for table in tables:
        drop_folder(spark, table.path)

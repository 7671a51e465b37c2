"""Where jobs keep what they write: checkpoints, tables and reports.

Jobs write only under folders they are given or under the session's shared
checkpoint folder (``spark.checkpoint.dir``), which a cluster points at
storage every executor can reach. A folder is only set here when the session
has none, which is the case in a bare local session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        try:
            value = spark.sparkContext.getConf().get(key, None)
        except Exception:
            value = None
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for job output.

    ``spark.checkpoint.dir`` when the cluster names one, or the checkpoint
    folder already set on the session's context; otherwise a folder under the
    session's warehouse directory, which is where Spark itself puts managed
    tables.
    """
    root = _conf(spark, _CHECKPOINT_KEY)
    if root:
        return root.rstrip("/")
    try:
        set_in_context = spark.sparkContext.getCheckpointDir()
    except Exception:
        set_in_context = None
    if set_in_context:
        return set_in_context.rstrip("/")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    on_one_machine = spark.sparkContext.master.startswith("local")
    if not on_one_machine and (":" not in warehouse or warehouse.startswith("file:")):
        raise ValueError(f"{_CHECKPOINT_KEY} must name a folder that all executors share")
    return warehouse.rstrip("/") + "/_tillroll"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping any folder already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark) + "/checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def _status(spark: SparkSession, path: str):
    """(file system, path) of Hadoop for a path of any kind of storage."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    files, where = _status(spark, path)
    return files.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than a file; raises if it is neither."""
    files, where = _status(spark, path)
    if not files.exists(where):
        raise FileNotFoundError(path)
    return files.getFileStatus(where).isDirectory()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage.

    Used where a result feeds several later steps or an action whose answer
    must stay fixed: a lost executor then re-reads the written files instead
    of recomputing the whole plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def discard(*stored: DataFrame) -> None:
    """Remove the files behind results of ``materialize`` once nothing reads them any more."""
    for df in stored:
        file = df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
        if file.isDefined():
            files, where = _status(df.sparkSession, file.get())
            files.delete(where, True)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run got from ``fresh_dir``."""
    files, where = _status(spark, folder)
    files.delete(where, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let executors remove shuffle files that no result needs any more.

    Spark removes them once the driver's JVM has collected the plans they belong to,
    by itself only every half hour. A job of many rounds calls this after each,
    or else every round's files stay on the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()

"""Session settings the jobs rely on, and the shared checkpoint folder.

Every job computes times in UTC and leans on adaptive query execution to
coalesce small shuffle partitions and split skewed join partitions at run
time. These settings are applied with ``spark.conf.set`` so that they work on
a session created by a cluster launcher as well as on a local one.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
import weakref
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Largest dimension (in rows) that the jobs broadcast to every executor.
# Beyond it they fall back to a shuffled join with hot keys salted.
BROADCAST_ROWS_SETTING = "spendstream.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


_SHIPPED_TO: set[str] = set()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs and ship this package to the executors."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Python on executors refer to functions of this package, so
    workers must import it. The package is zipped on the machine that submits
    the job and handed to ``addPyFile``, which serves it to every executor,
    whatever file system the checkpoint folder is on.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_TO:
        return
    package_dir = Path(__file__).resolve().parent
    staging = Path(tempfile.mkdtemp(prefix=f"{package_dir.name}-ship-"))
    archive = shutil.make_archive(str(staging / package_dir.name), "zip", package_dir.parent, package_dir.name)
    sc.addPyFile(os.fspath(archive))
    _SHIPPED_TO.add(sc.applicationId)


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and lineage cuts live there, so it must be a folder
    every executor can reach (HDFS, S3, a shared mount). The setting is read,
    never invented: a cluster names it, tests set their own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints and streaming state in the session configuration"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


# The folders that ``cut_lineage`` has written in this run, by the table that reads them.
_WRITTEN: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def cut_lineage(df: DataFrame, instead_of: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used before iterative or multi-pass steps so that a lost executor costs a
    re-read of the written table, not a recomputation from the raw topic. A
    written table takes one pass, where ``checkpoint()`` computes rows twice,
    and its size is known to the optimizer. ``instead_of`` is an earlier result
    of this function that nothing reads from now on; its files are deleted.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "lineage")
    df.write.parquet(path)
    if instead_of is not None:
        discard(instead_of)
    table = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files behind a result of :func:`cut_lineage` that nothing reads any more."""
    path = _WRITTEN.pop(table, None)
    if path:
        sc = table.sparkSession.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)

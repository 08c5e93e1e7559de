"""Session settings and shared work folders.

Jobs never create their own SparkSession; they take the caller's and only pin
what the results depend on (UTC time zone).  Intermediate tables that must not
be recomputed after an executor loss are written under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC wall clock and AQE."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one.  Only a local session without it gets a fresh
    folder of its own, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            root = tempfile.mkdtemp(prefix="revlens-checkpoint-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


# Work folders handed out in this process, so that release_work removes only what this run made.
_MADE: list[str] = []
_MADE_LOCK = threading.Lock()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/revlens-work/{name}-{uuid.uuid4().hex[:12]}"
    with _MADE_LOCK:
        _MADE.append(path)
    return path


def release_work(spark: SparkSession) -> int:
    """Delete the work folders this process created, once no DataFrame still reads them.

    Only paths handed out by :func:`work_path` in this process are touched;
    returns how many existed and were removed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    with _MADE_LOCK:
        made, _MADE[:] = list(_MADE), []
    for p in made:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path) and fs.delete(path, True):
            removed += 1
    return removed


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage: a lost executor re-reads the written files instead
    of re-running the plan, and later stages get real file statistics.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

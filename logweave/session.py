"""Session settings and the shared working folder.

Jobs that cut lineage or keep state write under the folder the cluster names
in ``spark.checkpoint.dir``. Only a local session with no such setting gets a
private temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "logweave") -> SparkSession:
    """A local session with the settings logweave is tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session with no ``spark.checkpoint.dir`` gets a fresh temporary
    folder; a cluster session without it is an error, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster")
            root = tempfile.mkdtemp(prefix="logweave-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/logweave-work/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint root, and read back.

    For results that several later steps read: unlike a cache it survives lost
    executors, and unlike a checkpoint it computes ``df`` once.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def kept(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``saved`` rows for the length of a ``with`` block, whose end removes the files.

    Steps that read the same files can share one shuffle of them, which Spark
    doesn't do for the rows of a cache.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

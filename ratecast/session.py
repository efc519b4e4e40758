"""Session helpers: the shared work folder used for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def workspace(spark: SparkSession) -> str:
    """Return the shared folder named by the session's checkpoint setting.

    On a cluster this must be a folder every executor can reach (HDFS, S3, ...),
    configured as ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh temporary folder of its own, so tests run unconfigured.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder: jobs write intermediate "
                "tables and checkpoints there"
            )
        folder = tempfile.mkdtemp(prefix="ratecast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the workspace for one run of a job."""
    base = workspace(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's path object and file system for ``path``, so that any scheme works."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, files = file_system(spark, path)
    return bool(files.exists(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give the file or folder ``source`` the new path ``target``, which must be free."""
    if path_exists(spark, target):
        raise FileExistsError(target)
    hadoop_path, files = file_system(spark, source)
    if not files.rename(hadoop_path, file_system(spark, target)[0]):
        raise OSError(f"{source} could not be moved to {target}")

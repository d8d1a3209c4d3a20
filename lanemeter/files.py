"""Path utilities for any file system the session can access: HDFS, object stores or local disk."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a path or glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(path)
    if not statuses:
        return []
    # Fetch all paths from the JVM as one string to avoid a Py4J round trip per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a single file, not a directory, glob or missing path."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to `folder` once the write succeeds.

    On file systems with atomic directory renames, readers never see partial output.
    A failure leaves only the staging directory, which Spark's readers ignore.
    """
    staging_dir = f"{folder.rsplit('/', 1)[0]}/_staging-{uuid.uuid4().hex}"
    yield staging_dir
    fs, target = _resolve_hadoop_path(spark, folder)
    if fs.exists(target):
        raise FileExistsError(f"Another writer has published {folder}.")
    if not fs.rename(_resolve_hadoop_path(spark, staging_dir)[1], target):
        raise OSError(f"Could not publish {folder}.")


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

"""Small file-system helpers on the cluster's Hadoop file system (any scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding at least one visible entry."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(hpath))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging copies only)."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)

"""File-system operations through Hadoop's FileSystem API, so they work on HDFS, object
stores and local disks alike."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to path finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def staging_path(target: str) -> str:
    """A fresh hidden folder beside target for writing before an atomic move."""
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/_{name}-{uuid.uuid4().hex[:12]}"


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that is either there whole or not there."""
    partial = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex[:12]}"
    fs, p = _fs(spark, partial)
    out = fs.create(p)
    out.write(bytearray(text.encode()))
    out.close()
    rename(spark, partial, path)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)

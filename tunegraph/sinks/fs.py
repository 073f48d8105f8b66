"""Small file-system operations through Hadoop's FileSystem API.

Paths may live on any file system the cluster is configured for (HDFS,
object stores, local); only metadata operations and tiny header files go
through the driver, never table data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def as_uri(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as libraries other than Hadoop's write it."""
    fs, p = _fs(spark, path)
    uri = str(fs.makeQualified(p).toString()).rstrip("/")
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """File names directly inside ``folder``, sorted."""
    fs, p = _fs(spark, folder)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder``, sorted; files are left out."""
    fs, p = _fs(spark, folder)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs(spark, src)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    parent = target.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(p, target):
        raise OSError(f"could not rename {src} to {dst}")


def write_small_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write a short text file (a header line, a marker) in one piece."""
    fs, p = _fs(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created itself in the same run (never an input)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)

"""Small file-system checks through the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _open(spark, path)
    return bool(fs.exists(hpath))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder in ascending order; none if it does not exist."""
    fs, hpath = _open(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def create_new_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file unless the path is taken already; False if it is."""
    fs, hpath = _open(spark, path)
    try:
        out = fs.create(hpath, False)
    except Exception:
        if fs.exists(hpath):
            return False
        raise
    out.write(bytearray(text, "utf-8"))
    out.close()
    return True

"""Small file-system queries through Hadoop's FileSystem API.

They work for any URI scheme the cluster is configured for (HDFS, object
stores, local files) and are used only for commit markers and listings of
folders the jobs themselves wrote.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (an existing one is left as it is)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        fs.create(hpath, False).close()


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds files other than hidden ones (``_x``, ``.x``)."""
    return any(not name.startswith(("_", ".")) for name in list_children(spark, path))

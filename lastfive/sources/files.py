"""List and move files on any file system that the session can read (local, HDFS, object stores)."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location; PySpark has no wrapper for them."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = hadoop_path(spark, pattern)
    return _extract_sorted_paths(spark, file_system.globStatus(path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names or a file's own name. A missing path gives an empty list."""
    file_system, path = hadoop_path(spark, folder)
    statuses = file_system.listStatus(path) if file_system.exists(path) else None
    return [
        entry.rpartition("/")[2] for entry in _extract_sorted_paths(spark, statuses)
    ]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same way on every node."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist, and return its qualified path."""
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return qualify_path(spark, folder)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target path must not exist."""
    file_system, source_path = hadoop_path(spark, source)
    _, target_path = hadoop_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def _extract_sorted_paths(
    spark: SparkSession, statuses: JavaObject | None
) -> list[str]:
    """Return the sorted paths of a FileStatus array, avoiding a Py4J call per entry."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(joined.split("\0"))

"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves the same way in any application."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def create_file(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a new text file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a randomly named directory that is deleted when this Spark application exits."""
    location = child(parent, f"crewlens-{uuid4().hex}")
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


def remove_temp_dir(spark: SparkSession, location: str) -> None:
    """Delete a directory only if `create_temp_dir` created it in this application."""
    fs, path = _get_fs_and_path(spark, location)
    if fs.cancelDeleteOnExit(path):
        fs.delete(path, True)


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

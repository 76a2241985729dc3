"""Helpers for directory listings and marker files on the session's configured Hadoop file system."""

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> Iterator[str]:
    """Yield glob matches under ``directory`` in reverse name order, or nothing if the directory does not exist."""
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
    fs, path = _get_filesystem_and_path(spark, f"{escaped_dir}/{pattern}")
    for status in reversed(fs.globStatus(path) or ()):
        yield status.getPath().toString()


def create_empty_file(spark: SparkSession, location: str) -> None:
    fs, path = _get_filesystem_and_path(spark, location)
    fs.createNewFile(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


def remove_dir(spark: SparkSession, directory: str) -> None:
    """Recursively delete a temporary directory created by this run."""
    fs, path = _get_filesystem_and_path(spark, directory)
    fs.delete(path, True)


def remove_at_exit(spark: SparkSession, directory: str) -> None:
    """Create a temporary directory and register it for deletion when the application exits."""
    fs, path = _get_filesystem_and_path(spark, directory)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path

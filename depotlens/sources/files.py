"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

import re

from pyspark.sql import SparkSession

_PLAIN_NAME = re.compile(r"[\w][\w.=-]*", re.ASCII)


def child_path(folder: str, name: str) -> str:
    """Join a directory and a child name, rejecting names that could resolve to anything but a direct child."""
    if not str(folder):
        raise ValueError("the folder's path is empty")
    if not _PLAIN_NAME.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain file name")
    return f"{str(folder).rstrip('/')}/{name}"


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    file_system, hadoop_path = resolve(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children."""
    file_system, hadoop_path = resolve(spark, folder)
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Move a staged file or directory to its final path, which must not already exist."""
    file_system, hadoop_path = resolve(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    if not file_system.rename(resolve(spark, draft)[1], hadoop_path):
        raise OSError(f"could not rename {draft} to {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()

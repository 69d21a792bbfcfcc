"""Hadoop FileSystem helpers for operations the DataFrame API lacks. Each path determines its file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def file_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Use only on directories the caller created in the same run."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Fails if the destination already exists."""
    (fs, source), (_, target) = _resolve_path(spark, path), _resolve_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(new_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Fails if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path.toString(), path)


def glob_escape(text: str) -> str:
    """Escape Hadoop glob metacharacters so that they match literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", text)


def glob_matches(spark: SparkSession, glob: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, glob)
    return bool(fs.globStatus(hadoop_path))


def glob_bytes(spark: SparkSession, glob: str) -> int:
    """Return the total size in bytes of the paths matching a glob, including directory contents."""
    fs, hadoop_path = _resolve_path(spark, glob)
    matches = fs.globStatus(hadoop_path) or ()
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)

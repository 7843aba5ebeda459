"""File system utilities for any Hadoop-compatible storage that Spark can access."""

from __future__ import annotations

import fnmatch
import hashlib
import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path's full URI, since the catalog resolves relative paths against its own root."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    fs, glob = _get_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or [])


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted entry names that match `pattern`. Globs in `folder` are not expanded."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        fnmatch.filter((status.getPath().getName() for status in entries), pattern)
    )


def sizes(spark: SparkSession, folders: Sequence[str]) -> dict[str, tuple[int, int]]:
    """Return (total bytes, file count) for each folder. All must be on the same file system."""
    if not folders:
        return {}
    fs = _get_fs_and_path(spark, folders[0])[0]
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    summaries = {folder: fs.getContentSummary(path_cls(folder)) for folder in folders}
    return {
        folder: (info.getLength(), info.getFileCount())
        for folder, info in summaries.items()
    }


def fingerprint_path(spark: SparkSession, path: str) -> str | None:
    """Hash the names, sizes and mtimes of a path's data files, or return None if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    files, folders = [], [hadoop_path]
    while folders:
        for status in fs.listStatus(folders.pop()):
            if (name := status.getPath().getName()).startswith(("_", ".")):
                continue
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                files.append((name, status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON metadata file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()


def create_metadata(spark: SparkSession, path: str, content: Any) -> bool:
    """Atomically create a JSON metadata file. Return False if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_note(spark, temp_path, content)
    # HDFS rejects a rename onto an existing file. Other file systems rely on the existence check.
    return not fs.exists(hadoop_path) and fs.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    )


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by `write_note`. Return None if it is missing or truncated."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor can reach: `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder until it ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tripmart-")
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    path = f"{get_shared_folder(spark).rstrip('/')}/tripmart-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return qualify_path(spark, path)


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new working folder that is deleted on success and kept on failure."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""File and path utilities for any Hadoop file system that Spark is configured to use."""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 8


class MissingTableError(FileNotFoundError):
    """A job's input table does not exist. Jobs raise this before they write anything."""


def require(spark: SparkSession, *paths: str) -> None:
    """Check that all `paths` exist, or raise `MissingTableError` listing the missing ones."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise MissingTableError(f"missing table: {', '.join(missing)}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to `folder`."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Transferring one string over Py4J is much faster than transferring one object per file.
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
    )


def list_children(spark: SparkSession, path: str) -> list[str]:
    """List a folder's non-hidden entries, or return an empty list if it does not exist."""
    return glob_paths(spark, path, "[^_.]*")


def list_data_files(
    spark: SparkSession, folder: str, endings: tuple[str, ...] = (".parquet",)
) -> list[str]:
    """Recursively list data files relative to `folder`, skipping those Spark treats as hidden."""
    data_files = []
    for depth in count(1):
        entries = glob_paths(spark, folder, "/".join(["[^_.]*"] * depth))
        data_files += [name for name in entries if name.endswith(endings)]
        if all(name.endswith(endings) for name in entries):
            return sorted(data_files)


def get_path_suffix(uri: str, depth: int) -> str:
    """Return the last `depth` path segments of a file URI, URL-decoded."""
    return unquote("/".join(uri.split("/")[-depth:]))


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that Spark readers treat `name` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", name)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        stream = fs.open(hadoop_path)
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            raise
        return None
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file."""
    fs, temp_path = _get_fs_and_path(spark, f"{path}.part")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, [(f"{path}.part", path)])


def move(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Rename each source to its target within one file system, skipping completed moves."""
    if not moves:
        return
    fs, _ = _get_fs_and_path(spark, moves[0][0])
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def rename(source: str, target: str) -> None:
        source_path = path_class(source)
        target_path = path_class(target)
        if fs.exists(source_path):
            fs.mkdirs(target_path.getParent())
            if not fs.rename(source_path, target_path) and fs.exists(source_path):
                raise OSError(f"cannot move {source} to {target}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(rename, *zip(*moves)))


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named temporary folder that the caller has just created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

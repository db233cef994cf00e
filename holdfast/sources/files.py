"""Helpers for JSON metadata, directory listings and file sizes on any Hadoop file system."""

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession

FEWEST_FILE_ROWS = 20_000
MOST_FILE_ROWS = 2_000_000


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _list_visible_entries(spark: SparkSession, path: str) -> dict:
    """Map a folder's entry names to their `FileStatus`, excluding hidden ones that Spark skips."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    entries = ((status.getPath().getName(), status) for status in statuses)
    return {name: status for name, status in entries if not name.startswith(("_", "."))}


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the non-hidden entry names in a folder, or an empty list if it does not exist."""
    return list(_list_visible_entries(spark, path))


def list_data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Map the relative path of every non-hidden file under a folder to its size in bytes."""
    sizes = {}
    for name, status in _list_visible_entries(spark, path).items():
        if status.isDirectory():
            child_sizes = list_data_files(spark, f"{path}/{name}")
            sizes |= {
                f"{name}/{child_path}": size for child_path, size in child_sizes.items()
            }
        else:
            sizes[name] = status.getLen()
    return sizes


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and folders matching a path or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, data: dict) -> None:
    """Atomically write a small JSON file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, json.dumps(data).encode())
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a file written by `write_json`, returning `{}` if it is missing or truncated."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only on paths that the caller created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Like `remove`, but defer the deletion until the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    if exists(spark, path):
        raise FileExistsError(path)
    make_folder(spark, path)
    remove_at_exit(spark, path)


def rows_per_file(df: DataFrame, num_batches: int = 1) -> int:
    """Return a row limit targeting one file per core per batch, avoiding tiny or huge files."""
    rows_per_batch = df.count() / num_batches
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    files_per_batch = max(1, min(parallelism, rows_per_batch // FEWEST_FILE_ROWS))
    return min(math.ceil(rows_per_batch / files_per_batch), MOST_FILE_ROWS)

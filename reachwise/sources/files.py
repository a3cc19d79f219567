"""Path listing and small text file I/O on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

from reachwise.errors import InputError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def mark_managed_output(spark: SparkSession, path: str) -> str:
    """Mark ``path`` as a library-managed output that a rerun may overwrite, and return it.

    The marker file is stored next to the output so that it also covers partial writes.

    Raises:
        InputError: If ``path`` already holds unmanaged data, such as the job's own input.
    """
    _, hadoop_path = _resolve_hadoop_path(spark, path)
    marker_path = f"{hadoop_path.getParent().toString() or '.'}/_{hadoop_path.getName()}.reachwise"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise InputError(f"will not replace {path}, which is not an earlier output")
        write_text(spark, marker_path, "")
    return path

"""Small-file helpers built on the Hadoop FileSystem API (HDFS, object stores, local)."""

import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM; one Py4J call per entry is slow for directories with many versions.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return sorted(child.rpartition("/")[2] for child in joined.splitlines())


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a new file, failing if it already exists."""
    _write(spark, path, text, overwrite=False)


def write_hint(spark: SparkSession, path: str, value: object) -> None:
    """Write or overwrite a JSON hint file, which readers treat as optional."""
    _write(spark, path, json.dumps(value), overwrite=True)


def read_hint(spark: SparkSession, path: str):
    """Read a JSON hint file, returning None if it is missing, partially written or unreadable."""
    try:
        return read_json(spark, path)
    except (FileNotFoundError, json.JSONDecodeError, Py4JJavaError):
        return None


def _write(spark: SparkSession, path: str, text: str, overwrite: bool) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write a new JSON file."""
    create(spark, path, json.dumps(value))


def read_json(spark: SparkSession, path: str):
    """Read a JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()

"""Read and write small JSON documents (reports, models, markers) on any Hadoop-compatible file system."""

import json

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves to the same location in every process."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_document(spark: SparkSession, path: str, document: dict) -> None:
    """Overwrite `path` with `document` as JSON. Dates and other non-JSON types are serialized as strings."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, default=str).encode())
    finally:
        stream.close()


def read_document(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON document at `path`, or return None if it is missing or only partially written."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted lexicographically."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def fingerprint_files(spark: SparkSession, pattern: str) -> list[list[int]]:
    """Return the file count, size and modification time of each path matching `pattern`, to detect input changes."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    fingerprints = []
    for status in file_system.globStatus(hadoop_path) or []:
        summary = file_system.getContentSummary(status.getPath())
        fingerprints.append(
            [summary.getFileCount(), summary.getLength(), status.getModificationTime()]
        )
    return fingerprints

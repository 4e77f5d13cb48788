"""Path utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if `path` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"the output path {path} already exists")


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def has_matching_paths(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def get_input_files(df: DataFrame) -> list[str]:
    """Return the same URIs as `df.inputFiles()`, without making one JVM call per file."""
    uris = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    return [uri for uri in uris.mkString(" ").split(" ") if uri]


def escape_glob(path: str) -> str:
    """Escape `path` so that it matches literally as a glob, even in a comma-separated list."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path).replace(",", r"{\,}")


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create the `_SUCCESS` marker in `folder`, regardless of Spark's writer configuration."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.createNewFile(hadoop_path)


def publish_file(spark: SparkSession, temp_path: str, final_path: str) -> None:
    """Rename a fully written file from `temp_path` to `final_path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, final_path)[1]):
        raise OSError(f"could not rename {temp_path} to {final_path}")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

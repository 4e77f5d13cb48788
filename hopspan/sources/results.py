"""Read and write histograms, visits and search states. Writers never overwrite an existing path."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hopspan.schemas import HISTOGRAM_SCHEMA, SEARCH_STATE_SCHEMA, VISITS_SCHEMA
from hopspan.sources.folders import (
    escape_glob,
    write_success_marker,
    list_matching_paths,
    publish_file,
    require_path_absent,
)


def write_histogram(histogram: DataFrame, path: str) -> None:
    """Write one file of `distance<TAB>pairs` lines in ascending numeric order, without a header."""
    require_path_absent(histogram.sparkSession, path)
    finalize_histogram(histogram, path)


def finalize_histogram(histogram: DataFrame, path: str) -> None:
    """Complete a histogram write started by this job or by an interrupted one.

    The part file is published only once fully written, and the `_SUCCESS` marker is written last.
    """
    spark = histogram.sparkSession
    attempt_dir = f"{path}/_attempt-{uuid.uuid4().hex}"
    if not list_matching_paths(spark, f"{escape_glob(path)}/part-*"):
        # A histogram has one row per distance, so only the small final stage runs as a single task.
        sorted_histogram = histogram.repartition(1).sortWithinPartitions("distance")
        sorted_histogram.selectExpr("concat(distance, '\\t', pairs)").write.text(
            attempt_dir
        )
        [part_file] = list_matching_paths(spark, f"{escape_glob(attempt_dir)}/part-*")
        publish_file(spark, part_file, f"{path}/{part_file.rpartition('/')[2]}")
    write_success_marker(spark, path)


def read_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Read (distance, pairs) from a folder written by `write_histogram`."""
    return spark.read.csv(path, schema=HISTOGRAM_SCHEMA, sep="\t", mode="FAILFAST")


def read_histogram_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a histogram file as (line_no, value) rows, with 1-based line numbers."""
    text = spark.read.text(path, wholetext=True)
    lines = text.selectExpr("posexplode(split(value, '\\n')) AS (position, value)")
    return lines.where("value <> ''").selectExpr("position + 1L AS line_no", "value")


def store(rows: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write a Parquet table, optionally partitioned by `split_by`, and read it back."""
    spark = rows.sparkSession
    require_path_absent(spark, path)
    rows.write.parquet(path, partitionBy=split_by)
    return spark.read.schema(rows.schema).parquet(path).to(rows.schema.toNullable())


def snapshot_visits(visits: DataFrame, path: str) -> DataFrame:
    """Write (source, id, distance) as a Parquet table and read it back."""
    return store(visits.to(StructType.fromDDL(VISITS_SCHEMA)), path)


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `snapshot_visits`."""
    return spark.read.schema(VISITS_SCHEMA).parquet(path)


def snapshot_state(state: DataFrame, path: str) -> DataFrame:
    """Write a search state as a Parquet table and read it back."""
    return store(state.to(StructType.fromDDL(SEARCH_STATE_SCHEMA)), path)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `snapshot_state`."""
    return spark.read.schema(SEARCH_STATE_SCHEMA).parquet(path)


def write_report(report: DataFrame, path: str) -> None:
    """Write a small metrics report as JSON Lines."""
    require_path_absent(report.sparkSession, path)
    report.write.json(path, ignoreNullFields=False)

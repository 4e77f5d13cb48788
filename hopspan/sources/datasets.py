"""Batch and streaming readers for datasets: folders with a `<table>.parquet` path per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopspan import schemas

TABLE_SCHEMAS = {
    "edge_events": schemas.EDGE_EVENTS_SCHEMA,
    "pair_requests": schemas.PAIR_REQUESTS_SCHEMA,
    "search_state": schemas.SEARCH_STATE_SCHEMA,
    "toggle_events": schemas.EDGE_EVENTS_SCHEMA,
}
_FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, using its schema from `TABLE_SCHEMAS` if one is defined."""
    schema = TABLE_SCHEMAS.get(table_name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Read a table from `TABLE_SCHEMAS` as a stream that also picks up newly added files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    # Use a glob so that the path can be either a single file or a folder.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )

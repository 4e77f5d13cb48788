"""Helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopspan.plans.scratch import new_scratch_path
from hopspan.sources.datasets import read_table

# Denominator for fixed-rate sampling: one in this many vertices is selected as a source.
FIXED_DENOM = 10


def tables(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_edges")


def read_edges_and_landmarks(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return tables(spark, data_dir, "graph_edges", "landmarks")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "output")

"""The main job: read binary edge files and write a text histogram of shortest-path lengths."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hopspan.functions.sampling import DEFAULT_SEED
from hopspan.operators.distribution import hop_distribution
from hopspan.schemas import MAX_DEPTH, require_denom
from hopspan.sources.folders import require_path_absent
from hopspan.sources.results import finalize_histogram, read_histogram, write_report
from hopspan.sources.sequence_files import EdgeFiles, read_edge_folder

# The leading underscore makes histogram readers skip this subfolder of the output.
SET_ASIDE_FOLDER = "_set_aside"

logger = logging.getLogger(__name__)


def run_hop_distribution(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    denom: int,
    seed: int = DEFAULT_SEED,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Write the histogram for a folder of SequenceFiles, failing fast on invalid arguments."""
    require_denom(denom)
    require_path_absent(spark, output_path)
    files = read_edge_folder(spark, input_path)
    return write_hop_distribution(files, output_path, denom, seed, max_depth)


def write_hop_distribution(
    files: EdgeFiles,
    output_path: str,
    denom: int | None = None,
    seed: int = DEFAULT_SEED,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Write a report of any unreadable files, then the histogram; return the stored histogram."""
    spark = files.edges.sparkSession
    require_path_absent(spark, output_path)
    histogram = hop_distribution(files.edges, denom, seed, max_depth)
    # Check again: a concurrent run may have created the path during the long-running search.
    require_path_absent(spark, output_path)
    if unreadable_count := files.set_aside.count():
        report_path = f"{output_path}/{SET_ASIDE_FOLDER}"
        write_report(files.set_aside, report_path)
        logger.warning(
            "Set aside %d unreadable input files; see %s", unreadable_count, report_path
        )
    finalize_histogram(histogram, output_path)
    return read_histogram(spark, output_path)

"""Read and parse text edge lists: one decimal `src dst` pair per line, with `#` comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WHITESPACE_CHARS = " \t\r"
_EDGE_LINE_PATTERN = r"\A([+-]?[0-9]++)[ \t]++([+-]?[0-9]++)\z"


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (line_id, file_name, raw_line). `line_id` is unique but has gaps."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name",
        "value AS raw_line",
    )


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into new `outcome`, `src` and `dst` columns. Malformed lines never raise.

    Blank lines and comments are 'skipped'. A line is an 'edge' if it contains exactly two signed
    64-bit integers, separated by spaces or tabs. Any other line is 'rejected'.
    """
    trimmed = F.btrim("raw_line", F.lit(_WHITESPACE_CHARS))
    src, dst = (
        F.regexp_extract(trimmed, _EDGE_LINE_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    is_skipped = trimmed.isNull() | (trimmed == "") | trimmed.startswith("#")
    parsed = lines.withColumns({"src": src, "dst": dst, "is_skipped": is_skipped})
    is_edge = "src IS NOT NULL AND dst IS NOT NULL"
    return parsed.selectExpr(
        *lines.columns,
        f"CASE WHEN is_skipped THEN 'skipped' WHEN {is_edge} THEN 'edge' ELSE 'rejected' END"
        " AS outcome",
        f"if({is_edge}, src, NULL) AS src",
        f"if({is_edge}, dst, NULL) AS dst",
    )

"""Group-by helper for aggregates written as SQL expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_and_aggregate(frame: DataFrame, *keys: str, **aggregates: str) -> DataFrame:
    """Compute one column per named SQL aggregate, grouped by `keys` or globally if none given."""
    return frame.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )

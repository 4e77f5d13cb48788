"""Deterministic hash-based sampling by vertex id, independent of partitioning and degree."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopspan.schemas import DerivedDenom, require_denom

DEFAULT_SEED = 42
DEFAULT_SOURCES = 20


def vertex_digest(column: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the lowercase hex MD5 of '<seed>:<decimal id>'."""
    return F.md5(F.concat_ws(":", F.lit(seed), column))


def is_sampled(column: str, denom: int, seed: int = DEFAULT_SEED) -> Column:
    """Select about 1 in `denom` ids: those whose 15-digit hex digest prefix is divisible by it."""
    require_denom(denom)
    hash_value = F.conv(F.substring(vertex_digest(column, seed), 1, 15), 16, 10).cast(
        "bigint"
    )
    return hash_value % int(denom) == 0


def sampling_denominator(vertex_count: int, sample_size: int = DEFAULT_SOURCES) -> int:
    """Return the denominator that samples about `sample_size` of `vertex_count` vertices."""
    return DerivedDenom(max(1, vertex_count // sample_size))

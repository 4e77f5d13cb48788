"""SQL expressions for 64-bit bitmasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

MASK_WIDTH = 64

# Lookup table from each 4-bit value to its set bits.
_NIBBLE_BITS = ", ".join(
    f"array({', '.join(f'{bit}L' for bit in (1, 2, 4, 8) if nibble & bit)})"
    for nibble in range(16)
)


def mask_below(position: str) -> str:
    """Return SQL for the mask of all bits below `position`, which is clamped to [0, 64]."""
    low_bits = f"~shiftleft(-1L, int(greatest({position}, 0)))"
    return f"if({position} >= {MASK_WIDTH}, -1L, {low_bits})"


def mask_between(start: str, stop: str) -> str:
    """Return SQL for the mask of the bits from `start` (inclusive) to `stop` (exclusive)."""
    return f"({mask_below(stop)} & ~{mask_below(start)})"


def explode_set_bits(df: DataFrame, mask: str, width: int = MASK_WIDTH) -> DataFrame:
    """Emit one row per set bit in the low `width` bits of `mask`, with its value in `flag`."""
    nibbles = df.selectExpr(
        "*", f"explode(sequence(0, {max(width - 1, 0)}, 4)) AS _shift"
    )
    bits_expr = (
        f"explode(array({_NIBBLE_BITS})[int(shiftright({mask}, _shift) & 15)]) AS _bit"
    )
    flag_expr = "shiftleft(_bit, _shift) AS flag"
    return nibbles.selectExpr("*", bits_expr).selectExpr(
        "* EXCEPT (_shift, _bit)", flag_expr
    )

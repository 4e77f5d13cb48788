"""Task-local overlap counts for the membership bitmaps of a block.

Both public functions process one tile: `feeds`, whose `feed` column lists hubs, and `audiences`,
which has one `bitmap` per `hub` for a single `block`. A hub without a bitmap has no members in
that block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice
from operator import or_

import pyarrow as pa

from hopspan.plans.shipping import register_module_by_value

register_module_by_value(__name__)

_FEED_TYPE = pa.list_(pa.int64())


def surplus_counts(feeds: pa.Table, audiences: pa.Table) -> pa.Table:
    """Return (feed, surplus): the sum of a feed's bitmap cardinalities minus that of the union."""
    bitmaps = _bitmaps_by_hub(audiences)
    cardinalities = {hub: bitmap.bit_count() for hub, bitmap in bitmaps.items()}
    surplus = []
    for feed in feeds["feed"].to_pylist():
        hubs = [hub for hub in feed if hub in bitmaps]
        union = reduce(or_, map(bitmaps.get, hubs), 0)
        surplus.append(sum(map(cardinalities.get, hubs)) - union.bit_count())
    return pa.table(
        {
            "feed": feeds["feed"].cast(_FEED_TYPE),
            "surplus": pa.array(surplus, pa.int64()),
        }
    )


def most_shared(feeds: pa.Table, audiences: pa.Table) -> pa.Table:
    """Return (feed, block, bit, via_hubs) for the `need` most frequent bits in a feed's bitmaps.

    Ties go to the lower bit position. Bits set in only one bitmap are excluded.
    """
    bitmaps = _bitmaps_by_hub(audiences)
    feed_rows, bits, counts = [], [], []
    for row, (feed, limit) in enumerate(
        zip(feeds["feed"].to_pylist(), feeds["need"].to_pylist())
    ):
        bit_slices = _bit_sliced_sum(bitmaps[hub] for hub in feed if hub in bitmaps)
        for bit, count in islice(
            _iter_top_counts(bit_slices, reduce(or_, bit_slices[1:], 0)), limit
        ):
            feed_rows.append(row)
            bits.append(bit)
            counts.append(count)
    result = pa.table({"feed": feeds["feed"].cast(_FEED_TYPE), "block": feeds["block"]})
    result = result.take(pa.array(feed_rows, pa.int64())).append_column(
        "bit", pa.array(bits, pa.int64())
    )
    return result.append_column("via_hubs", pa.array(counts, pa.int32()))


def _bitmaps_by_hub(audiences: pa.Table) -> dict[int, int]:
    bitmaps = (
        int.from_bytes(bitmap, "little") for bitmap in audiences["bitmap"].to_pylist()
    )
    return dict(zip(audiences["hub"].to_pylist(), bitmaps))


def _bit_sliced_sum(bitmaps: Iterable[int]) -> list[int]:
    """Sum bitmaps at all positions in parallel. Slice i holds bit i of each position's count."""
    bit_slices: list[int] = []
    for carry in bitmaps:
        for i, bit_slice in enumerate(bit_slices):
            bit_slices[i], carry = bit_slice ^ carry, bit_slice & carry
        if carry:
            bit_slices.append(carry)
    return bit_slices


def _iter_top_counts(
    bit_slices: list[int], mask: int, count: int = 0
) -> Iterator[tuple[int, int]]:
    """Yield (position, count) for set bits of `mask`, by descending count, ascending position."""
    if mask and bit_slices:
        *lower_slices, top_slice = bit_slices
        yield from _iter_top_counts(lower_slices, mask & top_slice, 2 * count + 1)
        yield from _iter_top_counts(lower_slices, mask & ~top_slice, 2 * count)
        return
    while mask:
        remaining = mask & (mask - 1)
        yield (mask ^ remaining).bit_length() - 1, count
        mask = remaining

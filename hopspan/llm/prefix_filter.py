"""An exact prefix filter for dense groups that sketches cannot separate (Xiao et al., 2008).

Shingles are sorted by ascending document frequency. Two sets can only overlap from their first
common shingle onward, so for a similar pair that shingle must be in both prefixes. Each position
in a set therefore limits the size of a matching set (the `room` column), and the limit drops
quickly. Shared boilerplate sorts last in every set, where the limit rules out any match, so it
generates no candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.llm.arrays import sizes_to_bounds, bounds_to_segment_ids
from hopspan.llm.frames import checkpoint_and_free_shuffle, to_single_row_list
from hopspan.llm.shingles import build_shingle_sets
from hopspan.llm.text import slice_by_bytes
from hopspan.plans.checkpoints import checkpoint, checkpoint_table
from hopspan.plans.joins import balanced_join

# A block's sets are dictionary-encoded: the packed `codes` index into its distinct `shingles`.
_BLOCK_SCHEMA = """block bigint, vertices array<bigint>, sizes array<bigint>, codes binary,
            shingles array<bigint>, holders array<int>"""
_ENTRY_SCHEMA = "shingle bigint, vertex bigint, size bigint, room bigint"


def find_prefix_groups(
    texts: DataFrame, threshold: Fraction, words: int, leaf_size: int
) -> DataFrame:
    """Return (root, dense, vertex, slack) such that every similar pair of `texts` shares a group.

    `texts` is (node, vertex, text); each node's texts are colocated to pre-aggregate shingle
    counts before shuffling them. A group is `dense` if more than `leaf_size` sets have its shingle
    in their prefix. `slack` is a set's maximum match size minus its own size, which is never
    negative for the smaller set of a similar pair.
    """
    sort_keys = ["node", "vertex"]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = checkpoint_and_free_shuffle(
        sorted_texts.mapInArrow(partial(_build_blocks, words), _BLOCK_SCHEMA)
    )

    block_counts = blocks.selectExpr(
        "block", "inline(arrays_zip(shingles, holders)) AS (shingle, holders)"
    )
    shared_shingles = checkpoint(
        group_and_aggregate(block_counts, "shingle", total="sum(holders)").where(
            "total > 1"
        )
    )
    doc_freqs = balanced_join(block_counts, shared_shingles, ["shingle"])
    doc_freqs = group_and_aggregate(
        doc_freqs, "block", totals="collect_list(struct(shingle, total))"
    )
    blocks_with_freqs = blocks.drop("holders").join(doc_freqs, "block")
    prefix_entries = checkpoint_table(
        blocks_with_freqs.mapInArrow(partial(_prefixes, threshold), _ENTRY_SCHEMA)
    ).frame

    buckets = group_and_aggregate(
        prefix_entries,
        "shingle",
        root="min(vertex)",
        dense=f"count(1) > {leaf_size}",
        paired="count(1) > 1",
        least_size="min(size)",
        most_room="max(room)",
    )
    buckets = checkpoint(buckets.where("paired AND most_room >= least_size"))
    candidates = balanced_join(prefix_entries, buckets, ["shingle"])
    candidates = candidates.where("room >= least_size AND size <= most_room")
    return group_and_aggregate(
        candidates, "root", "dense", "vertex", slack="max(room - size)"
    )


def _build_blocks(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            sets = build_shingle_sets(batch["text"][chunk], words)
            vertices = batch["vertex"][chunk]
            shingles, codes, doc_counts = np.unique(
                np.concatenate(sets).view(np.int64),
                return_inverse=True,
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "block": vertices[:1],
                    "vertices": to_single_row_list(vertices),
                    "sizes": to_single_row_list(np.fromiter(map(len, sets), np.int64)),
                    "codes": [codes.astype("<u4").tobytes()],
                    "shingles": to_single_row_list(shingles),
                    "holders": to_single_row_list(doc_counts.astype(np.int32)),
                }
            )


def _prefixes(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's shared shingles at positions that still allow its smallest valid match."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        vertices, sizes, shingles = (
            block[name].flatten().to_numpy()
            for name in ("vertices", "sizes", "shingles")
        )
        shared_shingles, shared_freqs = (
            field.to_numpy() for field in block["totals"].flatten().flatten()
        )
        doc_freqs = np.ones(len(shingles), np.int64)
        doc_freqs[np.searchsorted(shingles, shared_shingles)] = shared_freqs
        freq_order = np.argsort(doc_freqs, kind="stable")

        bounds = sizes_to_bounds(sizes)
        set_idx = bounds_to_segment_ids(bounds)
        codes = np.frombuffer(block["codes"][0].as_buffer(), "<u4")
        ranks = np.sort(set_idx * len(shingles) + np.argsort(freq_order)[codes]) % len(
            shingles
        )
        codes = freq_order[ranks]
        suffix_lengths = bounds[set_idx + 1] - np.arange(len(set_idx))
        prefix_mask = (doc_freqs[codes] > 1) & (
            suffix_lengths * denominator >= sizes[set_idx] * numerator
        )
        set_idx = set_idx[prefix_mask]
        codes = codes[prefix_mask]
        suffix_lengths = suffix_lengths[prefix_mask]
        yield pa.record_batch(
            {
                "shingle": shingles[codes],
                "vertex": vertices[set_idx],
                "size": sizes[set_idx],
                "room": suffix_lengths * (denominator + numerator) // numerator
                - sizes[set_idx],
            }
        )

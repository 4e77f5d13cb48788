"""Ranked lexical search: exact BM25 top-k retrieval for a batch of queries, with max-sketch pruning.

A typical use is finding the documents most similar to each item of a benchmark. The corpus is
tokenized once into *segments*, rows that each hold the term counts of a few hundred documents.
Segments are never shuffled: query blocks are broadcast, and each task returns only its local top-k.
Segments contain no corpus-level statistics, so a stored index grows just by appending segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.llm.arrays import (
    sizes_to_bounds,
    unique_with_counts,
    bounds_to_segment_ids,
)
from hopspan.llm.frames import (
    to_single_row_list,
    apply_sliced_udf,
    unnest_row,
    with_prefix_sum,
)
from hopspan.llm.max_sketch import TopKAccumulator, Postings, QueryTerms
from hopspan.llm.text import binary_array, flatten_bytes, hash_bytes, slice_by_bytes
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint, union_all
from hopspan.plans.joins import balanced_join
from hopspan.plans.sessions import session_with_settings
from hopspan.schemas import require_integer, require_integer_columns
from hopspan.sources.stored import VersionedTable

_SEGMENT_SCHEMA = """ids array<bigint>, lengths array<bigint>, sizes array<bigint>, terms binary,
              counts binary, vocabulary array<binary>, holders array<bigint>"""
_CORPUS_AGGREGATES = {
    "documents": "coalesce(sum(size(array_remove(lengths, 0L))), 0)",
    "total_length": "coalesce(sum(aggregate(lengths, 0L, (sum, length) -> sum + length)), 0)",
}
_HIT_SCHEMA = "query bigint, doc_id bigint, score bigint"
_SEGMENT_BYTES = 1 << 21
_SEGMENT_DOCUMENTS = 1024
# Minimum size a query counts for in a block, to account for its row of score upper bounds.
_MIN_QUERY_SIZE = 32
# Each segment row is megabytes in size, and the Parquet reader would otherwise buffer thousands.
_SMALL_READ_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "8"}

# Maps each byte to its normalized value, or to 0 if it is a term delimiter.
_TERM_BYTE_MAP = np.array(
    [b if b > 0x7F else ord(chr(b).lower()) * chr(b).isalnum() for b in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic, so scores do not depend on summation order.

    A score is about 10^9 times the sum of idf * tf / (tf + k1 * (1 - b + b * length / mean)).
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        require_integer("k1_tenths", self.k1_tenths, 0)
        require_integer("b_percent", self.b_percent, 0, 100)

    def damping(
        self, lengths: list[int], num_docs: int, total_length: int
    ) -> np.ndarray:
        """Return the length normalization 1000 * k1 * (1 - b + b * length / mean) per document."""
        b = self.b_percent
        length_norms = [
            100 - b + b * length * num_docs // total_length for length in lengths
        ]
        return self.k1_tenths * np.array(length_norms, np.int64)


@dataclass(frozen=True)
class LexicalIndex:
    """Index segments, the number of `documents` with at least one term, and their total length."""

    segments: DataFrame
    documents: int
    total_length: int


def build_index(docs: DataFrame) -> LexicalIndex:
    """Index the full text of each (doc_id, text) row in a single pass with no shuffle.

    A term is a sequence of ASCII alphanumeric or non-ASCII characters, with A to Z lowercased.
    Texts that are null or have no terms are neither counted nor matched. Duplicate rows are counted
    separately. Each text is loaded whole and uses about 8x its size in memory, or 20x if its terms
    are single letters.
    """
    segments = checkpoint(_build_segments(docs), **_CORPUS_AGGREGATES)
    return LexicalIndex(segments.frame, **segments.metrics)


class StoredIndex:
    """An incremental Parquet-backed index, appended in batches so each text is tokenized only once.

    Rankings are identical to those from `build_index` over the documents of all batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._batches = VersionedTable(
            session_with_settings(spark, _SMALL_READ_BATCH_CONF), path, _SEGMENT_SCHEMA
        )

    def add(self, batch: int, docs: DataFrame) -> None:
        """Index (doc_id, text) rows under the number `batch`. No-op if that batch already exists."""
        require_integer("batch", batch, 0)
        self._batches.write(batch, _build_segments(docs))

    def open(self, up_to: int | None = None) -> LexicalIndex:
        """Load all batches, or only those numbered <= `up_to`. The index is empty if there are none."""
        segments_df = self._batches.read_all()
        if up_to is not None:
            segments_df = segments_df.where(F.col("version") <= up_to)
        return LexicalIndex(
            segments_df.drop("version"),
            *group_and_aggregate(segments_df, **_CORPUS_AGGREGATES).first(),
        )


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    sketch_width: int = 4096,
    block_terms: int = 65_536,
) -> DataFrame:
    """Join each row of `queries` to its top `k` documents, adding `rank`, `doc_id` and `score`.

    The query is the row's full `text`, with terms weighted by their frequency in it. Only positive
    scores are returned, so a null or empty query, or an empty table, produces no rows. Ties are
    broken by ascending id, nulls last. Duplicate queries each get their own results.

    Results are exact. `sketch_width` controls how many documents are pruned before exact scoring.
    Queries are broadcast in blocks of about `block_terms` distinct terms, with one pass per block.
    """
    for name, value in (
        ("k", k),
        ("sketch_width", sketch_width),
        ("block_terms", block_terms),
    ):
        require_integer(name, value, 1)
    spark = queries.sparkSession
    terms = apply_sliced_udf(_tokenize_terms, "array<binary>", F.col("text")).alias(
        "terms"
    )
    query_size = F.greatest(F.size(F.array_distinct("terms")), F.lit(_MIN_QUERY_SIZE))
    tokenized_queries = queries.select(F.struct("*").alias("row"), terms)
    # A query's id is the cumulative size of the preceding queries, which also determines its block.
    tokenized_queries, total_size = with_prefix_sum(
        tokenized_queries, "query", [], query_size
    )
    tokenized_queries = checkpoint(tokenized_queries)
    weights_df = _compute_term_weights(index, tokenized_queries).frame

    hit_dfs = [spark.createDataFrame([], f"{_HIT_SCHEMA}, rank int")]
    for start in range(0, total_size, block_terms):
        block = weights_df.where(
            F.col("query").between(start, start + block_terms - 1)
        ).toArrow()
        if len(block):
            block_broadcast = spark.sparkContext.broadcast(block.sort_by("query"))
            corpus_stats = index.documents, index.total_length
            search_fn = partial(
                _search_partition,
                block_broadcast,
                k,
                scoring,
                corpus_stats,
                sketch_width,
            )
            hit_dfs.append(
                checkpoint(
                    _top_k_per_query(
                        index.segments.mapInArrow(search_fn, _HIT_SCHEMA), k
                    )
                ).frame
            )
            block_broadcast.unpersist()

    results_df = tokenized_queries.frame.join(union_all(hit_dfs), "query")
    return unnest_row(
        results_df, **{name: F.col(name) for name in ("rank", "doc_id", "score")}
    )


def _compute_term_weights(
    index: LexicalIndex, tokenized_queries: MeasuredFrame
) -> MeasuredFrame:
    """Return (query, term, weight), where weight is query term frequency * 1000 * corpus-wide idf."""
    query_terms_df = tokenized_queries.frame.select(
        "query", F.explode("terms").alias("term")
    )
    query_terms_df = checkpoint(
        group_and_aggregate(query_terms_df, "query", "term", uses="count(1)")
    ).frame
    term_hashes = checkpoint(
        query_terms_df.select(F.xxhash64("term").alias("hash")).distinct()
    )
    doc_freqs_df = index.segments.selectExpr(
        "inline(arrays_zip(vocabulary, holders)) AS (term, holders)"
    )
    doc_freqs_df = doc_freqs_df.join(
        term_hashes.for_join(), F.xxhash64("term") == F.col("hash"), "left_semi"
    )
    idf_expr = f"floor(1000 * ln({2 * index.documents + 2}D / (2 * sum(holders) + 1)))"
    idfs = checkpoint(
        group_and_aggregate(doc_freqs_df, "term", idf=idf_expr).where("idf > 0")
    )
    joined_df = balanced_join(query_terms_df, idfs, ["term"])
    return checkpoint(joined_df.selectExpr("query", "term", "uses * idf AS weight"))


def _top_k_per_query(hits_df: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits_df.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


def _tokenize_terms(texts: pa.Array) -> pa.ListArray:
    data, byte_bounds = flatten_bytes(texts, b" ")
    data = _TERM_BYTE_MAP[data]
    is_term_byte = data > 0
    term_edges = np.flatnonzero(np.diff(is_term_byte, prepend=False))
    terms = binary_array(
        data[is_term_byte], sizes_to_bounds(term_edges[1::2] - term_edges[::2])
    )
    bounds = np.searchsorted(term_edges[::2], byte_bounds)
    return pa.ListArray.from_arrays(bounds, terms.cast(pa.binary()))


def _build_segments(docs: DataFrame) -> DataFrame:
    require_integer_columns(docs, "doc_id")
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _iter_segment_batches, _SEGMENT_SCHEMA
    )


def _iter_segment_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SEGMENT_BYTES):
            for start in range(row_slice.start, row_slice.stop, _SEGMENT_DOCUMENTS):
                docs = batch[start : min(start + _SEGMENT_DOCUMENTS, row_slice.stop)]
                if len((term_lists := _tokenize_terms(docs["text"])).values):
                    yield _encode_segment(docs["doc_id"], term_lists)


def _encode_segment(doc_ids: pa.Array, term_lists: pa.ListArray) -> pa.RecordBatch:
    """Encode one segment row. `terms` packs vocabulary indices, `sizes[i]` of them for document i."""
    encoded = term_lists.values.dictionary_encode()
    bounds = term_lists.offsets.to_numpy().astype(np.int64)
    vocab_size = len(encoded.dictionary)
    doc_term_keys, counts = unique_with_counts(
        bounds_to_segment_ids(bounds) * vocab_size + encoded.indices.to_numpy()
    )
    doc_indices, term_ids = np.divmod(doc_term_keys, vocab_size)
    return pa.record_batch(
        {
            "ids": to_single_row_list(doc_ids),
            "lengths": to_single_row_list(np.diff(bounds)),
            "sizes": to_single_row_list(
                np.bincount(doc_indices, minlength=len(doc_ids))
            ),
            "terms": [term_ids.astype("<u4").tobytes()],
            "counts": [counts.astype("<u4").tobytes()],
            "vocabulary": to_single_row_list(encoded.dictionary),
            "holders": to_single_row_list(np.bincount(term_ids)),
        }
    )


def _decode_postings(
    segment: pa.RecordBatch, scoring: Bm25, corpus: tuple[int, int]
) -> Postings:
    term_ids, counts = (
        np.frombuffer(segment[name][0].as_buffer(), "<u4").astype(np.int64)
        for name in ("terms", "counts")
    )
    doc_indices = bounds_to_segment_ids(
        sizes_to_bounds(segment["sizes"].flatten().to_numpy())
    )
    length_norms = scoring.damping(segment["lengths"][0].as_py(), *corpus)
    impacts = 1_000_000_000 * counts // (1000 * counts + length_norms[doc_indices])
    data, bounds = flatten_bytes(segment["vocabulary"].flatten())
    term_hashes = hash_bytes(data, bounds[:-1], bounds[1:])
    return Postings(
        segment["ids"].flatten(), term_hashes, doc_indices, term_ids, impacts
    )


def _search_partition(
    shared: Broadcast,
    k: int,
    scoring: Bm25,
    corpus: tuple[int, int],
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block = shared.value
    query_ids, query_indices = np.unique(block["query"].to_numpy(), return_inverse=True)
    encoded_terms = block["term"].combine_chunks().dictionary_encode()
    weights = block["weight"].to_numpy()
    top_k = TopKAccumulator(len(query_ids), k)
    for segment in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        block_term_ids = pc.index_in(
            segment["vocabulary"].flatten(), encoded_terms.dictionary
        )
        block_to_segment = np.full(len(encoded_terms.dictionary) + 1, -1)
        block_to_segment[block_term_ids.fill_null(-1).to_numpy()] = np.arange(
            len(block_term_ids)
        )
        term_ids = block_to_segment[encoded_terms.indices.to_numpy()]
        in_segment = term_ids >= 0
        bounds = sizes_to_bounds(
            np.bincount(query_indices[in_segment], minlength=len(query_ids))
        )
        queries = QueryTerms(term_ids[in_segment], weights[in_segment], bounds)
        top_k.consider(_decode_postings(segment, scoring, corpus), queries, width)

    hit_indices = np.nonzero(top_k.scores)
    doc_ids = pa.array(top_k.ids[hit_indices], mask=top_k.anonymous[hit_indices])
    yield pa.record_batch(
        {
            "query": query_ids[hit_indices[0]],
            "doc_id": doc_ids,
            "score": top_k.scores[hit_indices],
        }
    )

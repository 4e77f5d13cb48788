"""Tests for byte-level BPE against tiktoken, and sequence packing against tokenizers and a reference packer."""

from __future__ import annotations

import random
import struct
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from hopspan.llm import bpe
from hopspan.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from hopspan.llm.packing_plan import plan_packing
from hopspan.llm.text import TokenizedWords
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_docs_df,
    random_text,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import create_df

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u2028\u205f\u3000\u200b\ufeff",
    *[
        "  ",
        "the",
        "The",
        "'s",
        "'ll",
        "'",
        "S",
        "é",
        "\u0301",
        "Σ",
        "漢",
        "🙂",
        "42",
        "½",
        "…",
        "!",
    ],
    "<|endoftext|>",
]


def generate_edge_case_texts(count: int) -> list[str | None]:
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(count)
    ]
    return [*texts, texts[0], *EDGE_CASE_TEXTS]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids))


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    pattern = bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_bpe_matches_tiktoken_and_round_trips(spark, name):
    ranks = bpe.read_ranks(vocabulary(name))
    rng = random.Random(5)
    texts = generate_edge_case_texts(2000) + [
        "".join(rng.choices("etaoin", k=40_000)),
        random_text(rng, 20_000),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, texts))
    actual = collect_sorted_by_id(bpe.decode(bpe.encode(docs, ranks), ranks))
    reference = build_tiktoken_encoding(ranks)
    for row, text in zip(actual, texts, strict=True):
        assert unpack_token_ids(row.ids) == reference.encode_ordinary(text or "")
        assert (row.n_tokens, row.decoded) == (len(row.ids) // 4, (text or "").encode())
    assert_conflicting_columns_preserved(actual)
    assert bpe.decode(bpe.encode(docs.limit(0), ranks), ranks).count() == 0


def test_word_cache_handles_hash_collisions(spark):
    # Two synthetic words with the same 64-bit hash.
    words = ["uxefpcphdaaadada", "ihjqcvtcztjxxdxy"] * 2
    assert len(set(TokenizedWords(pa.array(words)).hashes)) == 1
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    docs = create_docs_df(spark, words, 1)
    ranks = bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    actual = [
        unpack_token_ids(row.ids)
        for row in collect_sorted_by_id(bpe.encode(docs, ranks))
    ]
    assert actual == build_tiktoken_encoding(ranks).encode_ordinary_batch(words)

    path = vocabulary("word_bpe_49k.json")
    actual = [
        unpack_token_ids(row.ids)
        for row in collect_sorted_by_id(tokenize_pieces(docs, path, by_word=True))
    ]
    expected = Tokenizer.from_file(path).encode_batch(words, add_special_tokens=False)
    assert actual == [[*encoded.ids, 1] for encoded in expected]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1),
)
def test_rank_queue_merger_matches_tiktoken_for_any_rank_order(tokens, text):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): 256 + 100 * index for index, token in enumerate(tokens)}
    merger = bpe.RankQueueMerger(ranks)
    for piece in (text, text * 7):
        assert merger.merge(piece.encode()) == build_tiktoken_encoding(
            ranks
        ).encode_ordinary(piece)


def test_decode_handles_null_and_rejects_unknown_ids(spark):
    ranks = {bytes([byte]): byte for byte in range(256)}
    assert (
        bpe.decode(create_df(spark, [(None,)], "ids binary"), ranks).first().decoded
        == b""
    )
    with pytest.raises(PythonException):
        bpe.decode(
            create_df(spark, [(struct.pack("<I", 256),)], "ids binary"), ranks
        ).collect()


def expected_sequence_fills(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fills = []
    while large_lengths:
        fills.append(large_lengths.pop())
        if candidate_lengths := [
            length for length in large_lengths if fills[-1] + length <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            fills[-1] += candidate_lengths[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_fills := [fill for fill in fills if fill + length <= capacity]:
            fills[fills.index(max(candidate_fills))] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_contiguous_fills(placements) -> list[int]:
    """Assert (sequence, offset, length) placements are contiguous and return the sorted sequence lengths."""
    fills = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(0, 12)))
def test_packing_plan_matches_sequential_reference(histogram):
    lengths = sorted(Counter(histogram).elements())
    placements = []
    items = []
    for run in plan_packing(histogram, 30):
        for index in range(run.items):
            bin_offset, slot = divmod(index, run.per_bin)
            placements.append(
                (run.first_bin + bin_offset, run.offset + slot * run.length, run.length)
            )
            items.append((run.first_item + index, run.length))
    assert sorted(items) == list(enumerate(lengths))
    assert get_contiguous_fills(placements) == expected_sequence_fills(lengths, 30)


@pytest.mark.parametrize("by_word", [False, True])
def test_tokenize_pieces_matches_reference_tokenizer(spark, by_word):
    path = vocabulary("word_bpe_49k.json")
    texts = generate_edge_case_texts(1000) + [
        "a " * 15,
        "a " * 16,
        random_text(random.Random(6), 3000),
    ]
    token_ids_by_doc = defaultdict(list)
    for row in sorted(
        tokenize_pieces(
            create_docs_df(spark, texts), path, 16, by_word=by_word
        ).collect()
    ):
        assert row.start == 16 * row.piece == len(token_ids_by_doc[row.doc_id])
        assert 0 < row.length == len(row.ids) // 4 <= 16
        token_ids_by_doc[row.doc_id] += unpack_token_ids(row.ids)
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        assert token_ids_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]


def test_packed_sequences_contain_each_piece_exactly_once(spark):
    rng = random.Random(7)
    rows = [(doc_id, random_text(rng, rng.randint(0, 40))) for doc_id in range(150)]
    rows += [(None, "no id"), (200, None), *[(201, "a repeated row")] * 80]
    docs = with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA))
    pieces_df = tokenize_pieces(docs, vocabulary("word_bpe_49k.json"), 64, by_word=True)
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 64)

    actual = packed_df.collect()
    input_pieces = pieces_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(input_pieces)
    fills = get_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fills == expected_sequence_fills([row.length for row in input_pieces], 64)
    assert_conflicting_columns_preserved(actual)

    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    for row in actual:
        assert sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ] == unpack_token_ids(row.ids)


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    schema = "doc_id bigint, piece int, length bigint"
    empty_df = pack_pieces(create_df(spark, [], f"{schema}, ids binary"))
    assert empty_df.count() == assemble_sequences(empty_df).count() == 0
    with pytest.raises(ValueError):
        pack_pieces(create_df(spark, [(1, 0, 9), (2, 0, None)], schema), 8)

"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from marginloom.llm import plans
from marginloom.llm.byte_pairs import (
    BytePairMerger,
    RankQueue,
    decode_documents,
    encode_documents,
    parse_ranks,
)
from marginloom.llm.word_memo import CachedWordEncoder
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.tables import create_df


@pytest.fixture(scope="module")
def ranks_path():
    return plans.resolve_vocabulary_path(plans.RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks_path):
    return brute_force.load_tiktoken_encoding(ranks_path)


def test_queue_orders_by_rank_then_position_including_pushes_during_drain():
    queue, popped = RankQueue(70_000), []
    for entry in [(69_999, 0), (256, 9), (256, 2), (255, 5)]:
        queue.push(*entry)
    for entry in queue.drain():
        popped.append(entry)
        if entry == (256, 2):
            queue.push(0, 7)
    assert popped == [(255, 5), (256, 2), (0, 7), (256, 9), (69_999, 0)]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("abc", min_size=1),
)
def test_merges_match_tiktoken_for_arbitrary_rank_order(tokens, piece):
    ranks = {bytes([value]): value for value in range(256)}
    ranks |= {token.encode(): 256 + 97 * i for i, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    assert BytePairMerger(ranks).merge(piece.encode()) == encoding.encode_ordinary(
        piece
    )


def test_very_long_pre_tokens_match_tiktoken(ranks_path, library):
    merger = BytePairMerger(parse_ranks(Path(ranks_path).read_bytes()))
    for piece in (
        "a" * 40_001,
        "".join(random.Random(1).choices("etaoinshrdlü", k=40_000)),
    ):
        assert merger.merge(piece.encode()) == library.encode_ordinary(piece)


def test_cached_word_encoder_matches_tiktoken_under_cache_eviction(library):
    rng = random.Random(2)
    alphabet = [
        *"    \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000''stlAé漢19.,!🙂",
        "'ll",
        "the",
    ]
    encoder = CachedWordEncoder(library.encode_ordinary_batch, max_bytes=100_000)
    for _ in range(4):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(3000)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == list(
            map(library.encode_ordinary, texts)
        )
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_edge_case_documents_match_tiktoken_and_round_trip(spark, ranks_path, library):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "token_ids", "decoded"
    )
    result = decode_documents(encode_documents(docs, ranks_path), ranks_path)
    assert result.columns == docs.columns
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "token_ids", "decoded"), expected)


def test_null_and_unknown_ids_decode_to_null(spark, ranks_path, library):
    ids = [None, [], [10**6], [-1], [5, None], library.encode_ordinary("ok")]
    decoded = decode_documents(
        create_df(spark, "token_ids array<int>", *zip(ids)), ranks_path
    )
    assert [row.decoded for row in decoded.collect()] == [
        None,
        b"",
        None,
        None,
        None,
        b"ok",
    ]


def test_empty_table(spark, ranks_path):
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), ranks_path), ranks_path
        ).collect()
        == []
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairMerger({b"a": 0})


def test_sample_digests_match_reference(spark, sample, library):
    expected = []
    for doc_id, text in (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        ids = library.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(packed).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(plans.byte_pair_round_trip(spark, sample), expected)

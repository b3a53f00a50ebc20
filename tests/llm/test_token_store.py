"""Test rANS streams and the token store: lossless round trips, random access and corruption detection."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from marginloom.llm import plans, rans
from marginloom.llm.token_store import read_token_store, write_token_store
from tests.comparing import assert_same_rows
from tests.llm.brute_force import nulls_last
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def generate_skewed_ids(count):
    return np.random.default_rng(count).zipf(1.3, count) % 50_000


def build_expected_store(rows, tokenizer_file, end_id):
    tokenizer = Tokenizer.from_file(plans.resolve_vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (nulls_last(row[0]), (row[1] or "").encode())
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), ids
        start += len(ids)


class TestStreams:
    @pytest.mark.parametrize(
        "count",
        [
            1,
            7,
            rans.IDS_PER_BLOCK - 1,
            rans.IDS_PER_BLOCK,
            rans.IDS_PER_BLOCK + 1,
            100_000,
        ],
    )
    def test_round_trip(self, count):
        assert np.array_equal(
            rans.decode(rans.encode(generate_skewed_ids(count))),
            generate_skewed_ids(count),
        )

    @pytest.mark.parametrize(
        "ids", [np.zeros(20_000, int), 2**24 - 1 - np.arange(200_000)]
    )
    def test_round_trip_with_single_symbol_and_large_alphabet(self, ids):
        assert np.array_equal(rans.decode(rans.encode(ids)), ids)

    @pytest.mark.parametrize("token_id", [-1, 2**24])
    def test_rejects_out_of_range_token_id(self, token_id):
        with pytest.raises(ValueError, match="must lie between"):
            rans.encode(np.array([token_id]))

    def test_encoded_size_is_close_to_entropy(self):
        ids = generate_skewed_ids(1_000_000) % 1000
        counts = np.unique_counts(ids).counts
        assert (
            len(rans.encode(ids))
            < 1.04 * (counts * np.log2(len(ids) / counts)).sum() / 8
        )

    def test_range_read_decodes_only_overlapping_blocks(self):
        ids = generate_skewed_ids(50_000)
        # The last block is deliberately corrupted.
        corrupted = rans.encode(ids)[:-40] + bytes(40)
        for start, stop in [
            (0, 1),
            (8_000, 8_400),
            (16_384, 24_576),
            (9_000, 9_000),
            (8_192, 8_192),
        ]:
            assert np.array_equal(rans.decode(corrupted, start, stop), ids[start:stop])
        with pytest.raises(rans.CorruptStreamError):
            rans.decode(corrupted)

    @pytest.mark.parametrize("place", [0, 5, 9, 14, 100, -5000, -100])
    def test_detects_bit_flip_and_truncation(self, place):
        # Deliberately corrupted.
        stream = bytearray(rans.encode(generate_skewed_ids(30_000)))
        stream[place] ^= 4
        for corrupted in (stream, stream[:place]):
            with pytest.raises(rans.CorruptStreamError):
                rans.decode(bytes(corrupted))


@pytest.mark.parametrize("tokenizer_file", [plans.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, tmp_path, configure, tokenizer_file
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = make_edge_case_rows() + [
        (200 - i, generate_text(i, 10 * i)) for i in range(40)
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "part", "offset", "start", "token_ids"
    )
    write_token_store(
        docs,
        str(tmp_path),
        plans.resolve_vocabulary_path(tokenizer_file),
        end_id=7,
        segment_ids=2000,
    )

    expected = list(build_expected_store(rows, tokenizer_file, 7))
    assert_same_rows(read_token_store(spark, str(tmp_path)), expected)
    in_range = [row for row in expected if row[0] is not None and 55 <= row[0] <= 170]
    assert_same_rows(
        read_token_store(spark, str(tmp_path), doc_ids=(55, 170)), in_range
    )
    assert read_token_store(spark, str(tmp_path), doc_ids=(20, 30)).isEmpty()


def test_empty_store_returns_no_rows_and_is_not_overwritten(spark, tmp_path):
    write_args = (
        make_documents_df(spark, []),
        str(tmp_path),
        plans.resolve_vocabulary_path(plans.TOKENIZER_FILE),
    )
    write_token_store(*write_args)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*write_args)


def test_round_trip_checksums_match_on_sample_data(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row[:3], crc32(np.array(row[3], "<u4")))
        for row in build_expected_store(rows, plans.TOKENIZER_FILE, 0)
    ]
    assert_same_rows(plans.token_store_round_trip(spark, sample), expected)

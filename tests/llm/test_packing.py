import math
import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyloom.errors import InputError
from skyloom.llm import jobs
from skyloom.llm.packing import BestFitPacker, pack_pieces, build_sequences
from skyloom.llm.tokens import Encoder, tokenize_documents
from tests.llm.conftest import EDGE_CASE_ROWS, sort_rows, generate_text

FRAGMENTS = [*" \t\n\r\v\f\x1c\x85\xa0 ́'sSΣİé1.!🙂", "<|endoftext|>", "word", "'ll"]


def tokenizer_path(name=jobs.TOKENIZER):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def reference_chunks(rows, chunk_size):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, chunk_index, start, len(ids[start : start + chunk_size]), ids[
                start : start + chunk_size
            ].tobytes()


def get_sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that it has no gaps or overlaps."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(lengths, max_open_bins):
    packer = BestFitPacker(20, max_open_bins)
    bin_loads = []
    n_closed = 0
    for length in lengths:
        best_load = max((load for load in bin_loads if load + length <= 20), default=0)
        bin_id, offset = packer.place(length)
        assert offset == best_load and (
            best_load or bin_id == n_closed + len(bin_loads)
        )
        if best_load:
            bin_loads.remove(best_load)
        if best_load + length == 20:
            n_closed += 1
            continue
        if len(bin_loads) == max_open_bins:
            bin_loads.remove(max(bin_loads))
            n_closed += 1
        bin_loads.append(best_load + length)


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(
        Path(tokenizer_path(name)).read_text(encoding="utf-8"), cached_words=50
    )

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
                "".join
            ),
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder([text.encode() for text in texts])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()


def test_chunks_round_trip_through_packed_sequences(documents):
    rows = [
        *EDGE_CASE_ROWS,
        *[(seed, generate_text(seed, seed)) for seed in range(120)],
    ]
    packed_df = pack_pieces(
        tokenize_documents(documents(rows), tokenizer_path(), 1, 256),
        256,
        open_bins=4,
        pieces_per_lane=200,
    )
    assert max(get_sequence_lengths(packed_df.collect())) <= 256
    unpacked = [
        (
            chunk.doc_id,
            chunk.piece,
            bytes(row.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]),
        )
        for row in build_sequences(packed_df).collect()
        for chunk in row.pieces
    ]
    assert sort_rows(unpacked) == sort_rows(
        (doc_id, chunk_index, ids)
        for doc_id, chunk_index, _, _, ids in reference_chunks(rows, 256)
    )


def test_rejects_chunks_exceeding_capacity(frame):
    with pytest.raises(InputError):
        pack_pieces(
            frame([(1, 0, 11)], "doc_id long, piece int, length long"), capacity=10
        )


def test_job_uses_near_optimal_number_of_sequences(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = jobs.packed_documents(spark, str(sample)).collect()
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(
        (*row[:4], zlib.crc32(row[4])) for row in reference_chunks(rows, 4096)
    )
    lengths = get_sequence_lengths(packed_rows)
    assert max(lengths) <= 4096 and len(lengths) <= math.ceil(
        1.01 * sum(lengths) / 4096
    )

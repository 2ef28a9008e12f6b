"""Test token chunks against the reference tokenizer, and packing against bounds and brute force."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmstar.llm import queries, tokens
from filmstar.llm.configurations import (
    ConfigurationProgram,
    best_configurations,
    pack_best_fit,
    plan_sequences,
)
from filmstar.llm.packing import assemble_sequences, pack_pieces
from filmstar.llm.recipe import build_packing_manifest
from filmstar.llm.tokens import WordEncoder, tokenize_into_pieces
from tests.llm.conftest import (
    EDGE_CASE_DOCUMENTS,
    read_dataset_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir, create_df, collect_rows

FRAGMENTS = [
    *"aZ é字😀\n\t\r'.<|1\xa0\u2003\x85\x1c\0\u0301",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_chunks(documents, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    chunks = []
    for doc_id, text, *_ in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, stop in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(0, stop - capacity)
            token_bytes = np.array(ids[start:stop], "<u4").tobytes()
            chunks.append((doc_id, chunk_index, start, stop - start, token_bytes))
    return chunks


def assert_contiguous(placements, capacity: int) -> int:
    """Assert (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def assert_all_tokens_packed(plan, counts) -> None:
    packed_counts = Counter()
    for lengths, n_sequences in plan.items():
        assert 0 < sum(lengths) < len(counts) and n_sequences > 0
        for length in lengths:
            packed_counts[length] += n_sequences
    assert packed_counts == Counter(dict(enumerate(counts.tolist())))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2_000)
    tokenizer_json = Path(get_tokenizer_path(name)).read_text()
    encoder = WordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


def test_word_splitting_preserves_token_ids_for_short_strings():
    texts = ["".join(parts) for parts in product([*"aéя× \n'.s1"], repeat=4)]
    texts += [f"a {chr(code_point)}b" for code_point in range(0x80, 0x500)]
    tokenizer_json = Path(get_tokenizer_path()).read_text()
    ids, offsets = WordEncoder(tokenizer_json).encode(pa.array(texts))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_pricing_finds_highest_value_configuration():
    rng = np.random.default_rng(0)
    for _ in range(20):
        demand, prices = np.append(0, rng.integers(1, 3, 8)), rng.random(9)
        candidates = (
            np.array(candidate)
            for candidate in product(*(range(count + 1) for count in demand))
        )
        expected = max(
            candidate @ prices
            for candidate in candidates
            if candidate @ np.arange(9) <= 8
        )
        actual = max(
            prices[list(lengths)].sum()
            for lengths in best_configurations(prices, demand)
        )
        assert actual == pytest.approx(expected)


@settings(max_examples=40, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**11]), min_size=1, max_size=24))
def test_plan_packs_each_chunk_exactly_once(counts):
    counts = np.array([0, *counts])
    assert_all_tokens_packed(plan_sequences(counts), counts)


def test_linear_program_finds_optimum_that_best_fit_misses():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = [6_000, 6_000, 6_000, 12_000]
    program = ConfigurationProgram(100)
    assert sum(program.solve(counts).values()) == pytest.approx(9_000, rel=0.01)
    assert program.lower_bound(counts) == plan_sequences(counts).total() == 9_000
    assert pack_best_fit(counts, Counter()).total() == 11_000


def test_dataset_packing_is_near_optimal(spark):
    rows = collect_rows(queries.packed_documents(spark, get_data_dir("sf0.001")))
    documents = [
        (row["doc_id"], row["text"])
        for row in read_dataset_rows("documents", "sf0.001")
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in compute_expected_chunks(documents, 1024)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    n_sequences = assert_contiguous([(row[5], row[6], row[3]) for row in rows], 1024)
    assert n_sequences <= sum(row[3] for row in rows) / 1024 + 2


def test_edge_case_documents_round_trip_through_packing(odd_documents):
    packed_df = pack_pieces(
        tokenize_into_pieces(odd_documents, get_tokenizer_path(), capacity=32),
        capacity=32,
    )
    rows = collect_rows(packed_df)
    assert_same_rows(
        [row[:5] for row in rows], compute_expected_chunks(EDGE_CASE_DOCUMENTS, 32)
    )
    assert_contiguous([(row[5], row[6], row[3]) for row in rows], 32)
    sequences = {row[0]: row[1] for row in collect_rows(assemble_sequences(packed_df))}
    for *_, length, token_bytes, sequence_id, offset in rows:
        assert sequences[sequence_id][4 * offset : 4 * (offset + length)] == token_bytes


def test_packing_preserves_columns_and_is_independent_of_partitioning(spark):
    rows = [(n, 0, 1 + n % 7) for n in range(60)] + [(60, 0, None), (61, 0, 0)]
    chunks_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id int, piece int, length int")
    )
    single_partition_df, multi_partition_df = (
        pack_pieces(chunks_df.repartition(n), capacity=10) for n in (1, 4)
    )
    assert single_partition_df.columns == [*chunks_df.columns, "sequence_id", "offset"]
    assert_same_rows(
        collect_rows(single_partition_df), collect_rows(multi_partition_df)
    )
    assert sorted(
        collect_rows(single_partition_df.filter("sequence_id IS NULL").select("doc_id"))
    ) == [(60,), (61,)]
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_pieces(chunks_df, capacity=6)


def test_empty_input_returns_empty_manifest(no_documents):
    assert collect_rows(build_packing_manifest(no_documents)) == []

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabstand.llm.corpus import resolve_tokenizer_path
from cabstand.llm.packing import (
    BestFitPacker,
    PackingSettings,
    assemble_sequences,
    pack_documents,
)
from cabstand.llm.queries import PACKING_TOKENIZER_FILE, packed_documents
from cabstand.llm.tokenizing import tokenize
from tests.llm.support import documents, read_parquet_rows, with_conflicting_columns
from tests.support import assert_rows


def reference_chunks(rows, capacity, tokenizer_name=PACKING_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for (doc_id, _), encoded in zip(
        rows,
        tokenizer.encode_batch([t or "" for _, t in rows], add_special_tokens=False),
    ):
        ids = np.array([*encoded.ids, 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def sequence_lengths(chunks, capacity):
    """Return each sequence's length after asserting that its chunks are contiguous and within capacity."""
    lengths = Counter()
    for row in sorted(chunks, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id] <= capacity - row.length
        lengths[row.sequence_id] += row.length
    return lengths


def test_full_table_packing_is_near_optimal(spark, data_dir):
    chunks = packed_documents(spark, data_dir).collect()
    expected = reference_chunks(
        read_parquet_rows(data_dir, "documents", "doc_id", "text"), 2048
    )
    assert Counter(row[:5] for row in chunks) == Counter(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    lengths = sequence_lengths(chunks, 2048)
    assert len(lengths) <= math.ceil(1.003 * lengths.total() / 2048)


@pytest.mark.parametrize(
    "tokenizer_name", [PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"]
)
def test_packs_edge_case_rows_and_assembles_sequences(spark, tokenizer_name):
    rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, "long text, " * 20_000),
    ]
    rows += [(6, "It's ΟΔΟΣ e \u0301 e\u0301\u00a0x\x1cy 12<|endoftext|>😀")] * 2
    docs = with_conflicting_columns(
        documents(spark, rows), "ids", "length", "offset", "sequence_id"
    )
    packed = pack_documents(
        docs,
        resolve_tokenizer_path(tokenizer_name),
        PackingSettings(64, open_bins=2, shard_documents=3),
    )
    chunks = packed.collect()
    assert Counter(row[:5] for row in chunks) == Counter(
        reference_chunks(rows, 64, tokenizer_name)
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert {
        sequence_id: row.length for sequence_id, row in sequences.items()
    } == sequence_lengths(chunks, 64)
    assert all(
        sequences[row.sequence_id].ids.startswith(row.ids, 4 * row.offset)
        for row in chunks
    )


def test_empty_input_returns_no_chunks(spark):
    assert_rows(
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER_FILE)
        ),
        [],
    )


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_search_of_open_bins(lengths, open_bins):
    packer, free_spaces = BestFitPacker(12, open_bins), []
    for length in lengths:
        free = min((free for free in free_spaces if free >= length), default=12)
        assert packer.place(length)[1] == 12 - free
        if free < 12:
            free_spaces.remove(free)
        if free > length:
            free_spaces = [
                *sorted(free_spaces, reverse=True)[: open_bins - 1],
                free - length,
            ]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER_FILE))


TEXT_FRAGMENTS = [
    *"aZÉéßİΣ.,!'1 \n\x0b\x1c\u0301\u00a0\u2160",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=20
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(tokenizer, texts):
    expected = [
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert tokenize(pa.array(texts, pa.string()), tokenizer).to_pylist() == expected

import base64
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm.bpe import SPLIT_PATTERN, BytePairCodec, decode_ids, encode_texts
from cabstand.llm.corpus import resolve_tokenizer_path
from cabstand.llm.queries import BPE_RANKS_FILE, token_round_trips
from tests.llm.support import documents, read_parquet_rows, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan

ASSIGNED_CHARACTERS = st.characters(exclude_categories=("Cs", "Cn"))


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(resolve_tokenizer_path(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def encode():
    lines = Path(resolve_tokenizer_path(BPE_RANKS_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_full_table_matches_tiktoken_and_is_encoded_once(spark, data_dir, encode):
    def summarize(text):
        ids = encode(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result = token_round_trips(spark, data_dir)
    assert get_physical_plan(result).count("encode(") == 1
    assert_rows(
        result,
        [
            (doc_id, *summarize(text or ""))
            for doc_id, text in read_parquet_rows(
                data_dir, "documents", "doc_id", "text"
            )
        ],
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(ASSIGNED_CHARACTERS) | st.text("ab =\n\x1c\x85'sé0", max_size=80),
        max_size=5,
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, encode, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_tied_pairs_merge_left_to_right_at_any_length(codec, encode):
    texts = [
        unit * count
        for unit in ("a", "=", " ", "the")
        for count in (*range(1, 40), 128, 511, 512, 513, 2000)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [encode(text) for text in texts]


def test_handles_edge_case_rows(spark, codec, encode):
    rows = [(1, None), (2, ""), (None, "<|endoftext|>"), (3, "é\0"), (3, "é\0")]
    rows += [(4, "ab" * 50_000 + " word" * 50_000)]
    result = decode_ids(
        encode_texts(
            with_conflicting_columns(documents(spark, rows), "ids", "decoded"), codec
        ),
        codec,
    ).collect()
    assert [tuple(row) for row in result] == [
        (doc_id, text, encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]


def test_decode_handles_nulls_and_rejects_out_of_range_ids(codec):
    assert codec.decode(
        pa.array([None, [], [1, None]], pa.list_(pa.int32()))
    ).to_pylist() == [b"", b"", None]
    with pytest.raises(IndexError):
        codec.decode(pa.array([[10**6]]))


def test_empty_input_returns_no_rows(spark, codec):
    assert_rows(decode_ids(encode_texts(documents(spark, []), codec), codec), [])

"""Byte-level byte pair encoding (BPE), vectorized by merging the pieces of a batch as rows of padded matrices."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cabstand.llm.arrays import (
    encode_words,
    expand_words,
    list_array,
    list_lengths,
    slice_texts,
    slice_by_weight,
)

# Pre-tokenization pattern for the public 50,000-token rank files. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)

_MAX_BATCH_IDS = 1_000_000
_NO_MERGE = np.iinfo(np.int32).max
_FIBONACCI_MULTIPLIER = 0x9E3779B97F4A7C15


class PairTable:
    """An open-addressing hash table that maps two adjacent token ids to the merged token's id (also its rank)."""

    def __init__(self, merges: Mapping[tuple[int, int], int]) -> None:
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys = np.array([left << 32 | right for left, right in merges], np.int64)
        for key, slot, rank in zip(
            keys.tolist(), self._slots(keys).tolist(), merges.values()
        ):
            while self._keys[slot] >= 0:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._ranks[slot] = key, rank

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _FIBONACCI_MULTIPLIER >> (64 - self._bits)).view(
            np.int64
        )


class BytePairCodec:
    """A BPE encoder and decoder whose token ids are merge ranks. The vocabulary must include all 256 single bytes."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = dict(ranks)
        self._splitter = regex.compile(pattern)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._padding = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self._padding)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        self._pairs = PairTable(
            {
                (ranks[a], ranks[b]): rank
                for a, b, rank in splits
                if a in ranks and b in ranks
            }
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines)
                },
                pattern,
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct piece is encoded only once."""
        split_texts = (self._splitter.findall(text or "") for text in texts.to_pylist())
        pieces = encode_words(pa.array(split_texts, pa.list_(pa.string())))
        return expand_words(
            pieces, self._encode_pieces(pieces.vocabulary.cast(pa.binary()))
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        tokens = list_array(self._tokens.take(ids.flatten()), list_lengths(ids))
        return pc.binary_join(tokens, pa.scalar(b""))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy()
        bucket_ids = np.where(
            vocab_ids >= 0, -1, np.searchsorted(BUCKET_WIDTHS, lengths)
        )
        encoded = [
            list_array(
                vocab_ids[vocab_ids >= 0], np.ones((vocab_ids >= 0).sum(), np.int64)
            )
        ]
        for bucket, width in enumerate(BUCKET_WIDTHS):
            in_bucket = bucket_ids == bucket
            encoded.append(
                self._merge_rows(
                    pieces.filter(in_bucket).to_numpy(False), lengths[in_bucket], width
                )
            )
        long_pieces = pieces.filter(bucket_ids == len(BUCKET_WIDTHS)).to_pylist()
        encoded.append(
            pa.array(map(self._merge_long, long_pieces), pa.list_(pa.int32()))
        )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(bucket_ids, kind="stable"))
        )

    def _merge_rows(
        self, pieces: Sequence[bytes], lengths: np.ndarray, width: int
    ) -> pa.ListArray:
        """Repeatedly merge each row's leftmost lowest-rank pair, shrinking the matrix by one column per pass.

        The first and last columns are padding, so each token has two neighbours. Later passes skip finished rows.
        """
        result = np.full((len(pieces), width + 2), self._padding, np.int32)
        in_piece = np.arange(width) < lengths[:, None]
        result[:, 1:-1][in_piece] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        tokens = result.copy()
        row_ids = np.arange(len(pieces))
        ranks = self._pairs.ranks(tokens[:, :-1], tokens[:, 1:])
        while len(row_ids):
            cols = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(cols)), cols]
            active = merged != _NO_MERGE
            result[row_ids[~active]] = self._padding
            result[row_ids[~active], : tokens.shape[1]] = tokens[~active]
            tokens = tokens[active]
            ranks = ranks[active]
            row_ids = row_ids[active]
            cols = cols[active]
            merged = merged[active]

            unshifted = np.arange(ranks.shape[1]) <= cols[:, None]
            tokens = np.where(unshifted, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(unshifted[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(cols))
            tokens[rows, cols] = merged
            ranks[rows, cols - 1] = self._pairs.ranks(tokens[rows, cols - 1], merged)
            ranks[rows, cols] = self._pairs.ranks(merged, tokens[rows, cols + 1])
        is_token = result != self._padding
        return list_array(result[is_token], is_token.sum(axis=1))

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply the same merges using a heap, avoiding the quadratic cost of one pass per merge on a long piece."""
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = []

        def push_candidate(middle: int) -> None:
            if middle in start_by_end and middle in end_by_start:
                start = start_by_end[middle]
                end = end_by_start[middle]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for middle in range(1, len(piece)):
            push_candidate(middle)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]


def encode_texts(
    df: DataFrame,
    codec: BytePairCodec,
    text_column: str = "text",
    output_column: str = "ids",
) -> DataFrame:
    """Add or replace ``output_column`` with the token ids of each text, without truncation or a shuffle.

    No special tokens are used. Null or empty text produces an empty list. Rows are encoded independently, so
    duplicate rows and other columns are preserved, and empty input returns an empty DataFrame.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_codec.value.encode(chunk) for chunk in slice_texts(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every expression that uses the ids.
    return df.withColumn(
        output_column, encode.asNondeterministic()(df[text_column].cast("string"))
    )


def decode_ids(
    df: DataFrame,
    codec: BytePairCodec,
    ids_column: str = "ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add or replace ``output_column`` with the bytes decoded from each row's token ids.

    A null list decodes to empty bytes and a list containing a null to null. An out-of-vocabulary id raises an error.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        slices = slice_by_weight(list_lengths(ids), _MAX_BATCH_IDS)
        return pa.concat_arrays(
            [broadcast_codec.value.decode(ids[row_slice]) for row_slice in slices]
        )

    return df.withColumn(output_column, decode(df[ids_column]))

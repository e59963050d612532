"""NumPy and Arrow helpers for ragged data in Spark tasks, where variable-length rows share one flat array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 * 1024 * 1024

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 16


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` indexes into ``vocabulary``, and ``counts`` holds each text's word count."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. A null text has no words."""
    return encode_words(pc.ascii_split_whitespace(texts.fill_null("")))


def encode_words(word_lists: pa.Array) -> EncodedWords:
    """Dictionary-encode lists of strings, dropping empty strings."""
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = list_lengths(word_lists)
    is_empty = codes == pc.index(encoded.dictionary, "").as_py()
    cumulative_empty = np.searchsorted(
        np.flatnonzero(is_empty), lengths_to_offsets(counts)
    )
    return EncodedWords(
        encoded.dictionary, codes[~is_empty], counts - np.diff(cumulative_empty)
    )


def expand_words(words: EncodedWords, expansions: pa.ListArray) -> pa.ListArray:
    """Look up each word's list in ``expansions`` and concatenate the lists for each text."""
    per_word = expansions.take(words.codes)
    return pa.ListArray.from_arrays(
        per_word.offsets.take(lengths_to_offsets(words.counts)), per_word.values
    )


def slice_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Split rows into contiguous slices. A slice may exceed ``target_weight`` by less than its last row's weight."""
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(weights)[:-1] // target_weight)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(weights)])
    ]


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``target_bytes``, without splitting any text, to limit a task's memory use."""
    for row_slice in slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    ):
        yield texts[row_slice]


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch at row boundaries into slices with about ``target_bytes`` of text."""
    for batch in filter(len, batches):
        for row_slice in slice_by_weight(
            pc.binary_length(batch[text_column]).fill_null(0).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], text_column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split like ``slice_batches``, but also merge small batches so the output is independent of input batch size."""
    buffer, bytes_read = [], 0
    for batch in filter(len, batches):
        offsets = bytes_read + lengths_to_offsets(
            pc.binary_length(batch[text_column]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        start, bytes_read = 0, offsets[-1]
        for end in np.flatnonzero(np.diff(offsets // target_bytes)) + 1:
            chunk = pa.concat_batches([*buffer, batch[start:end]])
            buffer = []
            start = end
            yield chunk
        if start < len(batch):
            buffer.append(batch[start:])
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    indices = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def list_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers across tasks, so they would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class PackedRuns:
    """Consecutive segments of ``values``, stored as byte strings so they are copied in bulk rather than per element."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray) -> None:
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
            pa.py_buffer(values),
        ]
        self._runs = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        self._dtype = values.dtype

    def joined(self, indices: pa.Array) -> np.ndarray:
        """Concatenate the segments at the given indices."""
        return np.frombuffer(
            pc.array_take(self._runs, indices).buffers()[2], self._dtype
        )


class TopK:
    """Track the top ``k`` (score, id) pairs for each query, ordered by descending score, then ascending id.

    ``floors`` sets each query's minimum score; pairs below it are excluded from the results.
    """

    def __init__(
        self, num_queries: int, k: int, floors: np.ndarray | float = -np.inf
    ) -> None:
        self._floors = np.broadcast_to(floors, num_queries)
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.zeros((num_queries, k), np.int64)

    @property
    def thresholds(self) -> np.ndarray:
        """The minimum score a candidate needs to enter each query's top ``k``."""
        return np.maximum(self.scores[:, -1], self._floors)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge in one row of candidate ``scores`` per query. Queries must be distinct; ``-inf`` means no candidate."""
        has_candidate = scores.max(axis=1) >= self.thresholds[queries]
        queries = queries[has_candidate]
        ids = np.broadcast_to(ids, scores.shape)[has_candidate]
        scores = np.hstack((self.scores[queries], scores[has_candidate]))
        ids = np.hstack((self.ids[queries], ids))
        k = self.scores.shape[1]
        rows, columns = np.nonzero(
            scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        )
        scores = scores[rows, columns]
        ids = ids[rows, columns]
        top_indices = np.lexsort((ids, -scores, rows))[
            run_starts(rows)[:, None] + np.arange(k)
        ]
        self.scores[queries], self.ids[queries] = scores[top_indices], ids[top_indices]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, zero-based rank, id and score of every retained pair."""
        queries, ranks = np.nonzero(
            (self.scores > -np.inf) & (self.scores >= self._floors[:, None])
        )
        return queries, ranks, self.ids[queries, ranks], self.scores[queries, ranks]

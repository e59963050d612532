"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct, xxhash64
from tokenizers import Tokenizer

from cabstand.llm.arrays import (
    slice_batches,
    list_lengths,
    list_values,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
)
from cabstand.llm.tokenizing import tokenize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_ID_TYPE = np.dtype("<u4")
_SEQUENCES_PER_SHARD = 1 << 33
_MIN_SHARD_DOCUMENTS = 1024
_TEXT_BATCH_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing sequences of ``capacity`` tokens, with at most ``open_bins`` open per task.

    Each task packs about ``shard_documents`` documents. It buffers about ``run_tokens`` tokens at a time and
    places the buffered pieces longest first, so that short pieces fill the remaining gaps.
    """

    capacity: int = 2048
    end_id: int = 0
    open_bins: int = 4096
    shard_documents: int = 8192
    run_tokens: int = 12_000_000


class BestFitPacker:
    """Best-fit bin packer with a bounded number of open bins.

    A bitset indexes free space: bit ``n`` is set when an open bin has exactly ``n`` free slots.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._vacancies = open_bins
        self._has_free = 0
        self._bins_with_free: list[list[int]] = [[] for _ in range(capacity)]
        self.bins_used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its bin and offset, closing the fullest bin if a new one exceeds the limit."""
        if fit_mask := self._has_free >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = self.bins_used
            self.bins_used += 1
        if free_space > length:
            if not self._vacancies:
                self._take(_lowest_set_bit(self._has_free))
            self._bins_with_free[free_space - length].append(bin_id)
            self._has_free |= 1 << (free_space - length)
            self._vacancies -= 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        self._vacancies += 1
        if len(self._bins_with_free[free_space]) == 1:
            self._has_free ^= 1 << free_space
        return self._bins_with_free[free_space].pop()


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    settings: PackingSettings = PackingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output columns are ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.
    Each document's token ids are followed by ``end_id``. Only documents longer than a sequence are split, into
    full-length pieces and a remainder. ``ids`` holds little-endian 32-bit integers. Documents are repartitioned
    evenly regardless of order, ids or duplicates, and each shard is tokenized and packed as a stream, so tokens
    are never shuffled.

    Null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are packed as usual.
    Other columns are ignored, and empty input produces no pieces.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Tokenizer.from_file(tokenizer_path).to_str())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would only add overhead.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        packer = BestFitPacker(settings.capacity, settings.open_bins)
        first_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_SHARD
        pieces = _tokenize_into_pieces(
            batches, Tokenizer.from_str(tokenizer_broadcast.value), settings
        )
        for run in _runs(pieces, settings.run_tokens):
            lengths = run["length"].to_numpy()
            order = np.argsort(-lengths, kind="stable")
            placements = np.empty((len(run), 2), np.int64)
            placements[order] = [
                packer.place(length) for length in lengths[order].tolist()
            ]
            run = run.append_column(
                "sequence_id", pa.array(first_sequence_id + placements[:, 0])
            )
            yield from run.append_column(
                "offset", pa.array(placements[:, 1])
            ).to_batches(1024)
        release_memory()

    texts = documents.select(
        documents[id_column].cast("long").alias("doc_id"),
        documents[text_column].cast("string").alias("text"),
    )
    doc_count = texts.count()
    min_partitions = min(doc_count // _MIN_SHARD_DOCUMENTS, sc.defaultParallelism)
    shards = texts.repartition(
        max(math.ceil(doc_count / settings.shard_documents), min_partitions, 1)
    )
    # Sort deterministically so that a retried task produces the same placements.
    return shards.sortWithinPartitions(xxhash64("doc_id"), "doc_id", "text").mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``length``, concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    ids_expr = (
        "aggregate(parts.ids, X'', (joined, next) -> concat(joined, next)) AS ids"
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        ids_expr,
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, settings: PackingSettings
) -> Iterator[pa.Table]:
    for batch in slice_batches(batches, "text", _TEXT_BATCH_BYTES):
        release_memory()
        yield _split_into_pieces(
            batch["doc_id"], tokenize(batch["text"], tokenizer), settings
        )


def _split_into_pieces(
    doc_ids: pa.Array, tokenized: pa.ListArray, settings: PackingSettings
) -> pa.Table:
    doc_lengths = list_lengths(tokenized) + 1
    ids = np.insert(
        list_values(tokenized), np.cumsum(doc_lengths - 1), settings.end_id
    ).astype(_ID_TYPE, copy=False)
    piece_counts = -(-doc_lengths // settings.capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece = concat_ranges(np.zeros_like(doc_lengths), piece_counts).astype(np.int32)
    start = piece * np.int64(settings.capacity)
    length = np.minimum(doc_lengths[doc_idx] - start, settings.capacity)
    byte_offsets = (lengths_to_offsets(length) * _ID_TYPE.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(), len(length), [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    )
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece,
            "start": start,
            "length": length,
            "ids": packed,
        }
    )


def _runs(pieces: Iterable[pa.Table], run_tokens: int) -> Iterator[pa.Table]:
    buffer, token_count = [], 0
    for table in pieces:
        buffer.append(table)
        token_count += table["length"].to_numpy().sum()
        if token_count >= run_tokens:
            yield pa.concat_tables(buffer)
            buffer, token_count = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1

"""A single inverted index shard with top-k search using block-max WAND.

Pruning follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), with blocks
aligned by document number as in Dimopoulos et al., "Optimizing Top-k Document Retrieval Strategies for Block-Max
Indexes" (2013). Aligned blocks allow traversal to be vectorized across all posting lists and many queries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from cabstand.llm.arrays import (
    PackedRuns,
    TopK,
    encode_words,
    expand_words,
    hash_strings,
    list_array,
    list_lengths,
    list_values,
    lengths_to_offsets,
    run_starts,
    split_words,
)

BLOCK_DOCUMENTS = 256
SHARD_SCHEMA = "ids array<long>, lengths array<long>, terms array<long>, holders array<int>, postings binary"

# Posting lists with fewer postings per block are cheaper to score than to bound, so their exact scores are used.
_LONG_LIST_POSTINGS = 28
# Term scores are quantized to float32 multiples of this value. Their float64 sums are then exact, and therefore
# independent of summation order and sharding.
_SCORE_QUANTUM = 2.0**-30
_EPSILON = float(np.finfo(np.float32).eps)
# Number of postings scored per batch, chosen to keep the intermediate arrays in the CPU cache.
_CACHED_POSTINGS = 16_384


class TermCounts(NamedTuple):
    """Term frequencies per text, ordered by text; ``codes`` are indices into the sorted term ``hashes``."""

    hashes: np.ndarray
    texts: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def count_terms(texts: pa.Array) -> TermCounts:
    """Count terms per text. A term is a lowercased run of letters, marks and digits, identified by its 64-bit hash."""
    words = split_words(texts)
    terms = encode_words(
        pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+")
    )
    hashes, vocab_codes = np.unique(
        hash_strings(terms.vocabulary).view(np.int64), return_inverse=True
    )
    codes_per_text = expand_words(
        words, list_array(vocab_codes[terms.codes], terms.counts)
    )
    pairs = np.repeat(np.arange(len(texts)) << 32, list_lengths(codes_per_text))
    pairs |= list_values(codes_per_text)
    pairs.sort()
    starts = run_starts(pairs)
    counts = np.diff(starts, append=len(pairs))
    pairs = pairs[starts]
    return TermCounts(
        hashes,
        (pairs >> 32).astype(np.int32),
        pairs.astype(np.int32),
        counts.astype(np.int32),
    )


def build_shard(ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
    """Build an inverted index of the texts as a single ``SHARD_SCHEMA`` row.

    Documents are numbered by their most frequent term and then by length. This clusters similar documents into
    the same blocks, which keeps the block maxima low for unrelated queries.
    """
    hashes, doc_indices, codes, counts = count_terms(texts)
    lengths = np.bincount(doc_indices, counts, len(ids)).astype(np.int64)
    doc_freqs = np.bincount(codes, minlength=len(hashes) + 1).astype(np.int32)
    top_terms = np.zeros(len(ids), np.int64)
    np.maximum.at(top_terms, doc_indices, counts.astype(np.int64) << 32 | codes)
    top_terms = top_terms.astype(np.int32)
    order = np.lexsort((-lengths, top_terms, -doc_freqs[top_terms]))

    doc_numbers = np.argsort(order).astype(np.int32)[doc_indices]
    by_term = np.argsort(codes.astype(np.int64) << 32 | doc_numbers)
    gaps = np.diff(doc_numbers[by_term], prepend=np.int32(0))
    byte_planes = (
        np.column_stack((gaps, counts[by_term])).astype("<i4").view(np.uint8).T
    )
    list_columns = {
        "ids": ids[order],
        "lengths": lengths[order],
        "terms": hashes,
        "holders": doc_freqs[:-1],
    }
    row = {
        name: list_array(values, [len(values)]) for name, values in list_columns.items()
    }
    return pa.record_batch(
        {**row, "postings": [zstandard.compress(byte_planes.tobytes(), 1)]}
    )


@dataclass(frozen=True)
class Bm25:
    k1: float = 1.2
    b: float = 0.75

    def saturation(
        self, counts: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        return (
            counts
            * (self.k1 + 1)
            / (counts + self.k1 * (1 - self.b + self.b * relative_lengths))
        )


class BlockMaxShard:
    """A shard's posting lists for the sorted query ``terms``, scored with global ``weights`` and mean length."""

    def __init__(
        self,
        shard: pa.RecordBatch,
        terms: np.ndarray,
        weights: np.ndarray,
        mean_length: float,
        bm25: Bm25,
    ) -> None:
        ids = list_values(shard["ids"])
        lengths = list_values(shard["lengths"])
        self._ids = np.pad(ids, (0, -len(ids) % BLOCK_DOCUMENTS)).reshape(
            -1, BLOCK_DOCUMENTS
        )
        term_idx, docs, counts = _decode_postings(shard, terms)
        scores = np.empty(len(counts), np.float32)
        relative_lengths = lengths / mean_length
        for start in range(0, len(scores), _CACHED_POSTINGS):
            batch = slice(start, start + _CACHED_POSTINGS)
            exact = weights.take(term_idx[batch]) * bm25.saturation(
                counts[batch], relative_lengths.take(docs[batch])
            )
            scores[batch] = np.ceil(exact / _SCORE_QUANTUM) * _SCORE_QUANTUM

        block_idx = docs // BLOCK_DOCUMENTS
        sizes = np.bincount(term_idx, minlength=len(terms))
        block_counts = np.bincount(
            term_idx[run_starts(term_idx * len(self._ids) + block_idx)],
            minlength=len(terms),
        )
        self._is_long = sizes > block_counts * _LONG_LIST_POSTINGS
        self._long_number = np.cumsum(self._is_long) - 1
        long_mask = self._is_long[term_idx]

        short_sizes = np.where(self._is_long, 0, sizes)
        self._short_documents = PackedRuns(
            docs[~long_mask].astype(np.min_scalar_type(len(ids))), short_sizes
        )
        self._short_scores = PackedRuns(scores[~long_mask], short_sizes)

        self._maxima = np.zeros((self._is_long.sum(), len(self._ids)))
        self._ceilings = np.zeros(len(self._ids))
        self._blocks = []
        order = np.flatnonzero(long_mask)[
            np.argsort(block_idx[long_mask], kind="stable")
        ]
        for block, postings in enumerate(
            np.split(order, np.searchsorted(block_idx[order], range(1, len(self._ids))))
        ):
            list_indices, row_idx = np.unique(
                self._long_number[term_idx[postings]], return_inverse=True
            )
            block_scores = np.zeros((len(list_indices), BLOCK_DOCUMENTS), np.float32)
            block_scores[row_idx, docs[postings] % BLOCK_DOCUMENTS] = scores[postings]
            self._maxima[list_indices, block] = block_scores.max(axis=1)
            self._ceilings[block] = block_scores.sum(axis=0, dtype=float).max()
            self._blocks.append((list_indices, block_scores))

    def search(
        self,
        query_ids: np.ndarray,
        query_terms: Sequence[np.ndarray],
        k: int,
        top_k: TopK | None = None,
    ) -> tuple[TopK, int]:
        """Return each query's exact top ``k``, merged with ``top_k``, and the count of (query, block) pairs evaluated.

        A block's upper bound is its highest short-list score plus the sum of its long-list maxima, with that sum
        capped at the highest total of any of its documents across all long lists. A query skips blocks whose bound
        is below its threshold, which rises as documents are scored. Thresholds start from the ``top_k`` of earlier
        shards; a query with no threshold yet evaluates the block with the highest bound first.
        """
        short_scores = np.empty((len(query_ids), *self._ids.shape))
        short_max = np.empty((len(query_ids), len(self._ids)))
        term_mask = np.zeros((len(query_ids), len(self._maxima)), bool)
        for query, terms in enumerate(query_terms):
            codes = pa.array(terms)
            totals = np.bincount(
                self._short_documents.joined(codes),
                self._short_scores.joined(codes),
                self._ids.size,
            )
            short_scores[query] = totals.reshape(self._ids.shape)
            short_max[query] = short_scores[query].max(axis=1)
            term_mask[query, self._long_number[terms[self._is_long[terms]]]] = True
        bounds = short_max + np.minimum(
            term_mask.astype(float) @ self._maxima, self._ceilings
        )
        query_mask = np.ascontiguousarray(term_mask.T)

        top_k = top_k or TopK(len(query_ids), k, floors=_SCORE_QUANTUM)
        num_evaluated = 0
        first_pass = (
            bounds.argmax(axis=1)[:, None] == np.arange(len(self._ids))
        ) & np.isinf(top_k.scores[:, -1:])
        for pass_mask in (first_pass, ~first_pass):
            for block, (list_indices, _) in enumerate(self._blocks):
                active = np.flatnonzero(
                    pass_mask[:, block] & (bounds[:, block] >= top_k.thresholds)
                )
                if len(active):
                    self._evaluate(
                        block,
                        top_k,
                        active,
                        query_ids,
                        query_mask[list_indices].T[active],
                        short_scores,
                        short_max[active, block],
                    )
                    num_evaluated += len(active)
        return top_k, num_evaluated

    def _evaluate(
        self,
        block: int,
        top_k: TopK,
        active: np.ndarray,
        query_ids: np.ndarray,
        term_mask: np.ndarray,
        short_scores: np.ndarray,
        short_max: np.ndarray,
    ) -> None:
        """Compute exact scores for a block's pivots: documents whose cheap upper bound reaches a query's threshold."""
        list_indices, block_scores = self._blocks[block]
        long_bounds = term_mask.astype(np.float32) @ block_scores
        long_bounds *= 1 + _EPSILON * (len(list_indices) + 2)
        thresholds = top_k.thresholds[active]
        candidates = np.flatnonzero(long_bounds.max(axis=1) + short_max >= thresholds)
        is_pivot = (
            long_bounds[candidates] + short_scores[active[candidates], block]
            >= thresholds[candidates, None]
        )
        rows = candidates[is_pivot.any(axis=1)]
        pivots = np.flatnonzero(is_pivot.any(axis=0))
        if len(pivots):
            scores = term_mask[rows].astype(float) @ block_scores.take(
                pivots, axis=1
            ).astype(float)
            scores += short_scores[active[rows], block].take(pivots, axis=1)
            ids = self._ids[block, pivots]
            scores[(scores == 0) | (query_ids[active[rows], None] == ids)] = -np.inf
            top_k.offer(active[rows], scores, ids)


def _decode_postings(
    shard: pa.RecordBatch, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the postings of the sorted ``terms`` to indices into ``terms``, document numbers and term frequencies."""
    shard_terms = list_values(shard["terms"])
    doc_freqs = list_values(shard["holders"])
    byte_planes = np.frombuffer(
        zstandard.decompress(shard["postings"][0].as_py()), np.uint8
    ).reshape(8, -1)
    gaps, counts = np.ascontiguousarray(byte_planes.T).view("<i4").T
    term_idx = np.searchsorted(terms, shard_terms).clip(max=len(terms) - 1)
    is_query_term = terms[term_idx] == shard_terms
    mask = np.repeat(is_query_term, doc_freqs)
    return (
        np.repeat(term_idx[is_query_term], doc_freqs[is_query_term]),
        gaps.cumsum(dtype=np.int32)[mask],
        counts[mask],
    )

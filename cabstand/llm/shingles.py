"""Word shingles and the blocking keys that route similar shingle sets to the same task.

The keys rely on the pigeonhole principle (Arasu et al., "Efficient Exact Set-Similarity Joins", 2006). Shingles
are hashed into buckets. Two sets that differ in d shingles differ in at most d buckets, so their remaining
buckets are identical. Each key hashes a whole bucket, which holds several shingles from across the text, so
unrelated texts rarely share a key regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor

from cabstand.llm.arrays import (
    hash_strings,
    mix64,
    lengths_to_offsets,
    run_starts,
    split_words,
    slice_texts,
)

# A key's lowest bits store its level, meaning the set was hashed into 2 ** level buckets.
_LEVEL_BITS = 5
_PARTS_PER_SPARE_KEY = 8


@dataclass(frozen=True)
class SimilarityThreshold:
    """Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word or more, and the similarity must be 1 to 100 percent"
            )

    def links(self, overlap, size_sum):
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def is_close(self, shingles: np.ndarray, pivot: np.ndarray) -> bool:
        """Return whether a set is close enough to the pivot to match every other set that passes this check.

        The match is guaranteed even if the two sets are missing different shingles of the pivot.
        """
        overlap = len(np.intersect1d(shingles, pivot, assume_unique=True))
        return self.links(2 * overlap - len(pivot), 2 * len(shingles))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``words`` words is treated as a single shingle.
        """
        sets = []
        for batch in slice_texts(texts):
            words = split_words(pc.ascii_lower(batch))
            word_hashes = hash_strings(words.vocabulary)[words.codes]
            shingle_hashes = _window_hashes(word_hashes, self.words)
            for start, count in zip(
                lengths_to_offsets(words.counts).tolist(), words.counts.tolist()
            ):
                if count < self.words:
                    sets.append(
                        _window_hashes(word_hashes[start : start + count], count)
                    )
                else:
                    sorted_hashes = np.sort(
                        shingle_hashes[start : start + count - self.words + 1]
                    )
                    sets.append(sorted_hashes[run_starts(sorted_hashes)])
        return sets

    def part_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return the blocking keys for a shingle set.

        Any two distinct matching sets share more than ``droppable_key_count`` keys at the smaller set's level.
        Both sets rank buckets the same way, largest first, so a prefix is enough: their first identical buckets
        are preceded by at most the number of buckets in which the sets can differ.
        """
        max_diff = self._slack(len(shingles))
        if not max_diff:
            return np.empty(0, np.int64)
        min_match_size = -(-len(shingles) * self.percent // 100)
        keys = []
        for level in range(self._level(min_match_size), self._level(len(shingles)) + 1):
            bucket_ids = (shingles & ((1 << level) - 1)).astype(np.intp)
            bucket_hashes = np.arange(1 << level, dtype=np.uint64)
            np.add.at(bucket_hashes, bucket_ids, shingles)
            bucket_order = np.argsort(
                -np.bincount(bucket_ids, minlength=1 << level), kind="stable"
            )
            keys.append(
                bucket_hashes[bucket_order[: max_diff + _max_droppable_keys(level) + 1]]
                << _LEVEL_BITS
                | level
            )
        return np.concatenate(keys).view(np.int64)

    def _slack(self, size: int) -> int:
        """Return the maximum symmetric difference size between a set of this size and any matching set."""
        return size * (100 - self.percent) // self.percent

    def _level(self, size: int) -> int:
        max_diff = self._slack(size)
        level = max_diff.bit_length()
        while 1 << level <= max_diff + _max_droppable_keys(level):
            level += 1
        return level


def key_level(key: Column) -> Column:
    return key.bitwiseAND((1 << _LEVEL_BITS) - 1)


def droppable_key_count(level: Column) -> Column:
    """Return how many keys a set can safely drop at a level, provided all sets use the same key ordering."""
    return floor(F.pow(2, level) / _PARTS_PER_SPARE_KEY) + 1


def _max_droppable_keys(level: int) -> int:
    return (1 << level) // _PARTS_PER_SPARE_KEY + 1


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count]
    for offset in range(1, width):
        windows = mix64(windows) + hashes[offset : offset + count]
    return mix64(windows)

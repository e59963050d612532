"""A bidirectional LSTM in NumPy that labels a page's sequence of leaf blocks as main content or boilerplate.

The design follows Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model" (2020).
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabstand.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from cabstand.llm.html_blocks import Block, Element

HASH_BUCKETS = 4096
PATH_WIDTH = 16
WORD_WIDTH = 4
MEASURES = 8
HIDDEN = 20
PATH_ELEMENTS = 5

_BATCH_PAGES = 32
_LEARNING_RATE = 0.04
_WEIGHT_DECAY = 0.03


class BlockFeatures(NamedTuple):
    """Flattened block features for a batch of pages: hashed tag path tokens, hashed words and numeric features."""

    page_sizes: np.ndarray
    paths: np.ndarray
    path_sizes: np.ndarray
    words: np.ndarray
    word_sizes: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]]) -> BlockFeatures:
        blocks = list(chain.from_iterable(pages))
        paths = [
            (
                *_path_tokens(_path(block.element), block.element.cues),
                _leading_symbol_token(block),
            )
            for block in blocks
        ]
        words = split_words(
            pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
        )
        return cls(
            np.array([len(page) for page in pages], np.int64),
            np.fromiter(chain.from_iterable(paths), np.int32),
            np.array([len(path) for path in paths], np.int64),
            (hash_strings(words.vocabulary) % HASH_BUCKETS).astype(np.int32)[
                words.codes
            ],
            words.counts,
            np.array(
                [row for page in pages for row in _numeric_features(page)], np.float32
            ).reshape(-1, MEASURES),
        )


class BlockLabeller:
    """BiLSTM block classifier. Both directions are stacked on the LSTM weights' first axis and run in one loop."""

    def __init__(self, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)
        input_dim = PATH_WIDTH + WORD_WIDTH + MEASURES
        shapes = {
            "input": (2, input_dim, 4 * HIDDEN),
            "recurrent": (2, HIDDEN, 4 * HIDDEN),
            "output": 2 * HIDDEN + input_dim,
        }
        # Embeddings start at zero so that tags, names and words unseen in training do not affect predictions.
        embedding_shapes = {
            "paths": (HASH_BUCKETS, PATH_WIDTH),
            "words": (HASH_BUCKETS, WORD_WIDTH),
        }
        self.weights = {
            name: self._random.normal(0, 0.2, shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        self.weights |= {
            name: np.zeros(shape, np.float32)
            for name, shape in embedding_shapes.items()
        }

    def is_main(self, features: BlockFeatures) -> np.ndarray:
        return (
            self._forward(features)[0] > 0
            if len(features.measures)
            else np.zeros(0, bool)
        )

    def fit(
        self, examples: Sequence[tuple[BlockFeatures, np.ndarray]], epochs: int
    ) -> BlockLabeller:
        """Train on one (features, block labels) pair per page, minimising log loss using Adam with weight decay."""
        batches = [
            batch
            for _ in range(epochs)
            for batch in batched(self._random.permutation(len(examples)), _BATCH_PAGES)
        ]
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        for step, batch in enumerate(batches, 1):
            page_features, labels = zip(*(examples[index] for index in batch))
            _, gradients = self.loss(
                BlockFeatures(*map(np.concatenate, zip(*page_features))),
                np.concatenate(labels),
            )
            learning_rate = _LEARNING_RATE * min(2 - 2 * (step - 1) / len(batches), 1)
            for name, gradient in gradients.items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-3)
                )
                self.weights[name] -= learning_rate * (
                    update + _WEIGHT_DECAY * self.weights[name]
                )
        return self

    def loss(
        self, features: BlockFeatures, labels: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the mean log loss over all blocks and its gradient with respect to each weight."""
        logits, backward = self._forward(features)
        loss = np.logaddexp(0, np.where(labels, -logits, logits)).mean()
        return float(loss), backward((_sigmoid(logits) - labels) / len(labels))

    def _forward(
        self, features: BlockFeatures
    ) -> tuple[np.ndarray, Callable[[np.ndarray], dict[str, np.ndarray]]]:
        weights = self.weights
        word_scale = (1 / features.word_sizes[:, None]).astype(np.float32)
        path_embeds = np.add.reduceat(
            weights["paths"][features.paths],
            lengths_to_offsets(features.path_sizes)[:-1],
        )
        word_embeds = np.add.reduceat(
            weights["words"][features.words],
            lengths_to_offsets(features.word_sizes)[:-1],
        )
        inputs = np.hstack((path_embeds, word_embeds * word_scale, features.measures))
        states, lstm_backward = _bidirectional_lstm(
            inputs, features.page_sizes, weights["input"], weights["recurrent"]
        )
        classifier_inputs = np.hstack((states, inputs))

        def backward(d_logits: np.ndarray) -> dict[str, np.ndarray]:
            d_states, d_inputs = np.hsplit(
                np.outer(d_logits, weights["output"]), [2 * HIDDEN]
            )
            d_lstm_inputs, d_input_weights, d_recurrent_weights = lstm_backward(
                d_states
            )
            d_paths, d_words, _ = np.hsplit(
                d_inputs + d_lstm_inputs, [PATH_WIDTH, PATH_WIDTH + WORD_WIDTH]
            )
            return {
                "output": d_logits @ classifier_inputs,
                "input": d_input_weights,
                "recurrent": d_recurrent_weights,
                "paths": _sum_per_token(d_paths, features.paths, features.path_sizes),
                "words": _sum_per_token(
                    d_words * word_scale, features.words, features.word_sizes
                ),
            }

        return classifier_inputs @ weights["output"], backward


def _bidirectional_lstm(
    inputs: np.ndarray,
    page_sizes: np.ndarray,
    input_weights: np.ndarray,
    recurrent_weights: np.ndarray,
) -> tuple[np.ndarray, Callable]:
    """Return each block's hidden states in both directions, and a function for backpropagation through time.

    Blocks are packed in time-major order with the longest pages first, so no page is padded or truncated.
    """
    longest_first = np.argsort(-page_sizes, kind="stable")
    starts = lengths_to_offsets(page_sizes)[longest_first]
    sizes = page_sizes[longest_first]
    timesteps = concat_ranges(np.zeros_like(sizes), sizes)
    block_idx = np.stack(
        (
            np.repeat(starts, sizes) + timesteps,
            np.repeat(starts + sizes - 1, sizes) - timesteps,
        )
    )
    pack_idx = block_idx[:, np.argsort(timesteps, kind="stable")]
    steps = [
        slice(start, end)
        for start, end in pairwise(lengths_to_offsets(np.bincount(timesteps)).tolist())
    ]
    direction = np.arange(2)[:, None]
    unpack_idx = np.argsort(pack_idx, axis=1)

    gates = inputs[pack_idx] @ input_weights
    in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
    cell_tanh, states, prev_cells, prev_states = np.zeros(
        (4, *in_gate.shape), gates.dtype
    )
    state = cell = np.zeros_like(states[:, steps[0]])
    for step in steps:
        state = state[:, : step.stop - step.start]
        cell = cell[:, : step.stop - step.start]
        prev_states[:, step], prev_cells[:, step] = state, cell
        preactivations = gates[:, step] + state @ recurrent_weights
        gates[:, step, : 3 * HIDDEN] = _sigmoid(preactivations[..., : 3 * HIDDEN])
        candidate[:, step] = np.tanh(preactivations[..., 3 * HIDDEN :])
        cell = forget_gate[:, step] * cell + in_gate[:, step] * candidate[:, step]
        cell_tanh[:, step] = np.tanh(cell)
        states[:, step] = state = out_gate[:, step] * cell_tanh[:, step]

    def backward(d_outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        d_states = np.stack(np.hsplit(d_outputs, 2))[direction, pack_idx]
        derivs = (
            in_gate * (1 - in_gate),
            forget_gate * (1 - forget_gate),
            out_gate * (1 - out_gate),
            1 - candidate**2,
        )
        d_gates = np.concatenate(derivs, axis=2) * np.concatenate(
            (candidate, prev_cells, cell_tanh, in_gate), axis=2
        )
        cell_derivs = out_gate * (1 - cell_tanh**2)
        d_state_next, d_cell_next = np.zeros(
            (2, *states[:, steps[0]].shape), gates.dtype
        )
        for step in reversed(steps):
            active_pages = slice(step.stop - step.start)
            d_state = d_states[:, step] + d_state_next[:, active_pages]
            d_cell = d_state * cell_derivs[:, step] + d_cell_next[:, active_pages]
            d_gates[:, step] *= np.concatenate(
                (d_cell, d_cell, d_state, d_cell), axis=2
            )
            d_state_next[:, active_pages] = d_gates[:, step] @ recurrent_weights.mT
            d_cell_next[:, active_pages] = d_cell * forget_gate[:, step]
        d_inputs = (d_gates @ input_weights.mT)[direction, unpack_idx].sum(axis=0)
        return d_inputs, inputs[pack_idx].mT @ d_gates, prev_states.mT @ d_gates

    return np.hstack(states[direction, unpack_idx]), backward


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_per_token(
    block_grads: np.ndarray, tokens: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(tokens, np.repeat(column, sizes), HASH_BUCKETS)
            for column in block_grads.T
        ]
    )


def _path(element: Element) -> tuple[tuple[str, tuple[str, ...]], ...]:
    path = []
    while element and len(path) < PATH_ELEMENTS:
        path.append((element.tag, element.names))
        element = element.parent
    return tuple(path)


@lru_cache(maxsize=4096)
def _path_tokens(
    path: tuple[tuple[str, tuple[str, ...]], ...], cues: frozenset[str]
) -> tuple[int, ...]:
    """Hash the tags and names of a block's innermost elements, and the cues of all its ancestors, into token ids."""
    tokens = {
        f"leaf:{path[0][0]}",
        *(tag for tag, _ in path),
        *(f".{name}" for _, names in path for name in names),
    }
    return tuple(
        sorted({zlib.crc32(token.encode()) % HASH_BUCKETS for token in tokens | cues})
    )


def _leading_symbol_token(block: Block) -> int:
    """Hash a block's leading symbol, such as a copyright sign, which averaging over its words would dilute."""
    return (
        0
        if block.text[0].isalnum()
        else zlib.crc32(block.text[0].encode()) % HASH_BUCKETS
    )


def _numeric_features(page: Sequence[Block]) -> list[tuple[float, ...]]:
    """Compute block features: bias, length, link density, end punctuation and nearby share of non-link page text."""
    block_counts = Counter(block.element.box for block in page)
    parents = [
        box if block_counts[box] > 1 else box.parent
        for box in (block.element.box for block in page)
    ]
    parent_chars = Counter()
    grandparent_chars = Counter()
    for block, parent in zip(page, parents):
        parent_chars[parent] += len(block.text) * (1 - block.link_share)
    for parent, num_chars in parent_chars.items():
        grandparent_chars[parent and parent.parent] += num_chars
    total_chars = parent_chars.total() + 1
    max_chars = max(parent_chars.values(), default=0)
    return [
        (
            1.0,
            min(math.log(len(block.text)), 7) / 2 - 2,
            2 * block.link_share,
            block.text[-1] in ".!?",
            2 * parent_chars[parent] / total_chars,
            2 * (parent_chars[parent] == max_chars),
            (
                grandparent_chars[parent and parent.parent]
                + parent_chars[parent and parent.parent]
            )
            / total_chars,
            parent is prev_parent,
        )
        for block, parent, prev_parent in zip(page, parents, [None, *parents])
    ]

"""A character-level CNN that classifies candidate strings as secrets or false positives."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from schoolsignal.llm.arrays import RaggedArray
from schoolsignal.llm.descent import Adam, sigmoid

# Characters per input window for the left context, the value and the right context.
BEFORE, VALUE, AFTER = 32, 48, 12
KERNEL, EMBEDDING, FILTERS = 5, 10, 24
# One ID per ASCII character. The first is also used for padding, the last for all non-ASCII input.
VOCAB_SIZE = 128
PAD = "\0"
# Feature maps are pooled per zone: far left context, near left context, value and right context.
ZONE_STARTS = (BEFORE // 2, BEFORE - KERNEL // 2, BEFORE + VALUE - KERNEL // 2)
ZONES = tuple(map(slice, (0, *ZONE_STARTS), (*ZONE_STARTS, None)))
EPOCHS, BATCH, LEARNING_RATE = 4, 64, 0.02


class Candidate(NamedTuple):
    """A potential secret and its surrounding context."""

    before: str
    value: str
    after: str


class CharacterNetwork:
    """A CNN with embedding, convolution, ReLU, per-zone max and mean pooling, and a linear output."""

    def __init__(self, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)
        self.embedding = self._noise(1.0, VOCAB_SIZE, EMBEDDING)
        self.kernel = self._noise(
            (KERNEL * EMBEDDING) ** -0.5, KERNEL * EMBEDDING, FILTERS
        )
        self.kernel_bias = self._noise(0.0, FILTERS)
        self.output = self._noise(0.05, len(ZONES), 2, FILTERS)
        self.output_bias = self._noise(0.0, 1)

    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.kernel,
            self.kernel_bias,
            self.output,
            self.output_bias,
        ]

    def fit(self, candidates: Sequence[Candidate], is_secret: np.ndarray) -> None:
        windows = encode_candidate_windows(candidates)
        targets = is_secret[windows.owners()].astype(np.float32)
        optimiser = Adam(self.parameters(), LEARNING_RATE)
        for epoch in range(EPOCHS):
            optimiser.rate = LEARNING_RATE * (1 - epoch / EPOCHS)
            order = self._random.permutation(len(targets))
            for batch in np.array_split(order, len(order) // BATCH + 1):
                optimiser.step(self.gradients(windows.values[batch], targets[batch]))

    def log_odds(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return uncalibrated logits. Long values are averaged over all windows, not truncated."""
        windows = encode_candidate_windows(candidates)
        batches = np.array_split(windows.values, len(windows.values) // BATCH + 1)
        scores = np.concatenate([self._forward(batch)[-1] for batch in batches])
        return windows.sums(scores) / windows.lengths()

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the summed cross-entropy loss, in the order of ``parameters``."""
        patches, activations, pooled, log_odds = self._forward(windows)
        grad_log_odds = sigmoid(log_odds) - targets
        grad_conv = np.empty_like(activations)
        for zone, (max_weights, mean_weights) in zip(ZONES, self.output):
            zone_activations = activations[:, zone]
            is_max = (
                np.arange(zone_activations.shape[1])[:, None]
                == zone_activations.argmax(1)[:, None]
            )
            grad_conv[:, zone] = (
                is_max * max_weights + mean_weights / zone_activations.shape[1]
            )
        grad_conv *= (activations > 0) * grad_log_odds[:, None, None]

        grad_patches = (grad_conv @ self.kernel.T).reshape(
            *activations.shape[:2], KERNEL, EMBEDDING
        )
        grad_embedded = np.zeros((*windows.shape, EMBEDDING), grad_patches.dtype)
        for offset in range(KERNEL):
            grad_embedded[:, offset : offset + activations.shape[1]] += grad_patches[
                :, :, offset
            ]
        grads_by_dim = grad_embedded.reshape(-1, EMBEDDING).T
        return [
            np.stack(
                [
                    np.bincount(windows.ravel(), grad, VOCAB_SIZE)
                    for grad in grads_by_dim
                ],
                axis=1,
            ),
            (patches.transpose(0, 2, 1) @ grad_conv).sum(0),
            grad_conv.sum((0, 1)),
            np.einsum("b,zpbf->zpf", grad_log_odds, pooled),
            grad_log_odds.sum(keepdims=True),
        ]

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        views = np.lib.stride_tricks.sliding_window_view(windows, KERNEL, axis=1)
        patches = self.embedding.take(views, axis=0).reshape(
            *views.shape[:2], KERNEL * EMBEDDING
        )
        activations = np.maximum(patches @ self.kernel + self.kernel_bias, 0)
        pooled = np.array(
            [
                [activations[:, zone].max(1), activations[:, zone].mean(1)]
                for zone in ZONES
            ]
        )
        log_odds = np.einsum("zpbf,zpf->b", pooled, self.output) + self.output_bias
        return patches, activations, pooled, log_odds

    def _noise(self, scale: float, *shape: int) -> np.ndarray:
        return (scale * self._random.standard_normal(shape)).astype(np.float32)


def encode_candidate_windows(candidates: Sequence[Candidate]) -> RaggedArray:
    """Encode each candidate as one row of character IDs per ``VALUE``-sized chunk, with context."""
    windows = [
        [
            before[-BEFORE:].rjust(BEFORE, PAD)
            + value[start : start + VALUE].ljust(VALUE, PAD)
            + after[:AFTER].ljust(AFTER, PAD)
            for start in (
                *range(0, len(value) - VALUE, VALUE),
                max(len(value) - VALUE, 0),
            )
        ]
        for before, value, after in candidates
    ]
    code_points = RaggedArray.of_texts(
        [window for group in windows for window in group]
    ).values
    char_ids = (
        np.minimum(code_points, VOCAB_SIZE - 1)
        .astype(np.uint8)
        .reshape(-1, BEFORE + VALUE + AFTER)
    )
    return RaggedArray.of_lengths(char_ids, [len(group) for group in windows])

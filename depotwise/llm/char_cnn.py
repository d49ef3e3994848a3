"""A small character-level CNN that classifies a string using its surrounding context.

A *frame* consists of the left context, a fixed-width window of the string and the right context.
Character embeddings go through one convolution, pooling over each of the three regions, and a
hidden layer. A long string is split into several frames, and its logit is the maximum over them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from depotwise.llm.arrays import chunk_by_size, sigmoid

# (left context, string, right context)
StringWithContext = tuple[str, str, str]

CONTEXT_CHARS = 24

_VALUE_WINDOW_CHARS = 40
_POOLING_REGIONS = (
    slice(CONTEXT_CHARS),
    slice(CONTEXT_CHARS, -CONTEXT_CHARS),
    slice(-CONTEXT_CHARS, None),
)
_SYMBOLS = 128
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 24
_BATCH_SIZE = 64


@dataclass(frozen=True)
class CharCNN:
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, seed: int = 0) -> CharCNN:
        rng = np.random.default_rng(seed)

        def he_normal(fan_in: int, *output_dims: int) -> np.ndarray:
            return rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, *output_dims))

        weights = {
            "embedding": rng.normal(0, 0.3, (_SYMBOLS, _EMBEDDING)),
            "filters": he_normal(_EMBEDDING * _KERNEL, _FILTERS),
            "filter_bias": np.zeros(_FILTERS),
            "hidden": he_normal(2 * len(_POOLING_REGIONS) * _FILTERS, _HIDDEN),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": he_normal(_HIDDEN),
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def fit(
        cls,
        strings: Sequence[StringWithContext],
        labels: Sequence[bool],
        steps: int = 700,
        seed: int = 0,
    ) -> CharCNN:
        """Minimize the cross-entropy loss with Adam, using class-balanced batches."""
        string_indices, frames = zip(*_iter_frames(strings), strict=True)
        frames = _stack_frames(frames)
        targets = np.array(labels, np.float32)[list(string_indices)]
        class_indices = [np.flatnonzero(targets == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            raise ValueError("training needs examples of both labels")

        model = cls.untrained(seed)
        rng = np.random.default_rng(seed)
        first_moment = dict.fromkeys(model.weights, 0.0)
        second_moment = dict.fromkeys(model.weights, 0.0)
        for step in range(1, steps + 1):
            batch = np.concatenate(
                [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
            )
            lr = (
                0.01
                * (1 - step / (steps + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in model.gradients(
                frames[batch], targets[batch]
            ).items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
                model.weights[name] -= (
                    lr * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return model

    def logits(self, strings: Sequence[StringWithContext]) -> np.ndarray:
        result = np.full(len(strings), -np.inf)
        for batch in chunk_by_size(_iter_frames(strings), lambda _: 1, _BATCH_SIZE):
            string_indices, frames = zip(*batch, strict=True)
            np.maximum.at(
                result, list(string_indices), self.forward(_stack_frames(frames))[-1]
            )
        return result

    def forward(self, frames: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the activations of each layer for a batch of frames, with the logits last."""
        w, padding = self.weights, _KERNEL // 2
        embedded = w["embedding"][np.pad(frames, ((0, 0), (padding, padding)))]
        windows = sliding_window_view(
            embedded.reshape(len(frames), -1), len(w["filters"]), axis=1
        )
        patches = np.ascontiguousarray(windows[:, ::_EMBEDDING])
        conv = np.maximum(patches @ w["filters"] + w["filter_bias"], 0)
        pooled = np.hstack(
            [
                pool(conv[:, region], 1)
                for region in _POOLING_REGIONS
                for pool in (np.max, np.mean)
            ]
        )
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        return patches, conv, pooled, hidden, hidden @ w["output"] + w["output_bias"]

    def gradients(
        self, frames: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss by backpropagation."""
        w, padding = self.weights, _KERNEL // 2
        patches, conv, pooled, hidden, logits = self.forward(frames)
        d_logits = (sigmoid(logits) - targets) / len(frames)
        d_hidden = np.outer(d_logits, w["output"]) * (hidden > 0)
        d_pooled = (d_hidden @ w["hidden"].T).reshape(
            len(frames), len(_POOLING_REGIONS), 2, 1, _FILTERS
        )

        d_conv = np.empty_like(conv)
        for region, (d_max, d_mean) in zip(
            _POOLING_REGIONS, np.moveaxis(d_pooled, 0, 2), strict=True
        ):
            length = conv[:, region].shape[1]
            is_argmax = np.arange(length)[:, None] == conv[:, region].argmax(
                axis=1, keepdims=True
            )
            d_conv[:, region] = is_argmax * d_max + d_mean / length
        d_conv *= conv > 0

        d_patches = (d_conv @ w["filters"].T).reshape(
            *frames.shape, _KERNEL, _EMBEDDING
        )
        char_ids = np.pad(frames, ((0, 0), (padding, padding)))
        d_embedded = np.zeros((*char_ids.shape, _EMBEDDING), d_patches.dtype)
        for offset in range(_KERNEL):
            d_embedded[:, offset : offset + frames.shape[1]] += d_patches[:, :, offset]
        grads_by_dim = d_embedded.reshape(-1, _EMBEDDING).T
        grads_by_char = [
            np.bincount(char_ids.ravel(), values, _SYMBOLS) for values in grads_by_dim
        ]
        return {
            "embedding": np.column_stack(grads_by_char),
            "filters": (patches.transpose(0, 2, 1) @ d_conv).sum(axis=0),
            "filter_bias": d_conv.sum(axis=(0, 1)),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }


def _iter_frames(strings: Iterable[StringWithContext]) -> Iterator[tuple[int, bytes]]:
    """Yield ``(string index, frame)`` pairs. Non-ASCII characters are replaced with ``?``."""
    for index, (before, value, after) in enumerate(strings):
        left = before[-CONTEXT_CHARS:].rjust(CONTEXT_CHARS, "\0")
        right = after[:CONTEXT_CHARS].ljust(CONTEXT_CHARS, "\0")
        last_start = max(0, len(value) - _VALUE_WINDOW_CHARS)
        for start in (*range(0, last_start, _VALUE_WINDOW_CHARS), last_start):
            window = value[start : start + _VALUE_WINDOW_CHARS].ljust(
                _VALUE_WINDOW_CHARS, "\0"
            )
            yield index, f"{left}{window}{right}".encode("ascii", "replace")


def _stack_frames(frames: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(frames), np.uint8).reshape(len(frames), -1)

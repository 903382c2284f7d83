"""A small byte-level CNN over fixed-size windows: embedding, filters of several widths, max pooling, softmax."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from nightledger.llm.arrays import expand_ranges, flatten_to_bytes, overlapping_view

WINDOW_BYTES = 96

_EMBEDDING_SIZE = 8
# Small enough for a batch's activations to fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 48
_TRAIN_BATCH_SIZE = 96
_MIN_SAMPLE_BYTES = 12
_LEARNING_RATE = 0.02
_ADAM_BETAS = (0.9, 0.99)
_SPACE_BYTE = 0x20


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text into fixed-size byte windows, padding the last one with spaces.

    Returns the windows, their source row indices, and their weights (the count of ASCII letters and non-ASCII bytes).
    """
    data, offsets = flatten_to_bytes(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    row_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = (
        offsets[row_indices]
        + expand_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
    )
    windows = (
        overlapping_view(data, f"V{WINDOW_BYTES}")[starts]
        .view(np.uint8)
        .reshape(-1, WINDOW_BYTES)
    )
    lengths = np.minimum(offsets[row_indices + 1] - starts, WINDOW_BYTES).astype(
        np.uint8
    )
    windows[np.arange(WINDOW_BYTES, dtype=np.uint8) >= lengths[:, None]] = _SPACE_BYTE
    lowercased = windows | 0x20
    return (
        windows,
        row_indices,
        ((windows >= 0x80) | (lowercased >= ord("a")) & (lowercased <= ord("z"))).sum(
            axis=1
        ),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ByteNetwork:
    """CNN weights. Narrow filters are zero-padded so that one matrix multiplication applies filters of all widths."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls,
        windows: np.ndarray,
        weights: np.ndarray,
        labels: np.ndarray,
        widths: Sequence[int],
        steps: int,
        seed: int,
    ) -> Self:
        """Train one filter per entry of ``widths`` with Adam, sampling mini-batches in proportion to ``weights``.

        Many windows are randomly truncated so that the network also learns to classify short texts.
        """
        rng = np.random.default_rng(seed)
        n_classes = labels.max() + 1
        filter_mask = np.arange(max(widths) * _EMBEDDING_SIZE)[:, None] < np.multiply(
            widths, _EMBEDDING_SIZE
        )
        initial_params = (
            rng.normal(0, 1, (256, _EMBEDDING_SIZE)),
            rng.normal(0, 0.1, filter_mask.shape) * filter_mask,
            np.zeros(len(widths)),
            rng.normal(0, 0.1, (len(widths), n_classes)),
            np.zeros(n_classes),
        )
        params = [param.astype(np.float32) for param in initial_params]
        network = cls(*params)
        moments = [np.zeros((2, *param.shape), np.float32) for param in params]
        batches = rng.choice(
            len(windows), (steps, _TRAIN_BATCH_SIZE), p=weights / weights.sum()
        )
        for step, batch in enumerate(batches, 1):
            lengths = np.exp(
                rng.uniform(
                    np.log(_MIN_SAMPLE_BYTES), np.log(4 * WINDOW_BYTES), (len(batch), 1)
                )
            )
            truncated = np.where(
                np.arange(WINDOW_BYTES) < lengths, windows[batch], _SPACE_BYTE
            )
            gradients = astuple(network.gradients(truncated, labels[batch]))
            for param, gradient, moment in zip(params, gradients, moments):
                for order, beta in enumerate(_ADAM_BETAS):
                    moment[order] += (1 - beta) * (
                        gradient ** (order + 1) - moment[order]
                    )
                m_hat, v_hat = (
                    value / (1 - beta**step) for value, beta in zip(moment, _ADAM_BETAS)
                )
                param -= (
                    _LEARNING_RATE
                    * (1 - step / (steps + 1))
                    * m_hat
                    / (np.sqrt(v_hat) + 1e-8)
                )
            network.filters[~filter_mask] = 0
        return network

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            pooled[batch] = self._convolve(self._patches(windows[batch])).max(axis=0)
        return _softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Self:
        """Return the gradients of the mean cross-entropy. Max pooling backpropagates only to the argmax patches."""
        patches = self._patches(windows)
        feature_maps = self._convolve(patches)
        features = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        logit_grad = _softmax(features @ self.output + self.output_bias)
        logit_grad[np.arange(len(windows)), labels] -= 1
        logit_grad /= len(windows)
        pooled_grad = logit_grad @ self.output.T * (features > 0)
        argmax_patches = patches[
            feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        inputs = self.embedding.take(argmax_patches, axis=0).reshape(
            *pooled_grad.shape, -1
        )
        input_grad = (pooled_grad[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        embedding_grad = np.column_stack(
            [
                np.bincount(argmax_patches.ravel(), column, 256)
                for column in input_grad.T
            ]
        )
        filter_grad = np.einsum("wf,wfi->if", pooled_grad, inputs)
        return type(self)(
            embedding_grad,
            filter_grad,
            pooled_grad.sum(axis=0),
            features.T @ logit_grad,
            logit_grad.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return sliding byte patches as wide as the widest filter, with shape (position, window, width)."""
        width = len(self.filters) // _EMBEDDING_SIZE
        padded = np.full((WINDOW_BYTES + width - 1, len(windows)), _SPACE_BYTE, np.intp)
        padded[:WINDOW_BYTES] = windows.T
        return np.stack(
            [padded[shift : shift + WINDOW_BYTES] for shift in range(width)], axis=2
        )

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)

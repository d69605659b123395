"""A small convolutional network over bytes, trained with NumPy.

The network applies a byte embedding, convolutions of several widths, max pooling over the window,
and a softmax layer that outputs class probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING = 0

# Keep inference batches small enough for their activations to fit in the CPU cache.
_WINDOWS_AT_ONCE = 24
_MIN_CROP_LENGTH = 8


@dataclass(frozen=True)
class NetworkSettings:
    """Model and training hyperparameters. Use more filters and steps for large language sets."""

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    embedding_size: int = 8
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 1


class ByteCNN:
    """A byte-level CNN classifier with randomly initialized weights."""

    def __init__(self, num_classes: int, settings: NetworkSettings) -> None:
        self.settings = settings
        self.reach = max(settings.widths)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        kernel_positions = np.repeat(np.arange(self.reach), settings.embedding_size)
        # All filters share one matrix; narrower filters are zero-padded to the maximum width.
        self._in_use = kernel_positions[:, None] < widths
        rng = np.random.default_rng(settings.seed)
        weights = {
            "embedding": rng.normal(0, 0.5, (256, settings.embedding_size)),
            "filters": rng.normal(0, len(kernel_positions) ** -0.5, self._in_use.shape)
            * self._in_use,
            "filter_bias": np.zeros(len(widths)),
            "output": rng.normal(0, len(widths) ** -0.5, (len(widths), num_classes)),
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each row of a byte matrix."""
        ngrams = self._grams(windows)
        pooled = np.empty(
            (len(windows), self._in_use.shape[1]), self.weights["filters"].dtype
        )
        for start in range(0, len(windows), _WINDOWS_AT_ONCE):
            batch = slice(start, start + _WINDOWS_AT_ONCE)
            self._responses(ngrams[:, batch]).max(axis=0, out=pooled[batch])
        return self._classify(pooled)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        ngrams = self._grams(windows)
        rows = np.arange(len(windows))
        feature_maps = self._responses(ngrams)
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.weights["output"].T) * (hidden > 0)
        # Max pooling propagates the gradient only to the n-gram at each filter's argmax.
        argmax_ngrams = ngrams[feature_maps.argmax(axis=0), rows[:, None]]
        embedded = self.weights["embedding"][argmax_ngrams].reshape(
            *grad_pooled.shape, -1
        )
        grad_embedded = (grad_pooled[:, :, None] * self.weights["filters"].T).reshape(
            argmax_ngrams.size, -1
        )
        return {
            "embedding": np.stack(
                [
                    np.bincount(argmax_ngrams.ravel(), grad, 256)
                    for grad in grad_embedded.T
                ],
                axis=1,
            ),
            "filters": np.einsum("nfk,nf->kf", embedded, grad_pooled) * self._in_use,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def fit(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> None:
        """Train with Adam on random crops of labelled texts, using class-balanced sampling.

        Crop lengths vary up to the window size so that the network also handles short texts.
        """
        settings, sizes = self.settings, np.diff(offsets)
        rng = np.random.default_rng(settings.seed)
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels),
            (settings.steps, settings.batch_size),
            p=sample_weights / sample_weights.sum(),
        )
        crop_sizes = (
            np.geomspace(_MIN_CROP_LENGTH, settings.window, 5).round().astype(int)
        )
        first_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step, batch in enumerate(batches, 1):
            crop_size = crop_sizes[step % len(crop_sizes)]
            lengths = np.minimum(sizes[batch], crop_size)
            starts = offsets[batch] + rng.integers(sizes[batch] - lengths + 1)
            windows = extract_windows(
                data, starts, lengths, min(crop_size + self.reach, settings.window)
            )
            step_size = settings.learning_rate * (1 - (step - 1) / settings.steps)
            step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for name, gradient in self.gradients(windows, labels[batch]).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )

    def _grams(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte n-grams fed to the filters, indexed by position and window."""
        return sliding_window_view(windows, self.reach, axis=1).transpose(1, 0, 2)

    def _responses(self, ngrams: np.ndarray) -> np.ndarray:
        filters = self.weights["filters"]
        embedded = (
            self.weights["embedding"].take(ngrams, axis=0).reshape(-1, len(filters))
        )
        return (embedded @ filters).reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = hidden @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Extract one row of ``width`` bytes per span of ``data``, padding shorter spans."""
    padded = np.concatenate([data, np.full(width, PADDING, np.uint8)])
    windows = sliding_window_view(padded, width)[starts]
    is_short = sizes < width
    windows[is_short] = np.where(
        np.arange(width) < sizes[is_short, None], windows[is_short], PADDING
    )
    return windows

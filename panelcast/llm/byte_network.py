"""A small convolutional classifier for byte windows, implemented in NumPy.

A byte-level version of Kim, "Convolutional Neural Networks for Sentence Classification" (2014): filters of several
widths are convolved over the one-hot encoded bytes of a window, followed by ReLU, max pooling and a softmax layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

WINDOWS_PER_STEP = 128
ADAM_DECAYS = (0.9, 0.999)


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN and its weights.

    Attributes:
        filters: One array per filter width, indexed by (kernel offset, byte value, filter).
        dense, bias: The softmax layer, which maps the pooled activations of all filters to the classes.
    """

    filters: tuple[np.ndarray, ...]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, widths: Sequence[int], n_filters: int, n_classes: int, seed: int
    ) -> ByteNetwork:
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        filters = tuple(init_weights(width, 256, n_filters) for width in widths)
        return cls(
            filters,
            init_weights(len(widths) * n_filters, n_classes),
            np.zeros(n_classes, np.float32),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.filters, self.dense, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window, computed in batches that fit in the CPU cache."""
        pooled = np.empty((len(windows), len(self.dense)), self.dense.dtype)
        for start in range(0, len(windows), WINDOWS_PER_STEP):
            batch = slice(start, start + WINDOWS_PER_STEP)
            pooled[batch] = np.hstack(
                [
                    feature_map.max(axis=0)
                    for feature_map in self._responses(windows[batch])
                ]
            )
        return self._softmax(np.maximum(pooled, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each array in ``weights``."""
        feature_maps = self._responses(windows)
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = self._softmax(pooled)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.split(
            (logit_grads @ self.dense.T) * (pooled > 0), len(self.filters), axis=1
        )
        filter_grads = [np.zeros_like(filter_bank) for filter_bank in self.filters]
        for filter_grad, feature_map, pooled_grad in zip(
            filter_grads, feature_maps, pooled_grads
        ):
            # With max pooling, only the bytes at a filter's maximum activation contribute to the gradient.
            max_positions = feature_map.argmax(axis=0)
            for offset, offset_grad in enumerate(filter_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    offset_grad,
                    (input_bytes, np.arange(offset_grad.shape[1])),
                    pooled_grad,
                )
        return [*filter_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        learning_rate: float,
        seed: int,
    ) -> None:
        """Fit the weights in place using Adam, linear learning rate decay and class-balanced sampling."""
        probs = 1 / np.bincount(labels)[labels]
        batches = np.random.default_rng(seed).choice(
            len(labels), (steps, WINDOWS_PER_STEP), p=probs / probs.sum()
        )
        moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in self.weights
        ]
        beta1, beta2 = ADAM_DECAYS
        for step, batch in enumerate(batches, 1):
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * (1 - beta2**step) ** 0.5
                / (1 - beta1**step)
            )
            gradients = self.gradients(windows[batch], labels[batch])
            for weight, gradient, (first_moment, second_moment) in zip(
                self.weights, gradients, moments
            ):
                first_moment += (1 - beta1) * (gradient - first_moment)
                second_moment += (1 - beta2) * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per filter width, indexed by (position, window, filter).

        On one-hot input, a convolution reduces to a sum of table lookups.
        """
        by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for filter_bank in self.filters:
            n_positions = len(by_position) - len(filter_bank) + 1
            feature_map = filter_bank[0].take(by_position[:n_positions], axis=0)
            for offset in range(1, len(filter_bank)):
                feature_map += filter_bank[offset].take(
                    by_position[offset : offset + n_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

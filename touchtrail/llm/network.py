"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., ICML 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 3_000
BATCH_SIZE = 128
LEARNING_RATE = 0.005
WEIGHT_DECAY = 0.002
CALIBRATION_FRACTION = 0.2
TEMPERATURES = np.geomspace(0.2, 20, 121)


@dataclass(frozen=True)
class Network:
    """A classifier with standardized inputs, one hidden ReLU layer, and an output logit divided by `temperature`."""

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[-1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.mean) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with weight decay, keyed by parameter name."""
        inputs, hidden, logits = self._layers(features)
        error = (_sigmoid(logits) - labels) / len(labels)
        hidden_error = np.outer(error, self.output_weights) * (hidden > 0)
        return {
            "hidden_weights": inputs.T @ hidden_error
            + WEIGHT_DECAY * self.hidden_weights,
            "hidden_bias": hidden_error.sum(axis=0),
            "output_weights": hidden.T @ error + WEIGHT_DECAY * self.output_weights,
            "output_bias": error.sum(),
        }


def fit_network(
    features: np.ndarray, labels: np.ndarray, scale: np.ndarray, seed: int = 0
) -> Network:
    """Fit the weights on a training split and the temperature on a held-out calibration split.

    With no examples, the network always predicts 0.5.

    Args:
        scale: Divisor for each centred feature. Larger values make weight decay regularize the feature more strongly.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    network = Network(
        mean=features.sum(axis=0, dtype=float) / max(len(features), 1),
        scale=scale,
        hidden_weights=rng.normal(
            0, np.sqrt(2 / n_features), (n_features, HIDDEN_UNITS)
        ),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output_weights=np.zeros(HIDDEN_UNITS),
        output_bias=np.zeros(()),
    )
    calibration_indices, train_indices = np.split(
        rng.permutation(len(labels)), [int(CALIBRATION_FRACTION * len(labels))]
    )
    if len(train_indices):
        network = _train_with_adam(
            network, features[train_indices], labels[train_indices], rng
        )
    if len(calibration_indices):
        network = replace(
            network,
            temperature=fit_temperature(
                network.logits(features[calibration_indices]),
                labels[calibration_indices],
            ),
        )
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy. Platt's label smoothing limits overfitting on small sets."""
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _train_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Network:
    """Train with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments, second_moments = {}, {}
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(labels), size=BATCH_SIZE)
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        updated_params = {}
        for name, gradient in network.gradients(features[batch], labels[batch]).items():
            first_moments[name] = 0.9 * first_moments.get(name, 0) + 0.1 * gradient
            second_moments[name] = (
                0.999 * second_moments.get(name, 0) + 0.001 * gradient**2
            )
            updated_params[name] = getattr(network, name) - step_size * first_moments[
                name
            ] / (np.sqrt(second_moments[name]) + 1e-8)
        network = replace(network, **updated_params)
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

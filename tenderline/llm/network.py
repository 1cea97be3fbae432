"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

TEMPERATURES = np.geomspace(1 / 16, 16, 161)

# Adam's decay rates for the first and second moment estimates.
ADAM_BETAS = 0.9, 0.999


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `calibration_share` is the fraction of rows held out to fit the temperature."""

    hidden_units: int = 64
    steps: int = 6000
    batch_rows: int = 128
    learning_rate: float = 0.02
    weight_decay: float = 0.00001
    calibration_share: float = 0.2
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Network:
    """A network with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds for each row."""
        hidden = np.maximum(
            (features - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> Network:
    """Train with Adam on cross-entropy loss, then calibrate. With no rows, the network always predicts 0.5."""
    rng = np.random.default_rng(config.seed)
    n_inputs = features.shape[1]
    n_hidden = config.hidden_units
    weights = [
        rng.normal(0, n_inputs**-0.5, (n_inputs, n_hidden)),
        np.zeros(n_hidden),
        np.zeros(n_hidden),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_inputs), np.ones(n_inputs), *weights)

    shuffled_idx = rng.permutation(len(labels))
    holdout_idx, train_idx = np.split(
        shuffled_idx, [int(len(labels) * config.calibration_share)]
    )
    mean = features[train_idx].mean(axis=0, dtype=float)
    std = features[train_idx].std(axis=0, dtype=float)
    scale = np.where(std > 1e-6, std, 1.0)
    moments = [np.zeros((2, *param.shape)) for param in weights]
    for step in range(1, config.steps + 1):
        batch_idx = rng.choice(train_idx, config.batch_rows)
        learning_rate = config.learning_rate * (1 - step / config.steps)
        grads = compute_gradients(
            weights, (features[batch_idx] - mean) / scale, labels[batch_idx]
        )
        for param, grad, (first_moment, second_moment) in zip(weights, grads, moments):
            grad = grad + config.weight_decay * param
            first_moment += (1 - ADAM_BETAS[0]) * (grad - first_moment)
            second_moment += (1 - ADAM_BETAS[1]) * (grad**2 - second_moment)
            grad_rms = np.sqrt(second_moment / (1 - ADAM_BETAS[1] ** step)) + 1e-8
            param -= (
                learning_rate * first_moment / (1 - ADAM_BETAS[0] ** step) / grad_rms
            )
    network = Network(mean, scale, *weights)
    temperature = fit_temperature(
        network.logits(features[holdout_idx]), labels[holdout_idx]
    )
    return replace(network, temperature=temperature)


def compute_gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradient of the mean cross-entropy with respect to each of the four `weights` arrays."""
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    errors = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors,
        hidden_errors.sum(axis=0),
        hidden.T @ errors,
        errors.sum(keepdims=True),
    ]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximises the likelihood of `labels`, or 1 if there are none.

    Label smoothing adds one pseudo-error, as perfectly classified rows would otherwise favour full confidence.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled_logits = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

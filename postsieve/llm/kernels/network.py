"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

# Clip inputs far outside the training distribution to this many standard deviations.
_FEATURE_CLIP = 8


def sigmoid(logits):
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    spread: np.ndarray
    # (hidden weights, hidden biases, output weights, output bias)
    parameters: tuple
    temperature: float = 1.0

    def standardise(self, features):
        return np.clip(
            (features - self.centre) / self.spread, -_FEATURE_CLIP, _FEATURE_CLIP
        )

    def forward(self, inputs):
        """Return the hidden activations and uncalibrated logits for standardised inputs."""
        hidden_weights, hidden_biases, output_weights, output_bias = self.parameters
        hidden = np.maximum(inputs @ hidden_weights + hidden_biases, 0)
        return hidden, hidden @ output_weights + output_bias

    def probabilities(self, features):
        return sigmoid(self.forward(self.standardise(features))[1] / self.temperature)

    def calibrated(self, features, labels):
        """Return the network with the temperature that minimises log loss on held-out rows.

        Targets are smoothed as in Platt scaling, so perfectly classified rows cannot drive the temperature to zero.
        """
        if len(np.unique(labels)) < 2:
            return self
        logits = self.forward(self.standardise(features))[1]
        positives = labels.sum()
        targets = np.where(
            labels == 1,
            (positives + 1) / (positives + 2),
            1 / (len(labels) - positives + 2),
        )
        temperatures = np.geomspace(0.1, 10, 201)
        losses = [
            np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
            for t in temperatures
        ]
        return replace(self, temperature=float(temperatures[np.argmin(losses)]))


def train_network(
    features,
    labels,
    n_hidden,
    steps,
    seed,
    batch_size=128,
    learning_rate=3e-3,
    weight_decay=1e-3,
):
    """Minimise log loss with Adam. If either class is missing, the network predicts the smoothed positive rate."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    prior = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    parameters = (
        rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
        np.zeros(n_hidden),
        np.zeros(n_hidden),
        prior,
    )
    if len(np.unique(labels)) < 2:
        return Network(np.zeros(n_features), np.ones(n_features), parameters)

    network = Network(
        features.mean(axis=0, dtype=float),
        features.std(axis=0).astype(float) + 1e-3,
        parameters,
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(0, len(labels), batch_size)
        inputs = network.standardise(features[batch_indices])
        hidden, logits = network.forward(inputs)
        logit_grad = (sigmoid(logits) - labels[batch_indices]) / batch_size
        hidden_grad = np.outer(logit_grad, parameters[2]) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_grad + weight_decay * parameters[0],
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + weight_decay * parameters[2],
            logit_grad.sum(),
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network

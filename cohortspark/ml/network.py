"""Multilayer perceptrons with configurable activation and L2 regularization, trained with local SGD (Stich, 2019).

In each pass, every chunk of rows starts from the shared weights and runs a few hundred Adam steps on its own
mini-batches. The results are then averaged, weighted by row count. One pass therefore does the work of hundreds of
gradient steps and covers every row, while tasks return only model state.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np

from cohortspark.batches import register_pickle_by_value
from cohortspark.ml.training import (
    ArrayClassifier,
    ArrayModel,
    ArrayRegressor,
    Passes,
    UnfittableError,
    softmax,
)

register_pickle_by_value(__name__)

MAX_WEIGHTS = 1 << 20

# (function, derivative) pairs. Each derivative takes the activation's output as its argument.
_ACTIVATIONS = {
    "relu": (lambda z: np.maximum(z, 0), lambda a: a > 0),
    "tanh": (np.tanh, lambda a: 1 - a * a),
    "logistic": (lambda z: (1 + np.tanh(z / 2)) / 2, lambda a: a * (1 - a)),
    "identity": (np.positive, np.ones_like),
}
# With many more local steps, the per-chunk models would drift too far apart to be averaged.
_STEPS_PER_PASS = 500
_MAX_CHUNK_ELEMENTS = 1 << 23
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


@dataclass(frozen=True)
class NetworkArchitecture:
    """An MLP's layer ``sizes``, input layer first. A binary classifier has one output, the second class's log odds."""

    sizes: Sequence[int]
    activation: str
    is_classifier: bool

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split the flat weights into one matrix view per layer, with the bias as the last row."""
        offsets = np.cumsum(
            [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self.sizes)]
        )
        return [
            flat_layer.reshape(-1, fan_out)
            for flat_layer, fan_out in zip(np.split(weights, offsets), self.sizes[1:])
        ]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return weights drawn with Glorot uniform initialization (Glorot and Bengio, 2010)."""
        rng = np.random.default_rng(seed)
        shapes = pairwise(self.sizes)
        return np.concatenate(
            [
                rng.uniform(-1, 1, (n + 1) * m) * math.sqrt(6 / (n + m))
                for n, m in shapes
            ]
        )

    def scores(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Return one prediction per row for a regressor, or one logit per class for a classifier."""
        return self._forward(self.layers(weights), x)[-1]

    def loss(
        self, weights: np.ndarray, x: np.ndarray, y: np.ndarray, penalty: float
    ) -> float:
        """Return the mean log loss or half squared error, plus ``penalty`` times half the squared non-bias weights."""
        scores = self.scores(weights, x)
        squared_norm = sum((layer[:-1] ** 2).sum() for layer in self.layers(weights))
        if self.is_classifier:
            losses = (
                np.logaddexp.reduce(scores, axis=1)
                - scores[np.arange(len(y)), y.astype(int)]
            )
        else:
            losses = (scores[:, 0] - y) ** 2 / 2
        return losses.mean() + penalty * squared_norm / 2

    def gradient(
        self, weights: np.ndarray, x: np.ndarray, y: np.ndarray, penalty: float
    ) -> np.ndarray:
        layers = self.layers(weights)
        derivative = _ACTIVATIONS[self.activation][1]
        gradients = []
        *layer_inputs, scores = self._forward(layers, x)
        if self.is_classifier:
            deltas = (softmax(scores) - np.equal.outer(y, np.arange(scores.shape[1])))[
                :, -self.sizes[-1] :
            ] / len(y)
        else:
            deltas = (scores - y[:, None]) / len(y)
        for layer, layer_input in zip(layers[::-1], layer_inputs[::-1]):
            gradients += [
                deltas.sum(axis=0),
                (layer_input.T @ deltas + penalty * layer[:-1]).ravel(),
            ]
            if layer_input is not x:
                deltas = deltas @ layer[:-1].T * derivative(layer_input)
        return np.concatenate(gradients[::-1])

    def _forward(self, layers: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
        activations = [x]
        for layer in layers[:-1]:
            activations.append(
                _ACTIVATIONS[self.activation][0](
                    activations[-1] @ layer[:-1] + layer[-1]
                )
            )
        scores = activations[-1] @ layers[-1][:-1] + layers[-1][-1]
        is_binary = self.is_classifier and self.sizes[-1] == 1
        return [
            *activations,
            np.hstack([np.zeros_like(scores), scores]) if is_binary else scores,
        ]


class NetworkRegressor(ArrayRegressor):
    """A fitted MLP regressor. ``losses`` holds the loss on the full training set before each pass."""

    @staticmethod
    def outputs(
        x: np.ndarray,
        weights: np.ndarray,
        sizes: np.ndarray,
        activation: np.ndarray,
        **_,
    ) -> np.ndarray:
        return NetworkArchitecture(sizes, str(activation), is_classifier=False).scores(
            weights, x
        )


class NetworkClassifier(ArrayClassifier):
    """A fitted MLP classifier. ``losses`` holds the loss on the full training set before each pass."""

    @staticmethod
    def outputs(
        x: np.ndarray,
        weights: np.ndarray,
        sizes: np.ndarray,
        activation: np.ndarray,
        **_,
    ) -> np.ndarray:
        logits = NetworkArchitecture(sizes, str(activation), is_classifier=True).scores(
            weights, x
        )
        return np.hstack([logits, softmax(logits)])


def fit_network(
    passes: Passes,
    *,
    hidden_layer_sizes: int | Sequence[int] = (100,),
    activation: str = "relu",
    alpha: float = 1e-4,
    batch_size: int | str = "auto",
    learning_rate_init: float = 1e-3,
    max_iter: int = 200,
    tol: float = 1e-4,
    n_iter_no_change: int = 10,
    random_state: int = 0,
) -> ArrayModel:
    """Fit an MLP by minimising the summed mini-batch loss plus ``alpha`` times half the squared weights.

    Training stops after ``max_iter`` epochs, or early if the loss has not improved by ``tol`` for ``n_iter_no_change``
    epochs. A pass covers one epoch, or several if its steps consume more rows than the training set has.
    """
    shape = passes.shape
    hidden_sizes = np.atleast_1d(hidden_layer_sizes).tolist()
    batch_rows = min(200 if batch_size == "auto" else batch_size, shape.n_rows)
    if activation not in _ACTIVATIONS:
        raise ValueError(
            f"Unknown activation {activation!r}; choose from {list(_ACTIVATIONS)}"
        )
    if (
        min(batch_rows, max_iter, *hidden_sizes) < 1
        or alpha < 0
        or learning_rate_init <= 0
    ):
        raise ValueError(
            "Layers, batches, epochs and the learning rate must be positive, and alpha not negative"
        )
    sizes = [
        shape.n_features,
        *hidden_sizes,
        shape.n_classes if shape.n_classes > 2 else 1,
    ]
    if sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes)) > MAX_WEIGHTS:
        raise ValueError(
            f"Every task gets all weights, so layers of {sizes} must have at most {MAX_WEIGHTS}"
        )
    network = NetworkArchitecture(sizes, activation, shape.n_classes > 0)
    state = np.pad(network.initial_weights(random_state)[None], ((0, 2), (0, 0)))
    state[0, -1] += shape.target_mean

    steps_per_epoch = min(math.ceil(shape.n_rows / batch_rows), _STEPS_PER_PASS)
    losses, last_improved_step = [], 0
    for steps_done in range(0, max_iter * steps_per_epoch, _STEPS_PER_PASS):
        steps = range(
            steps_done + 1,
            min(steps_done + _STEPS_PER_PASS, max_iter * steps_per_epoch) + 1,
        )
        optimizer = _AdamOptimizer(
            network,
            steps,
            batch_rows,
            learning_rate_init,
            alpha / batch_rows,
            random_state,
        )
        chunk_rows = max(
            1, min(len(steps) * batch_rows, _MAX_CHUNK_ELEMENTS // shape.n_features)
        )
        means = (
            passes.total(
                partial(optimizer.summed, state), state.size, chunk_rows=chunk_rows
            )
            / shape.n_rows
        )
        if not np.isfinite(means).all():
            raise UnfittableError(
                "The network's weights overflowed; standardise its inputs and target"
            )
        if means[-1] < min(losses, default=math.inf) - tol:
            last_improved_step = steps_done
        state = means[:-1].reshape(state.shape)
        losses.append(means[-1])
        if steps_done - last_improved_step >= n_iter_no_change * steps_per_epoch:
            break
    model_class = NetworkClassifier if network.is_classifier else NetworkRegressor
    return model_class(
        weights=state[0], sizes=sizes, activation=activation, losses=losses
    )


@dataclass(frozen=True)
class _AdamOptimizer:
    """Runs Adam (Kingma and Ba, 2015) for one pass. ``steps`` are numbered from the start of training."""

    network: NetworkArchitecture
    steps: range
    batch: int
    rate: float
    penalty: float
    seed: int

    def summed(self, state: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the updated weights and both moments, then the pre-update loss, all multiplied by the row count."""
        (weights, first_moment, second_moment), batch_size = state.copy(), min(
            self.batch, len(y)
        )
        batches = [
            slice(start, start + batch_size) for start in range(0, len(y), batch_size)
        ]
        loss = sum(
            len(y[batch]) * self.network.loss(weights, x[batch], y[batch], self.penalty)
            for batch in batches
        )
        rng = np.random.default_rng([self.seed, self.steps.start])
        index_queue = np.zeros(0, int)
        for step in self.steps:
            if len(index_queue) < batch_size:
                index_queue = np.append(index_queue, rng.permutation(len(y)))
            batch_indices = index_queue[:batch_size]
            index_queue = index_queue[batch_size:]
            gradient = self.network.gradient(
                weights, x[batch_indices], y[batch_indices], self.penalty
            )
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            learning_rate = (
                self.rate * math.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
            )
            weights -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
            )
        return np.append(
            len(y) * np.array([weights, first_moment, second_moment]), loss
        )

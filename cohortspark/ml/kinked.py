"""Linear models under a loss with a kink: ``|r| / 2 + tilt * r`` of every row's residual r.

That is the pinball loss of a quantile, and the hinge loss of a support vector machine. The kink is rounded off to
``sqrt(r^2 + h^2) / 2``, which overstates a row's loss by h / 2 at most, and Newton steps follow the minimum while h
shrinks. Each pass also measures the loss at fractions of the step, so a step that overshoots costs only one more.

The curvature costs the square of the weights for every row. A wide problem may take it from a sketch instead: all rows,
added with random signs into a bounded number of sums (Pilanci and Wainwright, 2017). That only steers the steps. Loss
and slope stay exact, and so the minimum is the same.
"""

import zlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from cohortspark.batches import register_pickle_by_value
from cohortspark.ml.training import Passes

register_pickle_by_value(__name__)

ALL_ROWS = -1
MAX_WEIGHTS = 4096
# So many rows of a wide design stay in the processor's cache.
BLOCK_ROWS = 128

# Turns inputs and labels into the model's design matrix, its targets, and the tilt of every row.
DesignFunction = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]

_FRACTIONS = np.append(0, 0.5 ** np.arange(13, -1, -1))
_MAX_PASSES = 300
_SUMS_PER_PASS = 1 << 22
_CHUNK_ROWS = 4096
_MOST_UNSKETCHED_WEIGHTS = 1024
_SKETCH_ROWS_PER_WEIGHT = 6
_SHRINKAGE = 0.25
# What a Newton step may still promise for each row, in units of h, before h shrinks and before the fit ends.
_NEAR, _SETTLED = 0.1, 2e-3
# A smaller change, in the same units, may be a rounding error, which no shortening of a step would end.
_NOISE = 1e-7


@dataclass(frozen=True)
class NonsmoothProblem:
    """Minimise the summed loss plus ``w @ ridge() @ w / 2`` plus ``lasso @ abs(w)``, from the weights ``start``.

    The smoothing h begins as ``widest``, and ends at ``tolerance`` times the objective per row, or at ``narrowest``.
    The smoothing then costs at most that share of the minimum. ``may_sketch`` needs a ridge that holds all weights but
    the intercept.
    """

    design: DesignFunction
    ridge: Callable[[], np.ndarray]
    lasso: np.ndarray
    start: np.ndarray
    widest: float
    narrowest: float
    tolerance: float
    may_sketch: bool = False

    def solve(
        self, passes: Passes, held_out: Sequence[int] = (ALL_ROWS,)
    ) -> np.ndarray:
        """One row of weights for each fold that is ``held_out``. The fits share their passes, as memory allows."""
        width = len(self.start)
        paths = [_Path(self, fold) for fold in held_out]
        merged_rows = passes.shape.n_rows // (_SKETCH_ROWS_PER_WEIGHT * width)
        if self.may_sketch and width > _MOST_UNSKETCHED_WEIGHTS and merged_rows > 1:
            return self._solve_by_sketches(passes, paths, merged_rows)
        n_sums = 2 + len(_FRACTIONS) + width + width * (width + 1) // 2
        while going := [path for path in paths if not path.is_finished][
            : max(1, _SUMS_PER_PASS // n_sums)
        ]:
            trials = [path.trial for path in going]
            totals = passes.total(
                partial(_sums, self.design, trials),
                len(going) * n_sums,
                chunk_rows=_CHUNK_ROWS,
            )
            for path, total in zip(going, totals):
                sums, triangle = np.split(total, [2 + len(_FRACTIONS) + width])
                path.advance(sums, partial(_unpack_symmetric_matrix, triangle, width))
        return np.array([path.weights for path in paths])

    def _solve_by_sketches(
        self, passes: Passes, paths: list["_Path"], merged_rows: int
    ) -> np.ndarray:
        """All fits share every pass, and each plans its next step in a task."""
        chunk_rows = merged_rows * max(1, _CHUNK_ROWS // merged_rows)
        while going := [path for path in paths if not path.is_finished]:
            measure = partial(
                _compute_sketches,
                self.design,
                [path.trial for path in going],
                merged_rows,
            )
            states = passes.concluded(
                measure, [path.advanced_by_sketch for path in going], chunk_rows
            )
            for path, state in zip(going, states):
                vars(path).update(state)
        return np.array([path.weights for path in paths])


class _Path:
    """One fit on its way: its weights, the step that the next pass tries, and the smoothing."""

    def __init__(self, problem: NonsmoothProblem, held_out: int) -> None:
        self.problem, self.held_out = problem, held_out
        self.weights = problem.start
        self.step = np.zeros_like(problem.start)
        self.smoothing = problem.widest
        self.is_finished, self._passes = False, 0

    @property
    def trial(self) -> tuple:
        return self.weights, self.step, self.smoothing, self.held_out

    def advanced_by_sketch(
        self, parts: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> dict:
        """Advance, and return the new state of the fit."""
        sums, sketches = zip(*parts)
        self.advance(sum(sums), partial(_estimate_hessian, sketches))
        return {name: value for name, value in vars(self).items() if name != "problem"}

    def advance(
        self, sums: np.ndarray, loss_curvature: Callable[[], np.ndarray]
    ) -> None:
        """Take the tried step and plan the next, or shorten it if that gains at least twice as much."""
        self._passes += 1
        if self._passes > _MAX_PASSES:
            raise RuntimeError(f"No convergence in {_MAX_PASSES} passes")
        (n_rows, exact_loss), losses, slope = np.split(sums, [2, 2 + len(_FRACTIONS)])
        ridge = self.problem.ridge()
        lasso = self.problem.lasso
        # The penalty's kink is rounded too, at no greater cost than that of the rows.
        rounding = self.smoothing / max(1.0, 2 * lasso.sum() / n_rows)
        along = self.weights + np.outer(_FRACTIONS, self.step)
        changes = (
            losses
            + ((along @ ridge) * along).sum(axis=1) / 2
            + np.hypot(along, rounding) @ lasso
        )
        changes -= changes[0]
        if (
            self.step.any()
            and changes[-1] > changes.min() / 2 + _NOISE * n_rows * self.smoothing
        ):
            self.step = self.step * _FRACTIONS[max(changes.argmin(), 1)]
            return

        self.weights = weights = along[-1]
        sizes = np.hypot(weights, rounding)
        curvature = loss_curvature() + ridge + np.diag(lasso * rounding**2 / sizes**3)
        slope = slope + ridge @ weights + lasso * weights / sizes
        self.step = -np.linalg.solve(
            curvature + np.diag(1e-10 * np.diag(curvature) + 1e-100), slope
        )

        promised = -slope @ self.step / (n_rows * self.smoothing)
        objective = exact_loss + weights @ ridge @ weights / 2 + lasso @ abs(weights)
        last = max(self.problem.narrowest, self.problem.tolerance * objective / n_rows)
        if self.smoothing <= last:
            self.is_finished = promised < _SETTLED
        elif promised < _NEAR:
            self.smoothing = max(self.smoothing * _SHRINKAGE, 0.9 * last)


def _unpack_symmetric_matrix(triangle: np.ndarray, width: int) -> np.ndarray:
    lower = np.zeros((width, width))
    lower[np.tri(width, dtype=bool)] = triangle
    return lower + np.tril(lower, -1).T


def _estimate_hessian(sketches: Sequence[np.ndarray]) -> np.ndarray:
    """Enlarged a little, as the inverse of a sketched matrix is too large on average."""
    n_pieces = min(len(sketches), _SKETCH_ROWS_PER_WEIGHT)
    pieces = (
        np.vstack(sketches[start::n_pieces], dtype=float) for start in range(n_pieces)
    )
    return sum(rows.T @ rows for rows in pieces) / (1 - 1 / _SKETCH_ROWS_PER_WEIGHT)


def _sums(
    design: DesignFunction,
    trials: list[tuple],
    x: np.ndarray,
    y: np.ndarray,
    folds: np.ndarray | int = 0,
) -> np.ndarray:
    """Per trial: its rows, the exact loss, the smooth losses along the step, and slope and curvature at its end."""
    inputs, targets, tilts = design(x, y)
    sums = []
    for weights, step, smoothing, held_out in trials:
        fitted = np.broadcast_to(folds != held_out, len(y))
        rows, tilt = inputs[fitted], tilts[fitted]
        along = targets[fitted] - rows @ weights - np.outer(_FRACTIONS, rows @ step)
        sizes = np.sqrt(along**2 + smoothing**2)
        spread = rows * (smoothing / np.sqrt(2 * sizes[-1] ** 3))[:, None]
        losses = (
            abs(along[-1]).sum() / 2 + along[-1] @ tilt,
            sizes.sum(axis=1) / 2 + along @ tilt,
        )
        slope = -(along[-1] / sizes[-1] / 2 + tilt) @ rows
        sums.append(
            np.hstack(
                [
                    len(rows),
                    *losses,
                    slope,
                    (spread.T @ spread)[np.tri(len(weights), dtype=bool)],
                ]
            )
        )
    return np.array(sums)


def _compute_sketches(
    design: DesignFunction,
    trials: list[tuple],
    merged_rows: int,
    x: np.ndarray,
    y: np.ndarray,
    folds: np.ndarray | int = 0,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per trial: the :func:`_sums` but for the curvature, and its sketch, with one row for every ``merged_rows``."""
    weights, steps, smoothings, held_out = map(np.array, zip(*trials))
    (n_trials, width), smoothings, moves = (
        weights.shape,
        smoothings[:, None],
        np.vstack([weights, steps]),
    )
    fitted = np.broadcast_to(folds != held_out[:, None], (n_trials, len(y)))
    # Signs are new in every pass and chunk, but the same when a task is run again.
    draw = np.random.default_rng([zlib.crc32(moves.tobytes()), zlib.crc32(x.tobytes())])
    signs = draw.choice([-1.0, 1.0], len(y)) * fitted
    before = np.empty(fitted.shape)
    change = np.empty(fitted.shape)
    tilts = np.empty(len(y))
    slopes = np.zeros((n_trials, width))
    sketch = np.zeros((-(-len(y) // merged_rows), n_trials, width))

    for start in range(0, len(y), BLOCK_ROWS):
        block = slice(start, start + BLOCK_ROWS)
        inputs, targets, tilts[block] = design(x[block], y[block])
        products = moves @ inputs.T
        before[:, block], change[:, block] = (
            targets - products[:n_trials],
            products[n_trials:],
        )
        after = before[:, block] - change[:, block]
        sizes = np.sqrt(after**2 + smoothings**2)
        slopes -= ((after / sizes / 2 + tilts[block]) * fitted[:, block]) @ inputs
        spread = signs[:, block] * smoothings / np.sqrt(2 * sizes**3)
        for first in range(-(start % merged_rows), len(inputs), merged_rows):
            merged = slice(max(first, 0), first + merged_rows)
            sketch[(start + first) // merged_rows] += spread[:, merged] @ inputs[merged]

    parts = []
    for place, own in enumerate(fitted):
        along = before[place, own] - np.outer(_FRACTIONS, change[place, own])
        tilt = tilts[own]
        sizes = np.sqrt(along**2 + smoothings[place] ** 2)
        losses = (
            abs(along[-1]).sum() / 2 + along[-1] @ tilt,
            sizes.sum(axis=1) / 2 + along @ tilt,
        )
        parts.append(
            (
                np.hstack([len(tilt), *losses, slopes[place]]),
                sketch[:, place].astype(np.float32),
            )
        )
    return parts

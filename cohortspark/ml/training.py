"""Shared estimator infrastructure: training column names, distributed aggregation and array-backed models.

Models that MLlib lacks are fitted the same way as its built-in ones. In each pass, every task reduces its rows to
bounded-size aggregates that determine the next pass. Tasks are stateless between passes, so they are safe to retry.
"""

import math
import pickle
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    monotonically_increasing_id,
    size,
    spark_partition_id,
)

from cohortspark.batches import to_matrix, register_pickle_by_value

register_pickle_by_value(__name__)

FEATURES = "_features"
LABEL = "_label"
MARGIN = "_margin"
PREDICTION = "_prediction"
PROBABILITY = "_probability"
WEIGHT = "_weight"

_SMALL_TASK_ROWS = 2000
_LARGE_TASK_ROWS = 1_000_000
# Partial results are tree-aggregated, so that no task receives much more than _MERGED_BYTES per pass,
# and the driver collects at most _FETCHED_BYTES or two partial results, whichever is larger.
_MERGED_BYTES, _FETCHED_BYTES = 64 << 20, 1 << 20
_SCORED_TOGETHER = 2048


class UnfittableError(ValueError):
    """Raised when the training data is insufficient to fit the model."""


@dataclass(frozen=True)
class TrainingShape:
    """Summary statistics of the training data, used by model builders."""

    n_rows: int
    n_features: int
    total_weight: float
    n_classes: int = 0
    target_mean: float = 0.0
    target_deviation: float = 0.0
    is_standardized: bool = False
    smallest_class: int = 0
    class_weights: tuple[float, ...] = ()


def choose_task_count(n_rows: int, n_models: int = 1) -> int:
    """Return a task count that limits per-pass overhead by growing task count and size together, up to a size cap."""
    return max(
        2, math.isqrt(n_rows * n_models // _SMALL_TASK_ROWS), n_rows // _LARGE_TASK_ROWS
    )


@dataclass(frozen=True)
class Passes:
    """Runs aggregation passes over cached rows: features ``x``, then the label ``y`` and any other numeric columns."""

    rows: DataFrame
    shape: TrainingShape
    blocks: DataFrame | None = None

    @contextmanager
    def in_blocks(self) -> Iterator["Passes"]:
        """Yield a copy backed by cached Arrow batches, for algorithms that make many passes.

        Serializing individual rows to Python costs more than most map functions, so this does it only once.
        """
        blocks = self.rows.mapInArrow(_compress_batches, "block binary").persist()
        try:
            yield replace(self, blocks=blocks)
        finally:
            blocks.unpersist()

    def total(
        self,
        map_fn: Callable[..., Any],
        result_size: int,
        combine: Callable = np.add,
        chunk_rows: int = 10_000,
    ) -> Any:
        """Apply ``map_fn`` to each chunk's columns and combine the results, each about ``result_size`` numbers."""
        map_batches = self._measuring(map_fn, chunk_rows)
        partials = self._source.mapInArrow(
            lambda batches: _reduce_and_serialize(map_batches(batches), combine),
            "part binary",
        )
        n_partials = choose_task_count(self.shape.n_rows)
        partial_bytes = 8 * result_size + 1024
        while n_partials > max(2, _FETCHED_BYTES // partial_bytes):
            n_partials = math.ceil(n_partials / max(2, _MERGED_BYTES // partial_bytes))
            shuffled = partials.withColumn(
                "task", spark_partition_id()
            ).repartitionById(n_partials, "task")
            shuffled = shuffled.sortWithinPartitions("task")
            partials = shuffled.mapInArrow(
                lambda batches: _reduce_and_serialize(
                    _deserialize_results(batches), combine
                ),
                "part binary",
            )
        return reduce(combine, _deserialize_results(partials.toArrow().to_batches()))

    def concluded(
        self,
        map_fn: Callable[..., Sequence],
        reducers: Sequence[Callable[[Iterator], Any]],
        chunk_rows: int,
    ) -> list:
        """Map each chunk to one partial result per reducer, then run each of the ``reducers`` in its own task.

        Only the reducer outputs are collected to the driver. The total input size of each reducer must be bounded.
        """
        map_batches = self._measuring(map_fn, chunk_rows)

        def emit_partials(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for partials in map_batches(batches):
                reducer_ids = pa.array(range(len(partials)), pa.int32())
                yield pa.record_batch(
                    {
                        "place": reducer_ids,
                        "part": [pickle.dumps(part) for part in partials],
                    }
                )

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first := next(batches, None)) is not None:
                reducer_id = first["place"][0].as_py()
                result = reducers[reducer_id](
                    _deserialize_results(chain([first], batches))
                )
                yield pa.record_batch({"part": [pickle.dumps((reducer_id, result))]})

        partials = self._source.mapInArrow(emit_partials, "place int, part binary")
        partials = partials.withColumn(
            "order", monotonically_increasing_id()
        ).repartitionById(len(reducers), "place")
        results = partials.sortWithinPartitions("order").mapInArrow(
            reduce_partition, "part binary"
        )
        results_by_id = dict(_deserialize_results(results.toArrow().to_batches()))
        return [results_by_id[reducer_id] for reducer_id in range(len(reducers))]

    def sample(self, n_rows: int, seed: int) -> np.ndarray:
        """Collect the features of about ``n_rows`` random rows, or of all rows if there are fewer."""
        return to_matrix(
            self.rows.select("x")
            .sample(min(1.0, n_rows / self.shape.n_rows), seed)
            .toArrow()["x"]
        )

    @property
    def _source(self) -> DataFrame:
        return self.rows if self.blocks is None else self.blocks

    def _measuring(
        self, map_fn: Callable[..., Any], chunk_rows: int
    ) -> Callable[[Iterable], Iterator]:
        read_batches = iter if self.blocks is None else _decompress_batches

        def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
            for chunk in _rechunk_batches(read_batches(batches), chunk_rows):
                x, *other_columns = chunk.columns
                yield map_fn(
                    to_matrix(x), *(column.to_numpy() for column in other_columns)
                )

        return map_batches


class ArrayEstimator(Estimator):
    """A pipeline stage that fits a model by calling ``fit_fn(passes, **settings)``."""

    def __init__(
        self, fit_fn: Callable[..., Model], shape: TrainingShape, **settings: Any
    ) -> None:
        super().__init__()
        self._learn = partial(fit_fn, **settings)
        self._shape = shape

    def _fit(self, dataset: DataFrame) -> Model:
        if not self._shape.n_features:
            raise UnfittableError("A model needs at least one input")
        return self._learn(
            Passes(
                dataset.select(vector_to_array(FEATURES), LABEL).toDF("x", "y"),
                self._shape,
            )
        )


class ArrayModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted model stored as named arrays whose size does not grow with the number of training rows."""

    state = Param(
        Params._dummy(), "state", "the fitted arrays by name, as nested lists"
    )

    def __init__(self, **arrays: Any) -> None:
        super().__init__()
        self._set(
            state={name: np.asarray(array).tolist() for name, array in arrays.items()}
        )

    @property
    def arrays(self) -> dict[str, np.ndarray]:
        return {
            name: np.array(values)
            for name, values in self.getOrDefault(self.state).items()
        }

    @staticmethod
    @abstractmethod
    def outputs(x: np.ndarray, **arrays: np.ndarray) -> np.ndarray:
        """Return one row of model outputs for each row of the feature matrix."""

    def _outputs(self) -> Column:
        return apply_matrix_udf(
            partial(self.outputs, **self.arrays), vector_to_array(FEATURES)
        )


class ArrayRegressor(ArrayModel):
    """An array-backed model whose single output is the prediction."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(PREDICTION, self._outputs()[0])


class ArrayClassifier(ArrayModel):
    """An array-backed model that outputs per-class margins followed by per-class probabilities."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n_classes = (size(PROBABILITY) / 2).cast("int")
        slices = {
            MARGIN: F.slice(PROBABILITY, 1, n_classes),
            PROBABILITY: F.slice(PROBABILITY, n_classes + 1, n_classes),
        }
        vectors = {name: array_to_vector(values) for name, values in slices.items()}
        return dataset.withColumn(PROBABILITY, self._outputs()).withColumns(vectors)


def apply_matrix_udf(
    function: Callable[[np.ndarray], np.ndarray], inputs: Column
) -> Column:
    """Apply a matrix-to-matrix function to an array column as an Arrow UDF."""

    def apply(rows: pa.Array) -> pa.Array:
        chunks = (
            rows[start : start + _SCORED_TOGETHER]
            for start in range(0, len(rows), _SCORED_TOGETHER)
        )
        outputs = np.vstack([function(to_matrix(chunk)) for chunk in chunks])
        return pa.FixedSizeListArray.from_arrays(
            outputs.ravel(), outputs.shape[1]
        ).cast(pa.list_(pa.float64()))

    return arrow_udf(apply, "array<double>")(inputs)


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def add_intercept_column(x: np.ndarray) -> np.ndarray:
    """Append a column of ones to the feature matrix."""
    return np.column_stack([x, np.ones(len(x))])


def _rechunk_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Split large batches and combine small ones into tables of at most ``max_rows`` rows."""
    slices = (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )
    buffer = []
    for batch_slice in slices:
        if sum(map(len, buffer)) + len(batch_slice) > max_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch_slice)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
        ) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _decompress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.ipc.open_stream(block.as_buffer()).read_next_batch()
        for batch in batches
        for block in batch["block"]
    )


def _reduce_and_serialize(
    results: Iterator[Any], combine: Callable
) -> Iterator[pa.RecordBatch]:
    if (first := next(results, None)) is not None:
        yield pa.record_batch({"part": [pickle.dumps(reduce(combine, results, first))]})


def _deserialize_results(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    return (
        pickle.loads(part.as_buffer()) for batch in batches for part in batch["part"]
    )

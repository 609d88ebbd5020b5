"""Train models by name, score batch and streaming DataFrames, and save and load models."""

import json
import warnings
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count_if, get, lit, stddev_pop, when

from cohortspark.functions.lookup import literal_array, index_of
from cohortspark.functions.names import (
    Names,
    as_list,
    col,
    quote_columns,
    require_columns,
)
from cohortspark.functions.numbers import is_present
from cohortspark.ml.catalog import (
    CLASSIFIERS,
    MAX_TREE_DEPTH,
    NEIGHBOUR_MODELS,
    ONE_VS_REST_MODELS,
    build_pipeline,
    validate_settings,
)
from cohortspark.ml.inputs import Inputs, repartition_deterministically, held
from cohortspark.ml.neighbour_votes import NeighbourVotes, VotingConfig
from cohortspark.ml.training import (
    FEATURES,
    LABEL,
    MARGIN,
    PREDICTION,
    PROBABILITY,
    WEIGHT,
    TrainingShape,
    UnfittableError,
)
from cohortspark.operators.encoding import sort_categories, get_max_categories
from cohortspark.session import map_concurrently
from cohortspark.sources.publish import resolve_current_version, publishing
from cohortspark.workspace import enable_checkpoints

Settings = Mapping[str, Any] | str | None


class TooFewClassesError(UnfittableError):
    """Raised when a classifier's training data has fewer than two classes."""

    def __init__(self, target: str, classes: list[str]) -> None:
        super().__init__(f"A classifier needs two classes, but {target} has {classes}")
        self.classes = classes


@dataclass(frozen=True)
class Model:
    """A fitted model and its inputs. ``classes`` holds the sorted target values as strings, or None for a regressor.

    ``members`` holds one fitted pipeline, or one per class for one-vs-rest. It is empty for single-class models and for
    k-nearest-neighbour models, which use ``neighbours`` instead.
    """

    target: str
    inputs: Inputs
    classes: list[str] | None
    members: list[PipelineModel]
    neighbours: NeighbourVotes | None = None

    @property
    def fitted(self) -> Transformer:
        """The final stage of the model's only pipeline, which holds the learned weights or rules."""
        (member,) = self.members
        return member.stages[-1]

    def predict(self, table: DataFrame, with_margins: bool = False) -> DataFrame:
        """Add per-class ``probabilities`` for a classifier, or ``prediction`` for a regressor.

        Outputs are null for rows with a missing numeric input. ``with_margins`` also adds ``margins``, the raw scores
        behind a classifier's probabilities; models without raw scores return the probabilities there instead.
        """
        output_col = "prediction" if self.classes is None else "probabilities"
        if self.neighbours:
            votes_df = self.neighbours.tally(
                self.neighbours.search(table),
                "_output",
                self.classes and len(self.classes),
            )
            scored_df, outputs = votes_df.select("row.*", "_output"), dict.fromkeys(
                (output_col, "margins"), F.col("_output")
            )
        else:
            scored_df, outputs = self._by_members(table, output_col)
        output_names = (
            [output_col, "margins"] if with_margins and self.classes else [output_col]
        )
        new_cols = [
            when(self.inputs.complete, outputs[name]).alias(name)
            for name in output_names
        ]
        return scored_df.select(*quote_columns(table.columns), *new_cols)

    def _by_members(
        self, table: DataFrame, output_col: str
    ) -> tuple[DataFrame, dict[str, Column]]:
        scored_df, outputs = (
            self.inputs.vectorized(table, FEATURES) if self.members else table
        ), []
        if self.classes is None:
            return self.members[0].transform(scored_df), {output_col: F.col(PREDICTION)}
        for i, member in enumerate(self.members):
            new_cols = [
                vector_to_array(F.col(name)).alias(f"{name}_{i}")
                for name in (PROBABILITY, MARGIN)
            ]
            scored_df = member.transform(scored_df).select(
                *quote_columns(scored_df.columns), *new_cols
            )
            outputs.append([F.col(name) for name in scored_df.columns[-2:]])
        if len(outputs) == 1:
            return scored_df, dict(zip((output_col, "margins"), outputs[0]))
        probs, margins = (
            [output[idx][1] for output in outputs] or [lit(1.0)] for idx in (0, 1)
        )
        return scored_df, {
            output_col: array(*[prob / sum(probs) for prob in probs]),
            "margins": array(*margins),
        }

    def class_index(self) -> Column:
        """Return the index of each row's true class in ``classes``, or null for a class not seen in training."""
        return index_of(col(self.target).cast("string"), self.classes)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model together with its scaler and categories."""
        with publishing(spark, path) as staging_dir:
            metadata = {
                "target": self.target,
                "classes": self.classes,
                "inputs": self.inputs.save(staging_dir),
            }
            for i, member in enumerate(self.members):
                member.save((staging_dir / f"members/{i}").path)
            if self.neighbours:
                self.neighbours.save(staging_dir)
                metadata["voting"] = asdict(self.neighbours.voting)
            (staging_dir / "model.json").write_text(json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        model_dir = resolve_current_version(spark, path)
        metadata = json.loads((model_dir / "model.json").read_text())
        member_ids = sorted((model_dir / "members").child_names(), key=int)
        members = [
            PipelineModel.load((model_dir / f"members/{member_id}").path)
            for member_id in member_ids
        ]
        inputs = Inputs.load(model_dir, metadata["inputs"])
        voting = metadata.get("voting")
        neighbours = voting and NeighbourVotes.load(
            model_dir, VotingConfig(**voting), inputs
        )
        return cls(metadata["target"], inputs, metadata["classes"], members, neighbours)


def parse_settings(settings: Settings) -> dict[str, Any]:
    return json.loads(settings) if isinstance(settings, str) else dict(settings or {})


def train_model(
    table: DataFrame,
    target: str,
    inputs: Inputs,
    model_name: str = "LogisticRegression",
    settings: Settings = None,
    key: str | None = None,
) -> Model:
    """Fit a model from :mod:`cohortspark.ml.catalog` on all rows. ``settings`` is a mapping or a JSON string.

    ``key`` is a unique integer column, used only by nearest-neighbour models to identify training rows and break ties.
    """
    settings = parse_settings(settings)
    model_settings = validate_settings(model_name, settings)
    if model_name in NEIGHBOUR_MODELS:
        return _build_knn_model(
            table,
            target,
            inputs,
            model_name in CLASSIFIERS,
            VotingConfig(**model_settings),
            key,
        )
    table = table.select(
        *quote_columns(require_columns(table, [*inputs.columns, target]))
    )
    if model_name in CLASSIFIERS:
        class_counts = _count_rows_by_class(table, target, inputs)
        if len(class_counts) < 2:
            raise TooFewClassesError(target, list(class_counts))
        classes, weights = list(class_counts), _compute_class_weights(
            class_counts, settings.get("class_weight")
        )
        total_weight = sum(
            count * weight for count, weight in zip(class_counts.values(), weights)
        )
        shape_kwargs = dict(
            is_standardized=inputs.scaler is not None,
            smallest_class=min(class_counts.values()),
            class_weights=tuple(weights),
        )
        shape = TrainingShape(
            sum(class_counts.values()),
            inputs.width,
            total_weight,
            len(classes),
            **shape_kwargs,
        )
        label = index_of(col(target).cast("string"), classes)
        weight = get(literal_array(weights, "double"), label)
    else:
        classes, shape = None, _compute_target_stats(table, target, inputs)
        if not shape.n_rows:
            raise UnfittableError("There are no rows to train on")
        label, weight = col(target), lit(1.0)
    # Boosting relies on checkpoints to truncate its growing lineage.
    enable_checkpoints(table.sparkSession)
    features_df = inputs.vectorized(
        repartition_deterministically(table, shape.n_rows), FEATURES
    )
    with held(
        features_df.select(
            FEATURES, label.cast("double").alias(LABEL), weight.alias(WEIGHT)
        )
    ) as train_df:
        datasets = [train_df]
        if model_name in ONE_VS_REST_MODELS and shape.n_classes > 2:
            datasets = [
                train_df.withColumn(LABEL, (F.col(LABEL) == i).cast("double"))
                for i in range(len(classes))
            ]
        members = map_concurrently(
            table.sparkSession,
            lambda df: build_pipeline(model_name, settings, shape).fit(df),
            datasets,
        )
    if not settings.get("max_depth"):
        _warn_if_depth_capped(members)
    return Model(target, inputs, classes, members)


def train_on_all_columns(
    table: DataFrame,
    target: str,
    model_name: str = "LogisticRegression",
    settings: Settings = None,
    exclude: Names = None,
    standardize: bool = False,
) -> Model:
    """Call :func:`train_model` with all columns except the target and ``exclude``; strings are one-hot encoded."""
    inputs = Inputs.of_all_columns(table, [target, *as_list(exclude)], standardize)
    return train_model(table, target, inputs, model_name, settings)


def _build_knn_model(
    table: DataFrame,
    target: str,
    inputs: Inputs,
    is_classifier: bool,
    voting: VotingConfig,
    key: str | None,
) -> Model:
    """Build a k-nearest-neighbour model. Single-class and empty training data are both allowed."""
    require_columns(table, [*inputs.columns, target, *as_list(key)])
    if is_classifier:
        classes = list(_count_rows_by_class(table, target, inputs))
        label = index_of(col(target).cast("string"), classes)
    else:
        _compute_target_stats(table, target, inputs)
        classes, label = None, col(target)
    return Model(
        target,
        inputs,
        classes,
        [],
        NeighbourVotes.fit(table, label, inputs, voting, key),
    )


def _warn_if_depth_capped(members: list[PipelineModel]) -> None:
    for model in (member.stages[-1] for member in members):
        if model.hasParam("maxDepth") and model.getMaxDepth() == MAX_TREE_DEPTH:
            if any(
                tree.depth == MAX_TREE_DEPTH
                for tree in getattr(model, "trees", [model])
            ):
                warnings.warn(
                    f"A tree stopped growing at MLlib's greatest depth, {MAX_TREE_DEPTH}",
                    stacklevel=3,
                )


def _count_rows_by_class(
    table: DataFrame, target: str, inputs: Inputs
) -> dict[str, int]:
    """Return the row count of each class, in ascending class order."""
    counts_df = table.groupBy(col(target).cast("string").alias("value")).agg(
        *_build_row_count_exprs(table, target, inputs)
    )
    rows = counts_df.take(get_max_categories(table) + 1)
    if len(rows) > get_max_categories(table):
        raise ValueError(
            f"{target} has over {get_max_categories(table)} values, which calls for a regressor"
        )
    _require_complete_rows(sum(row.n_incomplete for row in rows))
    class_counts = {row.value: row.n_rows for row in rows}
    return {
        value: class_counts[value]
        for value in sort_categories(list(class_counts), table.schema[target].dataType)
    }


def _compute_class_weights(
    class_counts: Mapping[str, int], class_weight: Mapping[Any, float] | str | None
) -> list[float]:
    """Return one weight per class, defaulting to 1 for unlisted classes. A key such as 1 also matches the class 1.0."""
    if class_weight == "balanced":
        return [
            sum(class_counts.values()) / (len(class_counts) * count)
            for count in class_counts.values()
        ]
    overrides = class_weight or {}
    weight_by_class = {
        f"{value}.0" if f"{value}.0" in class_counts else str(value): weight
        for value, weight in overrides.items()
    }
    if unknown := weight_by_class.keys() - class_counts.keys():
        raise ValueError(
            f"class_weight names {sorted(unknown)}, but the classes are {list(class_counts)}"
        )
    return [float(weight_by_class.get(value, 1)) for value in class_counts]


def _compute_target_stats(
    table: DataFrame, target: str, inputs: Inputs
) -> TrainingShape:
    target_col = col(target).cast("double")
    n_rows, n_incomplete, mean, stddev = table.agg(
        *_build_row_count_exprs(table, target, inputs),
        avg(target_col),
        stddev_pop(target_col),
    ).first()
    _require_complete_rows(n_incomplete)
    return TrainingShape(n_rows, inputs.width, n_rows, 0, mean, stddev)


def _build_row_count_exprs(
    table: DataFrame, target: str, inputs: Inputs
) -> list[Column]:
    is_complete = inputs.complete & is_present(
        col(target), table.schema[target].dataType
    )
    return [F.count("*").alias("n_rows"), count_if(~is_complete).alias("n_incomplete")]


def _require_complete_rows(n_incomplete: int) -> None:
    if n_incomplete:
        raise ValueError(
            f"{n_incomplete} training rows lack the target or a finite number; drop or fill them first"
        )

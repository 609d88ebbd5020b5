"""K-nearest neighbours prediction. The training set is materialized as a table and searched with an exact kNN join."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    concat,
    ifnull,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cohortspark.functions.names import col
from cohortspark.ml.inputs import Inputs
from cohortspark.operators.box_tree import Metric
from cohortspark.operators.dictionary import CategoryDictionary, explode_categories
from cohortspark.operators.joins import merge
from cohortspark.operators.neighbours import CELL_TARGETS, find_k_nearest
from cohortspark.operators.ranking import add_global_row_number
from cohortspark.sources.filesystem import Location
from cohortspark.workspace import materialize

# Distances equal to this many decimals count as ties, so floating-point summation order cannot change a vote.
TIE_DECIMALS = 9

_UNSEEN_CODE = -1


@dataclass(frozen=True, kw_only=True)
class VotingConfig:
    """Hyperparameters for kNN voting.

    ``weights`` is 'uniform', or 'distance' for inverse-distance weighting, where exact matches share all the weight.
    ``cell_rows`` is the number of training rows per task; it tunes the search without affecting the results.
    """

    n_neighbors: int = 5
    weights: str = "uniform"
    cell_rows: int = CELL_TARGETS

    def __post_init__(self) -> None:
        if self.n_neighbors < 1 or self.weights not in ("uniform", "distance"):
            raise ValueError(
                f"Expected at least one neighbour and the weights 'uniform' or 'distance', got {self}"
            )


@dataclass(frozen=True)
class NeighbourVotes:
    """A fitted kNN model: the training rows in ``known`` (``id``, ``point``, ``label``) and their category dictionary.

    Distance is Euclidean over the numeric features and one-hot encoded categories, including categories unseen in
    training. Each categorical column in which two rows differ therefore adds 2 to their squared distance.
    """

    voting: VotingConfig
    inputs: Inputs
    dictionary: CategoryDictionary
    known: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: Column,
        inputs: Inputs,
        config: VotingConfig,
        key: str | None,
    ) -> "NeighbourVotes":
        """Encode and materialize the training rows.

        Ties are broken by the lower ``key``, a unique integer. Without a key, rows are numbered by a content hash.
        """
        dictionary = CategoryDictionary.fit(
            explode_categories(inputs.encoder.categorized(df), inputs.encoder.columns)
        )
        row_id = col(key).cast("long") if key else lit(0)
        train_df = _add_point_column(
            df,
            inputs,
            dictionary,
            row_id.alias("id"),
            label.cast("double").alias("label"),
        )
        if key:
            return cls(config, inputs, dictionary, materialize(train_df, "known-rows"))
        return cls(
            config,
            inputs,
            dictionary,
            add_global_row_number(train_df, xxhash64("point", "label"), "id"),
        )

    def save(self, folder: Location) -> None:
        self.dictionary.entries.write.parquet((folder / "codes").path)
        self.known.write.parquet((folder / "known").path)

    @classmethod
    def load(
        cls, folder: Location, config: VotingConfig, inputs: Inputs
    ) -> "NeighbourVotes":
        dictionary = CategoryDictionary.load(folder.spark, (folder / "codes").path)
        return cls(
            config,
            inputs,
            dictionary,
            folder.spark.read.parquet((folder / "known").path),
        )

    def search(self, df: DataFrame) -> DataFrame:
        """Materialize each row as a ``row`` struct with its ``neighbours``, null if a numeric feature is missing."""
        if df.isStreaming:
            raise ValueError(
                "Neighbours are found by a join of stored tables; score a stream batch by batch"
            )
        row = struct(df["*"]).alias("row")
        metric = Metric(len(self.inputs.encoder.columns), decimals=TIE_DECIMALS)
        queries_df = _add_point_column(
            df.filter(self.inputs.complete), self.inputs, self.dictionary, row
        )
        neighbours_df = find_k_nearest(
            queries_df,
            self.known,
            self.voting.n_neighbors,
            metric,
            self.voting.cell_rows,
        )
        result_df = neighbours_df.unionByName(
            df.filter(~self.inputs.complete).select(row), allowMissingColumns=True
        )
        return materialize(
            result_df.withColumn("number", monotonically_increasing_id()), "neighbours"
        )

    def tally(
        self, neighbours_df: DataFrame, output_col: str, n_classes: int | None = None
    ) -> DataFrame:
        """Add the neighbours' class probabilities, or their mean label for regression, to the :meth:`search` result."""
        votes_df = neighbours_df.select("number", inline("neighbours")).select(
            "number", "id", "distance"
        )
        votes_df = merge(
            votes_df,
            self.known.select("id", "label"),
            "id",
            "inner",
            match_nulls=False,
            salt_hot_keys=True,
        )
        label = F.col("label")
        probabilities = [
            self._mean((label == class_index).cast("double"))
            for class_index in range(n_classes or 0)
        ]
        prediction = array(*probabilities) if n_classes else self._mean(label)
        return neighbours_df.join(
            votes_df.groupBy("number").agg(prediction.alias(output_col)),
            "number",
            "left",
        )

    def _mean(self, value: Column) -> Column:
        if self.voting.weights == "uniform":
            return avg(value)
        weight = try_divide(lit(1.0), "distance")
        return coalesce(
            avg(when(weight.isNull(), value)), F.sum(value * weight) / F.sum(weight)
        )


def _add_point_column(
    df: DataFrame,
    inputs: Inputs,
    dictionary: CategoryDictionary,
    *passthrough_cols: Column,
) -> DataFrame:
    categorized_df = inputs.encoder.categorized(
        df.withColumn("_carried", struct(*passthrough_cols))
    )
    codes = transform(
        "_codes", lambda code: ifnull(code, lit(_UNSEEN_CODE)).cast("double")
    )
    encoded_df = dictionary.with_codes(categorized_df, inputs.encoder.columns, "_codes")
    return encoded_df.select("_carried.*", concat(inputs.numbers, codes).alias("point"))

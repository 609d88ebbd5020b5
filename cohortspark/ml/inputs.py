"""Feature preprocessing: convert DataFrame columns into model training data."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    col,
    concat,
    ifnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.types import StringType

from cohortspark.functions.names import Names, quote_columns, require_columns
from cohortspark.functions.vectors import sparse_vector
from cohortspark.functions.wide import all_finite, shift_and_scale
from cohortspark.ml.training import choose_task_count
from cohortspark.operators.dictionary import CategoryDictionary
from cohortspark.operators.encoding import (
    Encoder,
    SparseEncoder,
    TooManyCategoriesError,
    fit_encoder,
)
from cohortspark.operators.sampling import add_copy_index
from cohortspark.operators.scaling import Scaler
from cohortspark.session import run_concurrently
from cohortspark.sources.filesystem import Location


@dataclass(frozen=True)
class Inputs:
    """Preprocessing fitted on the training data: numeric features, optionally z-scored, then one-hot features."""

    numeric: list[str]
    scaler: Scaler | None
    encoder: Encoder | SparseEncoder

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Names,
        categorical: Names = None,
        standardize: bool = True,
        nan_is_missing: bool = False,
    ) -> "Inputs":
        scaler, encoder = run_concurrently(
            df.sparkSession,
            lambda: Scaler.fit(df, numeric) if standardize else None,
            lambda: fit_encoder(df, categorical, nan_is_missing),
        )
        return cls(require_columns(df, numeric), scaler, encoder)

    @classmethod
    def of_all_columns(
        cls, df: DataFrame, exclude: Names, standardize: bool
    ) -> "Inputs":
        """Fit on all columns except those in ``exclude``, treating string columns as categorical."""
        excluded_cols = require_columns(df, exclude)
        fields = [field for field in df.schema if field.name not in excluded_cols]
        categorical = [
            field.name for field in fields if isinstance(field.dataType, StringType)
        ]
        numeric = [field.name for field in fields if field.name not in categorical]
        return cls.fit(df, numeric, categorical, standardize)

    def save(self, folder: Location) -> dict[str, Any]:
        """Write the category dictionary, if any, to ``folder`` and return the remaining JSON-serializable state."""
        encoder_state = dict(vars(self.encoder))
        if isinstance(self.encoder, SparseEncoder):
            encoder_state.pop("dictionary").entries.write.parquet(
                (folder / "dictionary").path
            )
        return {
            "numeric": self.numeric,
            "scaler": self.scaler and asdict(self.scaler),
            "encoder": encoder_state,
        }

    @classmethod
    def load(cls, folder: Location, state: dict[str, Any]) -> "Inputs":
        if "categories" in state["encoder"]:
            encoder = Encoder(**state["encoder"])
        else:
            dictionary = CategoryDictionary.load(
                folder.spark, (folder / "dictionary").path
            )
            encoder = SparseEncoder(dictionary=dictionary, **state["encoder"])
        return cls(
            state["numeric"], state["scaler"] and Scaler(**state["scaler"]), encoder
        )

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.encoder.columns]

    @property
    def width(self) -> int:
        return len(self.numeric) + self.encoder.width

    @property
    def feature_names(self) -> list[str]:
        if isinstance(self.encoder, SparseEncoder):
            raise TooManyCategoriesError(
                "The indicators are too many to name; join their indices to the dictionary"
            )
        return [*self.numeric, *(feature.name for feature in self.encoder.features())]

    @property
    def numbers(self) -> Column:
        """The scaled numeric features as an array column, with missing values filled with 0."""
        return array(*self._numbers.values()).cast("array<double>")

    def vectorized(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a feature vector column, which is sparse for high-cardinality categorical features.

        Missing numeric values are filled with 0; use :attr:`complete` to detect them.
        """
        if isinstance(self.encoder, SparseEncoder):
            return self._vectorized_by_join(df, output_col)
        feature_cols = list(self._numbers)
        prepared_df = df.withColumns(self._numbers)
        for name, indexer in self._indexers.items():
            category_label = ifnull(
                concat(lit("="), self.encoder.category(name)), lit("null")
            )
            prepared_df = indexer.transform(
                prepared_df.withColumn(indexer.getInputCol(), category_label)
            )
        if index_cols := [
            indexer.getOutputCol() for indexer in self._indexers.values()
        ]:
            one_hot_cols = [f"{index_col}_set" for index_col in index_cols]
            # OneHotEncoder drops the last index, which is the one reserved for unseen values.
            prepared_df = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(prepared_df)
                .transform(prepared_df)
            )
            feature_cols += one_hot_cols
        assembled_df = VectorAssembler(
            inputCols=feature_cols, outputCol=output_col
        ).transform(prepared_df)
        return assembled_df.select(
            *quote_columns(df.columns),
            col(output_col).alias(output_col, metadata=self._vector_metadata),
        )

    def _vectorized_by_join(self, df: DataFrame, output_col: str) -> DataFrame:
        categorized_df = self.encoder.categorized(
            df.withColumn("_row", struct(df["*"]))
        )
        encoded_df = self.encoder.dictionary.with_codes(
            categorized_df, self.encoder.columns, "_codes"
        )
        codes = transform(
            sort_array(array_compact("_codes")), lambda code: code + len(self.numeric)
        )
        indices = concat(
            transform(self.numbers, lambda _, index: index.cast("long")), codes
        )
        vector = sparse_vector(
            indices,
            concat(self.numbers, array_repeat(lit(1.0), size(codes))),
            self.width,
        )
        return encoded_df.select(
            "_row.*", vector.alias(output_col, metadata=self._vector_metadata)
        )

    @property
    def _vector_metadata(self) -> dict[str, Any]:
        """ML attribute metadata with only the vector size, since feature names would be serialized with each task."""
        return {"ml_attr": {"num_attrs": self.width}}

    @cached_property
    def _numbers(self) -> dict[str, Column]:
        values = (
            self.scaler.z_score(name) if self.scaler else shift_and_scale(name, 0, 1)
            for name in self.numeric
        )
        return {
            f"_number_{index}": zeroifnull(value) for index, value in enumerate(values)
        }

    @cached_property
    def _indexers(self) -> dict[str, StringIndexerModel]:
        indexers = {}
        for name, categories in self.encoder.categories.items():
            labels = [
                "null" if category is None else f"={category}"
                for category in categories
            ]
            indexers[name] = StringIndexerModel.from_labels(
                labels, "_category", f"_place_{len(indexers)}", "keep"
            )
        return indexers

    @cached_property
    def complete(self) -> Column:
        """Whether all of a row's numeric features are non-null and finite."""
        return all_finite(self.numeric).eqNullSafe(True)


def repartition_deterministically(
    rows: DataFrame, n_rows: int, n_models: int = 1
) -> DataFrame:
    """Repartition and sort rows so that their partitioning and order depend only on their content.

    Random forests sample per partition, so this makes seeded results reproducible on any cluster.
    """
    return add_copy_index(rows, choose_task_count(n_rows, n_models)).select(
        *quote_columns(rows.columns)
    )


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for repeated passes and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

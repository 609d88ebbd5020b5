"""Categorical encoding, as named 0/1 indicator columns or as a single index column.

Named columns are part of the schema, so their categories must be collected to the driver. Cardinality is checked first:
above ``spark.cohortspark.maxListedCategories``, the indicators become one sparse vector, built by joining with a stored
category dictionary.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    get,
    lit,
    nullif,
    posexplode,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from cohortspark.functions.lookup import literal_array
from cohortspark.functions.names import (
    Names,
    col,
    quote_columns,
    deduplicate_names,
    require_columns,
)
from cohortspark.functions.numbers import is_decimal
from cohortspark.functions.wide import (
    double_sql,
    to_double_array,
    indicator_sql,
    project_columns,
)
from cohortspark.operators.dictionary import CategoryDictionary, explode_categories
from cohortspark.operators.ranking import add_global_row_number
from cohortspark.sources.parquet import write_parquet
from cohortspark.workspace import prepare_lookup_table, create_small_table

MISSING_CATEGORY = "nan"
MAX_CATEGORIES_CONFIG_KEY = "spark.cohortspark.maxListedCategories"
DEFAULT_MAX_CATEGORIES = 20_000


class TooManyCategoriesError(ValueError):
    """Raised when there are too many categories to create one column per category."""


class Feature(NamedTuple):
    """One numeric column of an encoded table."""

    name: str
    source: str
    kind: str
    sql: str

    @classmethod
    def numeric(cls, name: str) -> "Feature":
        """Create a pass-through feature for a numeric column."""
        return cls(name, name, "numeric", double_sql(name))


@dataclass(frozen=True)
class Encoder:
    """One-hot encoder whose categories, sorted ascending with missing (None) last, define the output schema.

    A fitted encoder can be applied to other tables, where unseen values set no indicator.
    With ``nan_is_missing``, the string ``nan`` is treated as missing, since both would get the same indicator name.
    """

    categories: dict[str, list[str | None]]
    nan_is_missing: bool = False

    @classmethod
    def fit(
        cls, table: DataFrame, columns: Names, nan_is_missing: bool = False
    ) -> "Encoder":
        """Collect the categories of all columns in one pass. Use :func:`fit_encoder` if cardinality may be high."""
        names = require_columns(table, columns)
        limit = get_max_categories(table)
        categories = {name: [] for name in names}
        if names:
            category_array = array(*[_category(name, nan_is_missing) for name in names])
            distinct_rows = (
                table.select(posexplode(category_array)).distinct().take(limit + 1)
            )
            if len(distinct_rows) > limit:
                raise TooManyCategoriesError(
                    f"{names} have over {limit} categories; encode them through a dictionary"
                )
            for column_index, category in distinct_rows:
                categories[names[column_index]].append(category)
        return cls(
            {
                name: sort_categories(values, table.schema[name].dataType)
                for name, values in categories.items()
            },
            nan_is_missing,
        )

    @classmethod
    def from_table(cls, state_df: DataFrame) -> "Encoder":
        rows = sorted(
            state_df.select(
                "ordinal", "source_column", "categories", "nan_is_missing"
            ).collect()
        )
        return cls(
            {row.source_column: row.categories for row in rows},
            any(row.nan_is_missing for row in rows),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the fitted state to a DataFrame with one row per source column."""
        rows = [
            (ordinal, *entry, self.nan_is_missing)
            for ordinal, entry in enumerate(self.categories.items())
        ]
        schema = "ordinal int, source_column string, categories array<string>, nan_is_missing boolean"
        return create_small_table(spark, rows, schema)

    @property
    def columns(self) -> list[str]:
        return list(self.categories)

    @property
    def width(self) -> int:
        return sum(map(len, self.categories.values()))

    def categorized(self, table: DataFrame) -> DataFrame:
        """Cast the source columns to the string representation used in ``categories``."""
        return _cast_to_categories(table, self.columns, self.nan_is_missing)

    def indicators(self, name: str) -> list[Feature]:
        """Return one ``<column>_<category>`` indicator feature for each category of a column."""
        missing_values = [None, MISSING_CATEGORY] if self.nan_is_missing else [None]
        features = []
        for category in self.categories[name]:
            label, values = (
                (MISSING_CATEGORY, missing_values)
                if category is None
                else (category, [category])
            )
            features.append(
                Feature(
                    f"{name}_{label}", name, "indicator", indicator_sql(name, values)
                )
            )
        return features

    def features(self) -> list[Feature]:
        return [
            feature for name in self.categories for feature in self.indicators(name)
        ]

    def category(self, name: str) -> Column:
        """Return the column cast to the string representation used in ``categories``."""
        return _category(name, self.nan_is_missing)

    def encode(self, table: DataFrame) -> "Encoded":
        """Drop the source columns and append their indicator columns."""
        source_columns = require_columns(table, self.categories)
        return _assemble_features(
            table,
            [name for name in table.columns if name not in source_columns],
            self.features(),
        )

    def transform(self, table: DataFrame) -> DataFrame:
        return self.encode(table).table


@dataclass(frozen=True)
class SparseEncoder:
    """High-cardinality variant of :class:`Encoder` that keeps categories in a table and outputs one sparse vector."""

    columns: list[str]
    dictionary: CategoryDictionary
    nan_is_missing: bool = False

    @classmethod
    def fit(
        cls, table: DataFrame, columns: Names, nan_is_missing: bool = False
    ) -> "SparseEncoder":
        names = require_columns(table, columns)
        categories_df = explode_categories(
            _cast_to_categories(table, names, nan_is_missing), names
        )
        return cls(names, CategoryDictionary.fit(categories_df), nan_is_missing)

    @classmethod
    def from_table(cls, state_df: DataFrame) -> "SparseEncoder":
        nan_flags = dict(
            sorted(state_df.select("source", "nan_is_missing").distinct().collect())
        )
        return cls(
            list(nan_flags),
            CategoryDictionary.from_table(state_df),
            any(nan_flags.values()),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the fitted state to a DataFrame with one row per category."""
        return self.dictionary.entries.withColumn(
            "nan_is_missing", lit(self.nan_is_missing)
        )

    @property
    def width(self) -> int:
        return self.dictionary.size

    def categorized(self, table: DataFrame) -> DataFrame:
        return _cast_to_categories(table, self.columns, self.nan_is_missing)

    def encode(self, table: DataFrame) -> "Encoded":
        """Drop the source columns and append the ``indicators`` vector column."""
        (output,) = deduplicate_names(
            ["indicators"], [name for name in table.columns if name not in self.columns]
        )
        return Encoded(
            self.dictionary.encode_rows(self.categorized(table), self.columns, output),
            {},
            self.dictionary,
        )

    def transform(self, table: DataFrame) -> DataFrame:
        return self.encode(table).table


def get_max_categories(table: DataFrame) -> int:
    """Return the session's limit on the number of categories collected to the driver."""
    return int(
        table.sparkSession.conf.get(
            MAX_CATEGORIES_CONFIG_KEY, str(DEFAULT_MAX_CATEGORIES)
        )
    )


def fit_encoder(
    table: DataFrame, columns: Names, nan_is_missing: bool = False
) -> Encoder | SparseEncoder:
    """Fit an :class:`Encoder`, falling back to a :class:`SparseEncoder` if there are too many categories."""
    try:
        return Encoder.fit(table, columns, nan_is_missing)
    except TooManyCategoriesError:
        return SparseEncoder.fit(table, columns, nan_is_missing)


def load_encoder(state_df: DataFrame) -> Encoder | SparseEncoder:
    """Restore an encoder of either type from its ``to_table`` output."""
    return (Encoder if "categories" in state_df.columns else SparseEncoder).from_table(
        state_df
    )


class Encoded(NamedTuple):
    """An encoded table and a mapping from each new column to its feature.

    Columns are named after their features. Spark cannot write column names that differ only in case, so if
    ``type_URGENT`` already exists, the feature ``type_Urgent`` gets the column ``type_Urgent__2``. Indicators
    in a sparse vector are described by ``dictionary`` instead of ``features``.
    """

    table: DataFrame
    features: dict[str, Feature]
    dictionary: CategoryDictionary | None = None

    def stored_at(self, path: str) -> "Encoded":
        """Write the wide table as Parquet and return a copy backed by those files."""
        return self._replace(table=write_parquet(self.table, path))

    def long_form(self, *id_columns: str) -> DataFrame:
        """Unpivot to one row per input row and feature.

        Returns ``id_columns`` with ``ordinal``, ``feature``, ``source_column``, ``kind`` and ``feature_value``.
        """
        return self._described(self._cells(id_columns))

    def totals(self) -> DataFrame:
        """Sum each feature over all rows. For an indicator, ``total`` is the row count of its category."""
        totals_df = (
            self._cells([])
            .groupBy("ordinal")
            .agg(F.sum("feature_value").alias("total"))
        )
        return self._described(totals_df).select(
            "ordinal", "feature", "source_column", "kind", "total"
        )

    def _cells(self, id_columns: Sequence[str]) -> DataFrame:
        return self.table.select(
            *quote_columns(id_columns),
            posexplode(to_double_array(self.features)).alias(
                "ordinal", "feature_value"
            ),
        )

    def _described(self, df: DataFrame) -> DataFrame:
        descriptions = [
            (feature.name, feature.source, feature.kind)
            for feature in self.features.values()
        ]
        metadata = get(literal_array(descriptions, "array<string>"), "ordinal")
        return df.withColumns(
            {"feature": metadata[0], "source_column": metadata[1], "kind": metadata[2]}
        )


@dataclass(frozen=True)
class CategoryIndex:
    """Lookup table mapping a column's distinct values to zero-based indices, ascending with null last.

    Supports any cardinality, up to one distinct value per row.
    """

    column: str
    places: DataFrame

    @classmethod
    def fit(cls, table: DataFrame, column: str) -> "CategoryIndex":
        require_columns(table, column)
        distinct_df = table.select(col(column).alias("_category")).distinct()
        return cls(
            column,
            prepare_lookup_table(
                add_global_row_number(
                    distinct_df, asc_nulls_last("_category"), "_place"
                )
            ),
        )

    def transform(self, table: DataFrame, output: str) -> DataFrame:
        """Add each row's category index as the ``output`` column. Unseen values get null."""
        joined_df = table.join(
            self.places, col(self.column).eqNullSafe(F.col("_category")), "left"
        )
        return joined_df.withColumn(output, F.col("_place")).drop("_category", "_place")


def one_hot(table: DataFrame, columns: Names) -> DataFrame:
    """Replace categorical columns with one 0/1 column per category, or one sparse vector if there are too many."""
    return fit_encoder(table, columns, nan_is_missing=True).transform(table)


def find_numeric_columns(table: DataFrame) -> list[str]:
    """Return the columns whose non-null values are all numeric. Only string columns require a scan."""
    numeric_columns = {
        field.name
        for field in table.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    }
    string_columns = [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
    if string_columns:
        non_numeric_flags = table.agg(
            *[bool_or(~is_decimal(col(name))) for name in string_columns]
        ).first()
        numeric_columns.update(
            name
            for name, has_non_numeric in zip(string_columns, non_numeric_flags)
            if not has_non_numeric
        )
    return [name for name in table.columns if name in numeric_columns]


def auto_encode(table: DataFrame) -> Encoded:
    """Convert an untyped table to numeric features: keep numeric columns and one-hot encode the rest in place.

    If there are too many categories to collect, for example when a continuous column contains one non-numeric value,
    the indicators are appended as a single sparse vector.
    """
    numeric_columns = find_numeric_columns(table)
    encoder = fit_encoder(
        table, [name for name in table.columns if name not in numeric_columns]
    )
    if isinstance(encoder, SparseEncoder):
        numeric_encoded = _assemble_features(
            table, encoder.columns, [Feature.numeric(name) for name in numeric_columns]
        )
        return encoder.encode(numeric_encoded.table)._replace(
            features=numeric_encoded.features
        )
    features = []
    for name in table.columns:
        if name in numeric_columns:
            features.append(Feature.numeric(name))
        else:
            features.extend(encoder.indicators(name))
    return _assemble_features(table, [], features)


def _assemble_features(
    table: DataFrame, passthrough_columns: Sequence[str], features: Sequence[Feature]
) -> Encoded:
    by_column = dict(
        zip(
            deduplicate_names(
                [feature.name for feature in features], passthrough_columns
            ),
            features,
        )
    )
    return Encoded(
        project_columns(
            table,
            passthrough_columns,
            {column: feature.sql for column, feature in by_column.items()},
        ),
        by_column,
    )


def _cast_to_categories(
    table: DataFrame, columns: Sequence[str], nan_is_missing: bool
) -> DataFrame:
    return table.withColumns(
        {
            name: _category(name, nan_is_missing)
            for name in require_columns(table, columns)
        }
    )


def _category(name: str, nan_is_missing: bool) -> Column:
    string_value = col(name).cast("string")
    return (
        nullif(string_value, lit(MISSING_CATEGORY)) if nan_is_missing else string_value
    )


def sort_categories(
    categories: Sequence[str | None], data_type: DataType
) -> list[str | None]:
    """Sort numeric categories by value and strings by code point (matching UTF-8 byte order), with None last."""
    non_null = [category for category in categories if category is not None]
    non_null.sort(key=float if isinstance(data_type, NumericType) else None)
    return non_null + [None] * (len(categories) - len(non_null))

"""Dictionary encoding for categorical columns of any cardinality, backed by a stored lookup table.

The dictionary is fitted with an aggregation and applied with a join, so categories are never collected to the driver or
embedded in a query plan. A category is the string value of one or more columns, qualified by the name of its source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    collect_set,
    concat_ws,
    count,
    desc,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cohortspark.functions.names import (
    Names,
    as_list,
    col,
    quote_columns,
    require_columns,
)
from cohortspark.functions.vectors import indicator_vector
from cohortspark.operators.joins import merge
from cohortspark.operators.ranking import add_global_row_number
from cohortspark.sources.parquet import read_parquet, write_parquet
from cohortspark.workspace import MAX_BROADCAST_ROWS

CATEGORY = ["source", "category"]

_MAX_BROADCAST_BYTES = 32 << 20


def explode_categories(
    table: DataFrame, sources: Sequence[Names], *passthrough_columns: Column | str
) -> DataFrame:
    """Return a ``source`` and ``category`` row for each input row and source (a column or a combination of columns).

    Values are compared as exact strings, and null is treated as a regular value.
    """
    category_structs = [
        struct(*_category(require_columns(table, source))) for source in sources
    ]
    empty_array = array().cast("array<struct<source:string,category:array<string>>>")
    return table.select(
        *passthrough_columns,
        inline(array(*category_structs) if category_structs else empty_array),
    )


@dataclass(frozen=True)
class CategoryDictionary:
    """A lookup table whose ``entries`` map each ``source`` and ``category`` to an ``index`` below ``size``."""

    entries: DataFrame
    size: int
    text_bytes: int

    @classmethod
    def fit(cls, categories: DataFrame) -> "CategoryDictionary":
        """Index all categories from :func:`explode_categories`, however rare, by descending ``count``, then value."""
        return cls.in_order(categories.groupBy(*CATEGORY).count(), desc("count"))

    @classmethod
    def in_order(cls, categories: DataFrame, order: Column) -> "CategoryDictionary":
        """Index distinct categories in the given sort order, keeping any other columns in the entries."""
        return cls.from_table(
            add_global_row_number(categories, [order, *CATEGORY], "index")
        )

    @classmethod
    def from_table(cls, entries: DataFrame) -> "CategoryDictionary":
        text_bytes = zeroifnull(
            F.sum(octet_length(concat_ws("", "source", "category")))
        )
        return cls(entries, *entries.agg(count("*"), text_bytes).first())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryDictionary":
        return cls.from_table(read_parquet(spark, path))

    def stored_at(self, path: str) -> "CategoryDictionary":
        """Write the entries to Parquet and return a dictionary backed by those files."""
        return CategoryDictionary(
            write_parquet(self.entries, path), self.size, self.text_bytes
        )

    def with_codes(self, table: DataFrame, columns: Names, output: str) -> DataFrame:
        """Add an array column with the dictionary index of each value in ``columns``, or null for unseen values."""
        encoded, code_columns = table, []
        for name in require_columns(table, columns):
            code_columns.append(f"_code_{len(code_columns)}")
            encoded = self._looked_up(encoded, *_category([name]), code_columns[-1])
        return encoded.withColumn(
            output, array(*code_columns).cast("array<long>")
        ).drop(*code_columns)

    def encode_rows(
        self, table: DataFrame, columns: Names, output: str = "indicators"
    ) -> DataFrame:
        """One-hot encode categorical columns, replacing them with a single sparse vector. Unseen values are ignored."""
        encoded = self.with_codes(table, columns, "_codes")
        vector = indicator_vector(array_compact("_codes"), self.size)
        return encoded.select(
            *quote_columns(
                name for name in table.columns if name not in as_list(columns)
            ),
            vector.alias(output),
        )

    def encode_sets(
        self, records: DataFrame, categories: DataFrame, key: Names
    ) -> DataFrame:
        """Add to each record the deduplicated set of categories that share its ``key``.

        ``indices`` lists the known categories in ascending order, and ``n_unseen`` counts the unseen ones.
        """
        keys = require_columns(records, key)
        index = F.col("_index")
        encoded = self._looked_up(
            categories.select(*quote_columns(keys), *CATEGORY),
            F.col("source"),
            F.col("category"),
            "_index",
        )
        # Only unseen categories are shuffled as strings.
        encoded = encoded.select(
            *quote_columns(keys),
            index,
            when(index.isNull(), struct(*CATEGORY)).alias("_unseen"),
        )
        category_sets = encoded.groupBy(*quote_columns(keys)).agg(
            sort_array(collect_set(index)).alias("indices"),
            F.size(collect_set("_unseen")).cast("long").alias("n_unseen"),
        )
        filled_columns = {
            "indices": coalesce("indices", array()),
            "n_unseen": zeroifnull("n_unseen"),
        }
        return merge(records.drop(*filled_columns), category_sets, keys).withColumns(
            filled_columns
        )

    def _looked_up(
        self, df: DataFrame, source: Column, category: Column, output: str
    ) -> DataFrame:
        """Look up indices with a broadcast join if the dictionary is small, or a sort-merge join with hot keys salted."""
        join_keys = {"_source": source, "_category": category}
        entries = self.entries.select(*CATEGORY, "index").toDF(*join_keys, output)
        can_broadcast = (
            self.size <= MAX_BROADCAST_ROWS and self.text_bytes <= _MAX_BROADCAST_BYTES
        )
        entries = broadcast(entries) if can_broadcast else entries.hint("merge")
        should_salt = not (can_broadcast or df.isStreaming)
        return merge(
            df.withColumns(join_keys),
            entries,
            join_keys,
            match_nulls=False,
            salt_hot_keys=should_salt,
        ).drop(*join_keys)


def fit_dictionary(table: DataFrame, columns: Names) -> DataFrame:
    """Build a lookup table that indexes every distinct value of the categorical columns, regardless of cardinality."""
    return CategoryDictionary.fit(explode_categories(table, as_list(columns))).entries


def apply_dictionary(
    table: DataFrame, dictionary: DataFrame, columns: Names, output: str = "indicators"
) -> DataFrame:
    """Replace categorical columns with a single sparse vector that has one indicator per fitted dictionary entry."""
    return CategoryDictionary.from_table(dictionary).encode_rows(table, columns, output)


def _category(names: Sequence[str]) -> list[Column]:
    string_values = array(*[col(name).cast("string") for name in names])
    return [lit(", ".join(names)).alias("source"), string_values.alias("category")]

"""Z-score scaling with the population standard deviation. MLlib's scaler uses the sample one and requires vectors."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, posexplode, stddev_pop

from cohortspark.functions.names import Names, require_columns
from cohortspark.functions.numbers import is_finite
from cohortspark.functions.wide import to_double_array, shift_and_scale
from cohortspark.workspace import create_small_table


@dataclass(frozen=True)
class Scaler:
    """Fitted per-column means and standard deviations, applicable to any table with the same columns.

    A constant column gets a standard deviation of 1. A column without finite values has no mean and scales to null.
    """

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, table: DataFrame, columns: Names) -> "Scaler":
        """Compute statistics for all columns in one pass, ignoring each column's null and non-finite values."""
        column_names = require_columns(table, columns)
        means = dict.fromkeys(column_names)
        stddevs = dict.fromkeys(column_names, 1.0)
        values_df = table.select(
            posexplode(to_double_array(column_names)).alias("place", "value")
        ).filter(is_finite(col("value")))
        stats_df = values_df.groupBy("place").agg(
            *[agg_fn("value") for agg_fn in (avg, stddev_pop, F.min, F.max)]
        )
        for index, mean, stddev, min_value, max_value in stats_df.collect():
            name = column_names[index]
            # Detect constant columns by min == max, since the mean of equal values can have rounding error.
            means[name], stddevs[name] = (
                (min_value, 1.0) if min_value == max_value else (mean, stddev or 1.0)
            )
        return cls(means, stddevs)

    @classmethod
    def from_table(cls, state_df: DataFrame) -> "Scaler":
        rows = state_df.select("source_column", "mean", "deviation").collect()
        return cls(
            {name: mean for name, mean, _ in rows},
            {name: stddev for name, _, stddev in rows},
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the fitted state to a DataFrame with one row per source column."""
        rows = [
            (name, mean, self.deviations[name]) for name, mean in self.means.items()
        ]
        return create_small_table(
            spark, rows, "source_column string, mean double, deviation double"
        )

    def z_score(self, name: str) -> Column:
        """Return the scaled column. Null, NaN and infinite inputs become null."""
        return shift_and_scale(name, self.means[name], self.deviations[name])

    def transform(self, table: DataFrame) -> DataFrame:
        return table.withColumns(
            {name: self.z_score(name) for name in require_columns(table, self.means)}
        )


def standardize(table: DataFrame, columns: Names) -> DataFrame:
    """Replace ``columns`` with their z-scores, computed over the whole table."""
    return Scaler.fit(table, columns).transform(table)

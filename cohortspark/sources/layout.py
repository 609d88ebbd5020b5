"""Clustered Parquet layouts for data skipping.

Rows are globally sorted, so min/max statistics prune most row groups and pages for filters on the leading sort column.
ID columns that the sort order does not cluster get a Bloom filter in every row group instead.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from cohortspark.functions.names import quote_columns
from cohortspark.sources.parquet import write_parquet
from cohortspark.workspace import materialize

_GROUP_ROWS, _PAGE_ROWS = 1 << 17, 1 << 12


class Layout(NamedTuple):
    """A table's sort columns (``order``) and Bloom filter columns (``looked_up``)."""

    order: Sequence[str]
    looked_up: Sequence[str] = ()


# Diagnoses are queried by code, and all other tables by patient.
HOSPITAL_LAYOUTS = {
    "patients": Layout(["subject_id"]),
    "admissions": Layout(["subject_id", "hadm_id"], ["hadm_id"]),
    "diagnoses_icd": Layout(
        ["icd_code", "subject_id", "hadm_id"], ["subject_id", "hadm_id"]
    ),
    "prescriptions": Layout(["subject_id", "hadm_id"], ["hadm_id"]),
    "omr": Layout(["subject_id", "chartdate"]),
}


def write_clustered(df: DataFrame, path: str, layout: Layout) -> DataFrame:
    """Like :func:`write_parquet`, but applies ``layout`` at the cost of one shuffle. Missing columns are ignored."""
    sort_columns, bloom_columns = (
        [name for name in names if name in df.columns] for names in layout
    )
    options = {
        "parquet.block.row.count.limit": _GROUP_ROWS,
        "parquet.page.row.count.limit": _PAGE_ROWS,
    }
    for name in bloom_columns:
        options[f"parquet.bloom.filter.enabled#{name}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{name}"] = _GROUP_ROWS
    # Materialize because a global sort reads its input twice. The row ID lets it split a skewed key across partitions.
    indexed_df = materialize(
        df.withColumn("_serial", monotonically_increasing_id()), "unsorted"
    )
    return write_parquet(
        indexed_df.orderBy(*quote_columns(sort_columns), "_serial").drop("_serial"),
        path,
        options=options,
    )

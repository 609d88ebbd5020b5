"""As-of joins: match each left row to the right row with the same key that is closest in time.

Both sides are unioned into one timeline per key, and window functions find each left row's neighbours. This takes
one shuffle and one sort, and never generates row pairs. To handle skew, hot keys are range-partitioned into time
slices processed by separate tasks, and the closest right rows outside each slice are replicated into it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from cohortspark.functions.casts import strict_cast
from cohortspark.functions.names import Names, col, quote_columns, require_columns
from cohortspark.operators.features import cast_columns
from cohortspark.operators.joins import prefilter_by_keys, resolve_column_collisions
from cohortspark.operators.skew import Slices, compute_hot_key_slices, build_salt_column
from cohortspark.session import get_parallelism

DIRECTIONS = ("nearest", "backward", "forward")

_TIME_COL = "_asof_at"
_LEFT_COL = "_asof_left"
_ROW_COL = "_asof_row"
_SERIES_COL = "_asof_series"
_SLICE_COL = "_asof_slice"
_UNDATED_COL = "_asof_undated"


@dataclass(frozen=True)
class MatchSpec:
    """The search direction and optional series filter for one as-of match."""

    direction: str = "nearest"
    series: str | None = None

    def __post_init__(self) -> None:
        if self.direction not in DIRECTIONS:
            raise ValueError(
                f"Unknown direction {self.direction!r}; choose from {DIRECTIONS}"
            )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    on: Names = None,
    direction: str = "nearest",
    tie_break: Names = None,
    left_time_format: str | None = None,
    right_time_format: str | None = None,
) -> DataFrame:
    """Join each left row to the right row that is closest in time; see :func:`match_in_time`.

    Time columns may be dates, or strings in ISO 8601 or that side's Spark datetime pattern. An unparseable value
    fails the job. Columns present on both sides get the suffixes ``_x`` and ``_y``.
    """
    left = cast_columns(left, {left_time: "datetime"}, left_time_format)
    right = cast_columns(right, {right_time: "datetime"}, right_time_format)
    matched = match_in_time(
        left,
        right,
        left_time,
        right_time,
        {"_match": MatchSpec(direction)},
        on,
        tie_break,
    )
    left_names, right_names = resolve_column_collisions(
        left.columns, matched.schema["_match"].dataType.names
    )
    return matched.select(
        *[col(name).alias(alias) for name, alias in left_names.items()],
        *[F.col("_match")[name].alias(alias) for name, alias in right_names.items()],
    )


def match_in_time(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    match_specs: Mapping[str, MatchSpec],
    on: Names = None,
    tie_break: Names = None,
    series: str | None = None,
    left_source: DataFrame | None = None,
) -> DataFrame:
    """Add one struct column to ``left`` per entry of ``match_specs``, all computed in a single pass.

    Each struct holds the matched right row, or null if there is no match or the left time is null. Equal timestamps
    match, and the earlier of two equidistant timestamps is preferred. Right rows with the same timestamp are ranked
    by ``tie_break`` (ascending, nulls last), which defaults to all their columns in order. Without ``on``, all rows
    share one timeline. All columns of both sides are shuffled, so select only the ones you need first.

    Args:
        series: The right column that identifies the series referenced by ``match_specs``.
        left_source: The materialized table that supplies the keys and times of an expensive ``left``. It is used
            to detect hot keys, so that ``left`` is computed only once, and to filter out right rows with
            unmatched keys before the shuffle.
    """
    keys = require_columns(right, require_columns(left, on))
    value_columns = [name for name in right.columns if name not in (*keys, series)]
    tie_columns = require_columns(right, tie_break) or [
        name for name in value_columns if name != right_time
    ]
    tie_order = _build_nulls_last_keys(tie_columns)

    left_rows = _add_asof_timestamp(left, left_time)
    series_value = col(series) if series else lit("")
    right_row = struct(*quote_columns(value_columns))
    candidates = _add_asof_timestamp(right, right_time).filter(isnotnull(_TIME_COL))
    candidates = candidates.select(
        *quote_columns(keys),
        _TIME_COL,
        series_value.alias(_SERIES_COL),
        right_row.alias(_ROW_COL),
    )
    left_key_times = (
        left_rows
        if left_source is None
        else _add_asof_timestamp(left_source, left_time)
    )
    key_times = left_key_times.select(*quote_columns(keys), _TIME_COL).union(
        candidates.select(*quote_columns(keys), _TIME_COL)
    )
    if keys and left_source is not None:
        candidates = prefilter_by_keys(candidates, left_source, keys)
    left_rows, candidates, partition_keys = _assign_partitions(
        left_rows, candidates, key_times, keys, tie_order
    )

    # Pack the left columns into a struct, so that right rows do not carry a null per left column through the sort.
    left_rows = left_rows.select(
        *quote_columns(partition_keys),
        _TIME_COL,
        struct(*quote_columns(left.columns)).alias(_LEFT_COL),
    )
    timeline = left_rows.unionByName(candidates, allowMissingColumns=True)
    return _select_matches(
        timeline, partition_keys, match_specs, tie_order, right_time
    ).select(f"{_LEFT_COL}.*", *quote_columns(match_specs))


def _add_asof_timestamp(df: DataFrame, time_column: str) -> DataFrame:
    require_columns(df, time_column)
    parsed = strict_cast(df.schema[time_column], TimestampNTZType())
    return df.withColumns({time_column: parsed, _TIME_COL: parsed})


def _build_nulls_last_keys(fields: Sequence[str]) -> list[Column]:
    values = [F.col(_ROW_COL)[name] for name in fields]
    return [sort_key for value in values for sort_key in (value.isNull(), value)]


def _assign_partitions(
    left_rows: DataFrame,
    candidates: DataFrame,
    key_times: DataFrame,
    keys: Sequence[str],
    tie_order: list[Column],
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add partition key columns to both sides, and return both DataFrames and the names of those columns."""
    if keys:
        skew_plan = compute_hot_key_slices(key_times, keys, _TIME_COL)
        timeline_key = {
            key: col(key).cast(key_times.schema[key].dataType) for key in keys
        }
    else:
        skew_plan = (lit(True), Slices.fit(key_times, _TIME_COL))
        timeline_key = {_UNDATED_COL: isnull(_TIME_COL)}
    left_rows = left_rows.withColumns(timeline_key)
    candidates = candidates.withColumns(timeline_key)

    left_slice = lit(0)
    sliced_candidates = candidates.withColumn(_SLICE_COL, lit(0))
    if skew_plan:
        is_hot, slices = skew_plan
        left_slice = when(is_hot, slices.scattering(F.col(_TIME_COL))).otherwise(0)
        hot_candidates = _slice_hot_key_candidates(
            candidates.filter(is_hot), list(timeline_key), slices, tie_order
        )
        sliced_candidates = sliced_candidates.filter(~is_hot).unionByName(
            hot_candidates
        )
    # Rows with a null time never match, so they can be salted into partitions separate from the rest of their key.
    null_time_slice = -1 - build_salt_column(get_parallelism(left_rows.sparkSession))
    left_rows = left_rows.withColumn(
        _SLICE_COL, when(isnull(_TIME_COL), null_time_slice).otherwise(left_slice)
    )
    return left_rows, sliced_candidates, [*timeline_key, _SLICE_COL]


def _slice_hot_key_candidates(
    candidates: DataFrame, keys: Sequence[str], slices: Slices, tie_order: list[Column]
) -> DataFrame:
    """Deduplicate hot-key candidates by timestamp, and replicate each slice's closest outside neighbours into it."""
    group_keys = [*quote_columns(keys), _SERIES_COL]
    deduplicated = (
        candidates.groupBy(*group_keys, _TIME_COL)
        .agg(min_by(_ROW_COL, struct(_TIME_COL, *tie_order)).alias(_ROW_COL))
        .withColumn(_SLICE_COL, slices.containing(F.col(_TIME_COL)))
    )
    entry = struct(_TIME_COL, _ROW_COL)
    boundaries = deduplicated.groupBy(*group_keys, _SLICE_COL).agg(
        min_by(entry, _TIME_COL).alias("_first"),
        max_by(entry, _TIME_COL).alias("_last"),
    )
    slice_window = Window.partitionBy(*group_keys).orderBy(_SLICE_COL)
    slice_range = sequence(
        lag(_SLICE_COL, 1, 0).over(slice_window),
        lead(_SLICE_COL, 1, slices.last).over(slice_window),
    )
    source_slice = F.col(_SLICE_COL)
    target_slice = F.col("_there")
    neighbour = when(target_slice < source_slice, F.col("_first")).otherwise(
        F.col("_last")
    )
    neighbours = (
        boundaries.withColumn("_reach", slice_range)
        .withColumn("_there", explode("_reach"))
        .filter(target_slice != source_slice)
        .select(
            *group_keys,
            neighbour[_TIME_COL].alias(_TIME_COL),
            neighbour[_ROW_COL].alias(_ROW_COL),
            target_slice.alias(_SLICE_COL),
        )
    )
    return deduplicated.unionByName(neighbours)


def _select_matches(
    timeline: DataFrame,
    partition_keys: Sequence[str],
    match_specs: Mapping[str, MatchSpec],
    tie_order: list[Column],
    right_time: str,
) -> DataFrame:
    """Return the left rows of the timeline with their match columns added.

    The window is ordered by descending time, with left rows before right rows of the same timestamp. The best match
    at or before a left row is therefore the next right row, and the best match after it is the running minimum.
    """
    is_left = isnull(_ROW_COL)
    desc_window = Window.partitionBy(*quote_columns(partition_keys)).orderBy(
        desc(_TIME_COL), ~is_left, *tie_order
    )
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    candidate_columns = {}
    neighbour_columns = {}
    match_columns = {}
    for index, series in enumerate(
        dict.fromkeys(spec.series for spec in match_specs.values())
    ):
        in_series = ~is_left if series is None else F.col(_SERIES_COL) == series
        candidate, before, after = (
            f"_asof_{role}_{index}" for role in ("offer", "before", "after")
        )
        candidate_columns[candidate] = when(in_series, F.col(_ROW_COL))
        neighbour_columns[before] = expr(f"lead({candidate}) IGNORE NULLS").over(
            desc_window
        )
        neighbour_columns[after] = min_by(
            candidate, when(in_series, struct(_TIME_COL, *tie_order))
        ).over(running_window)
        for name, spec in match_specs.items():
            if spec.series == series:
                match_columns[name] = _choose_by_direction(
                    spec.direction, F.col(before), F.col(after), right_time
                )

    # Repartition first to keep the window's helper columns out of the shuffle.
    partitioned = timeline.repartition(*quote_columns(partition_keys)).withColumns(
        candidate_columns
    )
    return (
        partitioned.withColumns(neighbour_columns)
        .filter(is_left)
        .withColumns(match_columns)
    )


def _choose_by_direction(
    direction: str, at_or_before: Column, after: Column, time_field: str
) -> Column:
    if direction == "backward":
        return at_or_before
    left_time = F.col(_TIME_COL)
    if direction == "forward":
        return when(at_or_before[time_field] == left_time, at_or_before).otherwise(
            after
        )
    later_is_closer = (
        after[time_field] - left_time < left_time - at_or_before[time_field]
    )
    return when(at_or_before.isNull() | later_is_closer, after).otherwise(at_or_before)

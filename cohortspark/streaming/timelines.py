"""Stateful nearest as-of join between a visit stream and a reading stream. Events may arrive in any order.

The state for a patient holds their visit times and one reading per series and timestamp. A micro-batch touches only the
patients it has rows for, and emits only the visits whose nearest reading changed. Spark's per-group call overhead far
exceeds the cost of processing one patient, so a few hundred patients share a state entry and processing is vectorized.

Hot patients are salted by assigning their days round-robin to lanes (salt values). A visit is routed to the lane for
its day. A reading can only be the nearest match between the previous and next readings, so it is replicated only to the
lanes for those days. The denser the readings, the fewer copies are needed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortspark.batches import register_pickle_by_value
from cohortspark.functions.times import SECONDS_PER_DAY, epoch
from cohortspark.operators.reshape import union_all
from cohortspark.streaming.patients import KeySalting

register_pickle_by_value(__name__)

NOTE_KIND = "_note"

_VISIT, _QUESTION = "_visit", "_question"
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = SECONDS_PER_DAY * _MICROS_PER_SECOND
_EVENT_COLUMNS = ["subject_id", "lane", "kind", "hadm_id", "time", "text"]
_STORED_EVENT_SCHEMA = pa.schema(
    dict(
        subject_id="int64", kind="string", hadm_id="int64", time="int64", text="string"
    )
)
_STATE_SCHEMA = "events binary"
_OUTPUT_COLUMN_TYPES = dict(
    subject_id="long",
    hadm_id="long",
    kind="string",
    distance="long",
    time="long",
    text="string",
)


def visits(admissions: DataFrame, lanes: KeySalting) -> DataFrame:
    """Build visit events, to be matched to the nearest reading in each series. Skip rows with a null ``admittime``."""
    admit_time = _to_epoch_micros("admittime")
    return _build_events(
        admissions.where(admit_time.isNotNull()),
        lanes.one(_to_epoch_day(admit_time)),
        lit(_VISIT),
        "hadm_id",
        admit_time,
    )


def readings(df: DataFrame, series: Column, lanes: KeySalting) -> DataFrame:
    """Build events for dated readings. Ties on series and time resolve to the smallest ``result_value``, nulls last."""
    dated_df = df.where(isnotnull("chartdate"))
    events = _build_events(
        dated_df,
        lit(0),
        series,
        time=_to_epoch_micros("chartdate"),
        text=col("result_value"),
    )
    if not lanes.hot_patients:
        return events
    salted_events = events.where(lanes.is_hot).mapInPandas(
        partial(_route_hot_key_readings, lanes.count), events.schema
    )
    return events.where(~lanes.is_hot).union(salted_events)


def build_note_events(
    patients: DataFrame, text: Column, lanes: KeySalting
) -> DataFrame:
    """Build events that store a note in each patient's state. A note must not arrive after its first lookup."""
    return _build_events(patients, lanes.every(), lit(NOTE_KIND), text=text)


def build_lookup_events(df: DataFrame, lanes: KeySalting) -> DataFrame:
    """Build events that look up the patient's note for each visit. Lookups are not stored in the state."""
    return _build_events(df, lanes.one(xxhash64("hadm_id")), lit(_QUESTION), "hadm_id")


def answers(events: Iterable[DataFrame], lanes: KeySalting) -> DataFrame:
    """Run the stateful join and return each micro-batch's updates per visit (``subject_id``, ``hadm_id``).

    When ``kind`` is a series, ``reading`` is a closer match than any previously emitted for the visit, as a struct
    that sorts nearest first. When ``kind`` is ``NOTE_KIND``, ``note`` holds the result of a lookup.
    """
    keyed = union_all(events).withColumns(
        {"bucket": lanes.bucket, "lanes": lanes.of_patient}
    )
    grouped = keyed.groupBy("bucket", "lane", "lanes")
    schema = ", ".join(map(" ".join, _OUTPUT_COLUMN_TYPES.items()))
    updates = grouped.applyInPandasWithState(
        _update_timeline_state,
        schema,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    chartdate = (epoch() + col("time") * expr("INTERVAL '0.000001' SECOND")).alias(
        "chartdate"
    )
    reading = struct(
        "distance",
        chartdate,
        isnull("text").alias("is_blank"),
        col("text").alias("result_value"),
    )
    return updates.select(
        "subject_id",
        "hadm_id",
        "kind",
        reading.alias("reading"),
        col("text").alias("note"),
    )


class _ReadingSeries:
    """Readings of one kind, sorted and deduplicated by patient and time. Exact duplicates keep the first occurrence."""

    def __init__(self, readings: pa.Table) -> None:
        sorted_readings = readings.sort_by(
            [(name, "ascending") for name in ("subject_id", "time", "text")]
        )
        self.rows = sorted_readings.filter(
            _run_start_mask(sorted_readings, "subject_id")
            | _run_start_mask(sorted_readings, "time")
        )
        self.patients, self.times = _numbers(self.rows, "subject_id", "time")

    def nearest(
        self, patient_ids: np.ndarray, visit_times: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matched visits and of their nearest readings. Ties go to the earlier reading."""
        order = np.lexsort(
            (np.append(visit_times, self.times), np.append(patient_ids, self.patients))
        )
        is_visit = order < len(visit_times)
        next_idx = np.empty(len(visit_times), int)
        next_idx[order[is_visit]] = np.cumsum(~is_visit)[is_visit]
        candidates = np.clip([next_idx - 1, next_idx], 0, len(self.times) - 1)
        is_same_patient = self.patients[candidates] == patient_ids
        distances = abs(self.times[candidates] - visit_times)
        use_next = ~is_same_patient[0] | (
            is_same_patient[1] & (distances[1] < distances[0])
        )
        visit_idx = np.flatnonzero(is_same_patient.any(axis=0))
        return visit_idx, np.where(use_next, candidates[1], candidates[0])[visit_idx]

    def reaches(self, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the range in which each reading may be the nearest, as a first day and a count capped at ``lanes``."""
        days = self.times // _MICROS_PER_DAY
        is_first = _run_start_mask(self.rows, "subject_id")
        first_day = np.where(is_first, days - lanes, np.roll(days, 1))
        last_day = np.where(np.roll(is_first, -1), days + lanes, np.roll(days, -1))
        return first_day, np.minimum(last_day + 1 - first_day, lanes)


def _update_timeline_state(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new events into the state for one patient bucket and lane, and yield new matches and lookup results."""
    _, lane, lanes = key
    state_tables = [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
    events = pa.concat_tables([*state_tables, *map(_to_arrow_table, batches)])
    is_new = np.arange(len(events)) >= sum(map(len, state_tables))
    events = events.append_column("is_new", pa.array(is_new)).combine_chunks()
    notes, lookups, visits = (
        _filter_by_kind(events, kind) for kind in (NOTE_KIND, _QUESTION, _VISIT)
    )
    notes = notes.sort_by("subject_id")
    notes = notes.filter(np.roll(_run_start_mask(notes, "subject_id"), -1))
    next_state = [notes, visits]
    outputs = [_lookup_notes(lookups, notes)]
    patient_ids, visit_times, is_new_visit = _numbers(
        visits, "subject_id", "time", "is_new"
    )
    for kind in sorted(
        {*events["kind"].unique().to_pylist()} - {NOTE_KIND, _QUESTION, _VISIT}
    ):
        series = _ReadingSeries(_filter_by_kind(events, kind))
        visit_idx, reading_idx = series.nearest(patient_ids, visit_times)
        is_new_match = (
            is_new_visit[visit_idx] | series.rows["is_new"].to_numpy()[reading_idx]
        )
        visit_idx = visit_idx[is_new_match]
        reading_idx = reading_idx[is_new_match]
        outputs.append(
            _build_output_table(
                visits.take(visit_idx),
                series.rows.take(reading_idx),
                abs(series.times[reading_idx] - visit_times[visit_idx]),
            )
        )
        first_day, n_days = series.reaches(lanes)
        next_state.append(series.rows.filter((lane - first_day) % lanes < n_days))
    state.update(
        (
            _serialize_events(
                pa.concat_tables(next_state)
                .select(_STORED_EVENT_SCHEMA.names)
                .combine_chunks()
            ),
        )
    )
    if len(updates := pa.concat_tables(outputs)):
        yield updates.to_pandas(use_threads=False)


def _lookup_notes(lookups: pa.Table, notes: pa.Table) -> pa.Table:
    sorted_lookups = lookups.sort_by(
        [("subject_id", "ascending"), ("hadm_id", "ascending")]
    )
    unique_lookups = sorted_lookups.filter(
        _run_start_mask(sorted_lookups, "subject_id")
        | _run_start_mask(sorted_lookups, "hadm_id")
    )
    matches = notes.take(
        pc.index_in(unique_lookups["subject_id"], notes["subject_id"].combine_chunks())
    )
    return _build_output_table(
        unique_lookups, matches, np.zeros(len(unique_lookups), np.int64)
    ).filter(matches["text"].is_valid())


def _build_output_table(
    visits: pa.Table, matches: pa.Table, distances: np.ndarray
) -> pa.Table:
    columns = [
        visits["subject_id"],
        visits["hadm_id"],
        matches["kind"],
        distances,
        matches["time"],
        matches["text"],
    ]
    return pa.table(columns, names=list(_OUTPUT_COLUMN_TYPES))


def _route_hot_key_readings(
    lanes: int, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Deduplicate each batch of hot-key readings before the shuffle and replicate them to lanes that may need them."""
    for events in map(_to_arrow_table, batches):
        for kind in events["kind"].unique().to_pylist():
            series = _ReadingSeries(_filter_by_kind(events, kind))
            first_day, n_days = series.reaches(lanes)
            reading_idx = np.repeat(np.arange(len(first_day)), n_days)
            days = (
                first_day[reading_idx]
                + np.arange(len(reading_idx))
                - (n_days.cumsum() - n_days)[reading_idx]
            )
            salted_events = series.rows.take(reading_idx).append_column(
                "lane", pa.array(days % lanes, pa.int32())
            )
            yield salted_events.select(_EVENT_COLUMNS).to_pandas(use_threads=False)


def _to_arrow_table(events: pd.DataFrame) -> pa.Table:
    return pa.table(
        [pa.array(events[field.name], field.type) for field in _STORED_EVENT_SCHEMA],
        schema=_STORED_EVENT_SCHEMA,
    )


def _serialize_events(events: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, events.schema, options=options) as writer:
        writer.write_table(events)
    return sink.getvalue().to_pybytes()


def _filter_by_kind(events: pa.Table, kind: str) -> pa.Table:
    return events.filter(pc.equal(events["kind"], kind))


def _numbers(events: pa.Table, *names: str) -> list[np.ndarray]:
    return [events[name].to_numpy() for name in names]


def _run_start_mask(sorted_table: pa.Table, column: str) -> np.ndarray:
    """Return a mask marking the first row of each run of equal values in a numeric column."""
    values = sorted_table[column].to_numpy()
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _build_events(
    df: DataFrame,
    lane: Column,
    kind: Column,
    visit_id_col: str | None = None,
    time: Column | None = None,
    text: Column | None = None,
) -> DataFrame:
    """Project rows to the event schema. Integer columns must be non-null, or pandas would cast them to float."""
    zero = lit(0).cast("long")
    valid_df = df.dropna(subset=["subject_id", *filter(None, [visit_id_col])])
    payload_cols = (
        visit_id_col or zero,
        zero if time is None else time,
        lit(None).cast("string") if text is None else text,
    )
    return valid_df.select("subject_id", lane, kind, *payload_cols).toDF(
        *_EVENT_COLUMNS
    )


def _to_epoch_micros(time: str) -> Column:
    return ((col(time) - epoch()).cast("decimal(18,6)") * _MICROS_PER_SECOND).cast(
        "long"
    )


def _to_epoch_day(micros: Column) -> Column:
    return call_function(
        "div", micros - pmod(micros, _MICROS_PER_DAY), lit(_MICROS_PER_DAY)
    )

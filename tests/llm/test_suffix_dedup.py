import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortspark.llm.suffix_dedup import SortLayout, find_repeats, remove_repeats
from cohortspark.llm.suffix_runs import split_into_runs, rehash_hot_anchors
from cohortspark.llm.suffix_sort import find_equal_windows
from tests.llm.support import documents, reference_repeated_spans, prose
from tests.support import collect_sorted


def assert_matches_reference(
    rows: list[tuple], depth: int, layout: SortLayout = SortLayout()
) -> None:
    result = find_repeats(documents(*rows).repartition(3), depth, layout).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_repeated_spans(rows, depth), key=repr
    )


def build_runs(texts: list[str], depth: int) -> pa.RecordBatch:
    ids = np.arange(len(texts))
    return split_into_runs(
        pa.record_batch(
            [ids, ids.astype(np.int32), texts], ["doc_id", "checksum", "text"]
        ),
        depth,
    )


@given(st.text("ab\0", max_size=200), st.integers(1, 20))
def test_radix_sort_returns_exactly_the_repeated_windows_in_order(text, depth):
    starts = np.arange(max(len(text) - depth + 1, 0))
    suffixes, groups = find_equal_windows(
        np.frombuffer(text.encode(), np.uint8), starts, np.zeros_like(starts), depth
    )
    starts_by_window = defaultdict(set)
    for start in starts:
        starts_by_window[text[start : start + depth]].add(start)
    expected = [
        positions
        for _, positions in sorted(starts_by_window.items())
        if len(positions) > 1
    ]
    assert [set(suffixes[groups == group]) for group in np.unique(groups)] == expected


@given(st.lists(st.text("ab", max_size=90), min_size=1, max_size=5), st.integers(2, 30))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(texts, depth):
    texts = [*texts, "x" + texts[0] + "y"]
    occurrences, anchor_by_window = [], {}
    for run in build_runs(texts, depth).to_pylist():
        for offset in range(len(run["bytes"]) - depth + 1):
            window = run["bytes"][offset : offset + depth].decode()
            occurrences.append((run["doc_id"], run["start"] + offset, window))
            assert anchor_by_window.setdefault(window, run["anchor"]) == run["anchor"]
    starts = [
        (doc_id, start)
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - depth + 1)
    ]
    assert occurrences == [
        (doc_id, start, texts[doc_id][start : start + depth])
        for doc_id, start in starts
    ]


def test_rehashing_hot_anchors_reduces_skew():
    runs = build_runs(
        [
            prose(doc_id, 20) + prose(0, 6) + prose(-doc_id - 500, 20)
            for doc_id in range(1, 300)
        ],
        50,
    )
    anchors, counts = np.unique(runs["anchor"], return_counts=True)
    rehashed = rehash_hot_anchors(runs, anchors[counts > 50], 50)
    distinct_counts = (
        pa.Table.from_batches([rehashed])
        .group_by("anchor")
        .aggregate([("bytes", "count_distinct")])
    )
    assert (
        counts.max() > 100
        and max(distinct_counts["bytes_count_distinct"].to_pylist()) <= 50
    )


@pytest.mark.parametrize(
    "depth, layout", [(50, SortLayout(1, 400, fan_out=5)), (6, SortLayout(sweeps=3))]
)
def test_overlapping_passages_match_reference_across_layouts(depth, layout):
    rng, source = random.Random(0), prose(0, 300)
    rows = [(1000 + i, source[:200]) for i in range(60)]
    for doc_id in rng.sample(range(-50, 50), 80):
        passages = [
            source[start : start + rng.randint(5, 90)]
            for start in rng.sample(range(len(source)), 3)
        ]
        rows.append((doc_id, " a phrase that all of them hold ".join(passages)))
    assert_matches_reference(rows, depth, layout)


def test_edge_case_rows_match_reference():
    passage = prose(1, 30)
    long_text = prose(2, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 49),
        (4, "x" * 49),
        (5, "y" * 500),
        (6, "y" * 50),
        (7, passage * 3),
    ]
    rows += [
        (7, passage * 3),
        (None, passage),
        (8, passage),
        (8, "a text of its own"),
        (9, long_text),
        (10, long_text[-70:]),
    ]
    assert_matches_reference(rows, 50)


def test_long_periodic_texts_emit_few_suffixes_and_match_reference():
    line = prose(3, 20) + "\n"
    texts = [
        "=" * 49 + "-" * 60 + line[5:70],
        "ab" * 40_000 + "=" * 70_000,
        line * 900,
        "-" * 70_001 + "x",
    ]
    texts += ["=" * (70_000 + 37 * i) for i in range(6)]
    assert (
        sum(len(run) - 49 for run in build_runs(texts, 50)["bytes"].to_pylist()) < 5000
    )
    assert_matches_reference(list(enumerate(texts)), 50)


def test_scales_to_many_long_single_character_runs(spark):
    sizes = [20_000_000, *range(200_001, 200_101)]
    docs_df = spark.createDataFrame(
        enumerate(sizes), "doc_id long, size int"
    ).selectExpr("*", "repeat('=', size) AS text")
    actual = collect_sorted(
        find_repeats(docs_df).selectExpr("doc_id", "spans.end", "length(kept)")
    )
    assert actual == [
        (0, [], sizes[0]),
        *((doc_id, [sizes[doc_id]], 0) for doc_id in range(1, 101)),
    ]


def test_remove_repeats_preserves_other_columns_and_utf8_boundaries():
    shared = "0123456789" * 5
    rows = [(1, f"é{shared}é"), (2, f"aũ{shared}èb"), (3, shared), (4, None), (5, "")]
    assert collect_sorted(remove_repeats(documents(*rows))) == collect_sorted(
        documents(rows[0], (2, "ab"), (4, None), (5, ""))
    )


def test_empty_input_returns_no_rows():
    assert find_repeats(documents()).collect() == []

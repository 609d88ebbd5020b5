import random
from itertools import combinations

import pytest

from cohortspark.llm import simhash
from cohortspark.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_fingerprint_edges,
    lane_masks,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    reference_fingerprint,
    prose,
    connected_components,
)
from tests.support import collect_sorted, table

LONG_TEXT = prose(1, 200_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, LONG_TEXT + " one more"),
    (6, "Two words"),
    (6, "Two words"),
    (7, "TWO\vwords"),
    (None, "two words"),
    (None, prose(2, 50)),
    (4, prose(3, 50)),
]


@pytest.mark.parametrize(
    "text",
    ["", "one", "ÉA b", "a b c", "a\x1cb\u00a0c d\fe", "x x x x x y", prose(0, 300)],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("layout", "as_if"),
    [({}, None), ({"tile_rows": 5, "lane_rows": 30}, None), ({}, 10**11)],
    ids=["one lane", "lanes and small tiles", "lanes of a huge corpus"],
)
def test_tiled_search_matches_brute_force_components(layout, as_if, monkeypatch):
    if as_if:
        monkeypatch.setattr(
            simhash, "lane_masks", lambda _, *args: lane_masks(as_if, *args)
        )
    rng = random.Random(0)
    fingerprints = {0, 7, 15, 2**64 - 1, 2**63 - 1}
    for _ in range(100):
        value = rng.getrandbits(64)
        for _ in range(5):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    nodes = [value - (value >> 63 << 64) for value in fingerprints]
    expected_edges = [
        pair
        for pair in combinations(nodes, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= 3
    ]
    actual_edges = find_fingerprint_edges(
        table("node long", *zip(nodes)), 3, **layout
    ).collect()
    assert connected_components(nodes, actual_edges) == connected_components(
        nodes, expected_edges
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("count", [0, 10**5, 10**7, 3 * 10**9, 10**11, 10**14])
def test_fingerprints_within_hamming_radius_match_on_at_least_one_mask(count, radius):
    masks = lane_masks(count, radius, lane_rows=32_768)
    differences = map(sum, combinations([1 << bit for bit in range(64)], radius))
    assert all(
        any(not mask & difference for mask in masks) for difference in differences
    )


@pytest.mark.parametrize("count", [10**power for power in range(6, 13)])
def test_candidates_per_fingerprint_stay_bounded_as_corpus_grows(count):
    assert (
        sum(
            count / 2 ** (mask % 2**64).bit_count()
            for mask in lane_masks(count, 3, 32_768)
        )
        <= 20 * 32_768
    )


def test_every_edge_case_row_is_assigned_a_group():
    groups = find_near_duplicate_groups(documents(*EDGE_CASE_ROWS)).drop("fingerprint")
    expected_with_ids = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (4, 4),
        (5, 4),
        (6, 6),
        (6, 6),
        (7, 6),
    ]
    assert collect_sorted(groups) == [(None, None), (None, 6), *expected_with_ids]


def test_deduplication_keeps_one_complete_row_per_group(any_skew):
    deduped_df = drop_near_duplicates(
        documents(*EDGE_CASE_ROWS, *EDGE_CASE_ROWS[5:] * 4)
    )
    assert collect_sorted(deduped_df) == collect_sorted(
        documents(*(EDGE_CASE_ROWS[i] for i in (0, 3, 5, 9, 10)))
    )


def test_empty_input_returns_no_groups():
    assert find_near_duplicate_groups(documents()).collect() == []

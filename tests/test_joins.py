import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import create_map

from cohortspark.operators.asof import DIRECTIONS, MatchSpec, asof_join, match_in_time
from cohortspark.operators.joins import JOIN_TYPES, merge
from tests.support import collect_sorted, table


def day(offset: float) -> datetime:
    return datetime(2150, 1, 1) + timedelta(days=offset)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_merge_matches_pandas(any_skew, how):
    rng = random.Random(1)
    left_rows = [
        (rng.choice(["a", "a", "a", "b", "c", None]), rng.choice("xy"), str(n))
        for n in range(40)
    ]
    right_rows = [
        (str(n), rng.choice(["a", "b", "d", None]), rng.choice("xy")) for n in range(12)
    ]
    actual = merge(
        table("k string, `j.1` string, v string", *left_rows),
        table("v string, k string, `j.1` string", *right_rows),
        ["k", "j.1"],
        how,
        salt_hot_keys=True,
    )
    expected = pd.DataFrame(left_rows, columns=["k", "j.1", "v"]).merge(
        pd.DataFrame(right_rows, columns=["v", "k", "j.1"]), how, ["k", "j.1"]
    )
    assert actual.columns == list(expected.columns) == ["k", "j.1", "v_x", "v_y"]
    assert sorted(actual.toPandas().fillna("-").values.tolist()) == sorted(
        expected.fillna("-").values.tolist()
    )


def test_merge_can_disable_null_safe_key_matching():
    left_df = table("k int, a int", (None, 1))
    right_df = table("k int, b int", (None, 2))
    assert collect_sorted(merge(left_df, right_df, "k", "outer")) == [(None, 1, 2)]
    assert collect_sorted(
        merge(left_df, right_df, "k", "outer", match_nulls=False)
    ) == [(None, None, 2), (None, 1, None)]


def test_salted_merge_matches_int_and_long_keys(any_skew):
    left_df = table("k int, a int", *[(1, n) for n in range(20)])
    right_df = table(
        "k long, b string, c string", (1, "one", "-"), (2**40, "huge", "-")
    )
    merged_df = merge(left_df, right_df, "k", "inner", columns="b", salt_hot_keys=True)
    assert collect_sorted(merged_df) == [(1, n, "one") for n in range(20)]


def test_merge_supports_self_join():
    df = table("k int, v int", (1, 10), (1, 20))
    assert collect_sorted(merge(df, df, "k", "outer")) == [
        (1, 10, 10),
        (1, 10, 20),
        (1, 20, 10),
        (1, 20, 20),
    ]


def test_merge_rejects_invalid_arguments():
    df = table("k int", (1,))
    with pytest.raises(ValueError, match="join kind"):
        merge(df, df, "k", "cross")
    with pytest.raises(ValueError, match="at least one key"):
        merge(df, df, [])
    with pytest.raises(KeyError, match="other"):
        merge(df, df, "other")


def brute_force_nearest(time, candidates, direction):
    eligible = [
        (ts, value)
        for ts, value in candidates
        if time
        and ts
        and {"backward": ts <= time, "forward": ts >= time, "nearest": True}[direction]
    ]
    return min(
        eligible,
        key=lambda row: (abs(row[0] - time), row[0], row[1] is None, row[1] or ""),
        default=None,
    )


@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize("n_right", [0, 9, 300])
def test_match_in_time_agrees_with_brute_force(any_skew, keyed, n_right):
    rng = random.Random(n_right)

    def sample_key_and_time():
        time = rng.choice(
            [None, day(20), day(20), *[day(rng.randrange(60)) for _ in range(4)]]
        )
        return rng.choice([1, 1, 1, 2, None, rng.randrange(3, 200)]), time

    left_rows = [(row_id, *sample_key_and_time()) for row_id in range(300)]
    right_rows = [
        (
            *sample_key_and_time(),
            rng.choice("pq"),
            rng.choice([None, "", "a", "B", "é"]),
        )
        for _ in range(n_right)
    ]
    specs = {
        f"{direction}_{kind}": MatchSpec(direction, kind)
        for direction in DIRECTIONS
        for kind in ("p", "q", None)
    }
    result = match_in_time(
        table("id int, k int, t timestamp_ntz", *left_rows),
        table("k long, t timestamp_ntz, kind string, v string", *right_rows).drop(
            *([] if keyed else ["k"])
        ),
        "t",
        "t",
        specs,
        on="k" if keyed else None,
        series="kind",
    ).collect()

    assert sorted(row.id for row in result) == list(range(300))
    for row in result:
        for name, spec in specs.items():
            candidates = [
                (t, v)
                for k, t, kind, v in right_rows
                if (k == row.k or not keyed) and spec.series in (None, kind)
            ]
            assert row[name] == brute_force_nearest(
                row.t, candidates, spec.direction
            ), (row, name)


@pytest.mark.parametrize(
    ("direction", "expected"), [("nearest", "a"), ("backward", "a"), ("forward", "b")]
)
def test_asof_join_breaks_distance_ties_backward(direction, expected):
    left_df = table("k int, t string", (1, "2150-01-10"))
    right_df = table(
        "k int, at string, v string", (1, "2150-01-08", "a"), (1, "2150-01-12", "b")
    )
    assert asof_join(left_df, right_df, "t", "at", "k", direction).first().v == expected


def test_asof_join_does_not_forward_fill_null_values():
    left_df = table("k int, t timestamp_ntz, v int", (1, day(5), 7), (1, day(5), 7))
    right_df = table("k int, t timestamp_ntz, v int", (1, day(1), 3), (1, day(4), None))
    joined_df = asof_join(left_df, right_df, "t", "t", "k")
    assert joined_df.columns == ["k", "t_x", "v_x", "t_y", "v_y"]
    assert collect_sorted(joined_df) == [(1, day(5), 7, day(4), None)] * 2


def test_explicit_tie_break_allows_non_orderable_columns(any_skew):
    left_df = table("k int, t timestamp_ntz", (1, day(5)))
    right_df = table(
        "k int, at timestamp_ntz, v string, line int",
        (1, day(4), "a", 2),
        (1, day(4), "z", 1),
    )
    joined_df = asof_join(
        left_df,
        right_df.withColumn("m", create_map("v", "line")),
        "t",
        "at",
        "k",
        tie_break="line",
    )
    assert joined_df.first().m == {"z": 1}


def test_asof_join_distances_ignore_daylight_saving():
    left_df = table("k int, t timestamp_ntz", (1, datetime(2021, 3, 28, 3, 10)))
    right_df = table(
        "k int, at timestamp_ntz",
        (1, datetime(2021, 3, 28, 1, 50)),
        (1, datetime(2021, 3, 28, 4, 0)),
    )
    assert asof_join(left_df, right_df, "t", "at", "k").first().at.hour == 4


def test_asof_join_rejects_unknown_direction_and_unparseable_timestamps():
    df = table("k int, t string", (1, "soon"))
    with pytest.raises(ValueError, match="direction"):
        asof_join(df, df, "t", "t", "k", "sideways")
    with pytest.raises(Exception, match="Cannot cast column 't'"):
        asof_join(df, df, "t", "t", "k").collect()

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from cohortspark.functions.names import deduplicate_names
from cohortspark.functions.times import (
    hours_between,
    whole_hours_between,
    whole_seconds_between,
)
from cohortspark.operators import features
from cohortspark.operators.encoding import CategoryIndex, Encoder, auto_encode, one_hot
from cohortspark.operators.scaling import Scaler, standardize
from cohortspark.sources.parquet import write_parquet
from tests.support import collect_sorted, table


def column(df, key=0):
    return [row[key] for row in df.collect()]


def test_to_numeric_parses_only_decimal_strings(any_mode):
    valid = {
        " 10 ": 10.0,
        "\t-2\r\n": -2.0,
        "\x0b3\x0c": 3.0,
        ".5": 0.5,
        "5.": 5.0,
        "+1E3": 1000.0,
    }
    invalid = [
        None,
        "",
        ".",
        "1-2",
        "1,000",
        "1d",
        "2f",
        "nan",
        "inf",
        "Infinity",
        "0x1p3",
        "1e999",
        "２６",
        "1 2",
    ]
    invalid += ["9" * 20_000 + "x", "1 "]
    parsed_df = features.to_numeric(table("x string", *zip([*valid, *invalid])), "x")
    assert column(parsed_df) == [*valid.values()] + [None] * len(invalid)


def test_to_numeric_leaves_numeric_columns_unchanged():
    assert (
        features.to_numeric(table("x long", (2**62 + 1,)), "x").first().x == 2**62 + 1
    )


def test_cast_columns_preserves_values_and_nulls(any_mode):
    df = table(
        "id long, `a b.c` string, n double, d date, i string",
        (2**62 + 1, " 1.5", 3.0, date(2021, 3, 28), "7.0"),
        (None, None, math.nan, None, None),
    )
    types = {
        "id": "str",
        "a b.c": "float",
        "n": "int",
        "d": "datetime64[ns]",
        "i": "int32",
    }
    cast_df = features.cast_columns(df, types)
    assert [dtype for _, dtype in cast_df.dtypes] == [
        "string",
        "double",
        "bigint",
        "timestamp_ntz",
        "int",
    ]
    assert collect_sorted(cast_df) == [
        (None,) * 5,
        (str(2**62 + 1), 1.5, 3, datetime(2021, 3, 28), 7),
    ]


@pytest.mark.parametrize(
    ("source", "value", "target"),
    [
        ("string", "abc", "float"),
        ("string", "1d", "float"),
        ("string", "1.5", "int"),
        ("double", 1.5, "int"),
        ("long", 2**40, "int32"),
        ("long", 2**60 + 1, "float"),
        ("string", "2150-02-30", "datetime"),
    ],
)
def test_lossy_cast_raises_with_column_name(any_mode, source, value, target):
    with pytest.raises(Exception, match="Cannot cast column 'dose'"):
        features.cast_columns(
            table(f"dose {source}", (value,)), {"dose": target}
        ).collect()


def test_cast_columns_fails_fast_on_missing_column():
    with pytest.raises(KeyError, match="weight"):
        features.cast_columns(table("dose string"), {"weight": "float"})


def test_cast_columns_uses_custom_timestamp_format():
    cast_df = features.cast_columns(
        table("t string", ("28/03/2021 02:30",)), {"t": "datetime"}, "dd/MM/yyyy HH:mm"
    )
    assert cast_df.first().t == datetime(2021, 3, 28, 2, 30)
    with pytest.raises(Exception, match="Cannot cast column 't'"):
        features.cast_columns(
            table("t string", ("2021-03-28",)), {"t": "datetime"}, "dd/MM/yyyy"
        ).collect()


def test_date_to_numeric_uses_custom_format():
    days_df = features.date_to_numeric(
        table("t string", ("02.01.1970 06:00",)), "t", "dd.MM.yyyy HH:mm"
    )
    assert days_df.first().t == 719164.25


def test_date_to_numeric_returns_fractional_ordinals():
    values = [
        "2180-05-06 18:00:00",
        "0001-01-01",
        "1970-01-01",
        "2021-03-28 02:24:00",
        "9999-12-31 12:00:00",
        None,
    ]
    expected = [
        795990.75,
        1,
        719163,
        date(2021, 3, 28).toordinal() + 0.1,
        date.max.toordinal() + 0.5,
        None,
    ]
    assert column(
        features.date_to_numeric(table("t string", *zip(values)), "t")
    ) == pytest.approx(expected, abs=1e-9)


def test_durations_are_truncated_toward_zero(any_mode):
    start = datetime(2021, 3, 28, 1)
    ends = [start + timedelta(hours=hours) for hours in (2.5, 2.49, -1.2001)]
    intervals_df = table(
        "a timestamp_ntz, b timestamp_ntz", *[(start, end) for end in ends]
    )
    assert column(features.engineer_feature(intervals_df, "b", "a", "subtract"), 2) == [
        end - start for end in ends
    ]
    duration_funcs = (whole_hours_between, hours_between, whole_seconds_between)
    durations_df = intervals_df.select(
        *[func(col("a"), col("b")) for func in duration_funcs]
    )
    assert column(durations_df) == [3, 2, 0]
    assert column(durations_df, 1) == pytest.approx([2.5, 2.49, -1.2001])
    assert column(durations_df, 2) == [9000, 8964, -4320]


def test_engineered_features(any_mode):
    df = table(
        "a int, `b.x` int, c double, d double",
        (2**31 - 1, 2, math.inf, math.inf),
        (None, 1, math.nan, 1.0),
    )
    assert column(
        features.engineer_feature(df, "a", "b.x", "multiply"), "a_multiply_b.x"
    ) == [2**32 - 2, None]
    assert column(
        features.engineer_feature(df, "c", "d", "subtract"), "c_subtract_d"
    ) == [None, None]
    with pytest.raises(ValueError, match="divide"):
        features.engineer_feature(df, "c", "d", "divide")


def test_expand_feature_pads_to_widest_row(any_mode):
    df = table(
        "`Blood Pressure` string, id int",
        ("120/80", 1),
        ("132/", 2),
        ("", 3),
        (None, 4),
        ("1/2/3", 5),
    )
    expanded_df = features.expand_feature(df, "Blood Pressure", "/")
    assert expanded_df.columns == [
        "id",
        "Blood Pressure_0",
        "Blood Pressure_1",
        "Blood Pressure_2",
    ]
    assert collect_sorted(expanded_df) == [
        (1, "120", "80", None),
        (2, "132", "", None),
        (3, "", None, None),
        (4, None, None, None),
        (5, "1", "2", "3"),
    ]


@pytest.mark.parametrize(
    ("value", "separator"), [("a.b", "."), ("a|b", "|"), ("a ;  b", r"\s*;\s*")]
)
def test_expand_feature_treats_only_multichar_separators_as_regex(value, separator):
    assert collect_sorted(
        features.expand_feature(table("x string", (value,)), "x", separator)
    ) == [("a", "b")]


def test_expand_feature_returns_one_column_for_empty_input():
    assert features.expand_feature(table("x string"), "x", "/").columns == ["x_0"]


def test_one_hot_column_names_and_order_survive_parquet_round_trip(tmp_path):
    values = ["Urgent", "URGENT", "EW EMER.", "URGENT ", None, "nan", "é`'${x}\\"]
    saved_df = write_parquet(
        one_hot(table("t string, id int", *zip(values, range(7))), "t"),
        str(tmp_path / "wide"),
    )
    assert saved_df.columns == [
        "id",
        "t_EW EMER.",
        "t_URGENT",
        "t_URGENT ",
        "t_Urgent__2",
        "t_é`'${x}\\",
        "t_nan",
    ]
    assert [row[1:].index(1.0) for row in collect_sorted(saved_df)] == [
        3,
        1,
        0,
        2,
        5,
        5,
        4,
    ]
    assert {sum(row[1:]) for row in collect_sorted(saved_df)} == {1.0}
    assert list(
        Scaler.fit(saved_df, saved_df.columns[1:]).means.values()
    ) == pytest.approx([1 / 7] * 5 + [2 / 7])


def test_numeric_categories_are_ordered_by_value():
    assert one_hot(table("n int", (10,), (9,), (-1,)), "n").columns == [
        "n_-1",
        "n_9",
        "n_10",
    ]


def test_fitted_encoder_distinguishes_nan_string_from_null_and_ignores_unseen_values():
    encoder = Encoder.fit(table("t string", ("nan",), (None,), ("a",)), "t")
    test_df = table("t string", ("new",), (None,), ("nan",))
    assert [tuple(row) for row in encoder.transform(test_df).collect()] == [
        (0, 0, 0),
        (0, 0, 1),
        (0, 1, 0),
    ]
    assert Encoder.from_table(encoder.to_table(test_df.sparkSession)) == encoder
    index = CategoryIndex.fit(table("t string", ("nan",), (None,), ("a",)), "t")
    assert collect_sorted(index.transform(test_df, "place")) == [
        (None, 2),
        ("nan", 1),
        ("new", None),
    ]


def test_single_non_numeric_value_makes_column_categorical():
    encoded = auto_encode(
        table(
            "a string, b string, c int",
            (" 1e1", "2", 1),
            ("-.5", "x", 2),
            (None, "2", 3),
        )
    )
    assert encoded.table.columns == ["a", "b_2", "b_x", "c"]
    assert [feature.kind for feature in encoded.features.values()] == [
        "numeric",
        "indicator",
        "indicator",
        "numeric",
    ]
    assert collect_sorted(encoded.table) == [
        (None, 1, 0, 3),
        (-0.5, 0, 1, 2),
        (10, 1, 0, 1),
    ]


def test_standardize_skips_missing_values_and_zeroes_constants(any_mode):
    values = [1.0, 2.0, 3.0, None, math.nan, math.inf]
    df = table(
        "`x.y` double, same double, none double",
        *[(value, 0.1, None) for value in values],
    )
    scaled_df = standardize(df, df.columns)
    assert column(scaled_df) == pytest.approx(
        [-1.224745, 0, 1.224745, None, None, None]
    )
    assert column(scaled_df, 1) == [0.0] * 6
    assert column(scaled_df, 2) == [None] * 6


def test_fitted_scaler_transforms_new_data():
    scaler = Scaler.fit(table("x int, same int", (0, 5), (4, 5)), ["x", "same"])
    assert collect_sorted(scaler.transform(table("x int, same int", (10, 8)))) == [
        (4.0, 3.0)
    ]


def test_deduplicate_names_avoids_suffix_collisions():
    assert deduplicate_names(["a", "A", "a__2"], taken=["A"]) == [
        "a__2",
        "A__3",
        "a__2__2",
    ]

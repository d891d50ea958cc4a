import datetime

import pytest
from pyspark.sql import functions as F

from playlake.functions import clock, text
from playlake.functions.events import fingerprint
from tests.builders import events, make_df, make_play


def values(spark, inputs, data_type, expression):
    return [
        row[0]
        for row in make_df(spark, [(value,) for value in inputs], f"x {data_type}")
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    "ms, reading, units",
    [
        (1541106106796, "2018-11-01 21:01:46", (21, 1, 44, 11, 2018, 5)),
        (1543109954796, "2018-11-25 01:39:14", (1, 25, 47, 11, 2018, 1)),
        (1546214400000, "2018-12-31 00:00:00", (0, 31, 1, 12, 2018, 2)),
        (1672531200999, "2023-01-01 00:00:00", (0, 1, 52, 1, 2023, 1)),
        (1709251199999, "2024-02-29 23:59:59", (23, 29, 9, 2, 2024, 5)),
        (1615689000000, "2021-03-14 02:30:00", (2, 14, 10, 3, 2021, 1)),
        (-1, "1969-12-31 23:59:59", (23, 31, 1, 12, 1969, 4)),
        (None, None, (None,) * 6),
    ],
)
def test_truncates_to_second_and_extracts_utc_calendar_columns(
    spark, ms, reading, units
):
    timestamp_col = clock.truncate_to_second("x")
    [actual] = values(
        spark,
        [ms],
        "long",
        F.struct(
            clock.format_timestamp(timestamp_col),
            *clock.calendar_columns(timestamp_col).values(),
        ),
    )
    assert tuple(actual) == (reading, *units)


def test_dst_fall_back_maps_two_instants_to_same_local_time(spark):
    local_time_col = clock.format_timestamp(
        clock.to_local_time(clock.truncate_to_second("x"), "America/Los_Angeles")
    )
    assert (
        values(spark, [1541320200000, 1541323800000], "long", local_time_col)
        == ["2018-11-04 01:30:00"] * 2
    )


def test_weeks_start_on_monday(spark):
    end_of_sunday_ms = 1604275199999
    week_starts = values(
        spark,
        [0, end_of_sunday_ms, end_of_sunday_ms + 1],
        "long",
        clock.week_start("x"),
    )
    assert week_starts == [
        datetime.date(1969, 12, 29),
        datetime.date(2020, 10, 26),
        datetime.date(2020, 11, 2),
    ]


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    timestamps = values(
        spark,
        ["2021-03-14 02:30:00", "soon", None],
        "string",
        clock.parse_timestamp("x"),
    )
    assert timestamps == [datetime.datetime(2021, 3, 14, 2, 30), None, None]


def test_normalize_text_preserves_accents_and_punctuation(spark):
    actual = values(
        spark,
        ["  ZOË   Go! ", "a\tb", "", None],
        "string",
        text.normalize_text(F.col("x")),
    )
    assert actual == ["zoë go!", "a\tb", "", None]


def test_split_performers_trims_and_deduplicates(spark):
    actual = values(
        spark,
        ["Ana; Bo ;;Ana", " ; ", "Ana & Bo"],
        "string",
        text.split_performers(F.col("x")),
    )
    assert actual == [["Ana", "Bo"], [], ["Ana & Bo"]]


def test_platform_extracts_first_item_in_first_parentheses(spark):
    user_agents = [
        '"Web ( Desk 1 ; x) (y)"',
        "App (Phone)",
        "App () (Phone)",
        "App (open",
        "plain",
        None,
    ]
    assert values(spark, user_agents, "string", text.platform(F.col("x"))) == [
        "Desk 1",
        "Phone",
        *["unknown"] * 4,
    ]


def test_fingerprint_differs_only_when_logged_fields_differ(spark):
    duplicate_plays = [
        make_play(length=0.0),
        make_play(length=-0.0),
        make_play(length=0.0, file_day=datetime.date(2021, 1, 1)),
    ]
    distinct_plays = [
        make_play(artist=None, song="x"),
        make_play(artist="x", song=None),
        make_play(artist="", song="x"),
        make_play(status=200),
    ]
    assert events(spark, duplicate_plays).select(fingerprint()).distinct().count() == 1
    assert events(spark, distinct_plays).select(
        fingerprint()
    ).distinct().count() == len(distinct_plays)

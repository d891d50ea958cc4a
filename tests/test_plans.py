"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import contextlib
import io
import re

import pytest

from playlake.analytics import queries as analytics
from playlake.quality import queries as quality
from playlake.sources import json_files, landing
from playlake.star import facts
from playlake.star import queries as star
from tests.builders import to_json_lines, make_play, write_files


def plan(df, settings) -> str:
    with settings(
        {"spark.sql.maxMetadataStringLength": "5000"}
    ), contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def find_file_scans(plan_text: str, table: str) -> list[str]:
    return [
        line for line in plan_text.splitlines() if "FileScan" in line and table in line
    ]


def parse_read_columns(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):\w+", scan.partition("ReadSchema: ")[2]))


@pytest.mark.parametrize(
    "query, columns",
    [
        (star.star_time, {"page", "ts"}),
        (
            star.star_users,
            {
                "page",
                "ts",
                "itemInSession",
                "userId",
                "firstName",
                "lastName",
                "gender",
                "level",
            },
        ),
        (analytics.weekly_song_chart, {"page", "ts", "artist", "song"}),
        (analytics.active_listeners, {"page", "ts", "userId"}),
    ],
)
def test_log_is_scanned_once_with_predicate_pushdown_and_column_pruning(
    spark, delivered, settings, query, columns
):
    [scan] = find_file_scans(
        plan(query(spark, delivered("sf0.001")), settings), "activity_log"
    )
    assert "EqualTo(page,NextSong)" in scan
    assert parse_read_columns(scan) == columns


@pytest.mark.parametrize(
    "query",
    [
        star.star_songplays,
        star.songplays_wide_table,
        quality.lake_key_audit,
        analytics.top_songs_by_location,
        analytics.peak_concurrent_plays,
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(
    spark, delivered, settings, no_broadcast, query
):
    plan_text = plan(query(spark, delivered("sf0.001")), settings)
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|BroadcastNestedLoopJoin", plan_text
    )


@pytest.mark.parametrize("query", [analytics.listener_profiles, quality.lake_key_audit])
def test_log_is_not_rescanned_after_aggregation(spark, delivered, settings, query):
    assert not find_file_scans(
        plan(query(spark, delivered("sf0.001")), settings), "activity_log"
    )


def test_dimension_is_partially_deduplicated_before_shuffle(spark, delivered, settings):
    pre_shuffle_plan = plan(
        star.star_users(spark, delivered("sf0.001")), settings
    ).partition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_small_catalog_is_broadcast_without_shuffling_plays(spark, delivered, settings):
    plan_text = plan(
        facts.songplays(*landing.load_plays_and_catalog(spark, delivered("sf0.001"))),
        settings,
    )
    assert (
        "BroadcastHashJoin" in plan_text
        and "Exchange" not in plan_text.partition("activity_log")[0]
    )


def test_catalog_over_threshold_is_not_broadcast(spark, delivered, settings):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan_text = plan(
            facts.songplays(
                *landing.load_plays_and_catalog(spark, delivered("sf0.01"))
            ),
            settings,
        )
    assert re.search(r"SortMergeJoin \[artist#\d+, song#\d+, _salt", plan_text)


def test_json_is_parsed_once_per_line(spark, settings, tmp_path):
    lines_df = json_files.read_lines(
        spark, write_files(tmp_path, {"events.json": to_json_lines([make_play()])})
    )
    assert (
        plan(
            json_files.parse_plays(lines_df, ["ts", "song"]).where("ts > 0"), settings
        ).count("from_json")
        == 1
    )

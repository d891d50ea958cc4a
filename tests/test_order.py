"""Tests that queries with a guaranteed sort order stay sorted across multiple partitions."""

import pytest

from playlake.functions.events import SESSION_KEYS
from playlake.recipes import rows
from playlake.star import queries as star


@pytest.mark.parametrize(
    "query, keys",
    [
        (star.songs_distinct, ["song_id"]),
        (star.artists_distinct, ["artist_id"]),
        (star.users_distinct, ["userId"]),
        (star.time_distinct, ["start_time"]),
        (star.songplays_artist_title, SESSION_KEYS),
        (rows.songs_in_id_order, ["song_id"]),
        (rows.songplays_in_session_order, SESSION_KEYS),
    ],
)
def test_rows_are_sorted_ascending_with_nulls_first(
    spark, awkward_dir, settings, query, keys
):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sort_keys = [
            [(row[key] is not None, row[key]) for key in keys]
            for row in query(spark, awkward_dir).collect()
        ]
    assert len({str(key) for key in sort_keys}) > 3 and sort_keys == sorted(sort_keys)

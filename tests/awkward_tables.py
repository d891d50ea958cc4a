"""Synthetic source tables covering the edge cases that the schemas allow.

The data is heavily skewed towards one user, one session, one song and one set of duplicates. Every field can be null,
timestamps tie and fall on hour, week, year and DST boundaries, and some JSON is deliberately malformed.
"""

import datetime
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from playlake import schemas
from tests.builders import DAY, HOUR, MINUTE, MONDAY_MS, make_arrow_table

ARTISTS = [
    "Ana",
    "ana",
    "Ana; Bo",
    "Bo;Ana;",
    " Cy ; Bo ; Ana",
    ";",
    "Zoë",
    "Zoë",
    "Жанна",
    "🎵",
    "Ａ",
    "",
]
TITLES = [
    "Rain",
    "rain",
    " Rain  Song",
    "Rain Song",
    "Rains",
    "a",
    "",
    'Say "No"/Yes',
    "雨",
    "12:30",
    "Sun",
    "Moon",
]
SONG_IDS = [f"S{number}" for number in range(30)] + ["s1", " S1", ""]
ARTIST_IDS = ["A1", "A2", "A3", "007", "a=b/c%20 d", "A:*?", "Å", ""]
FREE_USERS = ["20", "21", "22"]
ANCHOR_TIMESTAMPS_MS = [
    0,
    MONDAY_MS,
    MONDAY_MS + 7 * DAY,
    MONDAY_MS + 28 * DAY,
    MONDAY_MS + 29 * DAY,
    MONDAY_MS + 30 * DAY + 5 * HOUR,
    1_604_221_200_000,  # DST ends in Los Angeles
    1_609_459_200_000,  # New Year's Day, in ISO week 53
    1_615_687_200_000,  # 02:00 on the day DST skips that hour in New York
    253_402_200_000_000,  # near the end of year 9999
]
OFFSETS_MS = [
    -HOUR - 1,
    -HOUR,
    -30 * MINUTE,
    -1,
    0,
    0,
    1,
    999,
    1000,
    30 * MINUTE,
    30 * MINUTE + 1,
    HOUR,
    HOUR + 1,
    6 * HOUR,
]
MALFORMED_JSON = [
    "",
    "  ",
    "{",
    '{"page": "NextSong", "ts": 5',
    "collector restarted",
    "[]",
    "7",
    "null",
    '{"a": 1}{"a": 2}',
]


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {
        field: None if rng.random() < 0.04 else value for field, value in row.items()
    }


def _random_file_day(rng: random.Random) -> datetime.date:
    return datetime.date(2020, 11, 1) + datetime.timedelta(
        days=rng.choice([0, 1, 2, 3, 4, 9, 30, 31, 33, 70])
    )


def _random_song(rng: random.Random) -> dict:
    record = {
        "song_id": rng.choice(SONG_IDS),
        "title": rng.choice(TITLES),
        "artist_id": rng.choice(ARTIST_IDS),
        "artist_name": rng.choice(ARTISTS),
        "artist_location": rng.choice(["", "North", "South"]),
        "artist_latitude": rng.choice([None, -90.0, -0.5, 0.0, 44.9, 90.0, 999.0]),
        "artist_longitude": rng.choice([None, -180.0, -5.0, 12.5, 180.5]),
        "duration": rng.choice([0.0, -1.0, 180.5, 240.0]),
        "year": rng.choice([0, -5, 1999, 2000]),
        "num_songs": 1,
    }
    return _inject_nulls(rng, record)


def _random_event(rng: random.Random) -> dict:
    is_hot_song = rng.random() < 0.33
    is_hot_user = rng.random() < 0.33
    offset_ms = (
        rng.choice(OFFSETS_MS)
        if rng.random() < 0.5
        else rng.randrange(-3 * HOUR, 3 * HOUR)
    )
    event = {
        "artist": "Ana" if is_hot_song else rng.choice(ARTISTS),
        "auth": "Logged In",
        "firstName": rng.choice(["Kim", "Lee"]),
        "gender": rng.choice(["F", "M"]),
        "itemInSession": rng.choice([rng.randrange(-1, 6), rng.randrange(70)]),
        "lastName": rng.choice(["Oak", ""]),
        "length": rng.choice([0.0, 0.002, 2.0, 180.5, 3600.0, 86400.0, 86400.5]),
        "level": rng.choice(["free", "free", "paid", "paid", "Paid"]),
        "location": rng.choice(["", "North", "South", "East, XY"]),
        "method": "PUT",
        "page": rng.choice(
            ["NextSong"] * 12 + ["Upgrade", "Upgrade", "Home", "nextsong", "NextSong "]
        ),
        "registration": float(
            max(0, rng.choice(ANCHOR_TIMESTAMPS_MS[1:6]) + rng.choice(OFFSETS_MS))
        ),
        "sessionId": 1 if is_hot_user else rng.randrange(-1, 8),
        "song": "Rain" if is_hot_song else rng.choice(TITLES),
        "status": rng.choice([200, 0]),
        "ts": max(0, rng.choice(ANCHOR_TIMESTAMPS_MS) + offset_ms),
        "userAgent": rng.choice(
            [
                '"Web (Desk 1; x)"',
                "App ( Phone )",
                "App ()",
                "App (open",
                "a) (b(c)",
                "",
                "plain",
            ]
        ),
        "userId": (
            "7"
            if is_hot_user
            else rng.choice(["", "07", "9", "10", " ", *map(str, range(11, 25))])
        ),
    }
    if event["userId"] in FREE_USERS:
        event["level"] = "free"
    return _inject_nulls(rng, event)


def _to_noisy_json(rng: random.Random, row: dict, numeric_field: str) -> str:
    if rng.random() < 0.08:
        return rng.choice(MALFORMED_JSON)
    fields = [
        (field, value)
        for field, value in row.items()
        if value is not None or rng.random() < 0.5
    ]
    rng.shuffle(fields)
    schema_drift_fields = [
        {numeric_field: "n/a"},
        {numeric_field: "NaN"},
        {"tags": ["x"]},
        {"Page": {"a": 1}},
        {"rate": 1},
        {"rate": 2.0},
    ]
    return json.dumps(
        dict(fields) | (rng.choice(schema_drift_fields) if rng.random() < 0.2 else {}),
        ensure_ascii=rng.random() < 0.5,
    )


def write_edge_case_tables(
    output_dir: Path, n_events: int = 2500, n_songs: int = 90, seed: int = 0
) -> None:
    rng = random.Random(seed)
    songs = [_random_song(rng) for _ in range(n_songs)]
    events = [_random_event(rng) for _ in range(n_events)]
    if songs and events:
        songs += [
            songs[0] | {"artist_name": "Ana", "title": "Rain", "song_id": "S1"}
        ] * 3
        events += [
            events[0] | {"page": "NextSong", "artist": "Ana", "song": "Rain"}
        ] * (n_events // 2) + events[:100]
    log_dirs = [
        "log-data",
        "log-data/2020/11",
        "log-data/2020/11/resent",
        "log-data/2020/a b+c",
    ]
    log_extensions = [".json", ".json", ".txt"]
    song_dirs = [
        "song-data/A/A/A",
        "song-data/A/A/A/old",
        "song-data/A/A/B",
        "song-data/a/A/A",
    ]
    tables = {
        "activity_log": (
            schemas.DELIVERED_EVENT_SCHEMA,
            [event | {"file_day": _random_file_day(rng)} for event in events],
        ),
        "song_catalog": (schemas.SONG_SCHEMA, songs),
        "catalog_updates": (
            schemas.DELIVERED_SONG_SCHEMA,
            [
                song | {"file_day": _random_file_day(rng)}
                for song in songs[:20] + [_random_song(rng) for _ in range(n_songs)]
            ],
        ),
        "log_lines": (
            schemas.LOG_LINE_SCHEMA,
            [
                {
                    "path": f"{rng.choice(log_dirs)}/{_random_file_day(rng)}-events{rng.choice(log_extensions)}",
                    "line_no": i + 1,
                    "line": _to_noisy_json(rng, event, rng.choice(["ts", "length"])),
                }
                for i, event in enumerate(events[: n_events // 3] + events[:20])
            ],
        ),
        "song_files": (
            schemas.SONG_FILE_SCHEMA,
            [
                {
                    "path": f"{rng.choice(song_dirs)}/TR{i}{rng.choice(['.json', '.json', '.json.bak'])}",
                    "body": _to_noisy_json(rng, song, rng.choice(["year", "duration"])),
                }
                for i, song in enumerate(songs)
            ],
        ),
    }
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(rows, schema),
            output_dir / f"{name}.parquet",
            row_group_size=500,
        )

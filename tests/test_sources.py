"""Tests for JSON reading, archive restoration and scratch storage. The malformed JSON is intentional test data."""

import contextlib
import json
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pytest
from pyspark import cloudpickle
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from playlake.plans import ingest
from playlake.schemas import EVENT_SCHEMA
from playlake.sources import archive, json_files, scratch, small_files
from playlake.sources.storage import Storage, make_arrow_fs_factory
from tests.builders import bag, make_df, to_json_lines, make_play, record, write_files


def parse_event_lines(spark, lines):
    return json_files.parse(
        make_df(spark, [(line,) for line in lines], "text string"), EVENT_SCHEMA
    ).collect()


def test_truncated_lines_are_not_partially_parsed(spark):
    line = json.dumps(
        {
            "page": "NextSong",
            "ts": "n/a",
            "extra": [1, {"a": "}"}],
            "length": 2.5,
            "song": "Rain",
        }
    )
    *truncated_rows, full_row = parse_event_lines(
        spark, [line[:end] for end in range(len(line) + 1)]
    )
    assert not any(
        row.parsed or any(row[field] is not None for field in EVENT_SCHEMA.names)
        for row in truncated_rows
    )
    assert (
        full_row.parsed,
        full_row.page,
        full_row.ts,
        full_row.length,
        full_row.song,
    ) == (True, "NextSong", None, 2.5, "Rain")


def test_line_must_be_exactly_one_json_object(spark):
    invalid_lines = [
        '{"ts": 1}{"ts": 2}',
        '{"ts": 1},{"ts": 2}',
        '{"ts": 1}]',
        '{"ts": 1} x',
        '[{"ts": 1}]',
        "{'ts': 1}",
        "null",
        "5",
    ]
    assert [
        row.parsed for row in parse_event_lines(spark, [*invalid_lines, " {} "])
    ] == [False] * len(invalid_lines) + [True]


def test_fields_are_parsed_independently_and_case_sensitively(spark):
    [row] = parse_event_lines(
        spark,
        [
            r'{"length": "NaN", "status": "200", "registration": 7, "Song": "x", "artist": "Zoë\/", "userId": ""}'
        ],
    )
    assert (
        row.length,
        row.status,
        row.registration,
        row.song,
        row.artist,
        row.userId,
    ) == (None, None, 7.0, None, "Zoë/", "")


def test_parse_plays_filters_only_on_decoded_page_field(spark):
    lines = [
        '{"page": "NextSong", "ts": 1}',
        r'{"page": "Next\u0053ong", "ts": 2}',
        '{"song": "NextSong", "ts": 3}',
    ]
    plays_df = json_files.parse_plays(
        make_df(spark, [(line,) for line in lines], "text string"), ["ts"]
    )
    assert bag(plays_df) == Counter([(1,), (2,)])


@pytest.fixture
def song_tree(tmp_path):
    paths = [
        "A/A/1.json",
        "A/A/2.json.bak",
        "A/A/old/3.json",
        "A/A/dir.json/4.json",
        "A/B/5.json",
        "A/6.json",
        "b c+%/A/7.json",
    ]
    return (
        write_files(
            tmp_path / "odd root+",
            {path: to_json_lines([record(song_id=path)]) for path in paths},
        ),
        paths,
    )


def test_files_are_read_recursively_with_relative_paths(spark, song_tree):
    root, paths = song_tree
    assert bag(json_files.read_songs(spark, root), "song_id") == Counter(
        (path,) for path in paths
    )
    assert bag(json_files.read_lines(spark, f"file://{root}/"), "path") == Counter(
        (path,) for path in paths
    )


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("A/A/*.json", ["A/A/1.json"]),
        ("*/*/*.json", ["A/A/1.json", "A/B/5.json", "b c+%/A/7.json"]),
        ("A/A/*.txt", []),
        ("a/A/*.json", []),
    ],
)
def test_glob_wildcard_does_not_match_path_separators(
    spark, song_tree, pattern, expected
):
    assert (
        sorted(
            row.path
            for row in ingest.scan_songs(spark, song_tree[0], pattern).collect()
        )
        == expected
    )


def test_files_not_matching_glob_are_never_opened(spark, tmp_path):
    # Opening the second file would fail because it is not valid gzip.
    root = write_files(
        tmp_path, {"A/1.json": to_json_lines([record()]), "A/2.json.gz": "not gzip"}
    )
    assert ingest.scan_songs(spark, root, "A/*.json").count() == 1


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        json_files.read_songs(spark, str(tmp_path / "typo"))


def test_schema_is_inferred_from_field_values(spark, tmp_path):
    root = write_files(
        tmp_path, {"deep/er/1.json": '{"a": 5, "b": 5.0, "c": "5", "d": null}\n{"a":\n'}
    )
    dtypes = dict(json_files.read_inferred(spark, root).dtypes)
    assert dtypes == {
        "_corrupt_record": "string",
        "a": "bigint",
        "b": "double",
        "c": "string",
        "d": "string",
    }


def test_log_lines_are_routed_to_events_or_bad_lines(spark, tmp_path):
    log_dir = write_files(
        tmp_path / "in",
        {
            "a/1.json": to_json_lines([make_play()] * 2) + " \n{\n",
            "2.json": "restarted\n",
        },
    )
    lake = ingest.ingest_logs(spark, log_dir, str(tmp_path / "out"))
    assert bag(lake.read("events"), "path", "song") == Counter(
        {("a/1.json", "Rain"): 2}
    )
    assert bag(lake.read("bad_lines")) == Counter(
        [("a/1.json", "{"), ("2.json", "restarted")]
    )


def test_invalid_song_files_are_quarantined_with_first_failed_check(spark, tmp_path):
    bodies = {
        "ok": json.dumps(record(year=0), indent=2),
        "blank": "",
        "unparsable": to_json_lines([record(), record()]),
        "no_song_id": json.dumps(record(song_id="", title=None)),
        "no_artist_id": json.dumps(record(artist_id=None)),
        "no_title": json.dumps(record(title="")),
        "no_artist_name": json.dumps(record(artist_name=None)),
    }
    lake = ingest.validate_songs(
        spark, write_files(tmp_path / "in", bodies), str(tmp_path / "out")
    )
    assert bag(lake.read("song_records"), "path", "year") == Counter([("ok", 0)])
    quarantined = Counter(
        (verdict, verdict, body) for verdict, body in bodies.items() if verdict != "ok"
    )
    assert bag(lake.read("bad_song_files"), "path", "verdict", "body") == quarantined


def test_large_log_file_is_restored_in_chunks_and_read_as_one_file(spark, tmp_path):
    lines = [
        ("logs/big.json", line_no, f"line {line_no}") for line_no in range(1, 8)
    ] + [("small.json.gz", 1, "é")]
    archive.restore_log_files(
        make_df(spark, lines[::-1], "path string, line_no long, line string"),
        str(tmp_path),
        3,
    )
    assert (tmp_path / "logs/big.json").read_text() == "line 1\nline 2\nline 3\n"
    assert len(list((tmp_path / "logs").iterdir())) == 3
    assert bag(json_files.read_lines(spark, str(tmp_path))) == Counter(
        (path, line) for path, _, line in lines
    )


EDGE_CASE_PATHS = [
    "_x.json",
    ".x.json",
    "_resent/x.json",
    "x.json",
    "x.json.cont-1",
    "@@1@@x.json",
    "A/.old/a:b *+%2E.json",
    "A//x.json.lz4",
    "A/x.json._COPYING_",
    "../out.json",
    "/root.json",
]


@pytest.fixture
def odd_archive(spark):
    rows = [(path, 1, json.dumps(record(song_id=path))) for path in EDGE_CASE_PATHS]
    return make_df(spark, rows, "path string, line_no long, line string").withColumn(
        "body", F.col("line")
    )


@pytest.mark.parametrize(
    "restore", [archive.restore_song_files, archive.restore_log_files]
)
def test_archived_paths_round_trip_without_path_traversal(
    spark, odd_archive, tmp_path, restore
):
    root = str(tmp_path / "in")
    restore(odd_archive, root)
    assert [path.name for path in tmp_path.iterdir()] == ["in"]
    for read in (json_files.read_lines, json_files.read_bodies):
        assert bag(read(spark, root), "path") == Counter(
            (path,) for path in EDGE_CASE_PATHS
        )
    assert sorted(
        row.path for row in ingest.scan_songs(spark, root, "*.json").collect()
    ) == sorted(["_x.json", ".x.json", "x.json", "@@1@@x.json"])
    assert bag(ingest.scan_songs(spark, root, "_resent/*.json"), "path") == Counter(
        [("_resent/x.json",)]
    )


def test_bundled_restore_compacts_files_without_losing_records(
    spark, odd_archive, tmp_path
):
    replicated_df = odd_archive.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20)))
    ).repartition(16)
    archive.restore_bundled(replicated_df, "body", str(tmp_path))
    assert bag(json_files.read_songs(spark, str(tmp_path)), "song_id") == Counter(
        {(path,): 20 for path in EDGE_CASE_PATHS}
    )
    assert sum(path.is_file() for path in tmp_path.rglob("*")) < 2 * len(
        EDGE_CASE_PATHS
    )


def test_non_archived_file_names_are_unchanged(spark, tmp_path):
    root = write_files(tmp_path, {"5.json.cont-1": "{}", "a%2E@@.json": "{}"})
    assert bag(json_files.read_lines(spark, root), "path") == Counter(
        [("5.json.cont-1",), ("a%2E@@.json",)]
    )


def test_small_files_are_listed_recursively_on_executors(spark, song_tree, tmp_path):
    root, paths = song_tree
    write_files(Path(root), {"empty/x/y.json": "", "_SUCCESS": ""})
    assert bag(small_files.list_files_recursively(spark, root)) == Counter(
        (path,) for path in [*paths, "empty/x/y.json"]
    )
    assert not any(
        "odd root" in unquote(file)
        for file in json_files.read_bodies(spark, root).inputFiles()
    )
    with pytest.raises(PythonException, match="FileNotFoundError"):
        small_files.list_files_recursively(spark, str(tmp_path / "typo"))


def test_release_deletes_only_materialized_intermediate_results(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    materialized_df = scratch.materialize_large(spark.range(3), "numbers")
    [scratch_dir] = {
        Path(file.removeprefix("file://")).parent
        for file in materialized_df.inputFiles()
    }
    scratch.release(external_df, materialized_df.select("id"))
    assert external_df.count() == materialized_df.count() == 3
    scratch.release(materialized_df)
    assert not scratch_dir.exists()


def test_overlapping_large_writes_restore_shuffle_cleanup_config(spark):
    original_value = spark.conf.get(scratch._SHUFFLE_CLEANUP_CONF)
    with contextlib.ExitStack() as first, contextlib.ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(scratch._shuffle_cleanup_enabled(spark))
        first.close()
        assert spark.conf.get(scratch._SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP_CONF) == original_value


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        Path(file.removeprefix("file://")).is_relative_to(checkpoint_dir)
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_a_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(session)


def test_tasks_use_s3_credentials_from_hadoop_config(spark, tmp_path):
    # These are dummy credentials; the test makes no network requests.
    s3_conf = {
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.songs.access.key": "own",
        "fs.s3a.secret.key": "made-up",
        "fs.s3a.endpoint.region": "eu-west-1",
    }
    session = spark.newSession()
    for name, value in s3_conf.items():
        session.conf.set(name, value)
    get_setting = Storage(session, str(tmp_path)).setting
    for bucket, access_key in [("songs", "own"), ("logs", "general")]:
        fs, path = cloudpickle.loads(
            cloudpickle.dumps(
                make_arrow_fs_factory(f"s3a://{bucket}/a b/c", get_setting)
            )
        )()
        options = fs.__reduce__()[1][0]
        assert (options["access_key"], options["secret_key"], fs.region) == (
            access_key,
            "made-up",
            "eu-west-1",
        )
        assert path == f"{bucket}/a b/c"

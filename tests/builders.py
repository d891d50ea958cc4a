"""Builders for small test inputs. All names, titles and IDs in the tests are synthetic."""

import datetime
import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake.schemas import DELIVERED_EVENT_SCHEMA, DELIVERED_SONG_SCHEMA

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
# Monday, 2 November 2020, at midnight UTC.
MONDAY_MS = 1_604_275_200_000


def day(ms: int) -> datetime.date:
    return utc_from_millis(ms).date()


def utc_from_millis(ms: int) -> datetime.datetime:
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)


def make_play(**overrides) -> dict:
    defaults = {
        "page": "NextSong",
        "userId": "1",
        "sessionId": 1,
        "ts": MONDAY_MS,
        "level": "free",
        "artist": "Ana",
        "song": "Rain",
    }
    return defaults | {"file_day": day(MONDAY_MS)} | overrides


def record(**overrides) -> dict:
    return {
        "song_id": "S1",
        "title": "Rain",
        "artist_id": "A1",
        "artist_name": "Ana",
        "year": 2001,
        "duration": 200.0,
    } | overrides


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, DELIVERED_EVENT_SCHEMA))


def make_song_deliveries_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, DELIVERED_SONG_SCHEMA))


def catalog(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_song_deliveries_df(spark, rows).drop("file_day")


def make_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        make_arrow_table([dict(zip(schema.names, row)) for row in rows], schema)
    )


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows, optionally projected to `columns`, as a multiset of tuples for order-insensitive comparison."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def to_json_lines(rows: list[dict]) -> str:
    return "".join(
        json.dumps({k: v for k, v in row.items() if k != "file_day"}) + "\n"
        for row in rows
    )


def write_files(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, encoding="utf-8")
    return str(root)


def list_partition_dirs(table_path: Path) -> set[str]:
    return {
        str(file.parent.relative_to(table_path))
        for file in table_path.rglob("part-*.parquet")
    }


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame and return the total number of shuffle records written by its physical plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())

"""Readers for directories of JSON files.

Files are read as text and parsed by a single function, so batch jobs, streams and quarantine all use the same
definition of a valid record. Spark's built-in JSON reader is too permissive for the lake: it accepts the first of
two concatenated records, flattens a top-level array, and parses the string "NaN" as a number.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from playlake.functions.events import PLAY_PAGE, is_play
from playlake.functions.text import is_blank
from playlake.schemas import EVENT_SCHEMA, SONG_SCHEMA
from playlake.sources import small_files, staged_names
from playlake.sources.storage import Storage, join

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_single_object(text: Column, data_type) -> Column:
    """Return a one-element array holding the parsed value if `text` is exactly one JSON object, or null otherwise.

    The text is parsed as the first element of a two-element array, so any trailing content fails the parse.
    Callers explode the result, which prevents the optimizer from repeating the parse in every downstream filter.
    """
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(",{}]")),
        ArrayType(data_type),
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(
        F.array(parsed), lambda elements: F.when(F.size(elements) == 2, elements[0])
    )


def parse(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the `text` column into the fields of `schema`, adding a `parsed` flag for whether it is one JSON object.

    A missing field, or a string in a numeric field, becomes null without affecting the other fields.
    """
    records = df.select(
        "*",
        F.explode_outer(parse_single_object(F.col("text"), schema)).alias("_record"),
    )
    return records.select(
        *df.columns, F.col("_record").isNotNull().alias("parsed"), "_record.*"
    )


def _relative_path(spark: SparkSession, root: str, file_uri: Column) -> Column:
    scheme_and_host = r"^[^/:]+:(//[^/]*)?"
    prefix = (
        re.sub(scheme_and_host, "", Storage(spark, root).uri(root)).rstrip("/") + "/"
    )
    # Spark reports file paths as percent-encoded URIs, in which a plus sign is a literal rather than a space.
    absolute_path = F.url_decode(
        F.replace(
            F.regexp_replace(file_uri, scheme_and_host, ""), F.lit("+"), F.lit("%2B")
        )
    )
    return staged_names.to_original_path(
        F.substr(absolute_path, F.lit(len(prefix) + 1))
    )


def _wildcards_to_regex(pattern: str) -> str:
    return (
        "^" + "[^/]*".join(re.escape(literal) for literal in pattern.split("*")) + r"\z"
    )


def read_lines(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Recursively read the files under `root` as one (`path`, `text`) row per line; `path` is relative to `root`.

    With a glob `pattern` such as `log-data/*/*/*.json`, where `*` matches anything except `/`, only matching
    directories are listed and only matching files are opened. If nothing matches, the result is empty.
    """
    input_path = (
        join(root, staged_names.to_staged_glob(pattern.rpartition("/")[0]))
        if pattern
        else root
    )
    if pattern and not Storage(spark, root).matches_anything(input_path):
        return spark.range(0).select(F.lit("").alias("path"), F.lit("").alias("text"))
    lines = spark.read.text(input_path, recursiveFileLookup=True).select(
        _relative_path(spark, root, F.col("_metadata.file_path")).alias("path"),
        F.col("value").alias("text"),
    )
    return (
        lines.where(F.col("path").rlike(_wildcards_to_regex(pattern)))
        if pattern
        else lines
    )


def read_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the files under `root` as one (`path`, `text`) row per file, including empty files."""
    files = small_files.read(spark, root)
    return files.select(
        staged_names.to_original_path(F.col("file")), F.col("bytes").cast("string")
    ).toDF("path", "text")


def read_songs(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Read song records. Malformed records become all-null rows; blank files are skipped."""
    return _parse_records(read_lines(spark, root, pattern), SONG_SCHEMA)


def read_events(
    spark: SparkSession, root: str, pattern: str | None = None
) -> DataFrame:
    """Read log events. Malformed lines become all-null rows; blank lines are skipped."""
    return _parse_records(read_lines(spark, root, pattern), EVENT_SCHEMA)


def parse_plays(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract play events from log lines, parsing only the given fields."""
    pruned_schema = StructType(
        [field for field in EVENT_SCHEMA if field.name in {"page", *fields}]
    )
    # Prefilter before parsing: a play must contain either the literal page name or a Unicode escape.
    candidates = lines.select("text").where(
        F.col("text").contains(PLAY_PAGE) | F.col("text").contains("\\u")
    )
    return parse(candidates, pruned_schema).where(is_play()).select(*fields)


def read_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Read records with Spark's schema inference, which costs an extra pass. Use for exploration, not in jobs."""
    return spark.read.option("recursiveFileLookup", True).json(root)


def _parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    return parse(lines.select("text").where(~is_blank(F.col("text"))), schema).select(
        *schema.names
    )

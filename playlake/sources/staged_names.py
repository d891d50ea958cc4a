"""Conversion between the original paths of archived files and the staged paths they are restored to.

Spark ignores names that start with `_` or `.`, fails on colons and infers compression from some extensions. Very large
files are also restored in chunks. Affected path segments are stored as `@@<chunk index>@@<percent-encoded segment>`.
All other segments are unchanged, so the restored directory tree mirrors the original.
"""

import functools
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_STAGING_MARKER = "@@"
_STAGED_PREFIX_PATTERN = f"^{_STAGING_MARKER}[0-9]+{_STAGING_MARKER}"
_UNSAFE_NAME_PATTERN = rf"^([_.]|{_STAGING_MARKER}|\z)|[:\x00]|\.(gz|bz2|deflate|snappy|lz4|zstd?|_COPYING_)\z"


def _encode_path_segment(segment: Column, chunk_index: Column) -> Column:
    encoded = F.replace(
        F.replace(F.url_encode(segment), F.lit("."), F.lit("%2E")),
        F.lit("*"),
        F.lit("%2A"),
    )
    staged_segment = F.concat(
        F.lit(_STAGING_MARKER),
        chunk_index.cast("string"),
        F.lit(_STAGING_MARKER),
        encoded,
    )
    return F.when(
        (chunk_index > 0) | segment.rlike(f"(?i){_UNSAFE_NAME_PATTERN}"), staged_segment
    ).otherwise(segment)


def to_staged_path(path: Column, chunk_index: Column | int = 0) -> Column:
    """Return the staged path for a file or one of its chunks. The result never escapes the target directory."""
    segments = F.split(path, "/")
    dir_segments = F.transform(
        F.slice(segments, 1, F.size(segments) - 1),
        lambda segment: _encode_path_segment(segment, F.lit(0)),
    )
    staged_path = F.array_join(
        F.array_append(
            dir_segments,
            _encode_path_segment(F.element_at(segments, -1), F.lit(chunk_index)),
        ),
        "/",
    )
    # This runs for every log line, so cheap substring checks provide a fast path for ordinary file paths.
    unsafe_checks = (
        F.concat(F.lit("/"), path).contains(token)
        for token in ("/_", "/.", "//", _STAGING_MARKER, ":", "\0")
    )
    is_plain_json = (
        path.endswith(".json")
        & (F.instr(path, ".") == F.length(path) - len("json"))
        & (F.lit(chunk_index) == 0)
    )
    return F.when(
        functools.reduce(
            lambda acc, is_unsafe: acc & ~is_unsafe, unsafe_checks, is_plain_json
        ),
        path,
    ).otherwise(staged_path)


def to_original_path(path: Column) -> Column:
    """Invert `to_staged_path`. Paths that were never staged are returned unchanged."""

    def decode_segment(segment: Column) -> Column:
        return F.coalesce(
            F.when(
                segment.rlike(_STAGED_PREFIX_PATTERN),
                F.try_url_decode(F.regexp_replace(segment, _STAGED_PREFIX_PATTERN, "")),
            ),
            segment,
        )

    return F.when(
        path.contains(_STAGING_MARKER),
        F.array_join(F.transform(F.split(path, "/"), decode_segment), "/"),
    ).otherwise(path)


def to_staged_glob(pattern: str) -> str:
    """Replace unsafe segments of a glob pattern with `*`, so it also matches directories renamed during staging."""
    unsafe_regex = re.compile(_UNSAFE_NAME_PATTERN.replace(r"\z", r"\Z"), re.IGNORECASE)
    return "/".join(
        "*" if segment and unsafe_regex.search(segment) else segment
        for segment in pattern.split("/")
    )

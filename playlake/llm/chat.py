"""Render conversations as training text with a loss mask, using a compiled chat template."""

import functools
import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake.llm import arrays
from playlake.llm.templates import RenderBuffer, compile_template, unescape
from playlake.operators.joins import join_lookup
from playlake.operators.membership import join_sparse
from playlake.operators.numbering import with_consecutive_ids
from playlake.operators.sizing import get_shuffle_partitions
from playlake.sources.scratch import materialize

CHATML = r"""
{%- set start = '<|im_start|>' %}
{%- set end = '<|im_end|>' ~ '\n' %}
{%- for message in messages %}
    {{- start ~ (message.role | escape_line) ~ '\n' }}
    {%- if message.role == 'assistant' %}
        {%- generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else %}
        {{- message.content | escape }}
    {%- endif %}
    {{- end }}
{%- endfor %}
{%- if add_generation_prompt %}{{ start ~ 'assistant\n' }}{% endif -%}
"""
_CHATML_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_ROWS_PER_BATCH = 256
_PART_SCHEMA = (
    "first_turn long, text string, loss_spans array<struct<start: long, end: long>>"
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    conversations: DataFrame,
    template: str = CHATML,
    variables: Mapping | None = None,
    turns_per_part: int = 1000,
    chars_per_part: int = 1 << 22,
) -> DataFrame:
    """Render (`conv_id`, `turn`, `role`, `text`) rows as (`conv_id`, `first_turn`, `text`, `loss_spans`, `whole`).

    `loss_spans` are the half-open code point ranges that the template marks as generation. A conversation produces a
    single row with `whole` set, unless its row count or turn numbers cross a multiple of `turns_per_part` or its text
    exceeds `chars_per_part`. In that case it may be split into parts rendered by different tasks; concatenate them in
    order of `first_turn` (a zero-based index) to get the full text. A malformed template raises `TemplateError` before
    any job runs.

    Messages are ordered by `turn` with nulls last, then by role and text. Duplicate rows are kept. A null role or text
    is treated as empty, and a long message is never split. Rows with a null `conv_id` form one conversation. Invalid
    UTF-8 is replaced with U+FFFD. Other columns are ignored, and empty input gives an empty result.
    """
    render = compile_template(
        template, {"add_generation_prompt": False, **(variables or {})}
    )
    messages = conversations.select(
        "conv_id",
        "turn",
        F.to_json(F.struct("conv_id")).alias("key"),
        F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1)).alias(
            "stretch"
        ),
        *(
            F.coalesce(F.col(name).cast("binary"), F.lit(b"")).alias(name)
            for name in ("role", "text")
        ),
    )
    range_counts = messages.groupBy("key", "stretch").count()
    skewed_keys = materialize(
        range_counts.where(F.col("count") > turns_per_part).select("key").distinct(),
        "piled",
    )
    if skewed_keys.isEmpty():
        indexed_dfs = [_index_turns_by_range(messages)]
    else:
        unskewed, skewed = (
            join_sparse(messages, skewed_keys, ["key"], how)
            for how in ("left_anti", "left_semi")
        )
        indexed_dfs = [
            _index_turns_by_range(unskewed),
            _index_turns_by_sort(skewed, turns_per_part),
        ]
    render_parts = functools.partial(
        _render_parts, render=render, chars_per_part=chars_per_part
    )
    return functools.reduce(
        DataFrame.union,
        (
            _map_rows(df, render_parts, f"{_PART_SCHEMA}, whole boolean")
            for df in indexed_dfs
        ),
    )


def _index_turns_by_range(messages: DataFrame) -> DataFrame:
    """Return the messages in order, with their zero-based `index` and their conversation's `length`."""
    # The conversation-wide window only sees one count per range of turns, not the messages themselves.
    conversation_window = Window.partitionBy("key")
    range_offsets = (
        messages.groupBy("key", "stretch")
        .count()
        .select(
            "key",
            "stretch",
            (
                F.sum("count").over(conversation_window.orderBy("stretch"))
                - F.col("count")
            ).alias("before"),
            F.sum("count").over(conversation_window).alias("length"),
        )
    )
    row_in_range = F.row_number().over(
        Window.partitionBy("key", "stretch").orderBy(
            F.asc_nulls_last("turn"), "role", "text"
        )
    )
    return messages.join(range_offsets, ["key", "stretch"]).select(
        "conv_id",
        "role",
        "text",
        (F.col("before") + row_in_range - 1).alias("index"),
        "length",
    )


def _index_turns_by_sort(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Like `_index_turns_by_range`, for skew where null or duplicate turn numbers make a range too large for a task."""
    numbered = with_consecutive_ids(
        messages, "number", ["key", F.asc_nulls_last("turn"), "role", "text"]
    )
    spans = materialize(
        numbered.groupBy("key").agg(
            F.min("number").alias("first"), F.count("*").alias("length")
        ),
        "spans",
    )
    numbered = join_lookup(numbered, spans, ["key"]).withColumn(
        "index", F.col("number") - F.col("first")
    )
    partitioned = numbered.repartition(
        get_shuffle_partitions(numbered),
        "key",
        F.floor(F.col("index") / turns_per_part),
    )
    return partitioned.sortWithinPartitions("number").select(
        "conv_id", "role", "text", "index", "length"
    )


def _map_rows(rows: DataFrame, convert: Callable, extra_fields_ddl: str) -> DataFrame:
    """Apply `convert` to each partition's rows. Input and output rows are tuples that start with `conv_id`."""
    schema = StructType.fromDDL(
        f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {extra_fields_ddl}"
    )
    return rows.mapInArrow(
        functools.partial(_convert_batches, convert, to_arrow_schema(schema)), schema
    )


def _convert_batches(
    convert: Callable, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for chunk in arrays.pieces(batches, "text")
        for row in zip(*(c.to_pylist() for c in chunk.columns))
    )
    results = convert(rows)
    while batch_rows := _next_batch(results):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=schema
        )


def _next_batch(rows: Iterator[tuple]) -> list[tuple]:
    """Take up to `_ROWS_PER_BATCH` rows, stopping early once their total string length reaches `CHUNK_BYTES`."""
    batch_rows, n_chars = [], 0
    for row in itertools.islice(rows, _ROWS_PER_BATCH):
        batch_rows.append(row)
        n_chars += sum(len(value) for value in row if isinstance(value, str))
        if n_chars >= arrays.CHUNK_BYTES:
            break
    return batch_rows


def _render_parts(
    rows: Iterable[tuple], render: Callable, chars_per_part: int
) -> Iterator[tuple]:
    buffer = None
    part_key = None
    expected_key = None
    is_whole = False
    for conv_id, role, text, index, length in rows:
        if (conv_id, index) != expected_key or buffer.length >= chars_per_part:
            if buffer:
                yield *part_key, "".join(buffer.parts), buffer.spans, is_whole
            buffer = RenderBuffer()
            part_key = (conv_id, index)
        render(
            buffer,
            role.decode(errors="replace"),
            text.decode(errors="replace"),
            index,
            length,
        )
        expected_key = (conv_id, index + 1)
        is_whole = part_key[1] == 0 and index + 1 == length
    if buffer:
        yield *part_key, "".join(buffer.parts), buffer.spans, is_whole


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with `CHATML` back into (role, content) pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in _CHATML_TURN.findall(text)
    ]


def compute_digests(formatted: DataFrame) -> DataFrame:
    """Compute checksums of conversations rendered with `CHATML`, to verify that no content was lost or injected.

    Returns one row per `conv_id` with `n_turns`, `turns_sha256` (over role, newline, text, newline for each turn),
    `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans) and `formatted_chars`. Single-part
    conversations are hashed map-side, so their text is never shuffled. SHA-256 must be computed sequentially, so the
    parts of a multipart conversation stream through one task, which holds only a few in memory at a time.
    """
    parts = formatted.select("conv_id", "first_turn", "text", "loss_spans", "whole")
    partial_digests = _map_rows(
        parts, _digest_single_part, f"{_PART_SCHEMA}, digest struct<{_DIGEST_SCHEMA}>"
    )
    partitioned = partial_digests.repartition(
        get_shuffle_partitions(partial_digests), "conv_id"
    ).sortWithinPartitions("conv_id", "first_turn")
    return _map_rows(
        partitioned.select("conv_id", "digest", "text", "loss_spans"),
        _digest_multipart,
        _DIGEST_SCHEMA,
    )


def _digest_single_part(rows: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, first_turn, text, spans, is_whole in rows:
        yield conv_id, first_turn, *(
            (None, None, _compute_digest([(text, spans)]))
            if is_whole
            else (text, spans, None)
        )


def _digest_multipart(rows: Iterable[tuple]) -> Iterator[tuple]:
    for (conv_id, digest), parts in itertools.groupby(rows, key=lambda row: row[:2]):
        yield conv_id, *(
            digest.values() if digest else _compute_digest(row[2:] for row in parts)
        )


def _compute_digest(parts: Iterable[tuple[str, list]]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for text, spans in parts:
        formatted_chars += len(text)
        for role, content in parse_turns(text):
            n_turns += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in spans:
            loss_text = unescape(text[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )

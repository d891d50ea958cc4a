"""Source data checks: field profiles, schema inference, key conflicts, sequence gaps and late or duplicate events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from playlake.functions import clock
from playlake.functions.events import fingerprint, present
from playlake.operators.stacking import union_with_label
from playlake.sources.json_files import parse_single_object
from playlake.star.dimensions import ARTIST_COLUMNS, SONG_COLUMNS

_VALUE_COLUMNS = {"text": StringType(), "integer": LongType(), "real": DoubleType()}
# Bits per word in the item number bitmaps. Using half of a long leaves room to add 1 without overflow.
_WORD_BITS = 32


def _count_field_values(
    df: DataFrame, fields: Sequence[str], *group_cols: Column
) -> DataFrame:
    """Count the occurrences of each value of each field in a single scan. Each data type has its own value column."""

    def to_field_struct(field: str) -> Column:
        field_type = df.schema[field].dataType
        value_cols = [
            (
                F.col(field) if data_type == field_type else F.lit(None).cast(data_type)
            ).alias(name)
            for name, data_type in _VALUE_COLUMNS.items()
        ]
        return F.struct(F.lit(field).alias("field"), *value_cols)

    unpivoted = df.select(*group_cols, F.inline(F.array(*map(to_field_struct, fields))))
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("n"))


def profile_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return exact null, empty string, zero and distinct counts, and the maximum string length, for each field."""
    zero_counts = df.sparkSession.range(1).select(
        F.explode(F.lit(list(fields))).alias("field"), F.lit(0).alias("n")
    )
    value_counts = _count_field_values(df, fields).unionByName(
        zero_counts, allowMissingColumns=True
    )
    is_null = (
        F.col("text").isNull() & F.col("integer").isNull() & F.col("real").isNull()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return value_counts.groupBy("field").agg(
        F.sum("n").alias("n_rows"),
        count_where(is_null).alias("n_null"),
        count_where(F.col("text") == "").alias("n_empty"),
        count_where((F.col("integer") == 0) | (F.col("real") == 0)).alias("n_zero"),
        F.count_if(~is_null).alias("n_distinct"),
        F.max(F.length("text")).alias("max_length"),
    )


def find_key_conflicts(catalog: DataFrame) -> DataFrame:
    """Find the conflicting fields per song or artist id, which deduplication would hide. Null counts as a value."""

    def count_values_by_key(key: str, *fields: str) -> DataFrame:
        return _count_field_values(
            catalog.where(present(key)), fields, F.col(key).alias("id")
        )

    value_counts = union_with_label(
        {
            "song": count_values_by_key(*SONG_COLUMNS),
            "artist": count_values_by_key(*ARTIST_COLUMNS),
        },
        "kind",
    )
    field_stats = value_counts.groupBy("kind", "id", "field").agg(
        F.count("*").alias("n_values"),
        F.sum("n").alias("n_records"),
        F.max("n").alias("n_majority"),
    )
    return field_stats.where(F.col("n_values") > 1)


def infer_fields(json_df: DataFrame, declared_schema: StructType) -> DataFrame:
    """Return each top-level `field` of the JSON objects in `text`, its `data_type`, and whether it is `declared`.

    Nulls and empty strings are ignored for type inference. A field with incompatible types or no values is a string.
    """
    objects = json_df.select(
        F.explode_outer(
            parse_single_object(F.col("text"), MapType(StringType(), VariantType()))
        )
    )
    field_values = objects.select(F.explode("col").alias("field", "value")).withColumn(
        "type", F.schema_of_variant("value")
    )
    value = F.col("value")
    variant_type = F.col("type")
    # A variant stores both `1.0` and integers that overflow 64 bits as decimals.
    is_decimal = variant_type.startswith("DECIMAL")
    is_oversized_integer = (
        is_decimal & variant_type.endswith(",0)") & value.try_cast("long").isNull()
    )
    value_type = (
        F.when(variant_type == "STRING", F.when(value.cast("string") != "", "string"))
        .when((variant_type == "BIGINT") | is_oversized_integer, "bigint")
        .when((variant_type == "DOUBLE") | is_decimal, "double")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "struct")
    )
    distinct_types = field_values.select("field", value_type.alias("kind")).distinct()
    field_types = distinct_types.groupBy("field").agg(
        F.sort_array(F.collect_list("kind")).alias("kinds")
    )
    observed_types = F.col("kinds")
    data_type = (
        F.when(F.size(observed_types) == 1, observed_types[0])
        .when(observed_types == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return field_types.select(
        "field",
        data_type.alias("data_type"),
        F.col("field").isin(declared_schema.names).alias("declared"),
    )


def build_delivery_report(events: DataFrame) -> DataFrame:
    """Count new and duplicate events per `file_day`, and the new events that arrived late or have no timestamp."""
    grouped_events = events.groupBy(fingerprint(), clock.date("ts").alias("event_day"))
    first_arrivals = grouped_events.agg(F.min("file_day").alias("file_day"))
    days_late = F.datediff("file_day", "event_day")
    new_event_stats = first_arrivals.groupBy("file_day").agg(
        F.count("*").alias("n_new"),
        F.count_if(F.col("event_day").isNull()).alias("n_no_ts"),
        F.count_if(days_late > 0).alias("n_late"),
        F.greatest(F.max(days_late), F.lit(0)).alias("max_days_late"),
    )
    daily_stats = (
        events.groupBy("file_day")
        .agg(F.count("*").alias("n_rows"))
        .join(new_event_stats, "file_day", "left")
        .fillna(0)
    )
    n_duplicates = (F.col("n_rows") - F.col("n_new")).alias("n_repeats")
    return daily_stats.select(
        "file_day",
        "n_rows",
        "n_new",
        n_duplicates,
        "n_no_ts",
        "n_late",
        "max_days_late",
    )


def find_sequence_gaps(events: DataFrame) -> DataFrame:
    """Find sessions with missing events, based on gaps in their zero-based item numbers.

    Sessions are keyed by session id only, since a session continues after logout. Bitmaps avoid a sort, so a typical
    session is shuffled as a single word and a very large one is still aggregated in parallel.
    """
    item = F.col("itemInSession")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (item % _WORD_BITS).cast("int")
    )
    word_start = item - item % _WORD_BITS
    # Emit an empty word after each word so that a gap spanning an entire word is also detected.
    words = F.array(
        F.struct(
            word_start.alias("first_item"), bit_mask.alias("bits"), item.alias("item")
        ),
        F.struct(
            F.try_add(word_start, F.lit(_WORD_BITS)).alias("first_item"),
            F.lit(0).alias("bits"),
            item.alias("item"),
        ),
    )
    bitmaps = (
        events.where(F.col("sessionId").isNotNull() & (item >= 0))
        .select(F.col("sessionId").alias("session_id"), F.inline(words))
        .groupBy("session_id", "first_item")
        .agg(F.bit_or("bits").alias("bits"), F.max("item").alias("last_item"))
    )
    lowest_clear_bit = F.bit_count(F.col("bits").bitwiseXOR(F.col("bits") + 1)) - 1
    first_gap = F.min(
        F.when(lowest_clear_bit < _WORD_BITS, F.col("first_item") + lowest_clear_bit)
    )
    sessions = bitmaps.groupBy("session_id").agg(
        F.max("last_item").alias("last_item"),
        F.sum(F.bit_count("bits")).alias("n_present"),
        F.when(F.min("first_item") > 0, 0).otherwise(first_gap).alias("first_missing"),
    )
    n_missing = (F.col("last_item") - F.col("n_present") + 1).alias("n_missing")
    return sessions.select(
        "session_id", "last_item", "n_present", n_missing, "first_missing"
    ).where("n_missing > 0")

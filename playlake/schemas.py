"""Schemas of the two raw inputs. Explicit schemas avoid a full scan for schema inference on every read."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(**field_types) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in field_types.items()]
    )


# Schema of a song record, which also includes the artist's attributes.
SONG_SCHEMA = _struct(
    song_id=StringType,
    title=StringType,
    artist_id=StringType,
    artist_name=StringType,
    artist_location=StringType,
    artist_latitude=DoubleType,
    artist_longitude=DoubleType,
    duration=DoubleType,
    year=LongType,
    num_songs=LongType,
)

# Schema of a log event. `ts` and `registration` are epoch milliseconds; `length` is in seconds.
EVENT_SCHEMA = _struct(
    artist=StringType,
    auth=StringType,
    firstName=StringType,
    gender=StringType,
    itemInSession=LongType,
    lastName=StringType,
    length=DoubleType,
    level=StringType,
    location=StringType,
    method=StringType,
    page=StringType,
    registration=DoubleType,
    sessionId=LongType,
    song=StringType,
    status=LongType,
    ts=LongType,
    userAgent=StringType,
    userId=StringType,
)

# `file_day` is the record's delivery date, which can be weeks after the event time.
DELIVERED_SONG_SCHEMA = StructType([*SONG_SCHEMA, StructField("file_day", DateType())])
DELIVERED_EVENT_SCHEMA = StructType(
    [*EVENT_SCHEMA, StructField("file_day", DateType())]
)

# Raw JSON files archived as tables: one row per log line, and one row per song file.
LOG_LINE_SCHEMA = _struct(path=StringType, line_no=LongType, line=StringType)
SONG_FILE_SCHEMA = _struct(path=StringType, body=StringType)

"""Event log expressions that identify plays, listeners, sessions and duplicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from playlake.schemas import EVENT_SCHEMA

PLAY_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"

# Session ids are sometimes reused by another user, so the id alone doesn't identify a session.
SESSION_KEYS = ["userId", "sessionId"]
# Events identify a song by artist and title; they have no song id.
LOGGED_SONG_KEYS = ["artist", "song"]


def is_play() -> Column:
    return F.col("page") == PLAY_PAGE


def is_paid() -> Column:
    return F.col("level") == "paid"


def is_free() -> Column:
    return F.col("level") == "free"


def present(column: str) -> Column:
    """Check that a string column is neither null nor empty. The sources use both for missing values."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def empty_to_null(column: str) -> Column:
    return F.when(F.col(column) != "", F.col(column))


def listener_id() -> Column:
    """Return the user id, or null for a logged-out visitor."""
    return empty_to_null("userId")


def has_session() -> Column:
    return present("userId") & F.col("sessionId").isNotNull()


def positive_sum(value: Column) -> Column:
    """Sum the positive values, returning 0 if there are none. Lengths and durations use 0 for missing values."""
    return F.coalesce(F.sum(F.when(value > 0, value)), F.lit(0.0))


def fingerprint() -> Column:
    """Return the SHA-256 of all event fields, a deduplication key far cheaper to store and shuffle than the row."""
    # Adding 0.0 normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    fields = [
        (
            (F.col(f.name) + 0.0).alias(f.name)
            if f.dataType == DoubleType()
            else F.col(f.name)
        )
        for f in EVENT_SCHEMA
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))

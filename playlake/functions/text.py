"""Cleaning and parsing of free-text fields logged by clients."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Each round at least halves the number of non-ASCII characters, and a string holds fewer than 2**31 of them.
_MAX_REPAIR_ROUNDS = 31


def is_blank(text: Column) -> Column:
    return ~text.rlike(r"(?U)\S")


def normalize_text(text: Column) -> Column:
    """Normalize to NFC, lowercase, and trim and collapse spaces. Accents and punctuation are preserved."""

    @F.pandas_udf("string")
    def to_nfc_lowercase(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC").str.lower()

    return F.trim(F.regexp_replace(to_nfc_lowercase(text), " {2,}", " "))


def reread_as_utf8(text: Column) -> Column:
    """Undo one round of mojibake (UTF-8 decoded as Latin-1), returning null if the text is not such mojibake."""
    is_candidate = text.rlike(r"[\x80-\xff]") & ~text.rlike(r"[^\x00-\xff]")
    return F.when(
        is_candidate, F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string"))
    )


def repair_encoding(text: Column) -> Column:
    """Apply `reread_as_utf8` until it no longer succeeds, returning a struct of `repaired` and `n_rounds`."""

    def make_state(current: Column, n_rounds: Column) -> Column:
        return F.struct(
            current.alias("repaired"),
            n_rounds.alias("n_rounds"),
            reread_as_utf8(current).alias("next"),
        )

    return F.aggregate(
        F.array_repeat(F.lit(1), _MAX_REPAIR_ROUNDS),
        make_state(text, F.lit(0)),
        lambda acc, step: F.when(acc["next"].isNull(), acc).otherwise(
            make_state(acc["next"], acc["n_rounds"] + step)
        ),
        lambda acc: acc.dropFields("next"),
    )


def split_performers(artist: Column) -> Column:
    """Split a multi-artist credit such as `Ana; Bo` into an array of distinct names."""
    return F.array_distinct(
        F.array_remove(F.transform(F.split(artist, ";"), lambda name: F.trim(name)), "")
    )


def platform(user_agent: Column) -> Column:
    """Extract the platform (the first item in the first parentheses) from a user agent, defaulting to `unknown`."""
    extracted = F.trim(F.regexp_extract(user_agent, r"^[^(]*\(([^;)]*)[;)]", 1))
    return F.coalesce(F.nullif(extracted, F.lit("")), F.lit("unknown"))

"""Tests for the subscriber ledger and lake reconciliation, using hand-computed expected results."""

from collections import Counter

import pytest

from playlake.analytics import subscribers
from playlake.quality import reconciliation
from tests.builders import DAY, MONDAY_MS, bag, catalog, day, events, make_play

WEEK = 7 * DAY


def test_weekly_ledger_tracks_signup_lapse_reactivation_and_downgrade(spark):
    history = [
        (0, "free"),
        (0, "paid"),
        (5 * WEEK - 1, "paid"),
        (10 * WEEK, "paid"),
        (14 * WEEK, "free"),
    ]
    plays = [
        make_play(ts=MONDAY_MS + offset_ms, level=level) for offset_ms, level in history
    ] + [make_play(userId="", ts=MONDAY_MS + 20 * WEEK)]
    expected = dict.fromkeys([*range(1, 8), 11, 12, 13], (1, 0, 0, 0, 0, 1))
    expected |= {
        0: (0, 1, 0, 0, 0, 1),
        8: (1, 0, 0, 0, 1, 0),
        10: (0, 0, 1, 0, 0, 1),
        14: (1, 0, 0, 1, 0, 0),
    }
    ledger_df = subscribers.build_weekly_ledger(events(spark, plays))
    assert bag(ledger_df) == Counter(
        (day(MONDAY_MS + week * WEEK), *counts) for week, counts in expected.items()
    )

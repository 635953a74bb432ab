"""Streamed account sessions: very late rows, several batches, and a plain restatement of the result.

All events are made up for these tests.
"""

import datetime as dt
import random
import tempfile

from shoplake.sources.tables import SCHEMAS
from shoplake.streaming.sessions import join_stretches

START = dt.datetime(2025, 3, 1)
GAP = dt.timedelta(minutes=30)


def event(number, minutes, account=1, kind="view", received=None):
    at = START + dt.timedelta(minutes=minutes)
    row = dict.fromkeys(SCHEMAS["app_events"].names)
    return row | {"event_id": number, "event_ts": at, "received_ts": received or at, "account_id": account,
                  "device_id": "d", "event_type": kind, "user_agent": "u"}


def plain_sessions(events):
    """Sessions by sorting each account's events."""
    sessions = []
    for e in sorted(events, key=lambda e: (e["account_id"], e["event_ts"])):
        same = sessions and sessions[-1][0] == e["account_id"] and e["event_ts"] <= sessions[-1][2]
        if not same:
            sessions.append([e["account_id"], e["event_ts"], None, 0, 0])
        sessions[-1][2] = e["event_ts"] + GAP
        sessions[-1][3] += 1
        sessions[-1][4] += e["event_type"] == "purchase"
    return sorted(map(tuple, sessions))


def test_stretches_join_within_the_gap():
    assert join_stretches([(50, 60, 2, 1), (0, 10, 1, 0), (20, 20, 1, 0)], 10) == [(0, 20, 2, 0), (50, 60, 2, 1)]
    assert join_stretches([(0, 100, 1, 0), (5, 6, 1, 0), (110, 110, 1, 1)], 10) == [(0, 110, 3, 1)]

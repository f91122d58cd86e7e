"""Tests for campus sessionization and review durations with late-arriving swipes and events."""

from collections import defaultdict
from datetime import date, datetime, time, timedelta
from itertools import pairwise

import pytest

from tests.awkward import generate_edge_case_tables
from tests.helpers import collect_sorted_rows
from tillmark.plans.school import SchoolReports
from tillmark.streaming.durations import keep_durations
from tillmark.streaming.sessions import keep_sessions

DAY = date(2023, 3, 11)
NEXT_DAY = date(2023, 3, 12)


def reference_sessions(swipes, gap_secs):
    swipes_by_peer, rows = defaultdict(list), []
    for swipe_id, peer, day, secs, direction in swipes:
        if None not in (peer, day, secs) and direction in (1, 2):
            event_time = datetime.combine(day, time()) + timedelta(seconds=secs)
            swipes_by_peer[peer].append((event_time, swipe_id, direction))
    for peer, peer_swipes in swipes_by_peer.items():
        sessions = []
        for swipe in sorted(peer_swipes):
            if (
                not sessions
                or (swipe[0] - sessions[-1][-1][0]).total_seconds() > gap_secs
            ):
                sessions.append([])
            sessions[-1].append(swipe)
        for session in sessions:
            absence_secs = [
                (curr[0] - prev[0]).total_seconds()
                for prev, curr in pairwise(session)
                if prev[2] > curr[2]
            ]
            rows.append(
                (
                    peer,
                    session[0][0],
                    session[-1][0],
                    len(session),
                    len(absence_secs),
                    sum(absence_secs),
                )
            )
    return sorted(rows)


@pytest.mark.parametrize("gap", [0, 600, 28_800])
def test_batch_sessions_match_python_reference(awkward_warehouse, gap):
    sessions_df = SchoolReports(awkward_warehouse).campus_sessions(gap)
    assert collect_sorted_rows(sessions_df) == reference_sessions(
        generate_edge_case_tables(seed=1)["time_tracking"], gap
    )


def reference_durations(events, timeout_secs):
    max_event_secs = max(secs for *_, secs in events)
    rows = []
    for check_id in sorted({event[1] for event in events}):
        check_events = [
            (secs, event_id, reviewer, status)
            for event_id, event_check_id, _, reviewer, status, secs in events
            if event_check_id == check_id
        ]
        start, _, peer, _ = min(
            (event for event in check_events if event[3] == "Start"), default=[None] * 4
        )
        end = max(
            (event[0] for event in check_events if event[3] != "Start"), default=None
        )
        if start is None:
            rows.append((check_id, None, None, end, None, "no_start"))
        elif end is None:
            state = "overdue" if max_event_secs - start > timeout_secs else "open"
            rows.append((check_id, peer, start, None, None, state))
        else:
            rows.append(
                (check_id, peer, start, end, (end - start) % 86_400, "finished")
            )
    return rows

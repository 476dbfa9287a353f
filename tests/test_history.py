"""Tests for point-in-time state, versions and net changes from change feeds, against a row-by-row replay."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from typing import NamedTuple

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quayside.functions.times import timestamp_lit
from quayside.operators.history import TableHistory
from quayside.session import changed_settings
from tests.support import make_df, sort_rows, collect_sorted_rows

DAYS = [datetime(2025, 1, 1) + timedelta(days=offset) for offset in range(5)]
FEED_SCHEMA = (
    "change_id bigint, id bigint, colour string, change_action string, is_update boolean, "
    "commit_version bigint, changed_at timestamp_ntz, published_at timestamp_ntz"
)


class Change(NamedTuple):
    change_id: int
    id: int
    colour: str | None
    action: str
    is_update: bool
    version: int
    changed_at: datetime = DAYS[0]
    published_at: datetime = DAYS[0]


keys = st.integers(1, 4)
colours = st.sampled_from([None, "red", "blue"])
actions = st.sampled_from(["INSERT", "DELETE"])
snapshots = st.dictionaries(keys, colours, min_size=1)
# Commit versions and timestamps are independent. The first three changes are duplicated to simulate redelivery.
feeds = (
    st.lists(
        st.tuples(
            keys,
            colours,
            actions,
            st.booleans(),
            st.integers(-1, 3),
            st.sampled_from(DAYS),
        ),
        min_size=6,
        max_size=25,
    )
    .map(lambda rows: [Change(change_id, *row) for change_id, row in enumerate(rows)])
    .map(lambda changes: changes + changes[:3])
)
few_examples = hypothesis_settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module", autouse=True)
def sliced_like_long_histories(spark):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        yield


def make_history(spark, snapshot, feed):
    return TableHistory(
        make_df(spark, "id bigint, colour string", snapshot.items()),
        make_df(spark, FEED_SCHEMA, feed),
        "id",
    )


def replay_changes(snapshot, feed, as_of):
    state = dict(snapshot)
    for change in sorted(
        feed,
        key=lambda change: (
            change.version,
            change.action == "INSERT",
            change.change_id,
        ),
    ):
        if change.changed_at <= as_of:
            state.pop(change.id, None)
            if change.action == "INSERT":
                state[change.id] = change.colour
    return state


@few_examples
@given(snapshots, feeds)
def test_point_in_time_state_and_net_changes_match_replay(spark, snapshot, feed):
    history, (start_time, end_time) = make_history(spark, snapshot, feed), (
        DAYS[1],
        DAYS[3],
    )
    before = replay_changes(snapshot, feed, start_time)
    after = replay_changes(snapshot, feed, end_time)
    assert collect_sorted_rows(history.until(start_time).state()) == sort_rows(
        before.items()
    )

    changed_at = col("changed_at")
    assert collect_sorted_rows(
        history.net_changes(
            changed_at <= timestamp_lit(start_time),
            changed_at <= timestamp_lit(end_time),
        )
    ) == sort_rows(
        [(*row, "DELETE", row[0] in after) for row in before.items() - after.items()]
        + [(*row, "INSERT", row[0] in before) for row in after.items() - before.items()]
    )


@few_examples
@given(snapshots, feeds)
def test_at_events_joins_state_as_of_event_time(spark, snapshot, feed):
    events = [
        (key * 10 + i, key, day) for key in range(1, 6) for i, day in enumerate(DAYS)
    ]
    actual_df = make_history(spark, snapshot, feed).at_events(
        make_df(spark, "event bigint, id bigint, time timestamp_ntz", events * 2),
        event_id="event",
        time="time",
    )
    states = {day: replay_changes(snapshot, feed, day) for day in DAYS}
    assert collect_sorted_rows(
        actual_df.selectExpr("event", "state IS NOT NULL AS present", "state.colour")
    ) == [
        (event, key in states[day], states[day].get(key)) for event, key, day in events
    ]


@few_examples
@given(snapshots, feeds)
def test_daily_counts_match_replay_for_each_day(spark, snapshot, feed):
    actual_df = make_history(spark, snapshot, feed).daily_counts(
        "colour", DAYS[1].date(), DAYS[3].date()
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (day.date(), *count)
        for day in DAYS[1:4]
        for count in Counter(replay_changes(snapshot, feed, day).values()).items()
    )


def test_delete_closes_version_without_opening_a_new_one(spark):
    feed = [
        Change(4, 1, "red", "DELETE", True, 1, DAYS[1]),
        *[Change(3, 1, "red", "INSERT", True, 1, DAYS[1])] * 2,
        Change(2, 1, "red", "DELETE", False, 2, DAYS[2]),
        Change(1, 1, None, "INSERT", False, 3, DAYS[3]),
        Change(5, 2, "blue", "DELETE", False, 3, DAYS[3]),
    ]
    assert collect_sorted_rows(make_history(spark, {1: "red"}, feed).versions()) == [
        (1, 1, "red", None, DAYS[1], False),
        (1, 2, "red", DAYS[1], DAYS[2], False),
        (1, 3, None, DAYS[3], None, True),
    ]


def test_detects_each_change_feed_problem_type(spark):
    publish_deadline = DAYS[0] + timedelta(hours=1)
    feed = [
        Change(1, 1, "blue", "INSERT", True, 1, published_at=publish_deadline),
        Change(2, 1, None, "DELETE", True, 1),
        *[
            Change(
                3,
                1,
                "red",
                "INSERT",
                True,
                2,
                published_at=publish_deadline + timedelta(microseconds=1),
            )
        ]
        * 2,
        Change(4, 1, "blue", "DELETE", False, 3),
        Change(5, 1, "red", "DELETE", False, 4),
        Change(6, 2, "red", "INSERT", False, 4),
    ]
    assert [
        row[:2]
        for row in collect_sorted_rows(make_history(spark, {1: None}, feed).problems())
    ] == [
        (3, "DOUBLE_INSERT"),
        (3, "HALF_UPDATE"),
        (3, "LATE"),
        (3, "REDELIVERED"),
        (4, "STALE_DELETE"),
        (5, "MISSING_ROW"),
    ]

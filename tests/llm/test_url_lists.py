"""Test point-in-time URL lists against hand-written cases and a change log replay. All URLs are synthetic."""

import random
import re
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import lit

from tests.llm.support import write_tables
from textwarden.cluster import create_local_df
from textwarden.llm import jobs
from textwarden.llm.url_lists import apply_url_lists, build_validity_intervals


def timestamp_at_hour(hours):
    return (
        None
        if hours is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)
    )


def create_changes_df(spark, rows):
    schema = "list_name string, pattern string, action string, changed_at timestamp"
    return create_local_df(
        spark, ((*row[:3], timestamp_at_hour(row[3])) for row in rows), schema
    )


def captures(spark, rows):
    rows = ((i, url, timestamp_at_hour(hours)) for i, (url, hours) in enumerate(rows))
    return create_local_df(spark, rows, "number int, url string, fetched_at timestamp")


def blocked(verdicts_df) -> list[bool]:
    return [row.blocked for row in verdicts_df.orderBy("number").collect()]


def test_builds_validity_intervals_from_changes(spark):
    rows = [
        ("l", "A.test.", "block", 1),
        ("l", "a.test", "remove", 2),
        *[("l", "http://a.test/", "Allow", 50)] * 2,
    ]
    rows += [
        ("l", "a.test", "block", 100),
        ("l", "a.test", "allow", 100),
        (None, "b.test/x//y/", "block", 0),
    ]
    rows += [
        ("l", None, "block", 0),
        ("l", "", "block", 0),
        ("l", "c.test", None, 0),
        ("l", "c.test", "block", None),
    ]
    intervals = (
        build_validity_intervals(create_changes_df(spark, rows))
        .toArrow()
        .sort_by("valid_from")
    )
    assert [tuple(row.values()) for row in intervals.to_pylist()] == [
        ("", "b.test/x/y", "block", timestamp_at_hour(0), None),
        ("l", "a.test", "block", timestamp_at_hour(1), timestamp_at_hour(2)),
        ("l", "a.test", "allow", timestamp_at_hour(50), timestamp_at_hour(100)),
        ("l", "a.test", "block", timestamp_at_hour(100), None),
    ]


def test_applies_most_specific_entry_valid_at_fetch_time(spark, all_plans):
    rows = [
        ("l", "bad.test", "block", 10),
        ("l", "bad.test", "remove", 40),
        ("l", "bad.test/ok", "allow", 0),
    ]
    changes_df = create_changes_df(
        spark, [*rows, ("m", "still.test", "block", 0), ("m", "[::1]", "block", 0)]
    )
    cases = {
        ("http://bad.test/", 9.99): False,
        ("http://bad.test/", 10): True,
        ("http://bad.test/", 40): False,
        ("HTTPS://me@WWW.Bad.Test.:8080/x?y=/ok#/ok", 20): True,
        ("http://bad.test@good.test/bad.test", 20): False,
        ("http://notbad.test/", 20): False,
        ("bad.test/ok/page", 20): False,
        ("bad.test/okay", 20): True,
        ("http://[::1]:80/", 20): True,
        ("http://" + "a." * 50_000 + "bad.test" + "/b" * 50_000, 20): True,
        ("http://bad.test/", None): False,
        ("http://still.test/", None): True,
        (None, 20): False,
        ("", 20): False,
        ("://", 20): False,
    }
    verdicts_df = apply_url_lists(captures(spark, cases), changes_df)
    assert blocked(verdicts_df) == list(cases.values())
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", all_plans(verdicts_df)
    )


def test_job_matches_change_log_replay(spark, tmp_path):
    rng = random.Random(0)
    patterns = ["test", "a.test", "a.test/p", "a.test/p/q", "b.a.test", "b.a.test/p"]
    actions = ["block", "allow", "remove", "remove"]
    change_log = [
        (rng.choice("lm"), rng.choice(patterns), rng.choice(actions), hour)
        for hour in range(-20, 180, 2)
    ]
    capture_rows = [
        (rng.choice([*patterns, "b.a.test/p/q", "c.test"]), rng.randrange(-30, 200))
        for _ in range(400)
    ]

    def is_blocked_at(url, fetch_hour):
        state = {
            (name, pattern): action
            for name, pattern, action, hour in change_log
            if hour <= fetch_hour
        }
        active_entries = [
            (pattern, action)
            for (_, pattern), action in state.items()
            if action != "remove"
        ]
        matches = [
            (patterns.index(pattern), action == "allow")
            for pattern, action in active_entries
            if pattern in url
        ]
        return bool(matches) and not max(matches)[1]

    input_dir = write_tables(
        tmp_path,
        captures=captures(spark, capture_rows),
        url_list_changes=create_changes_df(spark, change_log),
    )
    assert blocked(jobs.capture_verdicts(spark, input_dir)) == [
        is_blocked_at(*capture) for capture in capture_rows
    ]


def test_handles_duplicates_column_name_collisions_and_empty_input(spark):
    changes_df = create_changes_df(spark, [("l", "a.test", "block", 0)])
    captures_df = captures(spark, [("a.test", 1)]).withColumns(
        {name: lit("own") for name in ("key", "found", "entry")}
    )
    verdicts_df = apply_url_lists(captures_df.union(captures_df), changes_df).select(
        "key", "found", "entry", "blocked"
    )
    assert (
        list(map(tuple, verdicts_df.collect())) == [("own", "own", "a.test", True)] * 2
    )
    assert blocked(apply_url_lists(captures_df, changes_df.limit(0))) == [False]
    assert apply_url_lists(captures_df.limit(0), changes_df).collect() == []

"""Tests for URL list filtering. All hosts, users and list entries are synthetic, and timestamps are integers."""

import random
import re

from parcelhouse.llm.url_lists import ACTIONS, filter_captures, build_validity_intervals
from tests.support import assert_rows, get_physical_plan, treated_as_large

ENTRY_SCHEMA = (
    "pattern string, action string, category string, listed_at long, expires_at long"
)
CAPTURE_SCHEMA = "url string, fetched_at long"


def run_filter_captures(spark, captures, entries):
    return filter_captures(
        spark.createDataFrame(captures, CAPTURE_SCHEMA),
        spark.createDataFrame(entries, ENTRY_SCHEMA),
    )


def expected_verdict(url, fetched_at, entries):
    """Replay entries up to ``fetched_at`` and return ``(pattern, blocked)`` for the most specific active match."""
    host, _, path = url.removeprefix("https://").partition("/")
    latest_by_pattern = {}
    for entry in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[1]), e[4] is None, e[4])
    ):
        if entry[3] <= fetched_at:
            latest_by_pattern[entry[0]] = entry
    matches = []
    for pattern, action, _, _, expires_at in latest_by_pattern.values():
        domain, _, path_prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and (
            not path_prefix or f"{path}/".startswith(f"{path_prefix}/")
        )
        if (
            is_match
            and action != "remove"
            and (expires_at is None or fetched_at < expires_at)
        ):
            matches.append((len(domain), len(path_prefix), pattern, action == "block"))
    return max(matches)[2:] if matches else (None, False)


def test_builds_non_overlapping_validity_intervals(spark):
    entries = [
        *[
            ("a.test", "block", "spam", 10, None),
            ("HTTP://A.Test./", "block", "malware", 20, 90),
        ],
        *[
            ("a.test", "remove", None, 30, None),
            ("a.test", "block", None, 40, 45),
            ("a.test", "allow", None, 50, None),
        ],
        *[
            ("b.test/x/", "remove", None, 5, None),
            *[("b.test/x", "block", "tie", 5, 9)] * 2,
        ],
        *[
            (None, "block", None, 1, None),
            ("", "block", None, 1, None),
            ("c.test", "block", None, None, None),
        ],
        *[
            ("c.test", None, None, 1, None),
            ("c.test", "other", None, 1, None),
            ("c.test", "block", None, 7, 7),
        ],
    ]
    expected = [
        ("a.test", "block", "spam", 10, 20),
        ("a.test", "block", "malware", 20, 30),
        ("a.test", "block", None, 40, 45),
        ("a.test", "allow", None, 50, None),
        ("b.test/x", "block", "tie", 5, 9),
    ]
    assert_rows(
        build_validity_intervals(spark.createDataFrame(entries, ENTRY_SCHEMA)).drop(
            "labels", "steps"
        ),
        expected,
    )


def test_interval_host_and_path_boundaries(spark):
    entries = [
        ("bad.test", "block", "spam", 10, 20),
        ("bad.test/ok", "allow", None, 0, None),
    ]
    entries.append(("[::1]", "block", "", 0, 99))
    expected_blocked = {
        **{
            ("https://bad.test/", 9): False,
            ("https://bad.test/", 10): True,
            ("https://bad.test/", 20): False,
        },
        **{
            (" HTTP://me:pw@WWW.Bad.Test.:8080?q=/ok#x", 15): True,
            ("bad.test/okay", 15): True,
        },
        **{
            ("https://bad.test//ok/page", 15): False,
            ("https://notbad.test/", 15): False,
        },
        ("http://[::1]:80/", 1): True,
        **{
            ("https://bad.test@good.test/bad.test", 15): False,
            ("https://bad.test.org/", 15): False,
        },
        **{
            (None, 15): False,
            ("", 15): False,
            ("https://bad.test/", None): False,
            ("///", 15): False,
        },
        ("https://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, 15): True,
    }
    result_df = run_filter_captures(spark, list(expected_blocked) * 2, entries)
    assert_rows(
        result_df.select("url", "fetched_at", "blocked"),
        [(*key, value) for key, value in expected_blocked.items()] * 2,
    )
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_hot_host_with_long_history_matches_sequential_replay(spark):
    rng = random.Random(0)
    hosts = ["hot.test"] * 4 + ["www.hot.test", "a.www.hot.test", "other.test", "test"]
    paths = ["", "/a", "/a/b", "/c"]
    entries = []
    for listed_at in rng.choices(range(100), k=250):
        expires_at = rng.choice([None, listed_at + rng.randrange(15)])
        entries.append(
            (
                rng.choice(hosts) + rng.choice(paths),
                rng.choice(ACTIONS),
                "any",
                listed_at,
                expires_at,
            )
        )
    captures = [
        (f"https://{rng.choice(hosts)}{rng.choice(paths)}/{n}", rng.randrange(110))
        for n in range(600)
    ]
    with treated_as_large():
        result_df = run_filter_captures(spark, captures, entries).select(
            "url", "fetched_at", "pattern", "blocked"
        )
    assert_rows(
        result_df,
        [(*capture, *expected_verdict(*capture, entries)) for capture in captures],
    )


def test_handles_empty_inputs_and_column_name_collisions(spark):
    captures_df = spark.createDataFrame([("https://a.test/", 1)], CAPTURE_SCHEMA)
    captures_df = captures_df.selectExpr(
        "*", "1 AS row", "2 AS capture", "3 AS entry", "4 AS blocked", "5 AS Host"
    )
    result_df = filter_captures(captures_df, spark.createDataFrame([], ENTRY_SCHEMA))
    assert_rows(
        result_df.select("row", "capture", "entry", "blocked", "host"),
        [(1, 2, 3, False, "a.test")],
    )
    assert (
        run_filter_captures(spark, [], [("a.test", "block", None, 0, None)]).collect()
        == []
    )

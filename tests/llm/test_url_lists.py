"""Test the temporal URL list join against a point-in-time replay per capture. All sites and lists are synthetic."""

import random
from datetime import datetime, timedelta

from tablewright.llm.url_lists import (
    drop_blocked,
    classify_captures,
    build_validity_intervals,
)
from tests.llm.support import make_df
from tests.support.compare import assert_same_rows, get_query_plan

ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(number):
    return (
        None if number is None else datetime(2025, 3, 1, 2, 30) + timedelta(days=number)
    )


def build_intervals(spark, entries):
    return build_validity_intervals(
        make_df(
            spark,
            [(*entry[:3], *map(day, entry[3:])) for entry in entries],
            ENTRY_SCHEMA,
        )
    )


def brute_force_rule_match(host, path, fetch_day, entries):
    latest_entries = {}
    for entry in sorted(
        entries,
        key=lambda row: (
            row[3],
            ["remove", "allow", "block"].index(row[2]),
            row[4] or 10**6,
        ),
    ):
        if entry[3] <= fetch_day:
            latest_entries[entry[:2]] = entry
    matching_rules = []
    for list_name, pattern, action, start, end in latest_entries.values():
        domain = pattern.split("/")[0]
        matches_url = f".{host}".endswith(
            f".{domain}"
        ) and f"{domain}{path}/".startswith(f"{pattern}/")
        if matches_url and action != "remove" and (end is None or fetch_day < end):
            matching_rules.append(
                (
                    -len(domain),
                    -len(pattern),
                    action != "block",
                    action,
                    list_name,
                    pattern,
                    day(start),
                )
            )
    return min(matching_rules)[3:] if matching_rules else ("unlisted", None, None, None)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a", "HTTP://*.Spam.example./x//", "block", 1, None),
        ("a", "spam.example/x", "block", 1, 2),
        ("a", "spam.example/x", "remove", 5, None),
        ("a", "spam.example/x", "remove", 7, None),
        ("a", "spam.example/x", "allow", 7, 9),
        *[("b", "spam.example/x", "block", 3, None)] * 2,
        ("b", "expired.example", "block", 3, 3),
        *[
            (None, "x.example", "block", 1, None),
            ("a", None, "block", 1, None),
            ("a", "", "block", 1, None),
        ],
        *[("a", "x.example", "ban", 1, None), ("a", "x.example", "block", None, None)],
    ]
    expected = [("a", "block", 1, 5), ("a", "allow", 7, 9), ("b", "block", 3, None)]
    expected_intervals = [
        (name, "spam.example/x", action, day(start), day(end))
        for name, action, start, end in expected
    ]
    assert_same_rows(build_intervals(spark, entries), expected_intervals)


def test_skewed_host_with_frequent_updates_matches_brute_force_without_broadcast(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(15)
    hosts = ["hot.example", "www.hot.example", "nothot.example", "a.b.cold.example"]
    paths = ["", "/x", "/x/y", "/xy"]
    entries = [
        (
            rng.choice("ab"),
            rng.choice([*hosts[:2], "cold.example"]) + rng.choice(paths[:3]),
            rng.choice(["block", "allow", "remove", "remove"]),
            start := rng.randrange(300),
            rng.choice([None, start + rng.randrange(1, 9)]),
        )
        for _ in range(200)
    ]
    visited_hosts = rng.choices(hosts, [6, 2, 1, 1], k=1200)
    visits = [(host, rng.choice(paths), rng.randrange(320)) for host in visited_hosts]
    captures = [
        (f"https://{host}{path}?q=/x", day(fetch_day))
        for host, path, fetch_day in visits
    ]
    classified = classify_captures(
        make_df(spark, captures, CAPTURE_SCHEMA), build_intervals(spark, entries)
    )
    assert_same_rows(
        classified,
        [
            (*capture, *brute_force_rule_match(*visit, entries))
            for capture, visit in zip(captures, visits)
        ],
    )
    assert "Broadcast" not in get_query_plan(classified)


def test_urls_are_normalized_before_blocklist_matching(spark):
    patterns = [
        "ok.example/adult",
        "bad.example",
        "bücher.example",
        "xn--caf-dma.example/%C3%A9t%c3%a9",
        "192.0.2.1",
    ]
    paths = [
        "/%61dult/x",
        "/./adult",
        "/a/../adult/x",
        "/../a/%2E%2e/adult",
        "\\adult",
        "/ad\tult",
        "//adult/",
    ]
    hosts = [
        "xn--bcher-kva.example",
        "BÜCHER.example",
        "bad.example\\@good.example/",
        "%62ad.example",
        "ｂａｄ。example",
    ]
    hosts += ["café.example/été", "3221225985", "0xc0.0.0x201"]
    blocked_urls = [
        f"http://{address}"
        for address in hosts + [f"ok.example{path}" for path in paths]
    ]
    unlisted_urls = [
        f"http://ok.example{path}"
        for path in ("/adult/../a", "/adult%2Fx", "/%2561dult", "/a//../adult")
    ]
    unlisted_urls += [
        "http://good.example\\@bad.example/",
        "http://bad.example%2F.good.example/",
        "http://%00/",
    ]
    captures = make_df(
        spark, [(url, day(1)) for url in blocked_urls + unlisted_urls], CAPTURE_SCHEMA
    )
    classified = classify_captures(
        captures,
        build_intervals(
            spark, [("a", pattern, "block", 0, None) for pattern in patterns]
        ),
    )
    expected = [(url, "block") for url in blocked_urls] + [
        (url, "unlisted") for url in unlisted_urls
    ]
    assert_same_rows(classified.select("url", "verdict"), expected)


def test_handles_edge_case_captures_and_column_collisions(spark):
    cases = [
        (" HTTPS://good.example:pw@WWW.Bad.Example.:8080/a b#c ", 1, "block"),
        ("bad.example:80", 1, "block"),
        ("//" + "long." * 50_000 + "bad.example/" + "long/" * 50_000, 1, "block"),
        ("http://[::1]:80/", 1, "block"),
        ("http://bad.example", 0, "unlisted"),
        ("http://bad.example", 2, "unlisted"),
        ("http://good.example/?u=me@bad.example", 1, "unlisted"),
        ("http://bad.example", None, "invalid"),
        *[(None, 1, "invalid"), ("", 1, "invalid"), ("no url", 1, "invalid")] * 2,
    ]
    rows = [(url, day(fetch_day), verdict, "old") for url, fetch_day, verdict in cases]
    captures = make_df(
        spark, rows, "site string, moment timestamp_ntz, url string, verdict string"
    )
    intervals = build_intervals(
        spark, [("a", "bad.example", "block", 1, 2), ("a", "[::1]", "block", 1, 2)]
    )
    classified = classify_captures(captures, intervals, "site", "moment").select(
        "site", "moment", "verdict"
    )
    assert_same_rows(classified, [row[:3] for row in rows])
    assert_same_rows(
        drop_blocked(captures, intervals, "site", "moment"),
        [row for row in rows if row[2] != "block"],
    )


def test_handles_empty_lists_and_empty_captures(spark):
    empty_intervals = build_intervals(spark, [])
    classified = classify_captures(
        make_df(spark, [("http://x.example", day(1))], CAPTURE_SCHEMA), empty_intervals
    )
    assert_same_rows(classified.select("verdict"), [("unlisted",)])
    assert classify_captures(
        make_df(spark, [], CAPTURE_SCHEMA), empty_intervals
    ).isEmpty()

"""City, book and venue jobs against reference SQL and hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from tablerows import duck, rows_of, same_rows

from tableworks.functions.columns import parse_decimal_comma, truncated_rate
from tableworks.functions.hours import register_is_open
from tableworks.plans import cities as CI
from tableworks.plans import venues as V
from tableworks.sources.files import read_table


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_state_economy(spark, folder):
    assert same_rows(rows_of(CI.state_economy_job(spark, folder)), duck(folder, CI.STATE_ECONOMY_DUCKDB))


def test_state_rankings(spark, folder):
    assert same_rows(rows_of(CI.state_rankings_job(spark, folder)), duck(folder, CI.STATE_RANKINGS_DUCKDB))


def test_reuse_modes_agree(spark, sf001):
    cities = read_table(spark, sf001, "cities")
    base = rows_of(CI.state_rankings(CI.state_economy(cities)))
    totals = rows_of(CI.state_economy(cities))
    for mode in ("cache", "checkpoint", "lazy"):
        assert same_rows(rows_of(CI.state_rankings(CI.state_economy(cities, mode))), base)
        assert same_rows(rows_of(CI.state_economy(cities, mode)), totals)


def test_city_number_rules(spark):
    df = spark.createDataFrame([("12,5", 2, 3_000_000), ("7", 0, 0), ("1,234.5", 1, None)], "t string, n int, d int")
    got = df.select(parse_decimal_comma("t").alias("v"), truncated_rate("n", "d", 1_000_000).alias("r")).collect()
    assert [(r.v, r.r) for r in got] == [(12.5, 0.66), (7.0, None), (None, None)]


def test_harmonize(spark, folder):
    assert same_rows(rows_of(V.harmonize_venues_job(spark, folder)), duck(folder, V.HARMONIZE_VENUES_DUCKDB))


HOURS_CASES = [
    ("09:45-13:00 and 14:00-17:00", "13:00:00", True), ("09:45-13:00 and 14:00-17:00", "13:00:01", False),
    ("09:45-13:00 and 14:00-17:00", "14:30:00", True), ("CLOSED", "10:00:00", False),
    ("22:00-02:00", "23:00:00", False), ("00:00-24:00", "23:59:59", True),
    ("09.45-17.00 - lunch 13.00-14.00", "14:30:00", True), (None, "10:00:00", None),
    ("junk", "10:00:00", None), ("9:45-17:00", "14:30:00", None), (" closed", "10:00:00", None),
    ("", "10:00:00", None), ("junk and 10:00-12:00", "11:00:00", True), ("junk and 10:00-12:00", "13:00:00", None),
]


def test_is_open_rules_both_forms(spark):
    rows = [(str(i), "v", h, h, h, h, h, h) for i, (h, _, _) in enumerate(HOURS_CASES)]
    hours = spark.createDataFrame(rows, "Council_ID string, Name string, " + ", ".join(f"{c} string" for c in V.WEEKDAY_COLUMNS))
    register_is_open(spark, "is_open_rules")
    for i, (_, clock, expected) in enumerate(HOURS_CASES):
        probe = f"2019-03-11 {clock}"
        native = {r.Council_ID: r.open for r in V.venue_availability(hours, [probe]).collect()}
        named = {r.Council_ID: r.open for r in V.is_open_by_name(spark, hours, [probe], name="is_open_rules").collect()}
        assert native[str(i)] == expected, HOURS_CASES[i]
        assert named[str(i)] == expected, HOURS_CASES[i]


def test_availability_and_share(spark, folder):
    a = rows_of(V.venue_availability_job(spark, folder))
    b = rows_of(V.is_open_by_name_job(spark, folder))
    assert same_rows(a, b)
    n = read_table(spark, folder, "venue_hours").count()
    assert len(a) == 3 * n
    assert all(r[3] is False for r in a if r[2].weekday() == 6)
    share = {r.date: r for r in V.open_venue_share_job(spark, folder).collect()}
    for d, r in share.items():
        assert r.venues == n and r.open_venues == sum(1 for x in a if x[2] == d and x[3] is True)


def _open_by_rules(hours, when: dt.datetime):
    """Plain-Python statement of the opening-hours rules, for comparison."""
    if hours is None:
        return None
    if hours.lower() == "closed":
        return False
    now = when.hour * 3600 + when.minute * 60 + when.second
    malformed = False
    for rng in hours.split(" and "):
        pieces = rng.split("-")
        bounds = pieces[:2]
        ok = len(bounds) == 2 and all(
            len(b) >= 5 and b[0:2].isascii() and b[0:2].isdigit() and b[3:5].isascii() and b[3:5].isdigit() for b in bounds
        )
        if not ok:
            malformed = True
            continue
        start = int(bounds[0][0:2]) * 3600 + int(bounds[0][3:5]) * 60
        end = int(bounds[1][0:2]) * 3600 + int(bounds[1][3:5]) * 60
        if start <= now <= end:
            return True
    return None if malformed else False


def test_availability_matches_plain_rules(spark, folder):
    hours = read_table(spark, folder, "venue_hours")
    rows = {r.Council_ID: r for r in hours.collect()}
    for r in V.venue_availability(hours).collect():
        day = r.date.weekday()
        text = "Closed" if day == 6 else rows[r.Council_ID][V.WEEKDAY_COLUMNS[day]]
        assert r.open == _open_by_rules(text, r.date), (text, r.date)


def _minutes_by_rules(hours):
    """Plain-Python statement of the open-minutes rules, for comparison."""
    if hours is None:
        return None
    if hours.lower() == "closed":
        return 0
    covered = set()
    for rng in hours.split(" and "):
        bounds = rng.split("-")[:2]
        ok = len(bounds) == 2 and all(
            len(b) >= 5 and b[0:2].isascii() and b[0:2].isdigit() and b[3:5].isascii() and b[3:5].isdigit() for b in bounds
        )
        if not ok:
            return None
        start = int(bounds[0][0:2]) * 3600 + int(bounds[0][3:5]) * 60
        end = int(bounds[1][0:2]) * 3600 + int(bounds[1][3:5]) * 60
        covered.update(range(start // 60, end // 60))
    return len(covered)


def test_weekly_open_minutes(spark, folder):
    hours = read_table(spark, folder, "venue_hours")
    raw = {r.Council_ID: r for r in hours.collect()}
    for r in V.weekly_open_minutes(hours).collect():
        days = [_minutes_by_rules(raw[r.Council_ID][c]) for c in V.WEEKDAY_COLUMNS]
        assert r.weekly_minutes == sum(d for d in days if d is not None)
        assert r.unknown_days == sum(1 for d in days if d is None)


def test_open_minutes_edges(spark):
    from tableworks.functions.hours import open_minutes

    cases = [("09:45-13:00 and 14:00-17:00", 375), ("09:00-12:00 and 11:00-13:00", 240), ("10:00-16:00 and 11:00-12:00", 360), ("CLOSED", 0), ("22:00-02:00", 0), ("00:00-24:00", 1440),
             ("09.45-17.00 - lunch 13.00-14.00", 435), ("9:45-17:00", None), (None, None), ("", None)]
    df = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(cases)], "i int, h string")
    got = [r.m for r in df.select("i", open_minutes("h").alias("m")).orderBy("i").collect()]
    assert got == [m for _, m in cases]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_state_rankings_by_year(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = CI.state_rankings_by_year(read_table(spark, path, "city_years"))
    assert same_rows(rows_of(got), duck(path, CI.STATE_RANKINGS_BY_YEAR_DUCKDB))

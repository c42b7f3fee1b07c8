"""Calendar parts of epoch milliseconds: UTC whatever the session zone, seconds cut toward zero."""

import pytest

from starloom.functions.time import calendar_parts, millis_to_seconds

CASES = [
    (1609459200999, "2021-01-01 00:00:00", 2021, 1, 53, 6, 1, 0),
    (1609505999000, "2021-01-01 12:59:59", 2021, 1, 53, 6, 1, 12),
    (1546214400000, "2018-12-31 00:00:00", 2018, 12, 1, 2, 31, 0),
    (-500, "1970-01-01 00:00:00", 1970, 1, 1, 5, 1, 0),
    (-1500, "1969-12-31 23:59:59", 1969, 12, 1, 4, 31, 23),
    (1546300799, "1970-01-18 21:31:40", 1970, 1, 3, 1, 18, 21),  # a timestamp in seconds
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_parts_are_utc_in_any_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES] + [(None,)], "ts long")
        got = {r.ts: tuple(r)[1:] for r in df.withColumns(calendar_parts("ts")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for case in CASES:
        assert got[case[0]] == case[1:], case
    assert got[None] == (None,) * 7


def test_millis_to_seconds_keeps_the_fraction(spark):
    row = spark.createDataFrame([(1609459200500,)], "ts long").select(millis_to_seconds("ts").alias("s")).first()
    assert row.s == 1609459200.5


def python_parts(ts):
    import datetime
    seconds = int(ts / 1000) if ts >= 0 else -int(-ts / 1000)  # cut toward zero
    moment = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=seconds)
    return (moment.strftime("%Y-%m-%d %H:%M:%S"), moment.year, moment.month, moment.isocalendar()[1],
            moment.isoweekday() % 7 + 1, moment.day, moment.hour)


def test_parts_match_python_on_random_timestamps(spark):
    import random
    rnd = random.Random(11)
    values = [rnd.randint(-2_000_000_000_000, 4_000_000_000_000) for _ in range(300)]
    values += [rnd.randint(-10_000, 10_000) for _ in range(50)]            # around the epoch
    values += [rnd.randint(1_500_000_000, 1_600_000_000) for _ in range(50)]  # seconds, not ms
    df = spark.createDataFrame([(v,) for v in values], "ts long")
    got = {r.ts: tuple(r)[1:] for r in df.withColumns(calendar_parts("ts")).collect()}
    for v in values:
        assert got[v] == python_parts(v), v

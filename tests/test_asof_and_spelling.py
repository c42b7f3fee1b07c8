"""As-of joins, misspelt names, upgrade paths and rolling listeners against plain loops, on rows made up here."""

import random
from collections import defaultdict
from datetime import date, timedelta

from starloom.operators.asof import join_latest
from starloom.operators.spelling import join_misspelt
from starloom.plans import activity
from tests.fixtures import log_frame

DAY = 86_400_000


def test_latest_state_equals_a_lookup_per_event(spark):
    draw = random.Random(3)
    events = [(i, draw.choice(["a", "b", None]), draw.choice([None, *range(0, 400, 7)]), draw.randrange(3)) for i in range(300)]
    events += events[:5]
    states = [(draw.choice(["a", "c", None]), draw.choice([None, *range(50, 400, 7)]), draw.randrange(3), draw.choice(["x", "y", None])) for _ in range(60)]
    found = join_latest(spark.createDataFrame(events, "id int, key string, ts int, step int"),
                        spark.createDataFrame(states, "key string, since int, since_step int, value string"),
                        "key", "ts", "since", {"step": "since_step"}, bucket_ms=40)

    def lookup(key, ts, step):
        best = [s for s in states if key is not None and None not in (ts, s[1]) and s[0] == key and s[1:3] <= (ts, step)]
        return max(best, key=lambda s: (s[1], s[2], s[3] or ""), default=(None,) * 4)[1:]

    assert sorted(map(tuple, found.collect()), key=str) == sorted(((*e, *lookup(*e[1:])) for e in events), key=str)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_pairs_equal_all_pairs_compared(spark):
    draw = random.Random(5)

    def text():
        return "".join(draw.choices("ab\u00e9\U0001f3b5", k=draw.randint(0, 7)))

    known, asked = ({(text(), text()) for _ in range(150)} for _ in range(2))
    known |= {("Some Artist", f"Song {i}") for i in range(40)}
    asked |= {("Some Artist", "Sng 7"), ("Soem Artist", "Song 8"), ("ome Artist", "Song 99")}
    found = join_misspelt(spark.createDataFrame(sorted(asked), "a string, b string"),
                          spark.createDataFrame(sorted(known), "c string, d string"), ("a", "b"), ("c", "d"))
    expected = {(*x, *y, n) for x in asked for y in known if (n := distance(x[0], y[0]) + distance(x[1], y[1])) <= 2}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_upgrade_paths_of_made_up_users(spark):
    pages = [
        ("1", "NextSong", "free"), ("1", "Upgrade", "free"), ("1", "Submit Upgrade", "free"), ("1", "Submit Upgrade", "paid"),
        ("1", "NextSong", "paid"), ("1", "Submit Upgrade", "paid"),
        ("2", "Submit Upgrade", "free"), ("2", "NextSong", "free"), ("2", "NextSong", "free"), ("2", "Upgrade", "free"),
        ("2", "Upgrade", "free"), ("2", "Submit Upgrade", "free"), ("3", "NextSong", "free"), ("3", "Home", "free"),
        ("", "NextSong", "free"), ("", "Submit Upgrade", "free")]
    rows = [(i * DAY // 2, page, user, level, None, None, None) for i, (user, page, level) in enumerate(pages)]
    rows += [(10**12, "NextSong", "4", "free", None, None, None), (10**12, "Submit Upgrade", "4", "free", None, None, None)]
    log = log_frame(spark, rows)
    expected = {("NextSong > Upgrade > Submit Upgrade", 1, 1), ("NextSong > Upgrade > Upgrade > Submit Upgrade", 1, 1),
                ("NextSong > Submit Upgrade", 1, 1)}
    assert set(map(tuple, activity.upgrade_paths(log.union(log)).collect())) == expected


def test_listeners_of_any_range_from_stored_days(spark, scratch):
    draw = random.Random(2)
    first = date(2019, 1, 1)
    played = {(draw.choice([*range(20), 30, 45]), draw.randrange(500)) for _ in range(3_000)}
    start = 17897 * DAY  # 2019-01-01
    log = log_frame(spark, [(start + day * DAY + 5, "NextSong", str(user), "free", "a", "b", 1.0) for day, user in played])
    activity.store_daily_listeners(log, f"{scratch}/days")
    days = spark.read.parquet(f"{scratch}/days")
    on = defaultdict(set)
    for day, user in played:
        on[first + timedelta(day)].add(user)

    def listeners(last, length):
        return len(set().union(*(users for day, users in on.items() if timedelta(0) <= last - day < timedelta(length))))

    found = activity.rolling_listeners(days).collect()
    assert {r.day for r in found} == set(on)
    for r in found:
        for length, estimate in ((7, r.listeners_7d), (30, r.listeners_30d)):
            assert abs(estimate - listeners(r.day, length)) <= 0.05 * listeners(r.day, length)
    assert abs(activity.listeners_between(days, "2019-01-03", "2019-01-05") - listeners(date(2019, 1, 5), 3)) < 0.05 * 500
    assert activity.listeners_between(days, "2018-01-03", "2018-01-05") == 0

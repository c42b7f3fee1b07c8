"""The operators against brute-force Python versions on random rows with many ties and repeats."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from starloom.operators.matching import match_plays
from starloom.operators.ordering import with_sort_position
from starloom.operators.ranking import top_k_with_ties
from starloom.operators.runs import value_runs
from starloom.operators.sets import union_by_position


def brute_top_k(rows, k):
    out = set()
    groups = defaultdict(list)
    for g, item, v in rows:
        groups[g].append((item, v))
    for g, items in groups.items():
        for item, v in items:
            rank = 1 + sum(1 for _, w in items if w > v)
            if rank <= k:
                out.add((g, item, v, rank))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_top_k_with_ties_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.randint(0, 3), f"i{n}", rnd.randint(0, 6)) for n in range(400)]
    df = spark.createDataFrame(rows, "g int, item string, v int")
    got = {tuple(r) for r in top_k_with_ties(df, ["g"], "v", 3, buckets=4).collect()}
    assert got == brute_top_k(rows, 3)


def test_top_k_without_groups(spark):
    rows = [(0, f"i{n}", n % 7) for n in range(100)]
    df = spark.createDataFrame(rows, "g int, item string, v int").drop("g")
    got = {(0,) + tuple(r) for r in top_k_with_ties(df, [], "v", 5, buckets=8).collect()}
    assert got == brute_top_k(rows, 5)


def brute_runs(events):
    by_key = defaultdict(list)
    for key, ts, value in events:
        by_key[key].append((ts, value))
    out = []
    for key, seq in by_key.items():
        seq.sort()
        runs = []
        for ts, value in seq:
            if runs and runs[-1][1] == value:
                runs[-1][2] += 1
            else:
                runs.append([ts, value, 1])
        for i, (start, value, n) in enumerate(runs):
            nxt = runs[i + 1][0] if i + 1 < len(runs) else None
            out.append((key, value, start, nxt, n))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [5, 6])
def test_value_runs_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    events = []
    for key in ("a", "b", "c"):
        ts = 0
        level = "free"
        for _ in range(rnd.randint(1, 300)):
            ts += rnd.choice([0, 1, 500, 3_000_000, 7_200_000])  # ties, same bucket, next buckets
            if rnd.random() < 0.1:
                level = "paid" if level == "free" else "free"
            events.append((key, ts, level))
            if rnd.random() < 0.05:
                events.append((key, ts, "paid" if level == "free" else "free"))  # same ts, other level
    df = spark.createDataFrame(events, "k string, ts long, level string")
    got = sorted((tuple(r) for r in value_runs(df, "k", "ts", "level", bucket_ms=3_600_000).collect()), key=str)
    assert got == brute_runs(events)


def test_sort_position_is_gap_free_and_ordered(spark):
    rows = [(None,), ("b",), ("a",), ("b",), (None,), ("c",)] * 30
    df = spark.createDataFrame(rows, "name string").repartition(7)
    out = with_sort_position(df, [F.col("name").asc_nulls_first()]).collect()
    assert [r.pos for r in out] == list(range(1, len(rows) + 1))
    names = [r.name for r in out]
    assert names == sorted(names, key=lambda n: (n is not None, n or ""))


def test_union_by_position_aligns_types_and_names(spark):
    a = spark.createDataFrame([(1, "x")], "id long, name string")
    b = spark.createDataFrame([(2, "y"), (1, "x")], "other int, label string")
    assert sorted(map(tuple, union_by_position([a, b]).collect())) == [(1, "x"), (1, "x"), (2, "y")]
    assert sorted(map(tuple, union_by_position([a, b], distinct=True).collect())) == [(1, "x"), (2, "y")]
    assert union_by_position([a, b]).schema == a.schema


def brute_sessions(events, gap):
    by_key = defaultdict(list)
    for key, ts in events:
        by_key[key].append(ts)
    out = []
    for key, seq in by_key.items():
        seq.sort()
        sessions = []
        for ts in seq:
            if sessions and ts - sessions[-1][1] <= gap:
                sessions[-1][1] = ts
                sessions[-1][2] += 1
            else:
                sessions.append([ts, ts, 1])
        out += [(key, a, b, n) for a, b, n in sessions]
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [21, 22])
def test_gap_sessions_match_brute_force(spark, seed):
    from starloom.operators.sessions import gap_sessions
    rnd = random.Random(seed)
    events = []
    for key in ("a", "b", "c"):
        ts = rnd.randint(0, 10_000_000)
        for _ in range(rnd.randint(1, 250)):
            ts += rnd.choice([0, 1, 60_000, 1_799_999, 1_800_000, 1_800_001, 3_600_000, 9_000_000])
            events.append((key, ts))
    df = spark.createDataFrame(events, "k string, ts long")
    got = sorted((tuple(r) for r in gap_sessions(df, "k", "ts", 1_800_000).collect()), key=str)
    assert got == brute_sessions(events, 1_800_000)


def test_songs_match_as_plain_equality_and_names_are_not_shuffled(spark):
    plays = spark.createDataFrame([(1, "A", "x", 0.0), (2, "A", "x", float("nan")), (3, None, "x", 1.0), (4, "Ax", "", 1.0),
                                   (5, "A", "x ", 0.0)], "ts long, artist string, song string, length double")
    catalog = spark.createDataFrame([("S1", "A", "x", -0.0), ("S2", "A", "x", float("nan")), ("S3", None, "x", 1.0),
                                     ("S4", "A", "x", 1.0)], "song_id string, artist_name string, title string, duration double")
    found = match_plays(plays, catalog).select("ts", "song_id")
    assert sorted(map(tuple, found.collect())) == [(1, "S1"), (2, "S2")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "artist" not in next(line for line in plan.splitlines() if "Join" in line)

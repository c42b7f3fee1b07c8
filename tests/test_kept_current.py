"""Live sessions and sales corrections against results computed anew, on small rows made up for the tests."""

import json
import os
import random

from starloom.jobs.sales_corrections import SalesLedger
from starloom.plans import retail
from starloom.streaming.live_sessions import join_parts, read_live_sessions, session_parts, start_live_sessions
from tests.fixtures import log_frame, retail_frames


def sessions_of(plays, gap):
    found = []
    for user, ts in sorted(plays):
        if found and found[-1][0] == user and ts - found[-1][2] <= gap:
            found[-1][2:] = [ts, found[-1][3] + 1]
        else:
            found.append([user, ts, ts, 1])
    return sorted(map(tuple, found))


def test_sessions_do_not_depend_on_the_order_of_arrival(spark):
    draw = random.Random(7)
    plays = list({(draw.choice("ab"), draw.randrange(2_000)) for _ in range(150)})
    draw.shuffle(plays)
    parts = None
    for lot in (plays[::3], plays[1::3], plays[2::3]):
        rows = log_frame(spark, [(ts, "NextSong", user, "free", "x", "y", 1.0) for user, ts in lot]).drop("itemInSession")
        found = session_parts(rows.union(rows), gap_ms=20)
        parts = found if parts is None else parts.union(found)
    assert sorted(map(tuple, join_parts(parts, gap_ms=20).collect())) == sessions_of(plays, 20)


def test_live_sessions_after_a_restart_with_late_plays(spark, scratch):
    minute = 60_000
    days = {"1": [("7", 0), ("7", 60 * minute), ("8", 5)], "2": [("7", 30 * minute), ("7", 30 * minute + 1), ("", 3)]}
    os.makedirs(f"{scratch}/log")
    for day, plays in days.items():
        with open(f"{scratch}/log/{day}.json", "w") as file:
            for user, ts in plays:
                file.write(json.dumps({"ts": ts, "userId": user, "page": "NextSong"}) + "\n")
        start_live_sessions(spark, f"{scratch}/log", f"{scratch}/sessions", f"{scratch}/checkpoint").awaitTermination()
    assert sorted(map(tuple, read_live_sessions(spark, f"{scratch}/sessions").collect())) == [("7", 0, 60 * minute, 4), ("8", 5, 5, 1)]


def test_corrected_summary_equals_a_new_one_after_each_batch(spark, scratch):
    lo, ny, orders, salesmen_lo, salesmen_ny = retail_frames(spark)
    ledger = SalesLedger(spark, scratch, lo, ny, salesmen_lo, salesmen_ny)
    ledger.start(orders)
    rows = {r.ord_no: list(r) for r in orders.collect()}
    batches = [[(1, True, 100.10, 10), (5, False, 2.5, 30)], [(3, False, None, 20), (6, False, 7.0, 40)], [(2, False, 50.25, 99)]]
    for batch in [[], batches[0], batches[1], batches[0], batches[2]]:
        if batch:
            ledger.apply(orders, spark.createDataFrame(batch, "ord_no long, cancelled boolean, purch_amt double, salesman_id long"))
        for number, cancelled, amount, salesman in batch:
            if cancelled:
                rows.pop(number, None)
            else:
                rows[number][1], rows[number][4] = amount, salesman
        now = spark.createDataFrame([tuple(r) for r in rows.values()], orders.schema)
        expected = retail.sales_summary_matched(lo, ny, now, salesmen_lo, salesmen_ny)
        assert sorted(map(tuple, ledger.summary().collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_orders_counted_more_than_once(spark):
    lo, ny, orders, salesmen_lo, salesmen_ny = retail_frames(spark)
    found = retail.sales_double_counting(lo, ny, orders.union(orders.where("ord_no = 1")), salesmen_lo, salesmen_ny)
    # Order 1 is listed twice; customer 4 has two cities; order 5 has no amount.
    assert {tuple(r) for r in found.collect()} == {
        ("Kim", "London", 2, 1, 250.45, 150.35), ("Max", "New York", 2, 1, 25.5, 15.5), ("Lee", "London", 1, 0, None, None)}

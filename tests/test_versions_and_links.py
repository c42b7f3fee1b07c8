"""Datasets published together, the repaired log and linked persons, on small rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F
from starloom.operators.linkage import _named_alike, link_persons
from starloom.plans.listening import fact_songplays


def test_planted_duplicates_are_linked(spark):
    draw = random.Random(12)
    parts = ["Ada", "Bo", "Cleo", "Dag", "Eve", "Finn", "Gus", "Hal", "Ivo", "Jan"]

    def person(i):
        return [i, f"{draw.choice(parts)}{draw.choice('aeiou')} {draw.choice(parts)}son", draw.choice("NSWE"), draw.randrange(40), draw.choice([1, 2, 3])]

    first, second = ([person(i) for i in range(start, start + 900)] for start in (0, 5_000))
    for i in range(200):  # the same persons again, some with an error or a missing field
        copy = [10_000 + i, *first[i][1:]]
        if i % 4 == 0:
            copy[1] = copy[1][1:]
        elif i % 4 == 1:
            copy[1 + draw.choice([1, 3])] = None
        second.append(copy)
    schema = "id int, name string, city string, agent int, grade int"
    found = link_persons(spark.createDataFrame([tuple(p) for p in first], schema), spark.createDataFrame([tuple(p) for p in second], schema),
                         "id", "name", ["city", "agent", "grade"]).collect()
    right = sum(r.b_id == r.a_id + 10_000 for r in found)
    assert right >= 180 and right >= 0.9 * len(found) and all(0.5 < r.probability <= 1 for r in found)
    nobody = spark.createDataFrame([(1, None, None, None, None)], schema)
    assert link_persons(nobody, nobody, "id", "name", ["city", "agent", "grade"]).count() == 0
    assert link_persons(nobody.where(F.lit(False)), nobody, "id", "name", ["city", "agent", "grade"]).count() == 0


def test_candidates_meet_once_and_not_on_the_driver(spark, scratch):
    """Each pair comes once, however many fields agree, and no table of persons is sent to every task."""
    people = [(i, f"ann{'e' * (i % 2)}", "NS"[i % 2], i % 3, i % 4) for i in range(24)]
    for side in "ab":
        spark.createDataFrame(people, ", ".join(f"{side}_{c}" for c in ("id int", "folded string", "x string", "y int", "z int"))
                              ).write.parquet(f"{scratch}/{side}")
    pairs = _named_alike(*(spark.read.parquet(f"{scratch}/{side}") for side in "ab"), ["x", "y", "z"])
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.a_id, r.b_id) for r in pairs.collect()) == [
        (p[0], q[0]) for p in people for q in people if sum(v == w for v, w in zip(p[2:], q[2:])) >= 2]

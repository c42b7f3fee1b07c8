"""Probabilistic record linkage of two lists of persons without a common id.

Each field of a pair agrees, nearly agrees, disagrees or is missing. How often unrelated persons agree
follows from how often each value occurs in the lists. How often the same person agrees is learned by
expectation maximisation from how often each pattern of agreement occurs among the candidates. Both give
the probability that a pair is one person.

Candidates have names within one typing error and two more fields in common, so persons are never compared
with everyone, nor with all of their namesakes; only the counts of the few patterns reach the driver.
"""

from __future__ import annotations

import operator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.spelling import shortened
from starloom.session import cut_lineage

MISSING, DIFFERENT, CLOSE, SAME = -1, 0, 1, 2
ROUNDS = 60


def _folded(name: str) -> Column:
    return F.lower(F.trim(F.col(name)))


def _alike_names(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs of the distinct names in ``a`` and ``b`` that are within one error but for case."""
    asked, known = (t.select(f"{side}_folded").where(f"{side}_folded IS NOT NULL").distinct()
                    .withColumn("_key", F.explode(shortened(F.col(f"{side}_folded")))) for side, t in (("a", a), ("b", b)))
    return (asked.join(known.hint("merge"), "_key").drop("_key")
            .where(F.levenshtein("a_folded", "b_folded") <= 1).distinct())


def _named_alike(a: DataFrame, b: DataFrame, fields: list[str]) -> DataFrame:
    """Pairs of ``a(a_folded, ...)`` and ``b(b_folded, ...)`` with names within one error but for case that
    also agree in two of ``fields``, if any are given. Rows of each should be distinct.

    Names are compared once each, however many persons have them. A pair that agrees in more than two
    fields comes from the first two alone. Both sides are shuffled, as their size says little about how
    large they become, and a table sent to every task passes through the driver.
    """
    named = a.hint("merge").join(_alike_names(a, b), "a_folded")
    if not fields:
        return named.join(b.hint("merge"), "b_folded")
    found, before = [], F.lit(False)
    for x, y in combinations(fields, 2):
        agree = (F.col(f"a_{x}") == F.col(f"b_{x}")) & (F.col(f"a_{y}") == F.col(f"b_{y}"))
        found.append(named.join(b.hint("merge"), (named["b_folded"] == b["b_folded"]) & agree & ~before).drop(named["b_folded"]))
        before = before | F.coalesce(agree, F.lit(False))
    return reduce(DataFrame.unionByName, found)


def _chance(a: DataFrame, b: DataFrame, field: str) -> float:
    """How often unrelated rows agree in ``field``, of those where both have it."""
    counts = (a.groupBy(F.col(f"a_{field}").alias("value")).agg(F.count(F.lit(1)).alias("x")).dropna()
              .join(b.groupBy(F.col(f"b_{field}").alias("value")).agg(F.count(F.lit(1)).alias("y")).dropna(), "value", "full"))
    r = counts.agg(F.sum(F.col("x").cast("double") * F.col("y")).alias("both"), F.sum("x").alias("x"), F.sum("y").alias("y")).first()
    return (r["both"] or 0.0) / max(1.0, float(r["x"] or 0) * float(r["y"] or 0))


def learn_agreement(patterns: list[tuple[tuple[int, ...], int]], chance: list[dict[int, float]],
                    pairs: float) -> dict[tuple[int, ...], float]:
    """The probability of each pattern's pairs to be one person.

    ``patterns`` holds levels of agreement by field and the number of candidates, ``chance`` how often
    unrelated rows have each level, and ``pairs`` is the number of all pairs of the two lists.
    """
    same = [{level: 0.9 if level == SAME else 0.1 for level in levels} for levels in chance]
    total = sum(n for _, n in patterns)
    share = total / 2 / max(pairs, 1.0)
    found: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for pattern, _ in patterns:
            held = [i for i, level in enumerate(pattern) if level != MISSING]
            one = share * reduce(operator.mul, (same[i][pattern[i]] for i in held), 1.0)
            two = (1 - share) * reduce(operator.mul, (chance[i][pattern[i]] for i in held), 1.0)
            found[pattern] = one / (one + two) if one + two > 0 else 0.0
        share = min(0.5, sum(n * found[p] for p, n in patterns) / max(pairs, 1.0))
        for i, levels in enumerate(same):
            weights = {level: 0.01 + sum(n * found[p] for p, n in patterns if p[i] == level) for level in levels}
            same[i] = {level: w / sum(weights.values()) for level, w in weights.items()}
    return found


def link_persons(a: DataFrame, b: DataFrame, key: str, name: str, fields: list[str]) -> DataFrame:
    """Pairs of ids from ``a`` and ``b`` that are more likely than not one person: ``a_id, b_id,
    probability``.

    Both tables have ``key``, ``name`` and ``fields``; ids are never compared. Rows without a name, or
    without two fields in common with a person named alike, are linked with nobody. An id with several rows
    has the probability of its likeliest one.
    """
    left, right = (t.select(*(F.col(c).alias(f"{side}_{c}") for c in (key, name, *fields)), _folded(name).alias(f"{side}_folded"))
                   for side, t in (("a", a), ("b", b)))
    sizes = left.count(), right.count()
    names = [t.where(f"{side}_folded IS NOT NULL").groupBy(f"{side}_{name}", f"{side}_folded").agg(F.count(F.lit(1)).alias(f"{side}_rows"))
             for side, t in (("a", left), ("b", right))]
    equal = F.col(f"a_{name}") == F.col(f"b_{name}")
    weight = F.col("a_rows").cast("double") * F.col("b_rows")
    alike = _named_alike(*names, []).agg(F.sum(F.when(equal, weight)).alias("same"), F.sum(F.when(~equal, weight)).alias("close")).first()
    pairs = float(sizes[0]) * sizes[1]
    close, same = ((alike[c] or 0.0) / max(pairs, 1.0) for c in ("close", "same"))
    chance = [{CLOSE: max(close, 1e-12), SAME: max(same, 1e-12)}]
    for field in fields:
        agree = min(max(_chance(left, right, field), 1e-12), 1 - 1e-12)
        chance.append({DIFFERENT: 1 - agree, SAME: agree})

    def agreement(field: str) -> Column:
        return F.coalesce(F.when(F.col(f"a_{field}") == F.col(f"b_{field}"), SAME).when(
            F.col(f"a_{field}") != F.col(f"b_{field}"), DIFFERENT), F.lit(MISSING))

    pattern = F.array(F.when(equal, SAME).otherwise(CLOSE), *map(agreement, fields))
    candidates = cut_lineage(_named_alike(left.distinct(), right.distinct(), fields)
                             .select(f"a_{key}", f"b_{key}", pattern.alias("pattern")))
    counted = [(tuple(r["pattern"]), r["count"]) for r in candidates.groupBy("pattern").count().collect()]
    learned = [(list(p), x) for p, x in learn_agreement(counted, chance, pairs).items() if x > 0.5]
    likely = a.sparkSession.createDataFrame(learned, "pattern array<int>, probability double")
    return (candidates.join(F.broadcast(likely), "pattern").groupBy(F.col(f"a_{key}").alias("a_id"), F.col(f"b_{key}").alias("b_id"))
            .agg(F.max("probability").alias("probability")))

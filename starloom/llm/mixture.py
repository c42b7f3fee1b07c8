"""Mixing sources to target weights: a token budget handed down a tree of sources.

The tree's levels are columns, for instance domain, language and source. Each node gets a share
of its parent's budget in proportion to its weight. A node can give at most what its documents
hold in ``max_epochs`` passes. What it can't give goes to its siblings, and only what all siblings
together can't give is missing one level higher. Each leaf then puts its documents in a new seeded
order for every pass and gives the documents from the start until its budget is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import cut_lineage

#: Parts that a leaf's last pass is cut into; only the part where its budget ends is put in order.
PART_BITS = 12
#: More leaves than this are joined to the documents instead of broadcast.
BROADCAST_LEAVES = 100_000


def token_count(text: Column) -> Column:
    """White-space separated words, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _share_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split ``budget`` among the nodes of each parent by ``weight``, none above its ``capacity``.

    In order of capacity per weight, ``level`` is what a unit of weight would get if the nodes
    before (``onwards`` holds the others) gave all they have. It rises while nodes are too small for their share and falls after
    that, so its maximum is what the others get.
    """
    siblings = Window.partitionBy(*parents)
    onwards = (siblings.orderBy(F.desc(F.col("capacity") / F.col("weight")), F.desc("node"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = F.sum("capacity").over(siblings) - F.sum("capacity").over(onwards)
    return (nodes.withColumn("level", (F.col("budget") - earlier) / F.sum("weight").over(onwards))
            .withColumn("budget", F.least("capacity", F.col("weight") * F.max("level").over(siblings))))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
                 total_tokens: float | None, max_epochs: int) -> DataFrame:
    """``levels, tokens, budget`` for the leaves of ``leaves(levels, tokens)``.

    ``weights`` holds, for some levels, the weight of each value among its siblings; missing values
    weigh 0 and give nothing. In the other levels a node weighs as many tokens as it holds. Without
    ``total_tokens``, the total is the least that lets every leaf give each document once, or all
    that ``max_epochs`` passes hold if that is less.
    """
    path = ["root", *levels]
    nodes, table = {}, leaves.where("tokens > 0").withColumns(
        {"root": F.lit(""), "tokens": F.col("tokens").cast("double"), "need": F.col("tokens").cast("double")})
    for depth in range(len(levels), 0, -1):
        given = weights.get(path[depth])
        weight = F.col("tokens") if given is None else F.coalesce(
            *(F.when(F.col(path[depth]) == value, F.lit(float(w))) for value, w in given.items()), F.lit(0.0))
        nodes[depth] = table.withColumn("weight", weight).where("weight > 0")
        table = nodes[depth].groupBy(*path[:depth]).agg(
            F.sum("tokens").alias("tokens"), (F.max(F.col("need") / F.col("weight")) * F.sum("weight")).alias("need"))
    total = F.col("need") if total_tokens is None else F.lit(float(total_tokens))
    budgets = table.select("root", F.least(total, F.col("tokens") * max_epochs).alias("budget"))
    for depth in range(1, len(levels) + 1):
        shared = (nodes[depth].join(budgets, path[:depth])
                  .withColumns({"capacity": F.col("tokens") * max_epochs, "node": F.col(path[depth])}))
        budgets = _share_out(shared, path[:depth]).select(*path[:depth + 1], "tokens", "budget")
        if depth < len(levels):
            budgets = budgets.drop("tokens")
    return budgets.drop("root")


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]],
                total_tokens: float | None = None, max_epochs: int = 4, seed: int = 7) -> DataFrame:
    """``docs(doc_id, text, ...)`` mixed to target weights, with a column ``epoch`` from 1.

    ``levels`` names the tree's levels from the top, each with its value for a row; see
    :func:`leaf_budgets` for ``weights`` and ``total_tokens``. A document that a leaf gives in
    several passes is returned once for each, with its ``epoch``. A NULL level counts as "". Texts
    without words are never part of a budget and go along in the first pass of a leaf that gives
    anything. Rows equal in id and text stay together. All columns are kept; one named ``epoch``
    is replaced.
    """
    names = [f"level {i}" for i in range(len(levels))]
    named = dict(zip(levels, names))
    own = F.struct(*(c for c in docs.columns if c.lower() != "epoch"))  # so that no name clashes
    keys = [*(F.coalesce(v.cast("string"), F.lit("")).alias(named[k]) for k, v in levels.items()),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("order key")]
    slim = cut_lineage(docs.select(*keys, token_count(F.col("text")).alias("tokens")))
    leaves = slim.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budgets = cut_lineage(
        leaf_budgets(leaves, names, {named[k]: v for k, v in weights.items()}, total_tokens, max_epochs)
        .withColumn("passes", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
        .withColumn("rest", F.col("budget") - F.col("passes") * F.col("tokens")))
    small = budgets.count() <= BROADCAST_LEAVES
    joined = (lambda df, leaf: df.join(F.broadcast(leaf) if small else leaf, names))

    order = F.xxhash64("order key", "passes")
    last_pass = (joined(slim, budgets.where("rest >= 1").select(*names, "passes", "rest"))
                 .withColumn("order", order).withColumn("part", F.shiftright("order", 64 - PART_BITS)))
    before = Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = (last_pass.groupBy(*names, "part").agg(F.sum("tokens").alias("held"), F.first("rest").alias("rest"))
            .withColumn("given", F.coalesce(F.sum("held").over(before), F.lit(0)))
            .where("given < rest AND given + held >= rest").select(*names, "part", "given"))
    inside = (Window.partitionBy(*names, "part").orderBy("order", "order key")
              .rowsBetween(Window.unboundedPreceding, -1))
    lasts = (last_pass.join(F.broadcast(ends) if small else ends, [*names, "part"])
             .withColumn("given", F.col("given") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
             .where("given < rest").groupBy(*names).agg(F.max("order").alias("last")))
    plan = cut_lineage(budgets.join(lasts, names, "left").select(*names, "passes", "last"))
    copies = F.col("passes") + F.coalesce((order <= F.col("last")).cast("int"), F.lit(0))
    return (joined(docs.select(own.alias("own"), *keys), plan).withColumn("copies", copies).where("copies > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), "copies"))).select("own.*", "epoch"))

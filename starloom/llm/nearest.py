"""Exact search for the highest inner products with M-trees.

Vectors become integers, and one more coordinate gives them all the same length; the nearest
vectors by distance are then those with the highest inner products. Each part of the vectors is a
tree of pages. A page knows its centre, its covering radius and its distance to the parent's
centre, and a leaf page knows each vector's distance to its centre. The search takes pages in order
of the least distance they could hold. By the triangle inequality the stored distances rule out
pages and vectors before any distance to them is computed.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import cut_lineage

SCALE = 256
PAGE = 128
FANOUT = 16
#: Vectors of a tree, about; each tree and block of queries is a task.
TREE_VECTORS = 16_384
QUERY_BLOCK = 2_048
_SLACK = 1e-6


class Page:
    __slots__ = ("centre", "radius", "to_parent", "children", "rows", "to_centre")


class MTree:
    """A tree over integer ``vectors`` (rows) with their ``ids``, built from the root down."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, seed: int = 3):
        squares = (vectors ** 2).sum(axis=1)
        self.vectors, self.ids, self.square = vectors, ids, float(squares.max())
        self.points = np.column_stack([vectors, np.sqrt(self.square - squares)])
        self.draw = np.random.default_rng(seed)
        self.root = self._page(np.arange(len(vectors)), None)

    def _page(self, rows: np.ndarray, parent: np.ndarray | None) -> Page:
        page, own = Page(), self.points[rows]
        page.centre = own.mean(axis=0)
        page.to_centre = np.linalg.norm(own - page.centre, axis=1)
        page.radius = page.to_centre.max(initial=0.0)
        page.to_parent = 0.0 if parent is None else float(np.linalg.norm(page.centre - parent))
        page.children, page.rows = [], rows
        if len(rows) > PAGE and page.radius > _SLACK:
            pivots = own[self.draw.choice(len(rows), FANOUT, replace=False)]
            nearest = np.argmax(own @ pivots.T - (pivots ** 2).sum(axis=1) / 2, axis=1)
            groups = [rows[nearest == i] for i in range(FANOUT)]
            groups = [g for g in groups if len(g)]
            if len(groups) > 1:
                page.children = [self._page(g, page.centre) for g in groups]
        return page

    def nearest(self, vector: np.ndarray, count: int) -> list[tuple[float, int]]:
        """The ``count`` best ``(score, -id)``, highest first."""
        query, square = np.append(vector, 0.0), float(vector @ vector)
        best: list[tuple[float, int]] = []
        limit, order = math.inf, 0
        distance = float(np.linalg.norm(query - self.root.centre))
        open_ = [(max(0.0, distance - self.root.radius), order, distance, self.root)]
        while open_ and open_[0][0] <= limit:
            _, _, distance, page = heapq.heappop(open_)
            if page.children:
                for child in page.children:
                    if abs(distance - child.to_parent) - child.radius > limit:
                        continue
                    own = float(np.linalg.norm(query - child.centre))
                    if own - child.radius <= limit:
                        order += 1
                        heapq.heappush(open_, (max(0.0, own - child.radius), order, own, child))
                continue
            rows = page.rows[np.abs(distance - page.to_centre) <= limit]
            if not len(rows):
                continue
            found = self.vectors[rows] @ vector
            if len(rows) > count:
                cut = np.partition(found, len(found) - count)[len(found) - count]
                rows, found = rows[found >= cut], found[found >= cut]
            best = heapq.nlargest(count, [*best, *zip(found.tolist(), (-self.ids[rows]).tolist())])
            if len(best) == count:
                limit = math.sqrt(max(0.0, self.square + square - 2 * best[-1][0])) + _SLACK
        return best


def _search(data: pd.DataFrame, queries: pd.DataFrame, count: int) -> pd.DataFrame:
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    if not len(data) or not len(queries):
        return empty
    width = max(data["vector"].map(len).max(), queries["vector"].map(len).max())
    vectors, asked = (np.stack([np.pad(v, (0, width - len(v))) for v in x["vector"]]).astype(np.float64)
                      for x in (data, queries))
    tree = MTree(vectors, data["vec_id"].to_numpy())
    # One id more than asked for, since the query may find itself, and room for repeated ids.
    wanted = (count + 1) * int(data["vec_id"].value_counts().max())
    found = []
    for query, own_id in zip(asked, queries["query_id"].to_numpy()):
        best = tree.nearest(query, wanted)
        found += [(own_id, -i, int(s)) for s, i in best if -i != own_id]
    return pd.DataFrame(found, columns=empty.columns, dtype="int64") if found else empty


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of ``vectors(vec_id, embedding)`` with components ``floor(256 * x)``; without
    NULL vectors, NULL ids and vectors that hold NULL, NaN or infinite components."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("bigint").alias("vec_id"),
                    F.transform(value, lambda x: F.floor(x * SCALE)).alias("vector")))


def top_inner_products(vectors: DataFrame, queries: DataFrame, count: int = 5,
                       tree_vectors: int = TREE_VECTORS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``count`` highest inner products of each query with all vectors of another id.

    Both tables have ``vec_id, vector`` with integer components, as from :func:`integer_vectors`;
    a shorter vector counts as filled up with zeros. Returns ``query_id, rank, vec_id, score``;
    ties go to the smaller id. Repeated rows count once, and an id with several vectors has the
    score of its best one.
    """
    vectors = cut_lineage(vectors.dropDuplicates(["vec_id", "vector"]))
    queries = queries.dropDuplicates(["vec_id", "vector"])
    n_vectors, n_queries = vectors.count(), queries.count()
    trees, blocks = n_vectors // tree_vectors + 1, n_queries // query_block + 1
    all_of = (lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    data = (vectors.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int"))
            .withColumn("block", all_of(blocks)))
    asked = (queries.withColumnRenamed("vec_id", "query_id")
             .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .withColumn("tree", all_of(trees)))
    found = (data.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block"))
             .applyInPandas(lambda a, b: _search(a, b, count), "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))

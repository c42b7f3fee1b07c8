"""Exact k-means over integer vectors, with centroids that stay integers.

:mod:`starloom.llm.net_bounds` does the rounds: a vector looks at a centroid again only if its last
distance, less the centroid's net displacement since then, doesn't rule the centroid out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.net_bounds import settle


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster the integer vectors of ``vectors(vec_id, vector)``.

    The first centroids are the vectors whose ids have the smallest hashes of ``seed`` and id. Each
    round assigns every vector to its nearest centroid (ties: the smaller number) and moves each
    centroid to the rounded-down mean of its vectors; a centroid without vectors stays.

    Returns ``vec_id, cluster, distance`` (squared) and the centroids. Rows with a NULL vector take
    no part, nor do those with another length than the first centroid. Repeated rows count each
    time, also as first centroids. Rows without an id are clustered, but start no centroid; if no row
    has an id, the result is empty. Other columns are ignored. Fewer vectors than ``clusters`` make
    fewer centroids.
    """
    vectors = vectors.where("vector IS NOT NULL")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = (vectors.where("vec_id IS NOT NULL").orderBy(order, "vector").limit(clusters)
             .select("vector").toArrow()["vector"].to_pylist())
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")).limit(0), \
            np.zeros((0, 0), np.int64)
    width = len(first[0])
    start = np.array([v for v in first if len(v) == width], np.int64)
    found, centroids = settle(
        vectors.where(F.size("vector") == width).select(F.struct("vec_id").alias("row"), "vector"), start[None], rounds)
    return found.select("row.vec_id", F.col("nearest")[0].alias("cluster"), F.col("error").alias("distance")), centroids[0]

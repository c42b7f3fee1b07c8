"""Vectors compressed to a few bytes: each part of a vector becomes the number of the nearest entry
in that part's codebook.

:mod:`starloom.llm.net_bounds` learns the codebooks from all vectors and assigns the codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.net_bounds import settle


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256,
                     rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes for the integer vectors of ``vectors(vec_id, vector, ...)``.

    Vectors are cut into ``parts`` equal parts. The codebooks start as the parts of the vectors
    with the ``entries`` smallest ids; each round assigns every part to its nearest entry (ties: the
    smaller number) and moves each entry to the rounded-down mean of its parts; unused entries stay.

    Returns the columns of ``vectors`` without ``vector`` but with ``code`` (the entry of each part)
    and ``error`` (squared distances summed over parts), which replace columns of those names, and
    the codebooks as part by entry by component. Rows with a NULL vector take no part, nor do those
    with another length than the vector of the smallest id. Repeated rows count each time, also as
    first entries. Rows without an id get codes, but start no entry; if no row has an id, the result
    is empty.
    """
    vectors = vectors.where("vector IS NOT NULL")
    kept = [c for c in vectors.columns if c.lower() not in ("vector", "code", "error")]
    first = (vectors.where("vec_id IS NOT NULL").orderBy("vec_id", "vector").limit(entries)
             .select("vector").toArrow()["vector"].to_pylist())
    if not first:
        empty = [F.lit(None).cast(t).alias(c) for c, t in (("code", "array<int>"), ("error", "bigint"))]
        return vectors.select(*kept, *empty).limit(0), np.zeros((parts, 0, 0), np.int64)
    width = len(first[0])
    if not width or width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    start = np.array([v for v in first if len(v) == width], np.int64).reshape(-1, parts, width // parts)
    found, codebooks = settle(
        vectors.where(F.size("vector") == width).select(F.struct(*kept).alias("row"), "vector"),
        start.transpose(1, 0, 2), rounds)
    return found.select(*(F.col("row")[c].alias(c) for c in kept), F.col("nearest").alias("code"), "error"), codebooks


def restored_vectors(codes: Column, codebooks: np.ndarray) -> Column:
    """The vectors that ``codes`` stand for, as ``array<bigint>``; NULL for a NULL code."""
    @F.pandas_udf("array<bigint>")
    def restore(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in parts:
            yield some.map(lambda code: None if code is None else np.concatenate(
                [book[i] for book, i in zip(codebooks, code)]))

    return restore(codes)

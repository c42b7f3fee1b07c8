"""Unions of regional shards that share a layout but not necessarily column names or types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_by_position(frames: list[DataFrame], schema: T.StructType | None = None,
                      distinct: bool = False) -> DataFrame:
    """Concatenate ``frames`` column by column, like SQL ``UNION ALL`` (or ``UNION`` when
    ``distinct``).

    Columns bind by position and take the names and types of ``schema`` (default: the first
    frame's), so shards whose types were inferred differently (an all-NULL column read as text,
    an ``int`` against a ``bigint``) still line up. ``distinct`` removes rows equal in every
    column, NULLs equal; rows that share a key but differ elsewhere all stay.
    """
    if not frames:
        raise ValueError("union_by_position needs at least one frame")
    target = schema or frames[0].schema
    aligned = []
    for frame in frames:
        if len(frame.columns) != len(target.fields):
            raise ValueError(f"shard has {len(frame.columns)} columns, expected {len(target.fields)}")
        aligned.append(frame.select([
            F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(frame.columns, target.fields)
        ]))
    out = reduce(DataFrame.union, aligned)
    return out.distinct() if distinct else out

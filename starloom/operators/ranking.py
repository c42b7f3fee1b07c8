"""Top-k with ties per group, without sending a whole group to one task.

``rank`` is ``1 + the number of rows of the group with a strictly greater value`` (SQL ``RANK``
over a descending order), and every row ranked at or above ``k`` is kept, so ties at the cut
all stay.

A plain ranking window partitioned by the group puts each group in one task, and a global
ranking (no group) puts the whole input in one task. Instead the rows of a group are first
spread over ``buckets`` sub-groups by a hash of the row; the top-k-with-ties of each sub-group
is a superset of the group's answer restricted to that sub-group (fewer rows can beat a row in
a sub-group than in the whole group), and every row that beats an answer row is itself an
answer row. Ranking the surviving candidates again per group therefore gives the exact ranks,
while the second window only sees about ``k * buckets`` rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SALT = "__topk_bucket"


def top_k_with_ties(df: DataFrame, group_cols: list[str], value_col: str, k: int,
                    rank_col: str = "rank", buckets: int = 32) -> DataFrame:
    """Rows of ``df`` whose rank by descending ``value_col`` within ``group_cols`` is at most
    ``k``, with the rank in ``rank_col``. Rows with a NULL value are never ranked."""
    ranked = df.where(F.col(value_col).isNotNull())
    order = F.col(value_col).desc()
    salted = ranked.withColumn(_SALT, F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)))
    local = Window.partitionBy(*group_cols, _SALT).orderBy(order)
    candidates = (salted.withColumn(rank_col, F.rank().over(local))
                  .where(F.col(rank_col) <= k).drop(_SALT, rank_col))
    final = Window.partitionBy(*group_cols).orderBy(order) if group_cols else Window.orderBy(order)
    return (candidates.withColumn(rank_col, F.rank().over(final).cast("int"))
            .where(F.col(rank_col) <= k))

"""Gap-free positions in a global sort order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task. Here the rows are
range-partitioned by the sort (as ``orderBy`` does), each row is tagged with its partition and
its index inside the partition, and the per-partition counts -- one row per partition, so their
size is bounded by the partition count -- give each partition's starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import cut_lineage

_PID, _MID, _OFF, _CNT = "__pos_pid", "__pos_mid", "__pos_off", "__pos_cnt"


def with_sort_position(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """``df`` sorted by ``order`` with ``pos_col`` = 1-based position in that order, no gaps.

    Rows that tie in the order get distinct positions in an arbitrary order among themselves.
    """
    tagged = (df.orderBy(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id()))
    # Pin partition ids and row ids: the counts and the rows must see the same assignment.
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_CNT))
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum(_CNT).over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias(_OFF))
    index_in_partition = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    out = (tagged.join(F.broadcast(offsets), _PID)
           .withColumn(pos_col, F.col(_OFF) + index_in_partition + 1))
    return out.select(pos_col, *df.columns).orderBy(pos_col)

"""Exact repeated assignment of vectors to their nearest entries, spared by norm-of-sum bounds.

Vectors are cut into equal parts, and each part has a codebook of entries that move after every
round. A vector part keeps, for each group of neighbouring entries, the least distance it last
found there and the round in which it found it. As all earlier codebooks are kept, a later round
lowers that distance by the farthest any entry of the group lies from where it was *then*. This net
displacement is never more than the sum of the steps in between, so fewer groups need a new look.
Where the lowered bound doesn't rule a group out, its distances are computed again, exactly.

The vectors stay in Spark. Each round is one pass without a shuffle: it writes the vectors with
their new bounds to the shared scratch folder, and behind those of each partition the sums that
the next codebooks need. Only codebooks, whose size is a parameter, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import remove_own_folder, scratch_path

GROUP_ENTRIES = 16
#: Stands for the distance to a group without entries to compare.
_NOWHERE = np.finfo(np.float32).max
#: Covers the rounding of stored distances.
_SLACK = 1e-6
#: ``members`` is set in the rows that hold an entry's sum instead of a vector.
ASSIGNED = ("vector array<bigint>, nearest array<int>, bounds array<float>, stamps array<smallint>, error bigint, "
            "members bigint")


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer ``points`` (rows) to integer ``entries`` (columns)."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    bound = 4 * points.shape[1] * int(largest) ** 2
    if bound < 2**53:  # every sum of products is an integer that a double holds
        x, y = points.astype(np.float64), entries.astype(np.float64)
        found = (x ** 2).sum(axis=1)[:, None] - 2 * (x @ y.T) + (y ** 2).sum(axis=1)
        return found.astype(np.int64)
    if bound >= 2**63:
        raise ValueError("vector components are too large for exact squared distances")
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def group_entries(entries: np.ndarray) -> list[np.ndarray]:
    """Indexes of neighbouring ``entries`` in groups of about ``GROUP_ENTRIES``, each ascending; up
    to that number, every entry is a group."""
    if len(entries) <= GROUP_ENTRIES:
        return [np.array([i]) for i in range(len(entries))]
    centres = entries[::GROUP_ENTRIES].astype(np.float64)
    for _ in range(5):
        nearest = np.argmax(entries @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
        for i in np.unique(nearest):
            centres[i] = entries[nearest == i].mean(axis=0)
    return [np.flatnonzero(nearest == i) for i in np.unique(nearest)]


def reassign(points: np.ndarray, history: np.ndarray, groups: list[np.ndarray], nearest: np.ndarray,
             bounds: np.ndarray, stamps: np.ndarray) -> tuple[np.ndarray, int]:
    """Bring one part's assignment up to the last codebook of ``history``.

    ``nearest`` (entry of each point), ``bounds`` and ``stamps`` (point by group: distance to the
    group's nearest entry but the assigned one, and its round) are updated in place. Ties go to the
    smaller entry. Returns the squared distance of each point and how many distances to other
    entries were computed.
    """
    now, entries = len(history) - 1, history[-1]
    moved = np.linalg.norm((history - entries).astype(np.float64), axis=2)
    group_moved = np.stack([moved[:, g].max(axis=1) for g in groups], axis=1)
    lower = bounds - group_moved[stamps, np.arange(len(groups))]
    before = nearest.copy()
    own = ((points - entries[before]) ** 2).sum(axis=1)
    root = np.sqrt(own.astype(np.float64))
    open_ = lower <= root[:, None] + _SLACK * (bounds + root[:, None])
    best, computed, seen = own.copy(), 0, []
    for g, members in enumerate(groups):
        rows = np.flatnonzero(open_[:, g])
        if not len(rows):
            continue
        found = squared_distances(points[rows], entries[members])
        computed += found.size
        at = found.argmin(axis=1)
        first, entry = found[np.arange(len(rows)), at], members[at]
        found[np.arange(len(rows)), at] = np.iinfo(np.int64).max
        seen.append((g, rows, entry, first, found.min(axis=1)))
        closer = (first < best[rows]) | ((first == best[rows]) & (entry < nearest[rows]))
        best[rows[closer]], nearest[rows[closer]] = first[closer], entry[closer]
    group_of = np.empty(len(entries), np.int64)
    for g, members in enumerate(groups):
        group_of[members] = g
    # The entry a point has left counts among the others of its group again.
    left = np.flatnonzero(nearest != before)
    g = group_of[before[left]]
    bounds[left, g], stamps[left, g] = np.minimum(lower[left, g], root[left]), now
    for g, rows, entry, first, second in seen:
        rest = np.where(entry == nearest[rows], second, first)
        bounds[rows, g] = np.where(rest == np.iinfo(np.int64).max, _NOWHERE, np.sqrt(rest.astype(np.float64)))
        stamps[rows, g] = now
    return best, computed


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), kind))


def _sums(points: np.ndarray, nearest: np.ndarray, entries: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums and numbers of the ``points`` of each entry."""
    order = np.argsort(nearest, kind="stable")
    used, starts = np.unique(nearest[order], return_index=True)
    sums = np.zeros((entries, points.shape[1]), np.int64)
    if len(used):
        sums[used] = np.add.reduceat(points[order], starts, axis=0)
    return sums, np.bincount(nearest, minlength=entries)


def _pass(state: DataFrame, history: np.ndarray, groups: list[list[np.ndarray]]) -> DataFrame:
    """One assignment of all vectors; ``history`` is round by part by entry by component."""
    shared = state.sparkSession.sparkContext.broadcast((history, groups))
    schema = T.StructType([T.StructField("row", state.schema["row"].dataType), *T.StructType.fromDDL(ASSIGNED)])
    started = "nearest" in state.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history, groups = shared.value
        _, parts, entries, width = history.shape
        edges = np.cumsum([0, *map(len, groups)])
        sums, members = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        row_type = None
        for batch in batches:
            row_type, count = batch["row"].type, len(batch)
            if not count:
                continue
            points = _matrix(batch["vector"], np.int64).reshape(count, parts, width)
            if started:
                nearest, bounds, stamps = (_matrix(batch[c], d).copy() for c, d in (
                    ("nearest", np.int64), ("bounds", np.float32), ("stamps", np.int64)))
            else:
                nearest = np.zeros((count, parts), np.int64)
                bounds = np.full((count, edges[-1]), -1, np.float32)
                stamps = np.zeros(bounds.shape, np.int64)
            error = np.zeros(count, np.int64)
            for part in range(parts):
                own = slice(edges[part], edges[part + 1])
                found, _ = reassign(points[:, part], history[:, part], groups[part],
                                    nearest[:, part], bounds[:, own], stamps[:, own])
                error += found
                more, some = _sums(points[:, part], nearest[:, part], entries)
                sums[part] += more
                members[part] += some
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["vector"], _lists(nearest, pa.int32()), _lists(bounds, pa.float32()),
                 _lists(stamps, pa.int16()), pa.array(error), pa.nulls(count, pa.int64())], schema.names)
        used = np.flatnonzero(members)
        if len(used):
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(used), row_type), _lists(sums.reshape(-1, width)[used], pa.int64()),
                 _lists(used[:, None], pa.int32()), pa.nulls(len(used), pa.list_(pa.float32())),
                 pa.nulls(len(used), pa.list_(pa.int16())), pa.nulls(len(used), pa.int64()),
                 pa.array(members.ravel()[used])], schema.names)

    return state.mapInArrow(assign, schema)


def _next_entries(sums: DataFrame, entries: np.ndarray) -> np.ndarray:
    """The floor of each entry's mean; entries without vectors stay."""
    found = (sums.select(F.col("nearest")[0].alias("entry"), "members", F.posexplode("vector"))
             .groupBy("entry", "pos").agg(F.sum("col").alias("total"), F.sum("members").alias("members")).toArrow())
    following = entries.copy().reshape(-1, entries.shape[-1])
    entry, pos, total, members = (found[c].to_numpy() for c in ("entry", "pos", "total", "members"))
    following[entry, pos] = total // members
    return following.reshape(entries.shape)


def settle(vectors: DataFrame, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Assign ``vectors(row, vector)`` and move the entries ``rounds`` times, then assign once more.

    ``vector`` has integer components, ``row`` is a struct that is kept, and ``start`` holds the
    first codebooks as part by entry by component. Returns ``row, nearest, error`` (the entry of
    each part, and the squared distances summed over parts) and the last codebooks.
    """
    spark = vectors.sparkSession
    history, groups = start[None], [group_entries(entries) for entries in start]
    state, previous = vectors.select("row", "vector"), None
    for done in range(rounds + 1):
        path = scratch_path(spark, "assignment")
        _pass(state, history, groups).write.parquet(path)
        if previous:
            remove_own_folder(spark, previous)
        written, previous = spark.read.parquet(path), path
        state = written.where("members IS NULL").drop("members", "error")
        if done < rounds:
            following = _next_entries(written.where("members IS NOT NULL"), history[-1])
            history = np.concatenate([history, following[None]])
    return written.where("members IS NULL").select("row", "nearest", "error"), history[-1]


def floor_components(vectors: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or NULL for a vector that is NULL or holds a NULL,
    NaN or infinite component."""
    value = vectors.cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(value, lambda x: F.floor(x * scale)))

"""Removal of lines that recur across documents, by probing a sharded minimal perfect hash.

Lines are compared by key: white space stripped at both ends, A-Z lower-cased. One pass counts the
documents of each key; keys of at least ``min_documents`` documents go into an index of shards.
A shard is a minimal perfect hash that gives each of its keys its own place in two arrays, one of
fingerprints (to recognise other keys) and one of document counts. A second pass over the texts
probes the arrays, so texts are never shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import mix
from starloom.session import cut_lineage

SHARD_KEYS = 1 << 20
#: About 12 bytes a key; a larger index is not broadcast.
BROADCAST_KEYS = 1 << 24
_LEVEL = 0xD1B54A32D192ED03
_SHARD_OF = "pmod(fingerprint, {shards})"


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps.

    At each level a bitmap of twice the remaining keys marks the places that one key alone hashes
    to; keys that met another one go on to the next level. A key's number is the count of marks
    before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        marks = np.concatenate([[0], *(np.bitwise_count(x) for x in levels)])
        self.before = np.cumsum(marks, dtype=np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            words = len(keys) * 2 // 64 + 1
            places = cls._places(keys, len(levels), words)
            alone = np.bincount(places, minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[places]]
        return cls(levels)

    @staticmethod
    def _places(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        salt = np.uint64((level + 1) * _LEVEL % 2**64)
        return (mix(keys + salt) % np.uint64(words * 64)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; some number or -1 for keys it was not built from."""
        found, first = np.full(len(keys), -1, np.int64), 0
        for level, marks in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            places = self._places(keys[open_], level, len(marks))
            word, bit = marks[places >> 6], (places & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (self.before[first + (places >> 6)] + below)[hit]
            first += len(marks)
        return found


class LineCounts:
    """Document counts by line key for one shard."""

    def __init__(self, levels: list[bytes], fingerprints: bytes, counts: bytes):
        self.places = PerfectHash([np.frombuffer(x, np.uint64) for x in levels])
        self.fingerprints = np.frombuffer(fingerprints, np.int64)
        self.counts = np.frombuffer(counts, np.int32)

    def of(self, keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        if not len(self.counts):
            return np.zeros(len(keys), np.int32)
        numbers = self.places.numbers(keys)
        same = (numbers >= 0) & (self.fingerprints[numbers] == fingerprints)
        return np.where(same, self.counts[numbers], 0)


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["key"].to_numpy().view(np.uint64)
    places = PerfectHash.build(keys)
    order = np.argsort(places.numbers(keys))
    counts = np.minimum(rows["documents"].to_numpy(), np.iinfo(np.int32).max).astype(np.int32)
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]],
                         "levels": [[x.tobytes() for x in places.levels]],
                         "fingerprints": [rows["fingerprint"].to_numpy()[order].tobytes()],
                         "counts": [counts[order].tobytes()]})


def _line_hashes(lines: list[bytes], min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Key and fingerprint of each line; both 0 for lines shorter than ``min_chars``."""
    pairs = np.zeros((len(lines), 2), np.int64)
    for i, line in enumerate(lines):
        key = line.strip().lower()
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            pairs[i] = np.frombuffer(xxhash.xxh3_128_digest(key), np.int64)
    return pairs[:, 0].copy(), pairs[:, 1].copy()


def remove_repeated_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                          broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """``docs(doc_id, text)`` without the lines found in at least ``min_documents`` rows.

    Returns ``doc_id, text, n_lines, n_dropped, most_documents``: the lines left, joined by line
    feeds; the lines before; those dropped; the document count of the most frequent dropped line
    (0 if none). Texts are split at line feeds. A NULL or empty text is one empty line. Keys of
    fewer than ``min_chars`` code points are never dropped. Every row counts as a document of its
    own, whatever its id. Other columns are ignored.

    If more than ``broadcast_keys`` lines recur, the index is not broadcast; the lines of each
    text are then joined with the recurring ones.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                found = []
                for text in batch["text"].slice(start, 512):
                    keys, prints = _line_hashes(list(set(text.as_py().split(b"\n"))), min_chars)
                    found.append(np.unique(np.stack([keys, prints], axis=1), axis=0))
                both = np.concatenate(found)
                both = both[(both != 0).any(axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], ["key", "fingerprint"])

    frequent = cut_lineage(
        texts.select("text").mapInArrow(distinct_lines, "key bigint, fingerprint bigint")
        .groupBy("key", "fingerprint").agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= min_documents))
    n_keys = frequent.count()
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, " \
             "n_lines bigint, n_dropped bigint, most_documents bigint"
    if n_keys > broadcast_keys:
        return _remove_by_join(texts, frequent, distinct_lines, min_chars, schema)

    shards = n_keys // SHARD_KEYS + 1
    index = (frequent.withColumn("shard", F.expr(_SHARD_OF.format(shards=shards)))
             .groupBy("shard").applyInPandas(
                 _build_shard, "shard bigint, levels array<binary>, fingerprints binary, counts binary"))
    arrays = spark.sparkContext.broadcast(
        {r.shard: ([bytes(x) for x in r.levels], bytes(r.fingerprints), bytes(r.counts))
         for r in index.collect()})

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {shard: LineCounts(*parts) for shard, parts in arrays.value.items()}

        def documents(row: int, keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
            found, shard_of = np.zeros(len(keys), np.int64), prints % shards
            for shard in np.unique(shard_of) if len(counts) else ():
                if shard in counts:
                    own = shard_of == shard
                    found[own] = counts[shard].of(keys[own].view(np.uint64), prints[own])
            return found

        for batch in batches:
            yield from _without_lines(batch, min_chars, documents)

    return texts.mapInArrow(probe, schema)


def _without_lines(batch: pa.RecordBatch, min_chars: int,
                   documents: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
                   rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """``batch`` without the lines for which ``documents`` gives a count."""
    for start in range(0, len(batch), rows):
        part = batch.slice(start, rows)
        texts, numbers = [], []
        for row, text in enumerate(part["text"]):
            lines = text.as_py().split(b"\n")
            found = documents(start + row, *_line_hashes(lines, min_chars))
            texts.append(b"\n".join(x for x, n in zip(lines, found) if not n))
            numbers.append((len(lines), np.count_nonzero(found), found.max()))
        numbers = np.array(numbers, np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()),
             *(pa.array(numbers[:, i].copy()) for i in range(3))],
            ["doc_id", "text", "n_lines", "n_dropped", "most_documents"])


def _remove_by_join(texts: DataFrame, frequent: DataFrame, distinct_lines: Callable,
                    min_chars: int, schema: str) -> DataFrame:
    """The same removal with recurring lines joined to each distinct text."""

    def lines_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                for lines in distinct_lines(iter([one.select(["text"])])):
                    name = pa.array([one["name"][0].as_py()] * len(lines), pa.string())
                    yield pa.RecordBatch.from_arrays([name, *lines.columns],
                                                     ["name", "key", "fingerprint"])

    named = texts.withColumn("name", F.sha2("text", 256))
    hits = (named.dropDuplicates(["name"]).select("name", "text")
            .mapInArrow(lines_of_texts, "name string, key bigint, fingerprint bigint")
            .join(frequent, ["key", "fingerprint"]).groupBy("name")
            .agg(F.collect_list(F.struct("key", "fingerprint", "documents")).alias("hits")))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            def documents(row: int, keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
                own = {(x["key"], x["fingerprint"]): x["documents"]
                       for x in batch["hits"][row].as_py() or ()}
                return np.array([own.get(x, 0) for x in zip(keys.tolist(), prints.tolist())], np.int64)

            yield from _without_lines(batch, min_chars, documents)

    return named.join(hits, "name", "left").select("doc_id", "text", "hits").mapInArrow(drop, schema)

"""A hashed maximum-entropy language model, and a unigram base to compare it with.

The next token depends on the tokens before it through four features: the last token, the last
two, and skips to the second and third last. Each feature hashes to a row of a weight table, and
the rows add up to the logits of a softmax. The softmax is factored: first over classes, then over
the words of the class. Frequent words fall into classes of 32. All other words share classes by
their last byte (letters, digits, other signs, other scripts), and inside such a class a word has
its smoothed relative frequency over the whole training part.

Training runs in tasks: each takes gradient steps over its own documents, and the weight rows are
then averaged over tasks, weighted by how often a task used the row. Tables have a fixed size;
word counts, which grow with the corpus, stay in Spark and are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import cut_lineage

MEMBERS = 32
MEMBER_CLASSES = 24
REST_CLASSES = 8
CLASSES = MEMBER_CLASSES + REST_CLASSES
VOCABULARY = MEMBERS * MEMBER_CLASSES
#: Words whose counts are sent to every task; counts of the others are joined.
BROADCAST_WORDS = 60_000
TABLE_BITS = 14
SMOOTHING = 0.1
BLOCK = 4096
LEARNING_RATE = 0.5

END = b""  # no word is empty
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def _rest_classes() -> list[int]:
    """Class of a rare word by its last byte."""
    kinds = [6] * 128 + [7] * 128
    for i, letters in enumerate((b"aeiou", b"nrt", b"dgh", b"bcfjklmpqsvwxyz")):
        for byte in letters:
            kinds[byte] = i
    for byte in b"0123456789":
        kinds[byte] = 4
    for byte in b".,;:!?":
        kinds[byte] = 5
    return kinds


REST_CLASS_OF = _rest_classes()


@dataclass
class WordTable:
    """The frequent words, by code, and the starting weights of the model."""

    codes: dict[bytes, int]
    tokens: np.ndarray       # what the model sees for a code: the code, or a rest class
    frequency: np.ndarray    # log10 of the smoothed count
    total: int
    base_norm: float         # log10 of the denominator of the base probability
    rest_norm: np.ndarray    # the same inside each rest class
    class_bias: np.ndarray
    member_bias: np.ndarray


@dataclass
class Weights:
    """Weight rows by feature hash, for classes and for words inside a class, and their uses."""

    rows: tuple[np.ndarray, np.ndarray]
    uses: tuple[np.ndarray, np.ndarray]

    @classmethod
    def empty(cls) -> Weights:
        size = 1 << TABLE_BITS
        return cls(tuple(np.zeros((size, n), np.float32) for n in (CLASSES, MEMBERS)),
                   tuple(np.zeros(size, np.float32) for _ in range(2)))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _key(word: bytes) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(word), "big", signed=True)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flush() -> pa.RecordBatch:
        found = pa.RecordBatch.from_arrays(
            [pa.array(map(_key, counts), pa.int64()), pa.array(counts.keys(), pa.binary()),
             pa.array(counts.values(), pa.int64())], ["key", "word", "n"])
        counts.clear()
        return found

    for batch in batches:
        for text in batch["text"]:
            counts.update(text.as_py().lower().split())
            counts[END] += 1
            if len(counts) > 400_000:
                yield flush()
    yield flush()


def count_words(docs: DataFrame) -> DataFrame:
    """``key, word, n`` over all texts, with the empty word for the ends of texts."""
    return (_texts(docs).select("text").mapInArrow(_count_words, "key bigint, word binary, n bigint")
            .groupBy("key", "word").agg(F.sum("n").alias("n")))


def word_table(counts: DataFrame) -> WordTable:
    """The table for ``counts``, which is read several times."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = (counts.orderBy(F.length("word") > 0, F.desc("n"), "word").limit(BROADCAST_WORDS)
           .select("word", "n").toArrow())
    words, n = top["word"].to_pylist(), top["n"].to_numpy().astype(float)
    last_byte = F.expr("CAST(conv(hex(substring(word, -1, 1)), 16, 10) AS INT)")
    rest = np.zeros((REST_CLASSES, 2))
    for byte, held, distinct_ones in (counts.where(F.length("word") > 0).groupBy(last_byte)
                                      .agg(F.sum("n"), F.count("*")).collect()):
        rest[REST_CLASS_OF[byte]] += held, distinct_ones
    for word, held in zip(words[:VOCABULARY], n):
        if word:
            rest[REST_CLASS_OF[word[-1]]] -= held, 1
    members = np.full(VOCABULARY, SMOOTHING)
    members[:len(n)] += n[:VOCABULARY]
    members = members.reshape(MEMBER_CLASSES, MEMBERS)
    classes = np.concatenate([members.sum(axis=1), rest[:, 0] + SMOOTHING])
    return WordTable(
        {w: i for i, w in enumerate(words)},
        np.array([i if i < VOCABULARY else VOCABULARY + REST_CLASS_OF[w[-1]] for i, w in enumerate(words)], np.int64),
        np.log10(n + SMOOTHING), int(total), math.log10(total + SMOOTHING * (distinct + 1)),
        np.log10(rest[:, 0] + SMOOTHING * (rest[:, 1] + 1)),
        np.log(classes / classes.sum()).astype(np.float32),
        np.log(members / members.sum(axis=1, keepdims=True)).astype(np.float32))


def _streams(batches: Iterator[pa.RecordBatch], table: WordTable, ids: list, rare: list
             ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and lengths of some texts at a time. Words without a code have ``-1 - class``; ``rare``
    gets a list of their keys for each text, ``ids`` the texts' ids."""
    get, kinds, end = table.codes.get, REST_CLASS_OF, table.codes.get(END, -1)
    held, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = text.as_py().lower().split()
            codes = [get(w) for w in words]
            keys = []
            if None in codes:
                for i, code in enumerate(codes):
                    if code is None:
                        codes[i] = ~kinds[words[i][-1]]
                        keys.append(_key(words[i]))
            codes.append(end)
            ids.append(doc_id), rare.append(keys), held.append(np.array(codes, np.int64))
            size += len(codes)
            if size >= BLOCK:
                yield np.concatenate(held), np.fromiter(map(len, held), np.int64, len(held))
                held, size = [], 0
    if held:
        yield np.concatenate(held), np.fromiter(map(len, held), np.int64, len(held))


def _tokens(codes: np.ndarray, table: WordTable) -> np.ndarray:
    if not len(table.tokens):
        return VOCABULARY + ~codes
    return np.where(codes < 0, VOCABULARY + ~codes, table.tokens[codes])


class _Block:
    """Targets and feature rows of the tokens at some positions of a stream."""

    def __init__(self, stream: np.ndarray, at: np.ndarray):
        target = stream[at]
        one, two, three = (stream[at - i].astype(np.uint32) + np.uint32(1) for i in (1, 2, 3))
        a, b, c, d = _FACTORS
        hashes = [one * a, (one * b) ^ (two * c), two * d, (three * c) ^ a]
        hashes = [(x ^ (x >> np.uint32(15))) * b for x in hashes]
        shift = np.uint32(32 - TABLE_BITS)
        self.members = np.flatnonzero(target < VOCABULARY)
        member = target[self.members]
        self.classes = target - VOCABULARY + MEMBER_CLASSES
        self.classes[self.members] = member // MEMBERS
        self.places = member % MEMBERS
        own = (self.classes[self.members].astype(np.uint32) + np.uint32(1)) * d
        self.class_rows = [(x >> shift).astype(np.uint16) for x in hashes]
        self.member_rows = [((x[self.members] ^ own) * c >> shift).astype(np.uint16) for x in hashes]

    def parts(self, table: WordTable) -> Iterator[tuple[int, list[np.ndarray], np.ndarray, np.ndarray]]:
        """The two factors: which, feature rows, starting logits, targets."""
        yield 0, self.class_rows, table.class_bias, self.classes
        yield 1, self.member_rows, table.member_bias[self.classes[self.members]], self.places


def _blocks(codes: np.ndarray, lengths: np.ndarray, table: WordTable) -> Iterator[_Block]:
    """Blocks of at most ``BLOCK`` tokens. Three start marks before each text keep contexts apart."""
    stream = np.full(len(codes) + 3 * len(lengths), VOCABULARY + REST_CLASSES, np.int64)
    at = np.arange(len(codes)) + np.repeat(3 * np.arange(1, len(lengths) + 1), lengths)
    stream[at] = _tokens(codes, table)
    for start in range(0, len(codes), BLOCK):
        yield _Block(stream, at[start:start + BLOCK])


def _probabilities(bias: np.ndarray, weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    logits = weights.take(rows[0], axis=0)
    for r in rows[1:]:
        logits += weights.take(r, axis=0)
    logits += bias
    np.exp(np.clip(logits, -60, 60, out=logits), out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _learn(weights: np.ndarray, uses: np.ndarray, rows: list[np.ndarray], errors: np.ndarray) -> None:
    """One gradient step for each row that a block uses; rows used often take smaller steps."""
    for r in rows:
        order = np.argsort(r, kind="stable")
        ordered = r[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        own, count = ordered[starts], np.diff(np.append(starts, len(r))).astype(np.float32)
        uses[own] += count
        step = LEARNING_RATE / np.sqrt(count * uses[own])
        weights[own] -= np.add.reduceat(errors[order], starts, axis=0) * step[:, None]


def train(docs: DataFrame, table: WordTable) -> Weights:
    """Weights learnt in one pass over the texts of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Weights.empty()
        for codes, lengths in _streams(batches, shared.value, [], []):
            for block in _blocks(codes, lengths, shared.value):
                for i, rows, bias, targets in block.parts(shared.value):
                    if len(targets):
                        errors = _probabilities(bias, model.rows[i], rows)
                        errors[np.arange(len(targets)), targets] -= 1
                        _learn(model.rows[i], model.uses[i], rows, errors)
        if model.uses[0].any():
            parts = [x for r, u in zip(model.rows, model.uses) for x in (r * u[:, None], u)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.concatenate([x.ravel() for x in parts]).tobytes()])], ["sums"])

    learnt = _texts(docs).mapInArrow(steps, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums, np.float32))
    size = 1 << TABLE_BITS
    sums = learnt.treeAggregate(np.zeros(size * (CLASSES + MEMBERS + 2), np.float32), np.add, np.add)
    rows, uses = [], []
    for width in (CLASSES, MEMBERS):
        part, sums = sums[:size * (width + 1)], sums[size * (width + 1):]
        uses.append(part[size * width:])
        rows.append(part[:size * width].reshape(size, width) / np.maximum(uses[-1], 1)[:, None])
    return Weights(tuple(rows), tuple(uses))


def score_texts(docs: DataFrame, counts: DataFrame, table: WordTable, weights: Weights) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for each row of ``docs(doc_id, text)``.

    Scores are log10 probabilities of the whole text with its end; a NULL text is empty. ``n_known``
    counts the tokens found in ``counts``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((table, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, weights = shared.value
        ids, rare = [], []
        for codes, lengths in _streams(batches, table, ids, rare):
            logs = np.empty(len(codes))
            start = 0
            for block in _blocks(codes, lengths, table):
                own = logs[start:start + len(block.classes)]
                for i, rows, bias, targets in block.parts(table):
                    chances = _probabilities(bias, weights.rows[i], rows)[np.arange(len(targets)), targets]
                    if i:
                        own[block.members] += np.log10(chances)
                    else:
                        own[:] = np.log10(chances)
                start += len(own)
            known = codes >= 0
            frequency = np.zeros(len(codes))
            frequency[known] = table.frequency[codes[known]]
            tokens = _tokens(codes, table)
            outside = tokens >= VOCABULARY
            logs[outside] += frequency[outside] - table.rest_norm[tokens[outside] - VOCABULARY]
            starts = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.as_py() for x in ids], ids[0].type), pa.array(lengths),
                 pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                 pa.array(np.add.reduceat(frequency - table.base_norm, starts)),
                 pa.array(np.add.reduceat(logs, starts)), pa.array(rare, pa.list_(pa.int64()))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])
            ids.clear(), rare.clear()

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = cut_lineage(
        _texts(docs).mapInArrow(score, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, "
                                       "score double, rare array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()))
    smoothed = F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))
    rest = (scored.select("row", F.explode("rare").alias("key")).join(counts.select("key", "n"), "key", "left")
            .groupBy("row").agg(F.sum(smoothed).alias("frequency"), F.count("n").alias("found")))
    found, frequency = F.coalesce("found", F.lit(0)), F.coalesce("frequency", F.lit(0.0))
    return (scored.join(rest, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + found).alias("n_known"),
                    (F.col("base_score") + frequency).alias("base_score"),
                    (F.col("score") + frequency).alias("score")))


def score_held_out(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` by a model of the rows outside the held-out fold.

    A row is held out if the CRC-32 of its id, as text, is divisible by ``folds``. Returns the columns
    of :func:`score_texts` with ``held_out`` and ``train_tokens``. A NULL id is held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))
    training = docs.where(~held_out)
    counts = cut_lineage(count_words(training))
    table = word_table(counts)
    weights = train(training, table)
    return (score_texts(docs, counts, table, weights)
            .withColumns({"held_out": held_out, "train_tokens": F.lit(table.total).cast("bigint")}))

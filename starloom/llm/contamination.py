"""Benchmark questions inside documents, also with other numbers, names and units.

Texts become templates: numbers, units and names (capitalised words) are replaced by a placeholder
of their type, other words are lower-cased and lose the punctuation around them. A capitalised word
that starts a sentence may be a name or not, so each text has a template for both readings. Windows
of five template words, joined by hash between documents and benchmark items, tell where an item may
lie in a document. There the two are compared word by word, so a changed word costs one word. The
values in the placeholders must correspond one to one: "3 apples and 3 pears" matches "7 apples and
7 pears" but not "7 apples and 8 pears".
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.membership import key_bitmap, may_contain
from starloom.llm.words import SHINGLE_WORDS, window_hashes
from starloom.session import cut_lineage

UNITS = frozenset("mm cm m km g kg mg l ml s ms min h hour hours minute minutes second seconds day days "
                  "week weeks month months year years inch inches foot feet yard yards mile miles "
                  "ounce ounces pound pounds gallon gallons litre litres liter liters meter meters "
                  "metre metres gram grams kilogram kilograms dollar dollars cent cents euro euros "
                  "percent degree degrees".split())
_NUMBER = re.compile(r"[$€£]?[+-]?\d+(?:[.,/:]\d+)*(?:st|nd|rd|th|%)?")
#: Pairs of words weighed in one step.
COMPARED_AT_ONCE = 2 ** 20
_NAME, _STARTS_SENTENCE = np.uint64(1), np.uint64(2)
_FLAGS = ~np.uint64(7)
_SLOT = np.uint64(4)
_NAME_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"<name>")) & _FLAGS


def _plain(word: str) -> str:
    if word.isalnum():
        return word
    start, end = 0, len(word)
    while start < end and not (word[start].isalnum() or word[start] == "_"):
        start += 1
    while end > start and not (word[end - 1].isalnum() or word[end - 1] == "_"):
        end -= 1
    return word[start:end] or word


class TemplateWords(dict):
    """For each word its template hash; the low bits say that it would be a name inside a
    sentence, that it ends a sentence, and that it fills a placeholder."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        plain = _plain(word)
        lower = plain.lower()
        kind = "<unit>" if lower in UNITS else "<number>" if _NUMBER.fullmatch(plain) else None
        value = xxhash.xxh3_64_intdigest(kind or lower) & ~7
        value |= bool(kind) * 4 | (word[-1] in ".!?:") * 2
        value |= (kind is None and plain[:1].isupper() and plain[1:].islower())
        self[word] = value
        return value


def templates(words: list[str], known: TemplateWords) -> tuple[np.ndarray, np.ndarray]:
    """The template hashes of ``words``, with capitalised words at sentence starts as they are and
    as names."""
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    starts = np.ones(len(words), bool)
    starts[1:] = codes[:-1] & _STARTS_SENTENCE != 0
    names = codes & _NAME != 0
    return tuple(np.where(found, _NAME_HASH, codes & _FLAGS) for found in (names & ~starts, names))


def _windows(source: DataFrame, key: str, bitmap=None) -> DataFrame:
    """The template windows of ``source(key, text)`` that the bitmap may contain, or all."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = TemplateWords()
        for batch in batches:
            rows, hashes, positions = [], [], []
            for row, text in enumerate(batch["text"]):
                plain, named = (window_hashes(t).view(np.int64) for t in templates(text.as_py().split(), known))
                every = np.arange(len(plain))
                for windows, kept in ((plain, every), (named, every[named != plain])):
                    if bitmap is not None:
                        kept = kept[may_contain(bitmap.value, windows[kept])]
                    if len(kept):
                        rows.append(np.full(len(kept), row)), hashes.append(windows[kept]), positions.append(kept)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch[key].take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(hashes)),
                     pa.array(np.concatenate(positions).astype(np.int32))], [key, "window", "position"])

    kind = source.schema[key].dataType.simpleString()
    return (source.where(F.col("text").isNotNull() & F.col(key).isNotNull()).select(key, "text")
            .mapInArrow(cut, f"{key} {kind}, window bigint, position int"))


class _Words:
    """The words of a text for comparison: their plain forms, template hashes and placeholders."""

    def __init__(self, text: str, known: TemplateWords):
        words = text.split()
        self.plain = np.array([_plain(w).lower() for w in words], object)
        self.codes = np.fromiter(map(hash, self.plain), np.int64, len(words))
        as_is, self.template = templates(words, known)
        codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        self.unsure = as_is != self.template
        self.filled = (self.template == _NAME_HASH) | (codes & _SLOT != 0)


def _may_match(item: _Words, doc: _Words, shifts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each shift and word of ``item``: whether the word of ``doc`` there is equal, whether it is equal
    or fills the same kind of placeholder, and whether the latter holds for a whole window around it."""
    size = len(item.codes)
    at = shifts[:, None] + np.arange(size)
    inside = (at >= 0) & (at < len(doc.codes))
    at[~inside] = 0
    same = inside & (item.codes == doc.codes[at])
    alike = same | inside & item.filled & doc.filled[at] & (item.template == doc.template[at])
    width = min(SHINGLE_WORDS, size)
    whole = np.lib.stride_tricks.sliding_window_view(alike, width, axis=1).all(axis=2)
    near = np.zeros_like(alike)
    for i in range(width):
        near[:, i:i + whole.shape[1]] |= whole
    return same, alike, near


def _compare_at(item: _Words, doc: _Words, shift: int) -> tuple[np.ndarray, np.ndarray, bool] | None:
    """The words of ``item`` found in ``doc`` at ``shift``, those of them in whole windows, and whether
    values differ. None if the values do not correspond one to one."""
    size = len(item.plain)
    low, high = max(0, -shift), min(size, len(doc.plain) - shift)
    own, other = slice(low, high), slice(low + shift, high + shift)
    same = (item.plain[own] == doc.plain[other]).astype(bool)
    slots = item.filled[own] & doc.filled[other] & (item.template[own] == doc.template[other])
    unsure = slots & (item.unsure[own] | doc.unsure[other])
    alike = same | slots
    width = min(SHINGLE_WORDS, size)
    whole = np.flatnonzero(np.convolve(alike, np.ones(width, int), "valid") == width)
    near = np.zeros(high - low, bool)
    near[(whole[:, None] + np.arange(width)).ravel()] = True
    sure = near & slots & ~unsure
    pairs = set(zip(item.plain[own][sure], doc.plain[other][sure]))
    forth, back = dict(pairs), {b: a for a, b in pairs}
    if not len(forth) == len(back) == len(pairs):
        return None
    # Values outside whole windows and possible names count where they fit the others.
    for i in np.flatnonzero(slots & ~same | slots & ~near):
        a, b = item.plain[low + i], doc.plain[low + shift + i]
        if forth.setdefault(a, b) != b or back.setdefault(b, a) != a:
            alike[i] = same[i]
    found, in_windows = np.zeros(size, bool), np.zeros(size, bool)
    found[own], in_windows[own] = alike, near & alike
    return found, in_windows, bool((alike & ~same).any())


def _compare(item: _Words, doc: _Words, shifts: list[int], least: float) -> tuple[int, bool]:
    """How many words of ``item`` are found in ``doc`` at ``shifts``, and whether values differ; 0 if it
    can't be ``least`` words.

    All words count at the best shift, and those in whole windows at the others. A table of numbers
    shares windows with an item at thousands of shifts, so all are weighed at once, and only those that
    can still add words are compared in full, the most similar first.
    """
    size = len(item.plain)
    block = max(1, COMPARED_AT_ONCE // size)

    def blocks(values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        for i in range(0, len(values), block):
            yield values[i:i + block], *_may_match(item, doc, values[i:i + block])

    shifts = np.sort(np.array(shifts, np.int64))
    in_reach = np.zeros(size, bool)
    for _, _, _, near in blocks(shifts):
        in_reach |= near.any(axis=0)
    likeness, most = [], 0
    for _, same, alike, near in blocks(shifts):
        alike = alike & near.any(axis=1)[:, None]
        most = max(most, int((alike | in_reach).sum(axis=1).max()))
        likeness.append(alike.sum(axis=1) * (size + 1) + same.sum(axis=1))
    if most < least:
        return 0, False
    best, in_windows, changed = np.zeros(size, bool), np.zeros(size, bool), False
    for part, _, alike, near in blocks(shifts[np.argsort(-np.concatenate(likeness), kind="stable")]):
        counts, left = alike.sum(axis=1), near.any(axis=1)
        while left.any():
            at = int(left.argmax())
            left[at] = False
            compared = _compare_at(item, doc, int(part[at]))
            if compared is None:
                continue
            found, windows, differs = compared
            in_windows |= windows
            changed |= differs
            if found.sum() > best.sum():
                best = found
            left &= (counts > best.sum()) | (near & ~(best | in_windows)).any(axis=1)
    return int((best | in_windows).sum()), changed


def _compared(pairs: DataFrame, docs: DataFrame, benchmark: DataFrame, coverage: float) -> DataFrame:
    """``doc_id, item_id, n_words, matched, changed_values`` for ``pairs(doc_id, item_id, shifts)``."""
    pairs = cut_lineage(pairs)
    needed = docs.sparkSession.sparkContext.broadcast(key_bitmap(pairs, F.xxhash64("doc_id")))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(needed.value, batch["key"].to_numpy()))).select(["doc_id", "text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, last, doc = TemplateWords(), None, None
        for batch in batches:
            sizes, matched, changed = [], [], []
            for text, item_text, shifts in zip(*(batch[c].to_pylist() for c in ("text", "item_text", "shifts"))):
                if text != last:
                    last, doc = text, _Words(text, known)
                item = _Words(item_text, known)
                found = _compare(item, doc, shifts, coverage * len(item.plain))
                sizes.append(len(item.plain)), matched.append(found[0]), changed.append(found[1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["item_id"], pa.array(sizes, pa.int32()), pa.array(matched, pa.int32()),
                 pa.array(changed, pa.bool_())], ["doc_id", "item_id", "n_words", "matched", "changed_values"])

    doc_kind, item_kind = (t.schema[k].dataType.simpleString() for t, k in ((docs, "doc_id"), (benchmark, "item_id")))
    texts = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
             .mapInArrow(wanted, f"doc_id {doc_kind}, text string"))
    items = benchmark.where("text IS NOT NULL").select("item_id", F.col("text").alias("item_text"))
    return (pairs.join(items, "item_id").join(texts, "doc_id").select("doc_id", "item_id", "shifts", "item_text", "text")
            .mapInArrow(compare, f"doc_id {doc_kind}, item_id {item_kind}, n_words int, matched int, changed_values boolean"))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.75) -> DataFrame:
    """Documents of ``docs(doc_id, text)`` that contain an item of ``benchmark(item_id, text)``.

    Returns ``doc_id, item_id, n_words, matched, coverage, changed_values``: one row for each
    document and item of which at least ``coverage`` of the words are found with corresponding
    values; ``changed_values`` tells that numbers, names or units differ. An item of fewer than five
    words is found only in texts that consist of it. Rows without id or text take no part, of rows
    with a repeated id the best match counts, other columns are ignored.
    """
    items = _windows(benchmark, "item_id").withColumnRenamed("position", "item_position")
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(items, F.col("window")))
    pairs = (_windows(docs, "doc_id", bitmap).join(items, "window").groupBy("doc_id", "item_id")
             .agg(F.collect_set(F.col("position") - F.col("item_position")).alias("shifts")))
    share = F.col("matched") / F.col("n_words")
    return (_compared(pairs, docs, benchmark, coverage).withColumn("coverage", share).where(F.col("coverage") >= coverage)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("coverage", "matched", "n_words", "changed_values")).alias("best"))
            .select("doc_id", "item_id", "best.n_words", "best.matched", "best.coverage", "best.changed_values"))

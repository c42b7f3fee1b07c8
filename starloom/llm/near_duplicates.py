"""Near-duplicate documents: MinHash bands, odd sketches, exact confirmation.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at
least 0.75. The work is split so that no step holds a group of copies in one task:

1. Each document gets 24 bands of 4 MinHash samples; documents meet where a band is equal (a pair
   at 0.75 shares no band once in 9,000). It also gets an odd sketch: up to 1,024 further MinHash
   samples folded into a parity bitmap, whose XOR with another counts the samples in which two
   documents differ.
2. Equal shingle sets are merged first, so exact copies never form pairs.
3. In each band bucket every set is compared with the bucket's smallest document.
4. Where that leaves several components in a bucket, the sets outside its most frequent component are
   compared with the sets of other components, in blocks. Sketches drop those that are too far from the
   threshold of every other; the rest are compared on full sets inside the task, which returns only
   links that join components. So every pair of a bucket is either compared or known to be connected,
   but the rows that leave a task grow with the number of sets, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.membership import key_bitmap, may_contain
from starloom.llm.words import WordHashes, mix, split_words, window_hashes
from starloom.operators.components import connected_components
from starloom.session import cut_lineage

BANDS, ROWS = 24, 4
SAMPLES = BANDS * ROWS
SKETCH_SAMPLE_BITS = 10
SKETCH_BITS = 2048
SIMILARITY_PERCENT = 75
#: Sets of a bucket, and shingles in them, that are compared with each other or with another block at a time.
BLOCK_SETS, BLOCK_SHINGLES = 2048, 1 << 21
SIGNATURE = ("doc_id bigint, n_shingles bigint, fingerprint binary, n_samples int, sketch array<bigint>, "
             "bands array<bigint>")


NUMPY = SimpleNamespace(exp=np.exp, log=np.log, sqrt=np.sqrt, least=np.minimum, greatest=np.maximum, lit=float)


def may_be_linked(differing_bits, x_shingles, y_shingles, samples, f=NUMPY):
    """Whether two sets can be linked by their sketches: holds for all linked pairs, but for errors
    beyond five standard deviations. ``samples`` is the number of both together; ``f`` has the
    functions for the arguments' kind, numpy arrays or Spark columns.

    A sample is the least shingle in one of ``ranges`` ranges, so short texts have nearly all their
    shingles as samples and long ones a sample in every range. Of the samples of two texts taken
    together, a share as large as their similarity is equal, with the deviation of a draw without
    replacement from the shingles of both. The differing bits estimate the number of differing
    samples within an eighth.
    """
    share, half, ranges = SIMILARITY_PERCENT / 100, SKETCH_BITS / 2, float(1 << SKETCH_SAMPLE_BITS)
    differing = f.log(1 - f.least(differing_bits, f.lit(half - 8)) / half) * -half

    def filled(shingles):
        return (1 - f.exp(shingles / -ranges)) * ranges

    together = (x_shingles + y_shingles) / (1 + share)
    equal = filled(together) * share
    apart = 1 - equal * 2 / (filled(x_shingles) + filled(y_shingles))
    deviation = f.sqrt(equal * (1 - share) * (1 - filled(together) / together))
    return ((f.least(x_shingles, y_shingles) * 100 >= f.greatest(x_shingles, y_shingles) * SIMILARITY_PERCENT)
            & (differing * 0.875 <= samples * apart + deviation * 10 + 2))


def _sample_constants() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20)
    factors = draw.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors[:, None], draw.integers(0, 2**63, SAMPLES, dtype=np.uint64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    factors, salts = _sample_constants()
    weights = salts[:ROWS] | np.uint64(1)
    for batch in batches:
        sizes, prints, sampled, sketches, bands = [], [], [], [], []
        for text in batch["text"]:
            shingles = np.unique(window_hashes(hashes.of(split_words(text.as_py()))))
            sizes.append(len(shingles))
            if not len(shingles):
                prints.append(None), sampled.append(0), sketches.append(None), bands.append(None)
                continue
            prints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            samples = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
            for start in range(0, len(shingles), 4096):
                block = shingles[start:start + 4096] * factors
                np.minimum(samples, block.min(axis=1), out=samples)
            samples = mix(samples + salts)
            bands.append(mix((samples.reshape(BANDS, ROWS) * weights).sum(axis=1)
                             + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            # Shingles are sorted hashes: the first in each range of values is the range's minimum.
            part = shingles >> np.uint64(64 - SKETCH_SAMPLE_BITS)
            lowest = mix(shingles[np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))])
            odd = np.bincount((lowest % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
            sampled.append(len(lowest))
            sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
             pa.array(sampled, pa.int32()), pa.array(sketches, longs), pa.array(bands, longs)],
            ["doc_id", "n_shingles", "fingerprint", "n_samples", "sketch", "bands"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def _close(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches leave a link possible."""
    sketch = nodes.select("node", "n_shingles", "n_samples", "sketch")
    bits = sum(F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_BITS // 64))
    possible = may_be_linked(bits, F.col("x.n_shingles"), F.col("y.n_shingles"),
                             F.col("x.n_samples") + F.col("y.n_samples"), F)
    return (pairs.join(sketch.alias("x"), F.col("a") == F.col("x.node"))
            .join(sketch.alias("y"), F.col("b") == F.col("y.node")).where(possible).select("a", "b"))


def _sets_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``node, shingles`` of the documents in ``ids(id)``, and of a few others."""
    needed = docs.sparkSession.sparkContext.broadcast(key_bitmap(ids, F.xxhash64("id")))

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            wanted = may_contain(needed.value, batch["key"].to_numpy())
            batch = batch.filter(pa.array(wanted))
            sets = [np.unique(window_hashes(hashes.of(split_words(t.as_py())))).view(np.int64)
                    for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return (_texts(docs).where("doc_id IS NOT NULL").withColumn("key", F.xxhash64("doc_id"))
            .mapInArrow(shingle_sets, "node bigint, shingles array<bigint>"))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that are linked by their full shingle sets."""
    return (pairs.join(sets.alias("x"), F.col("a") == F.col("x.node"))
            .select("a", "b", F.col("shingles").alias("of_a"))
            .join(sets.alias("y"), F.col("b") == F.col("y.node"))
            .withColumn("shared", F.size(F.array_intersect("of_a", "shingles")))
            .where(100 * F.col("shared") >= SIMILARITY_PERCENT
                   * (F.size("of_a") + F.size("shingles") - F.col("shared")))
            .select("a", "b"))


def with_possible_links(rows: dict[str, np.ndarray]) -> np.ndarray:
    """Which rows may be linked with a row of another component, by their sketches."""
    found = np.zeros(len(rows["node"]), bool)
    sketches, shingles, samples = rows["sketch"], rows["n_shingles"], rows["n_samples"]
    for i in np.flatnonzero(rows["outside"]):
        others = np.flatnonzero(rows["component"] != rows["component"][i])
        bits = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        possible = others[may_be_linked(bits, shingles[i], shingles[others], samples[i] + samples[others])]
        found[possible] = True
        found[i] |= len(possible) > 0
    return found


def joining_links(nodes: np.ndarray, components: np.ndarray, outside: np.ndarray, shingles: np.ndarray,
                  sizes: np.ndarray) -> list[tuple[int, int]]:
    """Linked pairs that join all ``components`` with a link between them, as few as that takes.
    ``shingles`` holds the sets one after the other, ``sizes`` their sizes."""
    used, codes = np.unique(shingles, return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    joined, links, own = components.copy(), [], np.zeros(len(used), bool)
    for i in np.flatnonzero(outside):
        mine = codes[starts[i]:starts[i] + sizes[i]]
        own[mine] = True
        shared = np.add.reduceat(own[codes], starts, dtype=np.int64)
        own[mine] = False
        linked = np.flatnonzero((100 * shared >= SIMILARITY_PERCENT * (sizes[i] + sizes - shared)) & (joined != joined[i]))
        for component, at in zip(*np.unique(joined[linked], return_index=True)):
            links.append((int(nodes[i]), int(nodes[linked[at]])))
            joined[joined == component] = joined[i]
    return links


def _by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``key`` together; batches are sorted by it."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        if not len(rows):
            continue
        key = rows["key"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        for start, end in zip(starts, starts[1:]):
            yield rows.slice(start, end - start).combine_chunks()
        held = rows.slice(starts[-1])  # the next batch may go on with it
    if held is not None:
        yield held.combine_chunks()


def _compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _by_key(batches):
        rows = {c: block[c].to_numpy() for c in ("node", "component", "outside", "n_shingles", "n_samples")}
        rows["sketch"] = block["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(block), -1)
        kept = block.select(["key", "node", "component", "outside"]).filter(pa.array(with_possible_links(rows)))
        yield from kept.to_batches()


def _compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _by_key(batches):
        sets = block["shingles"].combine_chunks()
        links = joining_links(*(block[c].to_numpy() for c in ("node", "component", "outside")), sets.flatten().to_numpy(),
                              sets.value_lengths().to_numpy().astype(np.int64))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])


def _links_between_components(shared: DataFrame, nodes: DataFrame, labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all components with linked sets in a bucket of ``shared``."""
    placed = cut_lineage(
        shared.where("n > 2").join(labels, "node", "left")
        .select("bucket", "node", "n_shingles", F.coalesce("component", "node").alias("component")))
    usual = (placed.groupBy("bucket", "component").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
             .groupBy("bucket").agg(
                 F.max_by("component", F.struct("sets", "component")).alias("usual"), F.count("*").alias("components"),
                 F.ceil(F.greatest(F.sum("sets") / BLOCK_SETS, F.sum("shingles") / BLOCK_SHINGLES)).alias("blocks"))
             .where("components > 1"))
    # Each pair of blocks meets once, in the task of its key.
    own = F.pmod(F.xxhash64("node"), "blocks")
    meeting = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                          lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)))
    dealt = (placed.drop("n_shingles").join(usual, "bucket")
             .select(F.explode(meeting).alias("key"), "node", "component", (F.col("component") != F.col("usual")).alias("outside"))
             .join(nodes.select("node", "n_shingles", "n_samples", "sketch"), "node"))
    possible = cut_lineage(dealt.repartition("key").sortWithinPartitions("key").mapInArrow(
        _compare_sketches, "key bigint, node bigint, component bigint, outside boolean"))
    return (possible.join(_sets_of(possible.select(F.col("node").alias("id")), docs), "node")
            .repartition("key").sortWithinPartitions("key").mapInArrow(_compare_sets, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest document reachable over links, ``kept`` marks that document.
    Texts without words (NULL or blank) have no shingles and are linked with nothing. Rows with a
    repeated ``doc_id`` count as one document for links. Rows without an id take no part: their
    component is NULL, and they are kept. Other columns are ignored.
    """
    signatures = cut_lineage(_texts(docs).mapInArrow(_signatures, SIGNATURE))
    nodes = cut_lineage(
        signatures.where("fingerprint IS NOT NULL AND doc_id IS NOT NULL").groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"),
             *(F.first(c).alias(c) for c in ("n_shingles", "n_samples", "sketch", "bands"))))
    members = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    firsts = (members.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("n"))
              .where("n > 1"))
    shared = cut_lineage(members.join(firsts, "bucket"))
    to_first = shared.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    pairs = cut_lineage(_close(to_first, nodes))
    links = cut_lineage(_linked(pairs, _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs)))
    labels = connected_components(links)
    more = cut_lineage(_links_between_components(shared, nodes, labels, docs))
    if more.limit(1).count():
        labels = connected_components(links.union(more))

    # A document belongs to the component of the smallest document with its shingle set. Copies
    # of an id with other texts are tied together by the id itself.
    grouped = (nodes.join(labels, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (signatures.join(grouped, "fingerprint", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))

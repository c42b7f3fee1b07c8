"""The language of whole texts: nearest centroid of TF-IDF vectors over letter n-grams.

A text becomes a vector of the letter runs of one to three bytes in it, hashed to a fixed width,
weighted by how rare each run is in the training texts, and normalised. Each language has several
centroids, clustered from its texts, so that it may have more than one register or spelling. The
centroid with the highest cosine names the language. A text farther from it than nearly all training
texts of that centroid is marked as not accepted: it may be in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH_BITS = 14
#: Texts of each language that its centroids are clustered from, about. All training texts count
#: for the weights.
TEXTS_PER_LANGUAGE = 1_000
CENTROIDS = 4
#: Share of a centroid's own texts that are farther from it than any accepted text.
REJECTED_SHARE = 0.005

_LETTER_BYTES = bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256))
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def letter_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of one to three bytes of the lower-cased ``text`` and how often each occurs;
    whatever is no letter counts as a space, and runs of spaces as one."""
    cleaned = b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTER_BYTES).split())
    if not cleaned:
        return np.empty(0, np.int64), np.empty(0)
    codes = np.frombuffer(b" " + cleaned + b" ", np.uint8).astype(np.uint32)
    hashed = codes * _FACTORS[0]
    found = [hashed[1:-1]]
    for width in (1, 2):
        hashed = (hashed[:-1] ^ (hashed[:-1] >> 15)) * _FACTORS[width] + codes[width:]
        found.append(hashed * _FACTORS[0])
    counts = np.bincount(np.concatenate(found) >> np.uint32(32 - WIDTH_BITS), minlength=1 << WIDTH_BITS)
    used = np.flatnonzero(counts)
    return used, counts[used].astype(np.float64)


@dataclass
class LanguageModel:
    languages: np.ndarray
    #: A row for each centroid, and the least cosine it accepts.
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray

    def nearest(self, text: str) -> tuple[str | None, float, bool]:
        """Language, cosine and whether it is accepted; no language for a text without letters."""
        if not len(self.languages) or not has_letter(text):
            return None, 0.0, False
        cosines = _similarities(text, self.weights, self.centroids)
        best = int(cosines.argmax())
        return self.languages[best], float(min(1.0, cosines[best])), bool(cosines[best] >= self.least[best])


def _vector(text: str, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    used, counts = letter_runs(text)
    values = (1 + np.log(counts)) * weights[used]
    return used, values / max(np.sqrt((values ** 2).sum()), 1e-12)


def _similarities(text: str, weights: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    used, values = _vector(text, weights)
    return centroids[:, used] @ values


def cluster_texts(texts: list[str], weights: np.ndarray, count: int = CENTROIDS) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` normalised centroids of ``texts`` by cosine, and the least cosine of each."""
    points = np.zeros((len(texts), len(weights)), np.float32)
    for row, text in zip(points, texts):
        used, values = _vector(text, weights)
        row[used] = values
    # The first centroids range from the most typical text to the most unusual.
    typical = np.argsort(points @ points.mean(axis=0), kind="stable")
    count = min(count, len(points))
    centroids = points[typical[(2 * np.arange(count) + 1) * len(points) // (2 * count)]]
    for _ in range(8):
        nearest = (points @ centroids.T).argmax(axis=1)
        used = np.unique(nearest)
        centroids = np.stack([points[nearest == i].mean(axis=0) for i in used])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    cosines = points @ centroids.T
    nearest = cosines.argmax(axis=1)
    kept = np.unique(nearest)
    return centroids[kept], np.array([np.quantile(cosines[nearest == i, i], REJECTED_SHARE) for i in kept])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << WIDTH_BITS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            counts[letter_runs(text.as_py())[0]] += 1
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["run", "texts"])


def learn_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs(doc_id, text, lang)``; rows without a language, or with a text that is NULL,
    take no part.

    Weights come from all texts. Centroids come from about ``texts_per_language`` texts of each
    language, chosen by a hash of id and text; each language is clustered in a task of its own.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").count().collect()  # a row for each language
    width = 1 << WIDTH_BITS
    texts = np.zeros(width)
    found = (known.select("text").mapInArrow(_document_counts, "run bigint, texts bigint")
             .groupBy("run").agg(F.sum("texts").alias("texts")).toArrow())
    total = sum(r["count"] for r in sizes)
    texts[found["run"].to_numpy()] = found["texts"].to_numpy()
    weights = np.log((1 + total) / (1 + texts)) + 0.1
    if not sizes:
        return LanguageModel(np.empty(0, object), np.zeros((0, width)), np.zeros(0), weights)

    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], min(1.0, texts_per_language / r["count"]))))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def cluster(texts: pd.DataFrame) -> pd.DataFrame:
        own = sorted(filter(has_letter, texts["text"]))  # rows arrive in any order
        if not own:
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        centroids, least = cluster_texts(own, shared.value)
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": list(centroids), "least": least})

    rows = (known.where(place < share[F.col("lang")]).groupBy("lang")
            .applyInPandas(cluster, "lang string, centroid array<float>, least double").toPandas())
    rows = rows.sort_values("lang", kind="stable")
    centroids = np.stack(rows["centroid"]) if len(rows) else np.zeros((0, width))
    return LanguageModel(rows["lang"].to_numpy(), centroids, rows["least"].to_numpy(), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``language``, ``similarity`` (0 to 1) and ``accepted``, which replace columns of
    those names. Only the whole ``text`` decides. A text that is NULL or has no letter has no
    language, similarity 0 and isn't accepted."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, similarity double, accepted boolean")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            yield pd.DataFrame([shared.value.nearest(text or "") for text in part],
                               columns=["language", "similarity", "accepted"])

    added = ("language", "similarity", "accepted")
    kept = [c for c in docs.columns if c.lower() not in added]
    return (docs.select(F.struct(*kept).alias("row"), identify("text").alias("found"))
            .select(*(F.col("row")[c].alias(c) for c in kept), *(F.col("found")[c].alias(c) for c in added)))

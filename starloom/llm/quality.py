"""Document quality learnt from preferences: a Bradley-Terry model over text features.

The model gives each text a strength. The chance that text a is preferred to text b is the
logistic function of the difference of their strengths, which are linear in features of the
text. It is fitted on pairs of a good and a bad text by the logistic loss on their feature
differences. A quantile of the fitted strengths, the share of bad texts among the labelled ones,
becomes the threshold between bad and good.

Every labelled text takes part. Tasks fit the model on equal parts of them, and the parts' weights are
averaged. Scaling and threshold come from all of them together.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordering import with_sort_position
from starloom.session import cut_lineage

#: Labelled rows that one task fits weights on, about.
PART_ROWS = 20_000
#: Pairs drawn for a part; more if it takes more for each of its rows to be in one.
PAIRS = 100_000
#: More labels than this are joined to the texts instead of broadcast.
BROADCAST_LABELS = 1_000_000
#: The score given to a text whose strength lies at the threshold.
THRESHOLD_SCORE = 0.3

_BYTE_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"|", b"*&$%#@~^=_+<>\\/{}[]`",
               b"\n", b" \t")
_LETTERS = b"abcdefghijklmnopqrstuvwxyz"


def text_features(text: bytes) -> np.ndarray:
    """Proportions and logarithms that describe the whole ``text``, whatever its language."""
    size = max(len(text), 1)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    kinds = [counts[list(kind)].sum() / size for kind in _BYTE_KINDS]
    words = text.split()
    n = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    repeats = sum(map(operator.eq, words, words[1:])) / n
    distinct = len(set(words)) / n
    shares = [*kinds, counts[list(_LETTERS)].sum() / size, repeats, distinct,
              (lengths <= 3).sum() / n, (lengths >= 15).sum() / n]
    sizes = [math.log1p(len(words)), math.log1p(lengths.sum() / n),
             distinct * math.log1p(len(words))]
    return np.array([*shares, *np.sqrt(shares), *sizes])


@dataclass
class PreferenceModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return self.scaled(features) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; ``THRESHOLD_SCORE`` at the threshold."""
        above = self.strengths(features) - self.threshold
        at_threshold = math.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE))
        return 1 / (1 + np.exp(-np.clip(above + at_threshold, -500, 500)))


def fit_weights(rows: np.ndarray, good: np.ndarray, seed: int = 5) -> np.ndarray:
    """Weights of the scaled features in ``rows``, marked ``good`` or not, of which there are both kinds.
    Every row is in at least one pair."""
    width, pairs = rows.shape[1], max(PAIRS, len(rows))
    draw = np.random.default_rng(seed)
    better, worse = (np.resize(draw.permutation(np.flatnonzero(kind)), pairs) for kind in (good, ~good))
    differences = rows[better] - rows[draw.permutation(worse)]
    weights = np.zeros(width)
    for _ in range(12):  # Newton steps of the penalised logistic loss
        doubt = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
        gradient = differences.T @ doubt / pairs - 1e-3 * weights
        curvature = (differences * (doubt * (1 - doubt))[:, None]).T @ differences / pairs
        weights += np.linalg.solve(curvature + 1e-3 * np.eye(width), gradient)
    return weights


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_features(text.as_py()) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.list_(pa.float64())), batch["quality"], batch["part"]], ["features", "quality", "part"])


def _labelled_features(docs: DataFrame, labels: DataFrame, part_rows: int) -> DataFrame:
    """``features, quality, part`` of all labelled texts."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
    count = known.count()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, round(count / part_rows)))).cast("int")
    known = known.select("doc_id", F.col("quality").cast("int").alias("quality"), part.alias("part"))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .join(F.broadcast(known) if count <= BROADCAST_LABELS else known, "doc_id").select("text", "quality", "part")
            .mapInArrow(_features, "features array<double>, quality int, part int"))


def learn_quality(docs: DataFrame, labels: DataFrame, part_rows: int = PART_ROWS) -> PreferenceModel:
    """Fit on all rows of ``labels(doc_id, quality)`` and the texts of ``docs(doc_id, text)``. Labels that
    are NULL or have no text are left out. Without both good and bad texts, every text is good."""
    found = cut_lineage(_labelled_features(docs, labels, part_rows))
    width = len(text_features(b""))
    columns = [F.col("features")[i] for i in range(width)]
    n, bad, *about = found.agg(F.count(F.lit(1)), F.count_if(F.col("quality") == 0),
                               *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if bad in (0, n):
        return PreferenceModel(np.zeros(width), np.ones(width), np.zeros(width), -1.0)
    model = PreferenceModel(np.array(about[:width]), np.array(about[width:]) + 1e-6, np.zeros(width), 0.0)

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        features, good = np.stack(part["features"]), part["quality"].to_numpy() != 0
        order = np.lexsort((good, *features.T))  # rows arrive in any order
        weights = [fit_weights(model.scaled(features)[order], good[order])] if 0 < good.sum() < len(good) else []
        return pd.DataFrame({"weights": weights, "n": [len(part)] * len(weights)})

    fitted = found.groupBy("part").applyInPandas(fit, "weights array<double>, n bigint").orderBy("n", "weights").collect()
    if fitted:
        model.weights = np.average([r.weights for r in fitted], axis=0, weights=[r.n for r in fitted])

    @F.pandas_udf("double")
    def strength(features: pd.Series) -> pd.Series:
        return pd.Series(model.strengths(np.stack(features)) if len(features) else [], dtype="float64")

    ranked = with_sort_position(found.select(strength("features").alias("strength")), [F.col("strength")], "place")
    model.threshold = ranked.where(F.col("place").isin(bad, bad + 1)).agg(F.avg("strength")).first()[0]
    return model


def score_quality(docs: DataFrame, model: PreferenceModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1, replacing one of that name. Only the
    whole text decides; a NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(shared.value.scores(np.stack([text_features(t) for t in part]))
                            if len(part) else [], dtype="float64")

    return docs.withColumn("quality_score", score(F.coalesce("text", F.lit("")).cast("binary")))

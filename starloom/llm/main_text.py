"""The main text of web pages: boosted trees over page elements, decoded along the page tree.

The trees estimate for each element whether it holds main text. Elements are then chosen together:
an element can only be chosen if its parent is, and of all such choices the likeliest one for the
page wins. So an article is never cut out of a rejected sidebar, and a paragraph that looks like any
other is rejected with the comment section around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.boosted_trees import BoostedTrees, fit
from starloom.llm.page_layouts import layouts
from starloom.llm.page_tree import PageTree

TRAINING_PAGES = 600


@lru_cache(maxsize=1)
def train_page_model(pages: int = TRAINING_PAGES, seed: int = 1) -> BoostedTrees:
    """Fit on invented layouts; an element counts as main text if any block below it does."""
    rows, target = [], []
    for layout in layouts(pages, seed):
        tree, main = PageTree(layout.html), set(layout.main)
        holds = np.zeros(len(tree.tags), bool)
        for node, text in tree.blocks:
            while text in main and node >= 0 and not holds[node]:
                holds[node] = True
                node = tree.parents[node]
        rows.append(tree.features()), target.append(holds)
    return fit(np.concatenate(rows), np.concatenate(target).astype(float))


def chosen_elements(parents: list[int], chances: np.ndarray) -> np.ndarray:
    """The likeliest set of elements in which every element's parent is chosen too."""
    gain = np.log(np.clip(chances, 1e-9, 1 - 1e-9)) - np.log(np.clip(1 - chances, 1e-9, 1 - 1e-9))
    best = gain.tolist()
    for node in range(len(parents) - 1, 0, -1):
        best[parents[node]] += max(0.0, best[node])
    chosen = np.zeros(len(parents), bool)
    for node, parent in enumerate(parents):
        chosen[node] = best[node] > 0 and (parent < 0 or chosen[parent])
    return chosen


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """The main text of each page: its chosen blocks in page order, joined by a space."""
    trees = [PageTree(html) for html in pages]
    if not trees:
        return []
    chances = model.probabilities(np.concatenate([tree.features() for tree in trees]))
    texts, start = [], 0
    for tree in trees:
        chosen = chosen_elements(tree.parents, chances[start:start + len(tree.tags)])
        texts.append(" ".join(text for node, text in tree.blocks if chosen[node]))
        start += len(tree.tags)
    return texts


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with a column ``text`` of each page's main text, replacing one of that name.

    White space inside a block becomes one space. NULL, empty and textless pages give "".
    """
    model = pages.sparkSession.sparkContext.broadcast(train_page_model())

    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            found = [t for i in range(0, len(part), 256) for t in main_texts(part[i:i + 256].tolist(), model.value)]
            yield pd.Series(found, dtype=object)

    return pages.withColumn(text, extract(F.coalesce(html, F.lit(""))))

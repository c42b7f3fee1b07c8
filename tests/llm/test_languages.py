"""Language identification on texts made up here from three invented vocabularies."""

import random

import pytest

from starloom.llm.languages import cluster_texts, has_letter, identify_languages, learn_languages, letter_runs

SYLLABLES = {"xa": "ba lo mi nu ter", "xb": "sch ung ein ver zü", "xc": "ção nho que ões lha"}


def made_up_text(lang: str, draw: random.Random, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    return [(i, made_up_text(lang, draw, draw.choice([2, 10, 80])), lang)
            for i, lang in enumerate(draw.choices(list(SYLLABLES), k=600))]


def test_held_out_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = learn_languages(docs.where("doc_id < 400"))
    found = identify_languages(docs.where("doc_id >= 400"), model).collect()
    assert len(found) == 200 and sum(r.language == r.lang for r in found) >= 196
    assert sum(r.accepted for r in found) >= 170 and all(0 <= r.similarity <= 1 for r in found)
    assert len(model.languages) == 3 * 4 and model.weights.min() > 0


def test_odd_texts(spark, rows):
    docs = spark.createDataFrame([*rows, (None, None, None), (1, "ba", None), (2, None, "xa"), (3, "", "xb")], "doc_id int, text string, lang string")
    model = learn_languages(docs)
    odd = [(1, None, 7), (1, "", 7), (2, " 12 !?\n", 7), (None, "balomi " * 200_000, 7), (4, "漢字かな", 7), (4, "漢字かな", 7)]
    found = identify_languages(spark.createDataFrame(odd, "doc_id int, text string, accepted int"), model).collect()
    assert [r.language is None for r in found] == [True, True, True, False, False, False]
    assert found[3].language == "xa" and found[3].doc_id is None
    assert [r.accepted for r in found[4:]] == [False, False] and found[4] == found[5]
    assert identify_languages(docs.limit(0), model).count() == 0
    untrained = learn_languages(docs.limit(0))
    assert {r.language for r in identify_languages(docs, untrained).collect()} == {None}


def test_runs_ignore_case_and_signs():
    assert [x.tolist() for x in letter_runs("Äb  12-c")] == [x.tolist() for x in letter_runs("äB\n(c)")]
    assert len(letter_runs("1 2")[0]) == 0 and has_letter("1é") and not has_letter("12 ²!")


def test_clusters_of_few_texts():
    import numpy as np
    centroids, least = cluster_texts(["balo"] * 3, np.ones(1 << 14))
    assert len(centroids) == 1 and np.isclose(least[0], 1, atol=1e-5)

"""Operators on document tables against brute-force versions, on small rows made up here."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from starloom.llm.contamination import TemplateWords, _compare, _Words, find_benchmark_items
from starloom.llm.language_model import score_held_out
from starloom.llm.mixture import mix_sources
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm.quality import learn_quality, score_quality, text_features
from starloom.llm.repeated_lines import PerfectHash, remove_repeated_lines
from starloom.llm.sharding import assign_shards
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, source string, shard string, n int"


def made_up_texts(count: int, seed: int = 0) -> list[str]:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeghilnorst", k=draw.randint(1, 8))) for _ in range(300)]
    return [" ".join(draw.choices(words, k=draw.randint(5, 90))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts(60)
    copies = [t.replace(" ", "  ").upper() for t in texts[:10]]
    near = [t + " one more" for t in texts[10:30]]
    odd = [None, "", " \n ", "word", "word", "é\nÉ", "long " * 30_000]
    found = [(i, t, f"s{i % 3}", "own", 1) for i, t in enumerate(texts + copies + near + odd)]
    return found + [found[3], (None, texts[5], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_of_all_pairs(rows):
    sets = [(i, shingles(t)) for i, t, *_ in rows]
    group = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if None not in (a, b) and x and y and 100 * len(x & y) >= 75 * len(x | y) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return Counter((i, len(s), group[i], i is None or group[i] == i) for i, s in sets)


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    assert Counter(map(tuple, near_duplicates(docs).collect())) == groups_of_all_pairs(rows)
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_of_long_texts(spark):
    draw, rows = random.Random(4), []
    for size in (2_000, 5_000, 10_000, 20_000):
        for similarity in (0.74, 0.752, 0.77, 0.8):
            words = [f"w{draw.randrange(10**9)}" for _ in range(2 * size)]
            own = round(size * (1 - similarity) / (1 + similarity))
            rows += [(len(rows), " ".join(words[:size])), (len(rows) + 1, " ".join(words[own:size + own]))]
    expected = groups_of_all_pairs(rows)
    assert sum(not kept for *_, kept in expected) == 12
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert Counter(map(tuple, found.collect())) == expected


def test_near_duplicates_in_a_large_group(spark, monkeypatch):
    monkeypatch.setattr("starloom.llm.near_duplicates.BLOCK_SETS", 50)
    draw = random.Random(9)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(240):  # each differs from the others in up to three words, so many lie near the threshold
        own = list(words)
        for _ in range(draw.choice([1, 1, 2, 3])):
            own[draw.randrange(60)] = f"x{draw.randrange(400)}"
        rows.append((i, " ".join(own)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    expected = groups_of_all_pairs(rows)
    assert len({component for _, _, component, _ in expected}) > 5
    assert Counter(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("broadcast_keys", [1_000, 0])
def test_repeated_lines(spark, empty, broadcast_keys):
    texts = [f"own {i}\n  Shared line\t\n\nrare" if i < 3 else f"shared LINE\nown {i}" for i in range(6)] + [None, "", "shared line"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = remove_repeated_lines(docs, min_documents=7, broadcast_keys=broadcast_keys)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.most_documents) for r in found.collect()} == {
        **{i: (f"own {i}\n\nrare", 4, 1, 7) for i in range(3)}, **{i: (f"own {i}", 2, 1, 7) for i in range(3, 6)},
        6: ("", 1, 0, 0), 7: ("", 1, 0, 0), 8: ("", 1, 1, 7)}
    assert remove_repeated_lines(empty).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5_000, dtype=np.uint64))
    assert sorted(PerfectHash.build(keys).numbers(keys)) == list(range(len(keys)))


def test_shards_hold_equal_numbers(docs, rows, empty):
    found = assign_shards(docs, 7).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert assign_shards(empty, 7).count() == 0


def test_one_more_shard_moves_few_rows(spark):
    docs = spark.range(4_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    before, after = ({r.doc_id: r.shard for r in assign_shards(docs, n).collect()} for n in (10, 11))
    assert sum(before[i] != after[i] for i in before) < 0.4 * len(before)


def test_own_columns_come_back_unchanged(spark):
    own = ["last", "passes", "copies", "rank", "run", "runs", "cell", "own", "part", "tokens", "budget"]
    docs = spark.range(30).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"), F.lit(0).alias("epoch"),
                                  F.lit("a").alias("shard"), *(F.concat(F.lit(c), F.col("id")).alias(c) for c in own))
    mixed = mix_sources(docs, {"kind": F.col("shard")}, {})
    dealt = assign_shards(mixed, 4)
    assert dealt.columns == ["doc_id", "text", *own, "epoch", "shard", "slot"]
    found = dealt.collect()
    assert len(found) == 30 and all(r[c] == f"{c}{r.doc_id}" for r in found for c in own)


def test_mixture_reaches_its_weights(spark, empty):
    rows = [(i, "w " * 10, "a" if i < 600 else "b" if i < 900 else "c") for i in range(1_000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    levels, weights = {"kind": F.when(F.col("source") == "a", "x").otherwise("y"), "source": F.col("source")}, {"kind": {"x": 1, "y": 1}, "source": {"a": 1, "b": 1, "c": 1}}
    found = mix_sources(docs, levels, weights, total_tokens=4_000, max_epochs=1)
    # "c" holds 1,000 tokens, all of its share; "a" and "b" give a part of theirs.
    assert {r.source: r["count"] for r in found.groupBy("source").count().collect()} == {"a": 200, "b": 100, "c": 100}
    short = mix_sources(docs, levels, weights, total_tokens=9_000, max_epochs=1)
    # "c" can't give 2,250: its sibling "b" gives more first, then the other branch.
    assert {r.source: r["count"] for r in short.groupBy("source").count().collect()} == {"a": 500, "b": 300, "c": 100}
    whole = mix_sources(docs, levels, weights)
    assert whole.select("doc_id").distinct().count() == 1_000
    assert mix_sources(empty, levels, {}).count() == 0


def test_language_model_against_unigrams(docs, rows, empty):
    found = score_held_out(docs).collect()
    assert len(found) == len(rows)
    import zlib
    counts = Counter()
    for i, text, *_ in rows:
        if i is not None and zlib.crc32(str(i).encode()) % 10:
            counts.update([*(text or "").encode().lower().split(), None])
    total = sum(counts.values())
    texts = {i: text for i, text, *_ in rows}
    for r in found:
        if r.doc_id is not None:
            words = [*(texts[r.doc_id] or "").encode().lower().split(), None]
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
            assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert score_held_out(empty).count() == 0


def test_contamination_with_changed_values(spark, empty):
    item = "in total Anna buys 3 red apples and 3 green pears for 12 dollars while the small shop is still open"
    texts = ["before it " + item + " and after", "so " + item.replace("3", "7").replace("12", "20").replace("Anna", "Peter"),
             "so " + item.replace("3 red", "7 red"), "nothing of the kind is said in this other text here", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id int, text string")
    found = {r.doc_id: r for r in find_benchmark_items(docs, benchmark).collect()}
    assert set(found) == {0, 1}
    assert (found[0].coverage, found[0].changed_values, found[1].changed_values) == (1.0, False, True)
    assert find_benchmark_items(empty, benchmark).count() == 0


def test_contamination_with_names_at_sentence_starts_and_changed_words(spark):
    question = "Tom has 3 apples. Tom gives 2 apples to Anna. How many apples does Tom have now?"
    short = "the old miller walks along the river until he sees seven white geese near town"
    texts = [question.replace("Tom", "Ben"), "Solve this: " + question.replace("Tom", "Ben").replace("3", "8"),
             short.replace("until", "while"), question.replace("does Tom", "does Ben"), question,
             "Tom has 3 apples. Nobody knows why the shop closed so early on that cold day."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, question), (2, short)], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.changed_values for r in find_benchmark_items(docs, benchmark).collect()}
    assert found == {(0, 1): True, (1, 1): True, (2, 2): False, (3, 1): True, (4, 1): False}


def test_quality_on_held_out_rows(spark, empty):
    good = made_up_texts(200, 3)
    rows = [(i, t if i % 4 else " ".join(w + "!!" for w in t.upper().split()), int(i % 4 > 0)) for i, t in enumerate(good)]
    table = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    model = learn_quality(table.drop("quality"), table.where("doc_id < 120").drop("text"))
    scored = score_quality(table, model).where("doc_id >= 120").collect()
    assert sum((r.quality_score >= 0.3) == bool(r.quality) for r in scored) >= 0.95 * len(scored)
    assert score_quality(spark.createDataFrame([(1, None)], "doc_id int, text string"), model).first().quality_score >= 0
    assert score_quality(empty, learn_quality(empty, table)).count() == 0


def test_quality_is_learnt_from_every_label(spark):
    """Only some rows, in parts of their own, show that shouting is bad; all labels set the threshold."""
    texts = made_up_texts(300, 4)
    rows = [(i, t.upper() if i % 3 == 0 else t, int(i % 3 > 0)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    model = learn_quality(table.drop("quality"), table.drop("text"), part_rows=50)
    scored = score_quality(table, model).collect()
    assert sum(r.quality_score < 0.3 for r in scored) == 100
    assert all((r.quality_score >= 0.3) == bool(r.quality) for r in scored)
    features = np.stack([text_features(r.text.encode()) for r in scored])
    assert np.allclose(model.mean, features.mean(axis=0))


def test_items_inside_tables_of_numbers():
    """A table of numbers shares windows with an item at every position, and long runs of dashes are words."""
    known = TemplateWords()
    table = " ".join(map(str, range(20_000)))
    item = "add 7 7 8 9 10 to the total now"
    plain, hidden = _Words(table, known), _Words(f"{table} Add 4 4 5 6 12 to the total now! {'-' * 20_000}x {table}", known)
    shifts = list(range(-5, 40_000))
    least = 0.75 * len(item.split())
    assert _compare(_Words(item, known), plain, shifts, least) == (0, False)
    assert _compare(_Words(item, known), hidden, shifts, least) == (10, True)

"""The corpus pipeline and its stages on small tables made up here, with odd rows."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeghilnorst", k=draw.randint(2, 8))) for _ in range(400)]
    good = [" ".join(draw.choices(words, k=draw.randint(30, 90))).capitalize() + "." for _ in range(120)]
    bad = [" ".join(w + "!!" for w in text.upper().split()) for text in good[:40]]
    item = " ".join(draw.choices(words, k=20))
    texts = [*good, *bad, good[5], good[6] + " more", f"{good[7]} {item} {good[8]}", None, ""]
    rows = [(i, text, "en", f"src{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    rows += [(None, good[9] + " without an id", None, None, None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120)) for i in range(160)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_whole_pipeline(spark, tables):
    found = pipeline.run(spark, tables).collect()
    ids = {r.doc_id for r in found}
    assert not ids & set(range(120, 160)), "texts of low quality go"
    assert not ids & {160, 161, 162}, "copies and benchmark text go"
    assert len(set(range(120)) - ids) <= 3, "clean texts stay"
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_stages_keep_columns_and_take_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in pipeline.STAGES:
        empty = stage(spark, docs.limit(0), tables)
        assert empty.count() == 0, name
        if name != pipeline.STAGES[-1][0]:
            assert empty.columns == docs.columns, name

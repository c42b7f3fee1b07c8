"""Main text, nearest vectors and token counts, on small rows made up here."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.main_text import extract_main_text, main_texts, train_page_model
from starloom.llm.nearest import integer_vectors, top_inner_products
from starloom.llm.page_layouts import layouts
from starloom.llm.page_tree import PageTree
from starloom.llm.queries import PERSONAL_DATA
from starloom.llm.token_counts import TokenTree, count_tokens_after_masking, piece_counts


def test_main_text_of_unseen_layouts():
    pages = layouts(150, seed=77)
    found = main_texts([p.html for p in pages], train_page_model())
    assert sum(" ".join(p.main) == text for p, text in zip(pages, found)) >= 0.9 * len(pages)


def test_main_text_inside_a_form_and_after_an_open_head():
    pages = layouts(60, seed=78)
    plain = [p.html.replace("<form>", "<div>").replace("</form>", "</div>") for p in pages]
    in_form = [html.replace("<body>", '<body><form method="post" action="/">') + "</form>" for html in plain]
    open_head = [html.replace("</head>", "") for html in plain]
    no_body_tag = [html.replace("</head><body>", "") for html in plain]
    model = train_page_model()
    assert main_texts(open_head, model) == main_texts(no_body_tag, model) == main_texts(plain, model)
    assert sum(" ".join(p.main) == text for p, text in zip(pages, main_texts(in_form, model))) >= 0.9 * len(pages)


def test_blocks_keep_formulas_and_pass_over_skipped_elements():
    html = ("<title>Not text</title><p>Energy is <math><mi>E</mi><annotation>\\LaTeX</annotation></math> always"
            "<svg><g><path/><text>no</text></g></svg>, says<script>p = '<p>'</script> she.<p>Next<button>Buy</button></p>")
    assert [text for _, text in PageTree(html).blocks] == ["Energy is E always, says she.", "Next"]


def test_main_text_of_odd_pages(spark):
    page = "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One,\n two<br>three.<p>Four words are here.</article><footer>&copy; us</footer>"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<>&#x;</p>")], "page_id int, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found[1] == "A & B One, two three. Four words are here." and found[2] == found[3] == ""


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(0, 0.2, 8).tolist()) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(20)] + [(700, None), (701, [float("nan")] * 8), (702, [None] * 8)]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>"))
    found = top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5, tree_vectors=200, query_block=5)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows[:620]}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert set(map(tuple, found.collect())) == expected
    assert top_inner_products(vectors.limit(0), vectors).count() == 0


def test_nearest_vectors_with_repeated_ids_and_lengths(spark):
    rows = [(0, [1.0, 0.0])] * 2 + [(1, [x / 10, 0.0]) for x in range(1, 9)] + [(2, [0.05]), (3, [0.01, 9.0]), (0, [0.5, 0.5])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>"))
    found = top_inner_products(vectors, vectors.where("vec_id = 0"), 3).collect()
    assert [(r.rank, r.vec_id) for r in sorted(found)] == [(1, 3), (2, 1), (3, 2)]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_edited_counts_equal_new_counts(ranks):
    counts = piece_counts(ranks)
    draw = random.Random(4)
    pieces = ["word", " ", "  ", "\n", "12", "it's", "'", "r", "é", ",", "a b c ", "\t", "x"]
    for _ in range(300):
        text = "".join(draw.choices(pieces, k=draw.choice([0, 1, 5, 400])))
        tree = TokenTree(text, counts)
        for _ in range(6):
            cuts = sorted(draw.choices(range(len(text) + 1), k=2 * draw.choice([0, 1, 1, 2, 30])))
            edits = [(start, end if draw.random() < 0.1 else min(end, start + 3), "".join(draw.choices(pieces, k=draw.choice([0, 1, 3, 80]))))
                     for start, end in zip(cuts[::2], cuts[1::2])]
            tree.replace(edits)
            for start, end, new in reversed(edits):
                text = text[:start] + new + text[end:]
            assert tree.text == text
            assert tree.n_tokens == len(counts.encoding.encode_ordinary(text))


def test_counts_after_masking_long_and_odd_texts(spark, ranks):
    many = "call 55512345 or a.b@c.example " * 50_000
    texts = [many, "x" * 1_000_000, None, "", "1 2 3 4 5ab@c.de", "no data here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("n_edits", F.lit("other"))
    found = {r.doc_id: r for r in count_tokens_after_masking(docs, ranks, PERSONAL_DATA, "[masked]").collect()}
    encode = piece_counts(ranks).encoding.encode_ordinary
    masked = {0: "call [masked] or [masked] " * 50_000, 4: "[masked][masked]"}
    edits = {0: 100_000, 4: 2}
    for i, text in enumerate(texts):
        text = text or ""
        assert tuple(found[i])[1:4] == (len(encode(text)), edits.get(i, 0), len(encode(masked.get(i, text)))), i
    assert count_tokens_after_masking(docs.limit(0), ranks, PERSONAL_DATA, "[masked]").count() == 0

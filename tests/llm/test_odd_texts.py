"""Texts and tables made to break the corpus jobs: each has a stated result and takes seconds at most."""

import os
import time

import pytest

from seedbank.llm import queries
from seedbank.llm.decontamination import find_contamination
from seedbank.llm.page_text import Page
from seedbank.llm.personal_data import find_spans, fit_skip_chain, pattern_spans
from seedbank.llm.quality_classifier import fit_quality_model, score_quality
from seedbank.llm.simhash import keep_one_of_each
from seedbank.llm.tokens import TextEncoder

ARTICLE = "A sentence of the article that is long enough to count as text. " * 5


def text_of(html):
    return Page(html).text(None)


def test_articles_stay_whole():
    """Invented pages whose headings, ids and code bear words that often mark furniture."""
    html = (
        f'<nav>Menu</nav><article><h2 id="related-work">Related work</h2><p>{ARTICLE}</p><section id="social-history"><p>{ARTICLE}</p></section>'
        '<h3 class="header">Part</h3><pre><span class="hljs-comment"># set x</span> x = 1</pre></article><div id="comments"><p>Nice!</p></div>'
    )
    text = text_of(html)
    assert text.startswith("Related work") and text.endswith("Part # set x x = 1") and text.count("sentence") == 10


@pytest.mark.parametrize("part", ["<a ", "<a", "<div>", "<b>", "</x>", "<p><b>", '<div class="a1 b"', '<a "', "<div><a>x", "<form><label>"])
def test_malformed_pages_take_linear_time(part):
    start = time.perf_counter()
    text_of(part * (1_000_000 // len(part)) + "</i></p>" * 1000 + ARTICLE)
    assert time.perf_counter() - start < 60


def test_long_runs_in_personal_data(spark):
    model = fit_skip_chain(spark.createDataFrame([], "doc_id long, text string"))
    assert pattern_spans("0" * 5000 + ".1.1.1") == [(0, 5006, 1)] and pattern_spans("300.1.1.1 0001.02.255.0")[0][:2] == (10, 23)
    start = time.perf_counter()
    find_spans("a@b.example " + "12345 " * 40_000, model)
    find_spans("a@b.example " + "-" * 200_000 + "@", model)
    assert time.perf_counter() - start < 60


def test_items_without_id_are_left_out(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two"), ("b", "two three")], "item_id string, text string")
    assert find_contamination(docs, items).first()["items"] == ["b"]


def test_quality_without_documents_or_labels(spark):
    docs, labels = spark.createDataFrame([(1, "text")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, fit_quality_model(docs, labels)).collect()] == [0.5]
    assert score_quality(docs.limit(0), fit_quality_model(docs.limit(0), labels)).collect() == []


def test_repeated_rows_among_duplicates(spark):
    text = "some words that make a text of their own and are long enough"
    rows = [(5, text), (5, text), (7, text), (8, "another"), (8, "another"), (None, text), (None, text)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 5, 8]


def test_encoding_equals_the_tokenizer():
    encoder = TextEncoder(queries.default_tokenizer(), remembered=10)
    texts = ["a. b, c.d e.. f., g", "É. é,\nx.\ny, ", "3. 4, x", "x.", ".", "a\x01. b", "don't. can't,\nIt's 'so' (x)", "a .b ,c", "y" * 500 + " z", "漢字. 🙂, ß", None, ""]
    for _ in range(2):
        assert encoder.encode(texts) == [encoder.whole(t) if t else b"" for t in texts]


JOBS = [f for f in vars(queries).values() if callable(f) and getattr(f, "__module__", "") == queries.__name__ and not f.__name__.startswith("_") and f.__name__ != "default_tokenizer"]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_every_job_covers_its_table(spark, job):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = job(spark, source)
    for table, key in (("pages", "page_id"), ("documents", "doc_id")):
        if key in found.columns:
            expected = {r[0] for r in spark.read.parquet(f"{source}/{table}.parquet").select(key).collect()}
            assert {r[0] for r in found.select(key).collect()} == expected
            break
    else:
        assert found.count() > 0

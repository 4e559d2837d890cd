"""Long, broken and repeated inputs give the same results as tidy ones, in time. All inputs are made up for the tests."""

from __future__ import annotations

import os
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesgate.llm.html import extract_main_text, main_text
from salesgate.llm.language import trigram_counts
from salesgate.llm.neighbours import nearest_neighbours
from salesgate.llm.secrets import base_spans, linked_spans
from salesgate.llm.token_ids import Encoder


def _counts(texts):
    return np.concatenate([found.copy() for _, found in trigram_counts(pa.array(texts))])


def test_a_text_has_the_same_trigrams_in_any_company():
    texts = ["ab cd", "x", "", "é", "the end", "a", "b"]
    together = _counts(texts)
    assert all((together[i] == _counts([t])[0]).all() for i, t in enumerate(texts) if t)


@pytest.mark.parametrize("unit", ["a-", "a.", "a+", "aB1/", "a_", "user:", "x=a.b"])
def test_long_runs_are_searched_in_time(unit):
    text = unit * (1_000_000 // len(unit)) + " = db.internal.example:5432 password=hunter2hunter2"
    began = time.process_time()
    base = base_spans(text)
    linked = linked_spans(text, base)
    assert time.process_time() - began < 5
    assert text[base[-1][0] : base[-1][2]] == "password=hunter2hunter2"
    assert linked is not None


@pytest.mark.parametrize("around", ["content no-sidebar", "site has-sidebar", "elementor-widget-container", "with-comments page"])
def test_compound_class_names_do_not_hide_an_article(around):
    page = f"<body><div class='site-footer'>End</div><div class='{around}'><p>The story.</p></div><ul class='comment-list'><li>Me too</ul></body>"
    assert main_text(page, None) == "The story."


@pytest.mark.parametrize("tag", ["<p title=it's>", '<p class="x"">', "<p data-x='a>b' title=\"it's\">", "<p '>"])
def test_stray_quotes_swallow_no_text(tag):
    assert main_text(f"<div>{tag}One.</p><p>Two isn't.</p>{tag}Three \"3\".</p></div>", None) == "One.\nTwo isn't.\nThree \"3\"."


@pytest.mark.parametrize("page", ["<a " * 20_000 + "end", "<div><p>Some text" * 5_000, "<div class='x" * 20_000, "<form>" * 20_000])
def test_broken_pages_are_read_in_time(page):
    began = time.process_time()
    main_text(page, None)
    assert time.process_time() - began < 20


def test_a_host_with_two_templates_keeps_both_kinds_of_article(spark):
    one = "<body><div class='a'><p>{text}</p></div></body>"
    other = "<body><div class='a'>Teaser.</div><div class='b'><p>{text}</p></div></body>"
    texts = [f"Story {i} " + f"word{i} " * 60 for i in range(7)]
    rows = [(i, "http://h.org/", (other if i > 4 else one).format(text=t)) for i, t in enumerate(texts)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert all(t.strip() in r.text for t, r in zip(texts, found, strict=True))


def test_repeated_vectors_displace_no_neighbours(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(60)]
    vectors = spark.createDataFrame(rows + [rows[18]] * 40, "vec_id long, embedding array<float>")
    unit = np.array([v for _, v in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), exact=True).orderBy("query_id", "rank").collect()
    wanted = [(q, int(i)) for q in (0, 20, 40) for i in np.argsort(-(unit @ unit[q])) if i != q][:]
    best = [pair for q in (0, 20, 40) for pair in [p for p in wanted if p[0] == q][:5]]
    assert [(r.query_id, r.vec_id) for r in found] == best


def test_token_ids_equal_the_plain_tokenizer():
    coder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    signs = [*map(chr, range(1, 0x700)), *"“”—…中 　"]
    texts = [f"a{c}b {c} {c}{c}1{c}  {c}\n{c} x{c}" for c in signs] + ["", "<|endoftext|> a<|endoftext|>", None]
    ids, bounds = coder.encode(pa.array(texts))
    wanted = coder._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert all(ids[a:b].tolist() == w.ids for a, b, w in zip(bounds, bounds[1:], wanted, strict=False))


def test_new_words_cost_the_same_in_a_long_text():
    coder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def seconds(first: int, count: int) -> float:
        text = " ".join(f"w{i:x}" for i in range(first, first + count))
        began = time.process_time()
        coder.encode(pa.array([text]))
        return time.process_time() - began

    seconds(0, 1000)
    assert seconds(10_000_000, 400_000) < 20 * seconds(20_000_000, 50_000)

"""Classifiers, secret scan and token hashes: odd rows, held-out accuracy and brute force.

All texts here are made up for the tests, credentials and insults included.
"""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from salesgate.llm import language, quality, secrets, toxicity
from salesgate.llm.tokens import WORDS, token_blocks

ODD = [None, "", " \n\t", "x", "!!! ???", "long " * 200_000]


def _docs(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{k} string" for k in more)]))


def _labels(spark, name, values):
    return spark.createDataFrame(list(enumerate(values)), f"doc_id long, {name} int")


def test_tokens_hash_alike_wherever_they_stand():
    texts = [None, "b A  é", "A\x0bb", "", "é" * 300_000 + " a"]
    seen = {}
    for block in token_blocks(pa.array(texts), WORDS):
        for i in range(len(block.bounds) - 1):
            words = re.findall(r"[^\x20\x09-\x0D]+", (texts[block.first + i] or "").replace("A", "a"))
            hashes = block.hashes[block.bounds[i] : block.bounds[i + 1]].tolist()
            assert len(words) == len(hashes)
            assert all(seen.setdefault(w, h) == h for w, h in zip(words, hashes, strict=True))
    assert len(set(seen.values())) == len(seen) == 4


def test_quality_learns_and_scores_odd_rows(spark):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(50)]
    good = [" ".join(rng.choices(words, k=30)) for _ in range(80)]
    bad = [" ".join(w + "$$" for w in rng.choices(words, k=30)) for _ in range(80)]
    docs = _docs(spark, good + bad + ODD, score=["clash"] * 166)
    labels = _labels(spark, "quality", [1] * 60 + [None] * 20 + [0] * 60)
    found = quality.score_quality(docs, quality.fit_quality(docs, labels), keep_text=False).toPandas().set_index("doc_id")
    assert found.predicted[60:80].all() and not found.predicted[140:160].any()
    assert found.score.between(0, 1).all() and len(found) == 166


@pytest.mark.parametrize("labels", [[], [1, 1]])
def test_one_class_teaches_nothing(spark, labels):
    docs = _docs(spark, ["a b", "c d"])
    model = quality.fit_quality(docs, _labels(spark, "quality", labels))
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [0.5, 0.5]


def test_naming_a_group_is_not_toxic(spark):
    rng = random.Random(2)
    fill = [f"w{i}" for i in range(40)]
    text = lambda *extra: " ".join(rng.sample([*rng.choices(fill, k=12), *extra], 12 + len(extra)))
    toxic = [text("blockhead", "women") for _ in range(80)]
    clean = [text("people") for _ in range(80)]
    docs = _docs(spark, [*toxic, *clean, text("women"), text("blockhead"), *ODD])
    labels = _labels(spark, "toxic", [1] * 80 + [0] * 80)
    scores = {}
    for fairness in (0.0, 100.0):
        model = toxicity.fit_toxicity(docs, labels, fairness=fairness)
        scores[fairness] = [r.score for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert scores[100.0][160] < min(0.5, scores[0.0][160])
    assert scores[100.0][161] > 0.5


def test_languages_by_centroid(spark):
    rng = random.Random(3)
    letters = {"aa": "aeioubdg", "kk": "kqxzvjwy"}
    make = lambda lang: " ".join("".join(rng.choices(letters[lang], k=6)) for _ in range(20))
    langs = ["aa", "kk"] * 60
    docs = _docs(spark, [make(lang) for lang in langs] + ODD, lang=[*langs, None, "aa", "kk", None, "aa", None])
    model = language.fit_languages(docs.where("doc_id < 80 or doc_id >= 120"))
    found = language.identify_language(docs.drop("lang"), model, keep_text=False).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[80:120]] == langs[80:]
    assert [r.lang_pred == "und" for r in found[120:]] == [True, True, True, False, True, False]
    nothing = language.fit_languages(docs.where("lang = 'none'"))
    assert {r.lang_pred for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rng = random.Random(9)
    letters = {"aa": "aeioubdg", "kk": "kqxzvjwy", "ll": "lmnprstc", "ru": "бвгджзик", "el": "αβγδεζηθ"}
    langs = ["aa"] * 1500 + ["kk", "ll", "ru", "el"] * 3
    texts = [" ".join("".join(rng.choices(letters[lang], k=6)) for _ in range(20)) for lang in langs]
    docs = _docs(spark, texts, lang=langs)
    model = language.fit_languages(docs, at_most=40)
    found = language.identify_language(docs.where("doc_id >= 1490"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == langs[1490:]


def test_secrets_alone_and_linked(spark):
    opaque = "Zx9" + "aB3dE5fG7h" * 2
    texts = [
        'é token = "abcdef123456" end',
        "AKIA" + "A1" * 8 + " AKIASHORT " + "0a" * 12,
        "token=short token: token:abcdefgh",
        f"user: alice then {opaque}",
        f"only {opaque} here = ",
        f"user: alice {'word ' * 100} {opaque}",
        *ODD,
    ]
    found = secrets.find_secrets(_docs(spark, texts), keep_text=False).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in found[:4]] == [(1, 0, 0), (0, 1, 1), (0, 0, 0), (0, 0, 0)]
    assert found[0].spans == "assign:2:23"
    assert [s.split(":")[0] for s in found[3].spans.split(",")] == ["login", "opaque"]
    assert {r.spans for r in found[4:]} == {""}
    masked = [r.text for r in secrets.redact_secrets(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert masked[0] == 'é token = "[secret]" end' and masked[3] == "user: alice then [secret]"
    assert masked[4:] == texts[4:]

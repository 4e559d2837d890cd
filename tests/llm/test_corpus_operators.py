"""Joins, mixing, decontamination, neighbours, url filter and page text against plain versions.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random

import salesgate.llm.near_duplicates as near_duplicates_module
from salesgate.llm.decontamination import find_leaks
from salesgate.llm.graph import connected_components
from salesgate.llm.html import extract_main_text
from salesgate.llm.mixing import mix_sources, take_mix
from salesgate.llm.near_duplicates import drop_near_duplicates, near_duplicates
from salesgate.llm.neighbours import nearest_neighbours
from salesgate.llm.reputation import filter_urls

DOCS = "doc_id long, text string, source string"


def _components(texts):
    """Every pair compared, for small inputs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    passage = [f"p{i}" for i in range(60)]
    texts = [None, "", " ", "one two", "One TWO", "one two three four five six"]
    for size in (8, 30, 90, 150, 300, 700):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for edits in (0, 0, 1, 2, 3, 4, 6, 9, 14):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(size)] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(words))
        texts.append(" ".join(passage + base[: size // 3]))
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    found = sorted(tuple(r) for r in near_duplicates(docs).collect())
    assert found == _components(texts)
    assert drop_near_duplicates(docs).count() == len({g for _, _, g in found})
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_compare_few_pairs_of_a_large_group(spark, monkeypatch):
    compared = []
    similar = near_duplicates_module._similar
    monkeypatch.setattr(near_duplicates_module, "_similar", lambda pairs, docs: compared.append(pairs.count()) or similar(pairs, docs))
    found = {}
    for copies in (100, 400):
        rng = random.Random(5)
        base, texts = [f"w{rng.randrange(5000)}" for _ in range(200)], []
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(1, 5)):
                words[rng.randrange(200)] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(words))
        compared.clear()
        docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
        assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == _components(texts)
        found[copies] = sum(compared)
    assert found[400] < 6 * found[100] and found[400] < 4 * 400


def test_near_duplicates_exact_and_repeated_rows(spark):
    rng = random.Random(6)
    base = [f"w{rng.randrange(5000)}" for _ in range(400)]
    texts = [" ".join([*base[:k], *(f"x{k}y{i}" for i in range(k // 40)), *base[k:]]) for k in range(0, 400, 50)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate([*texts, "alone"])], DOCS)
    assert sorted(tuple(r) for r in near_duplicates(docs, exact=True).collect()) == _components([*texts, "alone"])
    twice = docs.union(docs).union(spark.createDataFrame([(None, "no id", "s")] * 2, DOCS))
    kept = [r.doc_id for r in drop_near_duplicates(twice).collect()]
    assert kept.count(None) == 2 and sorted(k for k in kept if k is not None) == [0, 8]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(21)} | {(i, 100) for i in range(100, 130)}


def test_leaks_within_a_few_edits(spark):
    rng = random.Random(5)
    items = [[f"b{rng.randrange(900)}" for _ in range(n)] for n in range(8, 60, 2)]
    near = []
    for item in items:
        words = list(item)
        for _ in range(len(words) // 10):
            words[rng.randrange(len(words))] = "changed"
        near.append("Before it. " + " ".join(words).upper() + ", and after.")
    clean = [" ".join(rng.choices(sum(items, []), k=300)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate([*near, *clean, None, "", "x"])], DOCS)
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (99, None), (98, "x")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found <= {(i, i) for i in range(len(items))} and len(found) >= 0.95 * len(items)
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_amid_text_of_common_word_pairs(spark):
    rng = random.Random(8)
    items = [[f"b{rng.randrange(9000)}" for _ in range(40)] for _ in range(400)]

    def common():
        starts = [(rng.choice(items), rng.randrange(25)) for _ in range(4)]
        return [w for item, k in starts for w in item[k : k + 15]]

    texts = []
    for item in items[:100]:
        words = list(item)
        for k in rng.sample(range(40), 4):
            words[k] = "changed"
        texts.append(" ".join([*common(), *words, *common()]))
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found <= {(i, i) for i in range(100)} and len(found) >= 98


def test_leaks_of_short_items_and_scripts_without_spaces(spark):
    items = ["Who wrote it?", "春眠不覚暁処処聞啼鳥夜来風雨声", "何時ですか", "two words"]
    texts = ["Say, who wrote it then", "who really wrote it", "前文。春眠不覚暁、処処聞啼鳥。夜来雨雨声。後文", "今、何時ですか？", "two other words"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    found = find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(0, 0, 0), (2, 1, 1), (3, 2, 0)]


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    sources = ["a"] * 900 + ["b"] * 300 + ["c"] * 200 + [None] * 100 + ["empty"]
    rows = [(i, "w " * rng.randrange(1, 40), s) for i, s in enumerate(sources[:-1])] + [(1500, None, "empty")]
    docs = spark.createDataFrame(rows, DOCS)
    found = mix_sources(docs).collect()
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s and t) for s in set(sources)}
    left, open_, targets = 1.5 * sum(sizes.values()), {"a": 3, "b": 1, "c": 2, "empty": 3, None: 1}, {}
    while open_:
        level = left / sum(open_.values())
        full = [s for s, w in open_.items() if level * w > 2 * sizes[s]]
        for s in full or list(open_):
            targets[s] = min(2 * sizes[s], level * open_.pop(s))
            left -= targets[s]
    for source, target in targets.items():
        own = [r for r in found if sources[r.doc_id] == source]
        assert all(math.isclose(r.target, target) and r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 40
    assert sorted(map(tuple, mix_sources(docs).collect())) == sorted(map(tuple, found))
    copies = {r.doc_id: r.copies for r in take_mix(docs).collect()}
    assert all(copies.get(r.doc_id, 0) * r.size == r.taken for r in found)


def test_neighbours_of_few_odd_and_equal_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    bad = [(90, None), (91, [0.0, 0.0]), (92, [1.0, None]), (93, [float("nan"), 1.0])]
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0]), *bad], schema)
    found = nearest_neighbours(few, few.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 6)) for r in found] == [(2, 0.707107), (1, 0.0)]
    assert nearest_neighbours(few.limit(0), few).count() == 0
    rng = random.Random(7)
    rows = [(i, [rng.gauss(0, 1) for _ in range(16)]) for i in range(600)] + [(i, [1.0] * 16) for i in range(600, 900)]
    vectors = spark.createDataFrame(rows, schema)
    got = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 30 = 0")).collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(got[660]) == [600, 601, 602, 603, 604]
    unit = {i: [x / math.hypot(*v) for x in v] for i, v in rows}
    hits = 0
    for query, mine in got.items():
        near = sorted((-sum(map(float.__mul__, unit[query], v)), i) for i, v in unit.items() if i != query)[:5]
        hits += len({i for _, i in near} & set(mine))
    assert hits >= 0.9 * 5 * len(got)


def test_urls_by_rule_and_reputation(spark):
    urls = ["https://A.Example.net/en/1?x", "http://net", "http://x.net/", None, "no url", "http://bad.org/1", "http://new.org/1", "http://x.org/fr/2#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", 1)] * 40 + [(f"h{i}.org", 0) for i in range(200)] + [("", 1), ("x", None)], "host string, bad int")
    found = filter_urls(pages, outcomes).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"),
        ("net", "", None, "allow"),
        ("x.net", "/", "net/", "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("bad.org", "/1", None, "block"),
        ("new.org", "/1", None, "allow"),
        ("x.org", "/fr/2", "org/fr/", "allow"),
    ]
    assert {r.verdict for r in filter_urls(pages.where("page_id > 4"), outcomes.limit(0)).collect()} == {"allow"}


def test_page_text_by_consensus(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='story-{n}'><h1>Head &amp; shoulders</h1>"
        "<p>{text}<br>next<p>Second&nbsp; one.</p><script>var x = '</div>';</script></div>"
        "<div class='comments'><p>{long}</p></div><aside>More</aside><footer>End</footer></body></html>"
    )
    rows = [(i, "http://h.org/", page.format(n=i, text=f"Text {i}", long="reader " * 50)) for i in range(5)]
    rows += [(5, None, None), (6, "http://h.org/", ""), (7, "x", "plain <b>text"), (8, "http://h.org", "<nav>only</nav>")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found[:5]] == [f"Head & shoulders\nText {i} next\nSecond one." for i in range(5)]
    assert [r.text for r in found[5:]] == ["", "", "plain text", ""]
    assert all(r.n_chars == len(r.text) for r in found)


def test_page_text_in_a_form_around_the_page(spark):
    page = (
        "<html><body><form id='page'><div class='story'><h1>Title {n}</h1><p>Text {n} of the story.</p></div>"
        "<div><label>Your name</label><input><button>Send</button></div></form><form><p>Search<input></form></body></html>"
    )
    rows = [(i, "http://h.org/", page.format(n=i)) for i in range(3)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [f"Title {i}\nText {i} of the story." for i in range(3)]


def test_page_text_split_over_unequal_parts(spark):
    page = (
        "<html><body><div class='top'>The same line on every page</div><div class='post'><div class='lead'>{lead}</div>"
        "<div class='wrap'><div class='body'><p>{text}</p></div></div></div></body></html>"
    )
    parts = [(f"Lead {i} " + "l" * 190, f"Body {i} " + "b" * 790) for i in range(4)]
    rows = [(i, "http://h.org/", page.format(lead=lead, text=text)) for i, (lead, text) in enumerate(parts)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == ["\n".join(p) for p in parts]

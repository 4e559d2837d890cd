"""Manifest, conversation repair and packing against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from functools import cache

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesgate.llm import conversations
from salesgate.llm.conversations import conversation_digests, repair_conversations, repair_plan
from salesgate.llm.manifest import build_manifest, folded, leaf_digest, proof_digest, prove
from salesgate.llm.packing import pack_documents


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(digests):
    """(root, proofs) of a tree of runs of 16; a proof lists the siblings' digests, from the leaf up."""
    proofs, level, members = [[] for _ in digests], list(digests), [[i] for i in range(len(digests))]
    while len(level) > 1:
        runs = range(0, len(level), 16)
        for first in runs:
            for k in range(first, min(first + 16, len(level))):
                for leaf in members[k]:
                    proofs[leaf] += level[first:k] + level[k + 1 : first + 16]
        members = [sum(members[first : first + 16], []) for first in runs]
        level = [_sha("".join(level[first : first + 16])) for first in runs]
    return level[0], proofs


DOCS = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 40}, {None: 3, "": 16, "b": 17, "é": 300, "z": 1} | {f"s{k:02}": 2 for k in range(20)}])
def test_manifest_proves_every_row(spark, sizes):
    rows = []
    for source, size in sizes.items():
        for k in range(size):
            rows.append((len(rows), source, None if k % 3 else "en", k, None if k % 7 == 1 else f"Text é {k // 2}\n"))
    rows.append(rows[-1])
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, DOCS).withColumn("root", F.lit("clashing name"))
    manifest = build_manifest(docs, carry=("text",))
    proven = prove(manifest).withColumn("folds_to", folded("leaf"))
    other = folded(leaf_digest(F.lit("other")))
    found = sorted(map(tuple, proven.select("doc_id", "leaf", "subroot", proof_digest(), "folds_to", other).collect()))

    def leaf(row):
        return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    by_source = {}
    for row in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(row[1], []).append((row[0], leaf(row)))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: _tree([digest for _, digest in by_source[name]]) for name in names}
    root, upper = _tree([trees[name][0] for name in names])
    wanted = sorted(
        (key, digest, trees[name][0], _sha("".join(proof + above)), root)
        for name, above in zip(names, upper, strict=True)
        for (key, digest), proof in zip(by_source[name], trees[name][1], strict=True)
    )
    assert [f[:5] for f in found] == wanted
    assert all(f[5] != root for f in found) and manifest.root.collect()[0].root == root
    some = prove(manifest, manifest.leaves.where("doc_id % 10 = 3")).withColumn("folds_to", folded("leaf")).collect()
    assert {r.folds_to for r in some} <= {root} and {r.doc_id for r in some} == {k for k in range(len(rows) - 1) if k % 10 == 3}


def test_manifest_of_nothing(spark):
    manifest = build_manifest(spark.createDataFrame([], DOCS))
    assert prove(manifest).count() == manifest.root.count() == manifest.nodes.count() == 0


def _plain_plan(codes):
    """The cheapest audit by trying every edit from every state; a turn is what may come next."""
    @cache
    def best(at, due, inserted):
        ways = [(0, "")] if at == len(codes) and due in ("start", "user") else []
        after = {"start": "assistant", "opened": "assistant", "user": "assistant", "assistant": "user"}[due]
        if inserted < 2:
            cost, audit = best(at, after, inserted + 1)
            ways.append((cost + 2, "I" + audit))
        if at < len(codes):
            code, late = codes[at], codes[at].isupper()
            cost, audit = best(at + 1, due, 0)
            ways.append((cost + 3, "D" + audit))
            if code != "-":
                cost, audit = best(at + 1, after, 0)
                ways.append((cost + 2 + late, "R" + audit))
                if code.lower() == ("a" if due == "assistant" else "u"):
                    ways.append((cost + late, "K" + audit))
                if code.lower() == "s" and due == "start":
                    cost, audit = best(at + 1, "opened", 0)
                    ways.append((cost + late, "K" + audit))
        return min(ways, default=(10**6, ""))

    return best(0, "start", 0)


def test_repair_plans_equal_every_edit_tried(monkeypatch):
    rng = random.Random(2)
    cases = ["", "s", "u", "-", "sua", "ssuu"] + ["".join(rng.choices("suaxSUAX-", k=rng.randrange(1, 14))) for _ in range(600)]
    wanted = [_plain_plan(c) for c in cases]
    assert [repair_plan(c) for c in cases] == wanted
    monkeypatch.setattr(conversations, "SEGMENT", 3)
    assert [repair_plan(c) for c in cases] == wanted


def test_conversations_are_repaired(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."),
        (2, None, "user", "One!"), (2, 4, "user", "Two"), (2, 9, None, " \n"), (3, 5, "tool", None),
    ]
    repair = repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in repair.conversations.collect()}
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert tuple(found[1][c] for c in columns) == (0, 0, 1, 0, 1, 3, "KKKD")
    assert tuple(found[2][c] for c in columns) == (4, 1, 0, 1, 2, 6, "KRD")
    assert tuple(found[3][c] for c in columns) == (0, 1, 0, 0, 0, 3, "D")
    texts = {1: "system:Be kind.\nuser:Hello?\nassistant:Hi.", 2: "user:One!\nassistant:Two"}
    assert {r.conv_id: r.sha256 for r in conversation_digests(repair.turns).collect()} == {k: _sha(t) for k, t in texts.items()}
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).turns.count() == 0


def test_packed_ids_are_whole_and_windows_full(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    words = ["tax", "invoice", "née", "ß", "中文", "can't", "a  b", "x\n\ny", "　", "<|endoftext|>", "été", "12.5"]
    texts = [None, "", " ", "  a ", "a ", "one"] + [" ".join(rng.choices(words, k=rng.randrange(1, 400))) for _ in range(120)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] * 2
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length long"), path, window=64, shard_tokens=5000).collect()
    tokenizer, windows, parts = Tokenizer.from_file(path), {}, {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
        parts.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
        assert len(p.ids) == 4 * p.length > 0
    short = 0
    for spans in windows.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
        short += end < 64
    assert short <= sum(len(p.ids) for p in pieces) / 4 / 5000 * 2 + 1
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        joined = b"".join(k.to_bytes(4, "little") for k in ids)
        # Every document is there twice.
        assert sum(len(b) for _, b in parts[i]) == 2 * len(joined)
        assert all(joined[4 * start : 4 * start + len(b)] == b for start, b in parts[i])
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, path).count() == 0

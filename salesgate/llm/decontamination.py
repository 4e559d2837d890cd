"""Benchmark decontamination: find passages of documents within a few edits of a benchmark item.

Edit distance is hard to index, Hamming distance is not. A random walk copies a word sequence and
advances on some steps only, by a coin that step and word decide; two sequences a few edits apart
soon walk in step again, so their copies differ in few places (the CGK embedding). Windows of the
size of an item are embedded and hashed on a few sampled places, for several walks and samples, and
the same is done with the items. What collides is verified by its true edit distance.

A window is taken at every word pair of any item that enough others follow: an edit destroys at
most two pairs, so no passage within the allowed edits is left out, however common the pairs are.

An edit changes what a short item says, so items of a few words are found by a hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgate.llm.frames import stored
from salesgate.llm.tokens import LETTERS, mix, ngram_hashes, token_blocks

#: Edits allowed, as a share of the item's words.
EDITS = 0.2
#: Words of the shortest item that is searched for with edits; shorter ones must match exactly.
LEAST_WORDS = 8
#: Random walks, samples of each walk, and places in a sample.
WALKS, SAMPLES, PLACES = 8, 8, 3
#: Characters of benchmark items that are searched for in one pass over the documents.
ITEM_CHARS = 20_000_000
#: Words of all windows of one size that are embedded at once.
WINDOW_WORDS = 200_000

_rng = np.random.default_rng(1)
_COINS = _rng.integers(1, 2**62, (WALKS, 4096), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def embed(windows: np.ndarray) -> np.ndarray:
    """What the random walks copy of each window (row), 1.6 steps a word: (step, walk, window)."""
    count, size = windows.shape
    padded = np.ascontiguousarray(np.concatenate([windows, np.zeros((count, 1), np.uint64)], axis=1))
    steps = int(1.6 * size)
    copies = np.empty((steps, WALKS, count), np.uint64)
    at = np.zeros((WALKS, count), np.int64)
    rows = np.arange(count) * (size + 1)
    for step in range(steps):
        word = padded.ravel()[rows + at]
        copies[step] = word
        at += ((word * _COINS[:, step % _COINS.shape[1], None]) >> np.uint64(63)).view(np.int64)
        np.minimum(at, size, out=at)
    return copies


def window_keys(windows: np.ndarray) -> np.ndarray:
    """A key per window (row) and sample: equal where two windows' copies agree on the sampled places."""
    copies, size = embed(windows), windows.shape[1]
    places = np.random.default_rng(size).integers(0, copies.shape[0], (SAMPLES, PLACES))
    walks = np.arange(WALKS, dtype=np.uint64)[:, None]
    keys = []
    for sample, chosen in enumerate(places):
        key = np.full(copies.shape[1:], np.uint64(size * SAMPLES + sample)) * np.uint64(WALKS) + walks
        for place in chosen:
            key = mix(key ^ copies[place]) * np.uint64(0x9E3779B97F4A7C15)
        keys.append(key)
    return np.concatenate(keys).T


def passage_distances(items: np.ndarray, lengths: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The fewest word edits that turn each item (row, of that length) into some passage of its text."""
    row = np.zeros((len(texts), texts.shape[1] + 1), np.int32)
    ramp = np.arange(texts.shape[1] + 1, dtype=np.int32)
    fewest = np.zeros(len(texts), np.int32)
    for i in range(1, items.shape[1] + 1):
        step = np.minimum(row[:, :-1] + (texts != items[:, i - 1, None]), row[:, 1:] + 1)
        row[:, 0] = i
        row[:, 1:] = step
        row = np.minimum.accumulate(row - ramp, axis=1) + ramp
        ended = lengths == i
        fewest[ended] = row[ended].min(axis=1)
    return fewest


def window_size(words: int) -> int:
    """The size of the windows that are compared with an item: its words, less an eighth at most."""
    size = LEAST_WORDS
    while size + max(1, size // 8) <= words:
        size += max(1, size // 8)
    return size


def _equal(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of every value and key that are equal; the keys are sorted."""
    low, high = (np.searchsorted(keys, values, side) for side in ("left", "right"))
    counts = high - low
    at = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
    return at, low[at] + step


@dataclass
class ItemIndex:
    """Benchmark items as word hashes, the keys of their embeddings and the word pairs they hold.

    short has, by number of words, the sorted hashes of short items and the place of each in ids.
    """

    ids: list[int]
    words: list[np.ndarray]
    keys: np.ndarray
    owners: np.ndarray
    pairs: np.ndarray
    longest: dict[int, int]
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list[int], texts: pa.Array) -> ItemIndex:
        """Index items; a single word is no passage and is left out."""
        kept, words, pairs, brief = [], [], [np.empty(0, np.uint64)], []
        for block in token_blocks(texts, LETTERS, split_unspaced=True):
            pairs.append(ngram_hashes(block, 2)[0])
            for n in range(2, LEAST_WORDS):
                hashes, owners = ngram_hashes(block, n)
                whole = np.diff(block.bounds)[owners] == n
                brief += [(n, h, ids[block.first + i]) for h, i in zip(hashes[whole], owners[whole], strict=True)]
            for i in np.flatnonzero(np.diff(block.bounds) >= LEAST_WORDS):
                kept.append(ids[block.first + i])
                words.append(block.hashes[block.bounds[i] : block.bounds[i + 1]])
        longest: dict[int, int] = {}
        for w in words:
            size = window_size(len(w))
            longest[size] = max(longest.get(size, 0), len(w))
        keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for size in longest:
            own = [i for i, w in enumerate(words) if window_size(len(w)) == size]
            found = window_keys(np.stack([words[i][:size] for i in own]))
            keys.append(found.ravel())
            owners.append(np.repeat(own, found.shape[1]))
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys, kind="stable")
        short = {}
        for n in {n for n, _, _ in brief}:
            own = sorted((h, i) for m, h, i in brief if m == n)
            short[n] = np.array([h for h, _ in own], np.uint64), np.arange(len(kept), len(kept) + len(own))
            kept += [i for _, i in own]
        return cls(kept, words, keys[order], owners[order], np.unique(np.concatenate(pairs)), longest, short)

    def suspects(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) of every pair that shares a key."""
        keys = window_keys(windows)
        at, found = _equal(keys.ravel(), self.keys)
        pairs = np.unique(np.stack([at // keys.shape[1], self.owners[found]], axis=1), axis=0)
        return pairs[:, 0], pairs[:, 1]


def _surroundings(words: np.ndarray, starts: np.ndarray, first: np.ndarray, end: np.ndarray, before: int, size: int) -> np.ndarray:
    """The words from ``before`` ahead of each start on; 0 outside of the text from first to end."""
    at = starts[:, None] + np.arange(-before, size - before)
    inside = (at >= first[:, None]) & (at < end[:, None])
    return np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))


def _windows(texts: pa.Array, index: ItemIndex, few: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, text of each window, its words and those around) where pairs of the items are dense."""
    for block in token_blocks(texts, LETTERS, split_unspaced=True):
        if len(block.hashes) < 2:
            continue
        pairs = mix((block.hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)) + block.hashes[1:])
        hits = np.flatnonzero(few[pairs >> np.uint64(44)])
        hits = hits[np.isin(pairs[hits], index.pairs)]
        owners = np.searchsorted(block.bounds, hits, "right") - 1
        hits = hits[hits + 1 < block.bounds[owners + 1]]
        for size, longest in index.longest.items():
            edits = int(EDITS * longest)
            counts = np.searchsorted(hits, hits + size - 1) - np.arange(len(hits))
            dense = counts >= max(1, size - 1 - 2 * edits)
            width = longest + 2 * edits
            at_once = max(1, WINDOW_WORDS // width)
            for low in range(0, np.count_nonzero(dense), at_once):
                starts = hits[dense][low : low + at_once]
                owner = np.searchsorted(block.bounds, starts, "right") - 1
                first, end = block.bounds[owner], block.bounds[owner + 1]
                yield size, block.first + owner, _surroundings(block.hashes, starts, first, end, edits, width)


def _leaks(texts: pa.Array, index: ItemIndex, few: np.ndarray) -> dict[tuple[int, int], int]:
    """The edits of each (text, item) that match."""
    found: dict[tuple[int, int], int] = {}

    def compare(size: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        owner, around = (np.concatenate(arrays) for arrays in zip(*parts, strict=True))
        before = int(EDITS * index.longest[size])
        windows, items = index.suspects(around[:, before : before + size])
        at_once = max(1, WINDOW_WORDS // (8 * around.shape[1]))
        for low in range(0, len(items), at_once):
            near, own = windows[low : low + at_once], items[low : low + at_once]
            lengths = np.array([len(index.words[item]) for item in own])
            words = np.zeros((len(own), lengths.max()), np.uint64)
            for row, item in zip(words, own, strict=True):
                row[: len(index.words[item])] = index.words[item]
            edits = passage_distances(words, lengths, around[near])
            leaks = edits <= EDITS * lengths
            for *pair, count in zip(owner[near[leaks]].tolist(), own[leaks].tolist(), edits[leaks].tolist(), strict=True):
                found[tuple(pair)] = min(count, found.get(tuple(pair), count))

    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for size, owner, around in _windows(texts, index, few):
        parts = waiting.setdefault(size, [])
        parts.append((owner, around))
        if sum(a.size for _, a in parts) > WINDOW_WORDS:
            compare(size, waiting.pop(size))
    for size, parts in waiting.items():
        compare(size, parts)
    for block in token_blocks(texts, LETTERS, split_unspaced=True) if index.short else ():
        for n, (keys, items) in index.short.items():
            hashes, owners = ngram_hashes(block, n)
            at, same = _equal(hashes, keys)
            found.update(dict.fromkeys(zip((block.first + owners[at]).tolist(), items[same].tolist(), strict=True), 0))
    return found


def _find(docs: DataFrame, index: ItemIndex) -> DataFrame:
    few = np.zeros(1 << 20, bool)
    few[index.pairs >> np.uint64(44)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _leaks(batch.column(1), index, few)
            rows, items = ([pair[k] for pair in found] for k in (0, 1))
            columns = [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array([index.ids[item] for item in items], pa.int64()),
                pa.array(found.values(), pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "edits"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, item_id long, edits int")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and edits for every document (doc_id, text) that repeats a benchmark item.

    Words are compared without case and punctuation; in scripts without spaces, each character is a
    word. Items of fewer than LEAST_WORDS words match without edits only. Null and empty texts, and
    items of a single word, match nothing. The items are read in blocks of bounded size, each searched
    for in one pass over the documents.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // ITEM_CHARS) or 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        texts = part["text"].combine_chunks() if len(part) else pa.array([], pa.string())
        index = ItemIndex.of(part["item_id"].to_pylist(), texts)
        leaks = _find(docs, index)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item; rows with a null doc_id are kept."""
    leaking = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)

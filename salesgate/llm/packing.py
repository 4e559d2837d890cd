"""Packing documents into windows of one length, next to documents that they share words with.

A document's full windows stand alone. What is left of each document, its tail, is packed with
others: the tails are dealt to shards of bounded size, each shard builds an inverted index with BM25
weights, and every window starts from one tail and takes the best matching unused ones until it is
full. The last one taken is cut; its rest starts the next window. So only a shard's last window can
fall short. Word weights come from all tails, not from the shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgate.llm.frames import stored
from salesgate.llm.token_ids import encoder

#: Tokens in a window.
WINDOW = 1024
#: Tokens in a shard on average; a shard and its index are held by one task.
SHARD_TOKENS = 500_000
#: The id that closes every document.
END = 0
#: How fast a repeated word stops adding to a match, and how much a text's length counts.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

_CUT = "doc_id long, start long, length long, doc_tokens long, place long, ids binary"
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _cut_documents(docs: DataFrame, tokenizer_path: str, window: int, kind: type) -> DataFrame:
    """Each document's token ids, of a NumPy ``kind``, cut after every full window. ``place`` numbers the pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, place = encoder(tokenizer_path), TaskContext.get().partitionId() << 36
        for batch in batches:
            # A few texts at a time, so that memory doesn't grow with the batch.
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                ids, bounds = coder.encode(part.column(1))
                ids = np.insert(ids.astype(kind), bounds[1:], END)
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                pieces = -(-sizes // window)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                at = bounds[owner] + start
                length = np.minimum(window, bounds[owner + 1] - at)
                # Consecutive pieces lie next to each other.
                ends = np.concatenate([[0], np.cumsum(length)]) * ids.itemsize
                values = pa.Array.from_buffers(
                    pa.binary(), len(owner), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids.tobytes())]
                )
                number = pa.array(place + np.arange(len(owner)))
                place += len(owner)
                doc_id = part.column(0).take(pa.array(owner))
                columns = [doc_id, pa.array(start), pa.array(length), pa.array(sizes[owner]), number, values]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "doc_tokens", "place", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _CUT)


def _distinct(tails: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(tail, id, count) of the distinct ids of each tail."""
    owners = np.repeat(np.arange(len(tails)), [len(t) for t in tails]).astype(np.uint64)
    keys = (owners << np.uint64(32)) | np.concatenate(tails).astype(np.uint64)
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(2**32 - 1)).astype(np.int64), counts


def _ids(column: pa.Array | pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def word_weights(tails: DataFrame, kind: type) -> tuple[np.ndarray, float]:
    """The BM25 weight of every token id, and the mean length of a tail.

    One row per token id of the vocabulary reaches the driver, whatever the number of documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, tokens, count = np.zeros(1, np.int64), 0, 0
        for batch in batches:
            tails = _ids(batch.column(0), kind)
            found = np.bincount(_distinct(tails)[1], minlength=len(holders))
            found[: len(holders)] += holders
            holders, tokens, count = found, tokens + sum(map(len, tails)), count + len(tails)
        numbers = np.flatnonzero(holders)
        numbers, holders = np.append(numbers, [-1, -2]), np.append(holders[numbers], [tokens, count])
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(holders)], names=["id", "n"])

    counts = tails.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    numbers, holders = counts["id"].to_numpy(), counts["n"].to_numpy()
    total = {int(i): int(n) for i, n in zip(numbers, holders, strict=True) if i < 0}
    weights = np.zeros(max(1, int(numbers.max(initial=0)) + 1))
    real = numbers >= 0
    weights[numbers[real]] = np.log1p((total.get(-2, 0) - holders[real] + 0.5) / (holders[real] + 0.5))
    return weights, total.get(-1, 0) / max(1, total.get(-2, 0))


class _Index:
    """An inverted index over a shard's tails."""

    def __init__(self, tails: list[np.ndarray], weights: np.ndarray, mean: float):
        owners, ids, counts = _distinct(tails)
        self._first = np.searchsorted(owners, np.arange(len(tails) + 1))
        self._terms, self._size = ids, len(tails)
        lengths = np.array([len(t) for t in tails])[owners]
        damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / mean)
        order = np.argsort(ids, kind="stable")
        self._owners, self._values = owners[order], (weights[ids] * counts * (SATURATION + 1) / (counts + damping))[order]
        self._starts = np.searchsorted(ids[order], np.arange(len(weights) + 1))

    def keep(self, unused: np.ndarray) -> None:
        """Drop the entries of used tails, so that later searches read less."""
        kept = unused[self._owners]
        self._owners, self._values = self._owners[kept], self._values[kept]
        self._starts = np.concatenate([[0], np.cumsum(kept)])[self._starts]

    def ranked(self, tail: int, unused: np.ndarray) -> np.ndarray:
        """The unused tails, those that best match the given one first."""
        terms = self._terms[self._first[tail] : self._first[tail + 1]]
        starts = self._starts[terms]
        sizes = self._starts[terms + 1] - starts
        upto = np.cumsum(sizes)
        at = np.repeat(starts - upto + sizes, sizes) + np.arange(upto[-1])
        scores, left = np.bincount(self._owners[at], self._values[at], self._size), np.flatnonzero(unused)
        return left[np.argsort(-scores[left], kind="stable")]


def fill_windows(
    tails: list[np.ndarray], weights: np.ndarray, mean: float, window: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """(tail, first id, length, window, offset in it) of every piece, windows in order."""
    index, unused = _Index(tails, weights, mean), np.ones(len(tails), bool)
    tail, done, number, indexed = 0, 0, 0, len(tails)
    while True:
        if (left := np.count_nonzero(unused)) < 0.9 * indexed:
            index.keep(unused)
            indexed = left
        seed, offset, matches = tail, 0, None
        while True:
            unused[tail] = False
            length = min(window - offset, len(tails[tail]) - done)
            yield tail, done, length, number, offset
            offset, done = offset + length, done + length
            whole = done == len(tails[tail])
            if offset == window:
                break
            if matches is None:
                matches = iter(index.ranked(seed, unused).tolist())
            tail, done = next(matches, None), 0
            if tail is None:
                return
        number += 1
        if whole:
            tail, done = int(np.argmax(unused)), 0
            if not unused[tail]:
                return


def _widened(pieces: DataFrame, kind: type) -> DataFrame:
    """The same pieces with four bytes for every id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.astype(np.uint32).tobytes() for x in _ids(batch.column("ids"), kind)]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))

    return pieces.mapInArrow(run, pieces.schema)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """The pieces of all documents (doc_id, text), each with its place in a window.

    ``ids`` holds a piece's token ids, four bytes each, lowest first; every document ends with id 0, so
    a null or empty text is that id alone. ``start`` counts the document's ids before the piece, and
    ``offset`` the window's. Rows that repeat a doc_id are documents of their own.
    ``tokenizer_path`` names a tokenizer file that every executor can read.
    """
    # The ids of most vocabularies fit into two bytes, which halves what is stored and shuffled.
    kind = np.uint16 if encoder(tokenizer_path).vocabulary <= 1 << 16 else np.uint32
    cut = stored(_cut_documents(docs, tokenizer_path, window, kind), "packing-pieces")
    whole = cut.where(F.col("length") == window).select(
        "doc_id", "start", "length", "doc_tokens", (2 * F.col("place")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids"
    )
    tails = cut.where(F.col("length") < window)
    weights, mean = word_weights(tails, kind)
    shards = math.ceil((tails.agg(F.sum("length")).first()[0] or 0) / shard_tokens) or 1

    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("place").combine_chunks()
        ids = _ids(shard["ids"], kind)
        found = np.array(list(fill_windows(ids, weights, mean, window)), np.int64)
        tail, first, length, number, offset = found.T
        taken = shard.select(["doc_id", "start", "doc_tokens"]).take(pa.array(tail))
        pieces = [ids[t][a : a + n].astype(np.uint32).tobytes() for t, a, n in zip(tail, first, length, strict=True)]
        # A shard's first tail lends its number to the windows; a shard has fewer windows than tails.
        places = shard["place"].to_numpy()
        columns = {
            "doc_id": taken["doc_id"], "start": pa.array(taken["start"].to_numpy() + first), "length": pa.array(length),
            "doc_tokens": taken["doc_tokens"], "sequence_id": pa.array(2 * places[number] + 1), "offset": pa.array(offset),
            "ids": pa.array(pieces, pa.binary()),
        }
        return pa.table(columns)

    dealt = tails.withColumn("shard", F.pmod(F.xxhash64("place"), F.lit(shards)))
    return _widened(whole, kind).unionByName(dealt.groupBy("shard").applyInArrow(pack, PIECES))

"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order in which a fixed set of pivot vectors lies around it, nearest
first. It is posted in the inverted files of its first pivots; a query reads the files of its own
first pivots. What it finds there is ranked by the footrule distance of the two orders, and the
better half is reranked by the cosine of the vectors themselves.

Files of common pivots are cut into parts, and so are the queries that read them, so that no task
holds more than a few thousand vectors however alike the vectors are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesgate.llm.frames import stored

#: Pivots, at most. A rank must fit in a byte.
PIVOTS = 256
#: Inverted files that a vector is posted in.
POSTED = 3
#: First pivots of a vector that are kept for the footrule distance.
PREFIX = 16
#: Share of all pivots whose files a query reads.
PROBED = 0.25
#: Share of the vectors found in a file that are reranked.
RERANKED = 0.5
#: Vectors and queries in one part of a file.
PART = 2048


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows with a direction: no null or non-finite component, not all zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    known = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull())
    return known.where(F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0))


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """Distinct unit vectors from a bounded sample, chosen by a hash of vec_id."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * count).toArrow().column("embedding").to_pylist()
    lengths = [len(v) for v in sample]
    usual = max(set(lengths), key=lengths.count) if sample else 0
    rows = np.array([v for v in sample if len(v) == usual], np.float64).reshape(-1, max(usual, 1))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True) if len(rows) else rows
    _, first = np.unique(unit.round(6), axis=0, return_index=True)
    return unit[np.sort(first)[:count]]


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _orders(vectors: DataFrame, pivots: np.ndarray, posted: int, whole: bool) -> DataFrame:
    """A row per vector and file: pivot, vec_id, embedding, place of the pivot, and the order as bytes.

    The order is that of the first pivots or, if whole, the rank of every pivot.
    """
    width, usual = pivots.shape[1], F.size("embedding") == pivots.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["embedding"], width)
            order = np.argsort(-(rows @ pivots.T), axis=1, kind="stable").astype(np.uint8)
            kept = np.argsort(order, axis=1).astype(np.uint8) if whole else order[:, :PREFIX]
            at = pa.array(np.repeat(np.arange(len(rows)), posted))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(order[:, :posted].ravel(), pa.int32()),
                    pa.array(np.tile(np.arange(posted), len(rows)), pa.int32()),
                    batch["vec_id"].take(at),
                    batch["embedding"].take(at),
                    pa.array([row.tobytes() for row in kept], pa.binary()).take(at),
                ],
                names=["pivot", "place", "vec_id", "embedding", "pivots"],
            )

    schema = "pivot int, place int, vec_id long, embedding array<float>, pivots binary"
    rows = vectors.where(usual).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    return rows.mapInArrow(run, schema)


def _parts(files: DataFrame) -> dict[int, int]:
    """In how many parts each pivot's file is cut; there are at most PIVOTS files."""
    return {r.pivot: -(-r["count"] // PART) for r in files.groupBy("pivot").count().collect()}


def _search(index: DataFrame, queries: DataFrame, width: int, probed: int, reranked: float, k: int) -> DataFrame:
    """The k best of every part of every file that a query reads."""

    def file_part(keys: tuple, found: pa.Table, asked: pa.Table) -> pa.Table:
        names, who = found["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        out: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(names) and len(who):
            order = np.frombuffer(b"".join(found["pivots"].to_pylist()), np.uint8).reshape(len(names), -1)
            place = found["place"].to_numpy()
            rows = _matrix(found["embedding"], width)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            own = _matrix(asked["embedding"], width)
            own /= np.linalg.norm(own, axis=1, keepdims=True)
            ranks = np.frombuffer(b"".join(asked["pivots"].to_pylist()), np.uint8).reshape(len(who), -1)
            # Rows that repeat a vec_id must not take the places of others.
            copies = int(np.unique(names, return_counts=True)[1].max())
            for q in range(len(who)):
                theirs = ranks[q][order].astype(np.int16)
                footrule = np.abs(theirs - np.arange(order.shape[1], dtype=np.int16)).sum(axis=1)
                # A vector that the query also meets in the file of an earlier pivot counts there.
                first = (theirs[:, :POSTED] < probed).argmax(axis=1) == place
                fit = np.flatnonzero(first & (names != who[q]))
                if len(fit) > 4 * k:
                    last = int(np.ceil(reranked * len(fit))) - 1
                    fit = fit[footrule[fit] <= np.partition(footrule[fit], last)[last]]
                if len(fit) > k * copies:
                    near = rows[fit] @ own[q]
                    fit = fit[near >= np.partition(near, -k * copies)[-k * copies] - 1e-9]
                score = (rows[fit] * own[q]).sum(axis=1)
                best = np.lexsort((names[fit], -score))
                best = best[np.sort(np.unique(names[fit][best], return_index=True)[1])[:k]]
                out.append((np.full(len(best), who[q]), names[fit][best], score[best]))
        query, vec, score = map(np.concatenate, zip(*out, strict=True))
        return pa.table({"query_id": query.astype(np.int64), "vec_id": vec.astype(np.int64), "score": score})

    found_parts, asked_parts = _parts(index), _parts(queries)
    split = [(p, n, asked_parts[p]) for p, n in found_parts.items() if p in asked_parts]
    spark = index.sparkSession
    sizes = spark.createDataFrame(split, "pivot int, found int, asked int")
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keys = ["pivot", "part", "block"]
    left = index.join(F.broadcast(sizes), "pivot").select("*", number("found").alias("part"), every("asked").alias("block"))
    right = queries.join(F.broadcast(sizes.select("*")), "pivot")
    right = right.select("*", number("asked").alias("block"), every("found").alias("part"))
    left, right = left.drop("found", "asked"), right.drop("found", "asked")
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return pairs.applyInArrow(file_part, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, exact: bool = False) -> DataFrame:
    """The k nearest vectors of every query by cosine: query_id, rank from 1, vec_id, score.

    Both frames have vec_id and embedding; a query is not its own neighbour. Ties go to the smaller
    vec_id. Vectors that are null or zero, or hold null or non-finite components, take no part, nor
    do those of another length than most. A query that finds fewer than k vectors in the files of
    its pivots reads all files, so that it gets k whenever there are as many. Rows that repeat a vec_id
    are one vector. With ``exact``, every query reads all files and every vector is compared.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    pivots = choose_pivots(vectors)
    if not len(pivots):
        return vectors.sparkSession.createDataFrame([], schema)
    width, probed = pivots.shape[1], len(pivots) if exact else max(1, round(PROBED * len(pivots)))
    index = stored(_orders(vectors, pivots, min(POSTED, len(pivots)), whole=False), "permutation-index")
    asked = stored(_orders(queries, pivots, probed, whole=True), "permutation-queries")
    found = stored(_best(_search(index, asked, width, probed, 1.0 if exact else RERANKED, k), k), "nearest-found")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti")
    if probed < len(pivots) and not short.isEmpty():
        every = stored(_orders(short, pivots, len(pivots), whole=True), "permutation-queries")
        rest = _best(_search(index, every, width, len(pivots), 1.0, k), k)
        found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")


def _best(found: DataFrame, k: int) -> DataFrame:
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)

"""Near duplicates: an n-gram Jaccard join by parity sketches.

A document is the set of its five-word shingles. Its parity sketch has a bit for every hash value,
flipped by each shingle that hashes to it, so the sketches of two sets differ in no more bits than
the sets differ in shingles. A linked pair differs in a bounded share of its shingles. The sketch
is cut into as many parts as the smallest set of the document's size band has shingles, which is
more than a linked pair can differ in: by the pigeonhole principle, a third of the parts agree at
least, and half do as a rule. Documents are joined on the parts and verified on the full sets.

Joining on the first PARTS parts misses a linked pair with a chance below one in a million. Smaller
sets are joined on every single shingle, which misses none.

Copies of one set are one class. In a part shared by many classes, each is first compared with a
single hub, the class whose text is most common among them. While that connects many of them, it is
repeated with other hubs for those still apart. Only what the hubs leave unconnected is compared pair
by pair, so a group of near copies costs its size, not its square.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesgate.llm.frames import stored, with_results
from salesgate.llm.graph import connected_components
from salesgate.llm.tokens import WORDS, TokenBlock, mix, ngram_hashes, token_blocks

#: Words in a shingle.
WORDS_EACH = 5
#: Intersection over union, in percent, from which two documents are linked.
SIMILAR = 75
#: Parts of a sketch that documents are joined on. Smaller sets are joined on single shingles.
PARTS = 128
#: Of these, what a linked pair shares at least: it shares 55 on average, and fewer than this in one
#: case of a million.
SHARED = 28
#: Bits of the short sketch by which pairs are sifted before their sets are compared.
BITS = 512
#: Share of hub pairs that must turn out as links for another round of hubs to pay.
FRUITFUL = 0.2
#: Of a document's parts, how many travel with it to tell which part pairs it with another document.
FEWEST = 16

_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(block: TokenBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles, by text and hash, and the bits that each hash has.

    A text of fewer words than a shingle is one shingle; one without words has none. The hashes are
    shifted up so that their highest bit is bit 63.
    """
    hashes, owners = ngram_hashes(block, WORDS_EACH)
    lengths = np.diff(block.bounds)
    for n in range(1, WORDS_EACH):
        short = np.flatnonzero(lengths == n)
        at = block.bounds[short]
        mixed = np.full(len(short), np.uint64(n))
        for k in range(n):
            mixed = mixed * _ODD + block.hashes[at + k]
        hashes, owners = np.concatenate([hashes, mix(mixed)]), np.concatenate([owners, short])
    spare = np.uint64(max(1, int(len(lengths)).bit_length()))
    keys = (owners.astype(np.uint64) << (np.uint64(64) - spare)) | (hashes >> spare)
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys >> (np.uint64(64) - spare)).astype(np.int64), keys << spare


def _part_values(owners: np.ndarray, hashes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, value) of the first PARTS parts of sketches that are cut into 2**level parts.

    A part's value is the parity sum of the fingerprints of its bits; empty parts have none.
    """
    parts = hashes >> np.uint64(64 - level)
    first = parts < PARTS
    owners, parts, prints = owners[first], parts[first], mix(hashes[first])
    if not len(owners):
        return owners, prints
    edge = np.concatenate([[True], (owners[1:] != owners[:-1]) | (parts[1:] != parts[:-1])])
    starts = np.flatnonzero(edge)
    sums = np.bitwise_xor.reduceat(prints, starts)
    return owners[starts], _in_band(mix(sums ^ ((parts[starts] + np.uint64(1)) * _ODD)), level)


def _in_band(values: np.ndarray, level: int) -> np.ndarray:
    """Values whose last five bits tell the size band; 0 is that of the single shingles."""
    return (values & ~np.uint64(31)) | np.uint64(level)


def sketch_parts(
    owners: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, exact: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """(text, value) of all parts that texts are joined on, by text.

    A size band reaches from a power of two to the next. A set also takes part in the band below if
    a linked set can be that small. With ``exact``, every set is joined on its single shingles.
    """
    if exact:
        return owners, _in_band(mix(hashes), 0)
    least = -(-sizes * SIMILAR // 100)
    own = np.log2(np.maximum(sizes, 1)).astype(np.int64)
    found = []
    for level in range(int(np.log2(PARTS)), int(own.max(initial=0)) + 1):
        inside = (own == level) | (own == level + 1) & (least < 2 ** (level + 1))
        if inside.any():
            taken = inside[owners]
            found.append(_part_values(owners[taken], hashes[taken], level))
    small = (least < PARTS)[owners]
    found.append((owners[small], _in_band(mix(hashes[small]), 0)))
    text, value = (np.concatenate(arrays) for arrays in zip(*found, strict=True))
    order = np.argsort(text, kind="stable")
    return text[order], value[order]


SKETCHED = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.LongType()),
        T.StructField("sketch", T.ArrayType(T.LongType())),
        T.StructField("parts", T.ArrayType(T.LongType())),
    ]
)


def _lists(values: list[np.ndarray], lengths: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], *lengths]).cumsum()
    flat = np.concatenate([np.empty(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))


def _set_keys(owners: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each set, the same in any block of texts."""
    steady = mix(hashes >> np.uint64(16))
    starts = np.cumsum(sizes) - sizes
    sums = np.concatenate([[np.uint64(0)], np.cumsum(steady * _ODD, dtype=np.uint64)])
    return mix((sums[starts + sizes] - sums[starts]) ^ sizes.astype(np.uint64))


def short_sketches(owners: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """A parity sketch of BITS bits for each set, in 64-bit words."""
    bits = (mix(hashes) & np.uint64(BITS - 1)).astype(np.int64)
    parity = np.bincount(owners * BITS + bits, minlength=count * BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.uint64)


def _could_be_similar(one: str, other: str) -> Column:
    """Whether two documents' sizes and short sketches allow a link.

    Linked sets of a and b shingles differ in (100 - SIMILAR) / (100 + SIMILAR) of a + b at most,
    and their sketches in no more bits.
    """
    sizes = [F.col(f"{side}n_shingles") for side in (one, other)]
    differing = sum(
        F.bit_count(F.col(f"{one}sketch")[k].bitwiseXOR(F.col(f"{other}sketch")[k])) for k in range(BITS // 64)
    )
    close = 100 * F.least(*sizes) >= SIMILAR * F.greatest(*sizes)
    return close & ((100 + SIMILAR) * differing <= (100 - SIMILAR) * (sizes[0] + sizes[1]))


def sketch_documents(docs: DataFrame, exact: bool = False) -> DataFrame:
    """Replace text by n_shingles, set_key (null for empty sets), short sketch and parts to join on."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        sizes, keys, values, lengths, short = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [], [], []
        for block in token_blocks(texts, WORDS):
            owners, hashes = shingle_sets(block)
            sizes.append(np.bincount(owners, minlength=len(block.bounds) - 1))
            keys.append(_set_keys(owners, hashes, sizes[-1]))
            hashes &= ~np.uint64(0xFFFF)
            short.append(short_sketches(owners, hashes, len(sizes[-1])))
            text, value = sketch_parts(owners, hashes, sizes[-1], exact)
            values.append(value)
            lengths.append(np.bincount(text, minlength=len(block.bounds) - 1))
        size = np.concatenate(sizes)
        key = pa.array(np.concatenate(keys).view(np.int64), mask=size == 0)
        sketches = _lists(short, [np.full(len(size), BITS // 64)])
        return [pa.array(size), key, sketches, _lists(values, lengths)]

    return with_results(docs, "text", SKETCHED, compute, keep_text=False)


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b of doc_id) whose shingle sets are similar enough."""
    fields = T.StructType([T.StructField("shingles", T.ArrayType(T.LongType()))])

    def compute(texts: pa.Array) -> list[pa.Array]:
        values, lengths = [], []
        for block in token_blocks(texts, WORDS):
            owners, hashes = shingle_sets(block)
            values.append(hashes & ~np.uint64(0xFFFF))
            lengths.append(np.bincount(owners, minlength=len(block.bounds) - 1))
        return [_lists(values, lengths)]

    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-needed")
    texts = docs.select("doc_id", "text").join(needed, "doc_id", "left_semi")
    sets = stored(with_results(texts, "text", fields, compute, keep_text=False), "near-sets")
    one, other = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"{k}_set")) for k in "ab")
    joined = pairs.join(one, "a").join(other, "b")
    both = F.size(F.array_intersect("a_set", "b_set"))
    whole = F.size("a_set") + F.size("b_set") - both
    return joined.where(100 * both >= SIMILAR * whole).select("a", "b")


def _rarest_parts(posts: DataFrame) -> DataFrame:
    """Of each document's shared parts, those among which a linked document must have one.

    If two lists share n parts and both leave out their n - 1 most common ones, one shared part is
    still left. So a passage that many different documents repeat does not pair them. ``central``
    tells, of 128, how much of the document others share.
    """
    listed = Window.partitionBy("doc_id", "band")
    common = listed.orderBy(F.col("holders").desc(), "part")
    least = F.when(F.col("band") == 0, F.ceil(F.col("n_shingles") * SIMILAR / 100)).otherwise(SHARED)
    whole = F.when(F.col("band") == 0, F.col("n_shingles")).otherwise(F.least("n_shingles", F.lit(PARTS)))
    placed = (
        posts.withColumn("band", F.col("part").bitwiseAND(31))
        .withColumn("place", F.row_number().over(common))
        .withColumn("central", F.floor(128 * F.count("*").over(listed) / whole))
    )
    return placed.where(F.col("place") >= least).select("part", "doc_id", "central")


def _with_components(posts: DataFrame, near: DataFrame | None) -> DataFrame:
    """Posts with their document's component so far, without the parts that only one component holds."""
    if near is None:
        labelled = posts.withColumn("component", F.col("doc_id"))
    else:
        known = near.withColumnRenamed("node", "doc_id").withColumnRenamed("component", "_component")
        labelled = posts.join(known, "doc_id", "left")
        labelled = labelled.withColumn("component", F.coalesce("_component", "component")).drop("_component")
    edges = labelled.groupBy("part").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return stored(labelled.join(stored(edges.where("least < most").select("part"), "near-mixed-parts"), "part"), "near-labelled")


def _main_components(labelled: DataFrame, turn: int) -> DataFrame:
    """Per part, the component that most of its documents are in, and one central document of it.

    Each turn tells fewer degrees of being central apart, so that another document comes up.
    """
    order = F.struct(F.shiftright("central", turn), F.xxhash64("doc_id", F.lit(turn)), "doc_id")
    counts = labelled.groupBy("part", "component").agg(F.count("*").alias("holders"), F.max(order).alias("best"))
    return counts.groupBy("part").agg(F.max(F.struct("holders", "component", "best.doc_id")).alias("main")).select(
        "part", F.col("main.component").alias("main"), F.col("main.doc_id").alias("hub")
    )


def _hub_pairs(labelled: DataFrame, sketches: DataFrame, turn: int) -> DataFrame:
    """One pair (a, b) for each document that could be similar to the hub it shares most parts with."""
    hubs = labelled.join(stored(_main_components(labelled, turn), "near-mains"), "part").where("component != main")
    hubs = hubs.groupBy("doc_id", "hub").count().groupBy("doc_id")
    hubs = stored(hubs.agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("hub")), "near-hubs")
    theirs = sketches.select(*(F.col(c).alias(f"_{c}") for c in sketches.columns))
    hubs = hubs.join(sketches, "doc_id").join(theirs, F.col("hub") == F.col("_doc_id")).where(_could_be_similar("", "_"))
    return stored(hubs.select(F.least("hub", "doc_id").alias("a"), F.greatest("hub", "doc_id").alias("b")).distinct(), "near-hubs")


def near_duplicates(docs: DataFrame, exact: bool = False) -> DataFrame:
    """doc_id, n_shingles and component_id for every document (doc_id, text).

    component_id is the smallest doc_id that links lead to. Documents without words are linked with
    nothing; rows that repeat a doc_id are one document. With ``exact``, large sets are joined on all
    their shingles instead of a sketch's parts, which finds every link at several times the cost.
    """
    sketched = stored(sketch_documents(docs.select("doc_id", "text"), exact), "near-sketches")
    classes = stored(sketched.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first")), "near-classes")
    firsts = classes.select(F.col("set_key").alias("_key"), F.col("first").alias("doc_id"))
    firsts = sketched.join(firsts, "doc_id").where("set_key = _key")
    posts = firsts.select("doc_id", "n_shingles", F.explode("parts").alias("part"))
    shared = posts.groupBy("part").agg(F.count("*").alias("holders")).where("holders > 1")
    posts = stored(_rarest_parts(posts.join(stored(shared, "near-shared-parts"), "part")), "near-posts")
    sketches = stored(sketched.select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"]), "near-sketches")

    labelled, near, links, turn, fruitful = _with_components(posts, None), None, [], 0, True
    while fruitful:
        pairs = _hub_pairs(labelled, sketches, turn)
        links.append(stored(_similar(pairs, docs), "near-links"))
        fruitful = links[-1].count() >= FRUITFUL * max(1, pairs.count())
        near = stored(connected_components(reduce(DataFrame.unionByName, links)), "near-components")
        labelled, turn = _with_components(labelled, near), turn + 1
    rest = stored(_unconnected(labelled, sketches), "near-rest")
    if not rest.isEmpty():
        links.append(stored(_similar(rest, docs), "near-links"))
        near = stored(connected_components(reduce(DataFrame.unionByName, links)), "near-components")
    near = near.withColumnRenamed("node", "first")
    known = classes.join(near, "first", "left").select("set_key", F.coalesce("component", "first").alias("component_id"))
    found = sketched.select("doc_id", "n_shingles", "set_key").join(stored(known, "near-classes"), "set_key", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _unconnected(labelled: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) that share a part, could be similar, and are not in one component yet.

    Documents of the component that a part mostly belongs to are not paired with one another. Each
    document carries its FEWEST smallest parts: where two documents have some of these in common, only
    the smallest one pairs them, so a pair comes up once and not once for every part it shares.
    """
    fewest = labelled.groupBy("doc_id").agg(F.slice(F.sort_array(F.collect_set("part")), 1, FEWEST).alias("fewest"))
    mains = stored(_main_components(labelled, 0).drop("hub"), "near-mains")
    carried = stored(sketches.join(fewest, "doc_id"), "near-carried")
    labelled = stored(labelled.join(mains, "part").drop("central").join(carried, "doc_id"), "near-labelled")
    columns = ("doc_id", "n_shingles", "component", "sketch", "fewest")
    other = labelled.select("part", *(F.col(c).alias(f"_{c}") for c in columns))
    pairs = labelled.where("component != main").join(other, "part")
    pairs = pairs.where(
        (F.col("component") != F.col("_component"))
        & ((F.col("_component") == F.col("main")) | (F.col("doc_id") < F.col("_doc_id")))
        & _could_be_similar("", "_")
        & F.coalesce(F.get(F.array_intersect("fewest", "_fewest"), F.lit(0)) == F.col("part"), F.lit(True))
    )
    return pairs.select(F.least("doc_id", "_doc_id").alias("a"), F.greatest("doc_id", "_doc_id").alias("b")).distinct()


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents less those that have a near duplicate with a smaller doc_id in their group.

    Of rows that repeat a doc_id, one stays; rows without a doc_id all stay.
    """
    found = near_duplicates(docs)
    copies = stored(found.where("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    kept = docs.join(copies, "doc_id", "left_anti")
    repeated = found.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = stored(repeated, "near-repeated")
    if not repeated.isEmpty():
        once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(once)
    return kept.select(docs.columns)

"""A Merkle manifest of a dataset: digests that prove what any document was when it was recorded.

Every document is a leaf. Each source's leaves, in order, form a tree whose nodes hash up to FANOUT
children, and the trees' roots form one more tree above them. The manifest stores each node under its
own digest, with the digests of its children. A proof for some leaves descends from the root: at each
level the next digit of a leaf's rank names the child to follow, and the other children are what the
proof needs. The parts come root first and are used leaf first.

Leaves are ranked by a range sort over all of them, so no source is handled by one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesgate.llm.frames import stored

#: Children of a node. A digit of a rank in base 16 names one of them.
FANOUT = 16
#: What a document's digest covers.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column | str) -> Column:
    """The SHA-256 digest of the values in hex; each is written as its length in bytes, a colon and its
    text, a null as a hyphen."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def _with_ranks(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add each row's ``rank`` from 0 in its group, a null group included, by the columns of ``order``.

    Rows are range-sorted by group and order, so a large group spreads over many tasks. Only the number
    of rows per task and group is added up in a window.
    """
    at = F.monotonically_increasing_id()
    dealt = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_at", at), "manifest-sorted")
    task = F.shiftrightunsigned("_at", 33)
    runs = dealt.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(F.count("*").alias("n"), F.min("_at").alias("_first"))
    before = F.sum("n").over(Window.partitionBy("_group").orderBy("_task")) - F.col("n")
    runs = stored(runs.select("_group", "_task", (before - F.col("_first")).alias("_shift")), "manifest-runs")
    joined = dealt.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (task == F.col("_task")))
    return joined.withColumn("rank", F.col("_at") + F.col("_shift")).drop("_group", "_task", "_shift", "_at")


def _digits(count: str) -> Column:
    """How many levels stand between a tree's root and its ``count`` leaves."""
    return F.when(F.col(count) > 1, F.length(F.hex(F.col(count) - 1))).otherwise(0)


def _route(rank: str, levels: Column) -> Column:
    """The digits of a rank, one for each level from the root down."""
    return F.when(levels > 0, F.lpad(F.hex(rank), levels, "0")).otherwise("")


@dataclass
class Manifest:
    """A dataset's digests.

    ``leaves`` has every document's digest, its source's ``subroot``, its ``route`` from the root and the
    carried columns; ``nodes`` has each node's digest and children; ``root`` has one row, or none for an
    empty dataset.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: DataFrame


def _grow(trees: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """(tree and root digest, nodes of each level) from the leaves (tree, n, rank, digest) of many trees."""
    roots, nodes = [], []
    while not trees.isEmpty():
        roots.append(trees.where("n = 1").select("tree", "digest"))
        grouped = trees.where("n > 1").groupBy("tree", "n", F.shiftright("rank", 4).alias("rank"))
        level = grouped.agg(F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"))
        level = level.withColumn("digest", F.sha2(F.array_join("children", ""), 256))
        level = stored(level.withColumn("n", F.ceil(F.col("n") / FANOUT)), "manifest-level")
        nodes.append(level.select("digest", "children"))
        trees = level.drop("children")
    return reduce(DataFrame.unionByName, roots), nodes


def build_manifest(
    docs: DataFrame, columns: tuple[str, ...] = COLUMNS, key: str = "doc_id", group: str = "source", carry: tuple[str, ...] = ()
) -> Manifest:
    """Record every document; leaves ascend by ``key`` within their ``group``, nulls first.

    Rows that repeat a key are leaves of their own, in the order of their digests. A null group is a
    group of its own. ``carry`` names further columns to keep beside each leaf.
    """
    leaves = docs.select(F.col(key), F.col(group).alias("_source"), leaf_digest(*columns).alias("leaf"), *carry)
    leaves = stored(leaves, "manifest-leaves")
    ranked = _with_ranks(leaves, "_source", [key, "leaf"])
    sources = stored(leaves.groupBy("_source").agg(F.count("*").alias("n")), "manifest-sources")
    sources = sources.withColumn("_all", F.lit(0))
    places = _with_ranks(sources, "_all", ["_source"]).select(F.col("_source").alias("_name"), "n", F.col("rank").alias("tree"))
    places = stored(places, "manifest-places")
    ranked = ranked.join(places, F.col("_source").eqNullSafe(F.col("_name"))).drop("_source", "_name")
    ranked = stored(ranked, "manifest-ranked")

    none = leaves.select(F.lit(0).alias("tree"), F.col("leaf").alias("digest")).limit(0)
    subroots, nodes = none, [none.select("digest", F.array("digest").alias("children"))]
    if not ranked.isEmpty():
        subroots, lower = _grow(ranked.select("tree", "n", "rank", F.col("leaf").alias("digest")))
        subroots = stored(subroots, "manifest-subroots")
        top = subroots.select(F.lit(0).alias("tree"), F.lit(places.count()).alias("n"), F.col("tree").alias("rank"), "digest")
        root, upper = _grow(top)
        nodes = lower + upper
    else:
        root = none
    height = places.agg(F.count("*").alias("_sources"))
    routes = ranked.join(F.broadcast(height)).join(subroots.withColumnRenamed("digest", "subroot"), "tree")
    route = F.concat(_route("tree", _digits("_sources")), _route("rank", _digits("n")))
    found = routes.select(key, "leaf", "subroot", route.alias("route"), *carry)
    # Equal subtrees have one digest and are stored once.
    nodes = stored(reduce(DataFrame.unionByName, nodes).dropDuplicates(["digest"]), "manifest-nodes")
    return Manifest(stored(found, "manifest-leaves"), nodes, stored(root.select(F.col("digest").alias("root")), "manifest-root"))


def _parted(digit: Column) -> Column:
    """The digests before and after a node's child number ``digit``, each joined."""
    before, after = F.slice("children", F.lit(1), digit), F.slice("children", digit + 2, F.lit(FANOUT))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """``leaves`` of the manifest, or all, each with its ``proof``: per level from the leaf up, the digests
    ``before`` and ``after`` it among its siblings, joined.

    Leaves that share their parent share the descent, so it handles one row per node and not per leaf.
    """
    leaves = manifest.leaves if leaves is None else leaves
    parent = F.expr("left(route, length(route) - 1)")
    wanted = stored(leaves.where("route != ''").select(parent.alias("route")).distinct(), "manifest-wanted")
    deepest = wanted.agg(F.max(F.length("route"))).first()[0]
    no_parts = F.array().cast("array<struct<before:string,after:string>>")
    here = manifest.root.select(F.lit("").alias("at"), F.col("root").alias("digest"), no_parts.alias("parts"))
    reached = []
    for depth in range(-1 if deepest is None else deepest + 1):
        here = stored(here.join(manifest.nodes, "digest").select("at", "children", "parts"), "manifest-descent")
        reached.append(here)
        step = here.select("at", "children", "parts", F.posexplode("children").alias("digit", "digest"))
        parts = F.concat("parts", F.array(_parted(F.col("digit"))))
        step = step.select(F.concat("at", F.hex("digit")).alias("at"), "digest", parts.alias("parts"))
        next_wanted = wanted.where(F.length("route") > depth).select(F.left("route", F.lit(depth + 1)).alias("at")).distinct()
        here = step.join(next_wanted, "at", "left_semi")
    own = leaves.withColumn("_parent", F.when(F.col("route") != "", parent))
    if not reached:
        return own.withColumn("proof", no_parts).drop("_parent")
    found = reduce(DataFrame.unionByName, reached).withColumnRenamed("at", "_parent")
    digit = F.conv(F.right("route", F.lit(1)), 16, 10).cast("int")
    proof = F.when(F.col("children").isNull(), no_parts).otherwise(F.reverse(F.concat("parts", F.array(_parted(digit)))))
    return own.join(found, "_parent", "left").withColumn("proof", proof).drop("_parent", "children", "parts")


def folded(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf's digest and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, part: F.sha2(F.concat(part["before"], digest, part["after"]), 256))


def proof_digest(proof: Column | str = "proof") -> Column:
    """One digest of all siblings in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda part: F.concat(part["before"], part["after"])), ""), 256)

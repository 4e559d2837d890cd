"""Mixing sources to target weights by hash thresholds.

Every document has a hash, and a source's share of the mix is the documents below a threshold. The
threshold comes from a histogram of sizes over hash buckets: whole buckets fit the budget up to a
boundary bucket, and only that one is split into finer buckets. Nothing is sorted, a larger budget
always takes a superset of a smaller one's documents, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesgate.llm.frames import stored

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix against the size of all sources.
SHARE = 1.5
#: How often a document can be taken at most.
REPEATS = 2
#: Hash bits that a bucket of the first and of the second histogram stands for.
BUCKET_BITS = 10


def word_count(text: str) -> Column:
    """How many runs of anything but white space a text has; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """source, source_size and target, from one row per source.

    Targets follow the weights and stop at REPEATS times the source's size. What a source can't
    take goes to the others by weight: sources fill in the order of size over weight, so the level
    at which the rest share is known from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("place"))
    place = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled = (
        sizes.withColumn("place", place)
        .withColumn("weight", weight.cast("double"))
        .withColumn("most", F.col("source_size") * float(REPEATS))
        .withColumn("total", F.sum("source_size").over(everything) * share)
        .withColumn("left", F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
        .withColumn("open", F.col("level") * F.col("weight") <= F.col("most"))
        .withColumn("shared", F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "place", "level"))).over(everything)["level"])
    )
    target = F.when(F.col("shared").isNull(), F.col("most")).otherwise(F.least("most", F.col("shared") * F.col("weight")))
    return filled.select("source", "source_size", target.alias("target"))


def _fine_bucket(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 64 - 2 * BUCKET_BITS)


def _taken(size: Column) -> Column:
    return size * (F.col("copies") + (F.col("fine") < F.col("limit")).cast("long"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, seed: int = 9
) -> DataFrame:
    """How much of each document (doc_id, text, source) the mix takes.

    Returns doc_id, size (words), source_size, target (of the source) and taken (words, repeats
    counted). A null source is a source of its own; a null text has size 0 and is never taken.
    Rows of one doc_id are taken alike.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size"), _fine_bucket(seed).alias("fine")), "mixing-sizes")
    mixed = _by_source(sized, _thresholds(sized, weights, share))
    return mixed.select("doc_id", "size", "source_size", "target", _taken(F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, seed: int = 9) -> DataFrame:
    """The documents in the mix, each with how many copies of it the mix holds (column copies)."""
    sized = docs.select("source", word_count("text").alias("size"), _fine_bucket(seed).alias("fine"))
    plan = _thresholds(stored(sized, "mixing-sizes"), weights, share)
    plan = plan.select("source", F.col("copies").alias("_copies"), F.col("limit").alias("_limit"))
    copies = F.col("_copies") + (_fine_bucket(seed) < F.col("_limit")).cast("long")
    kept = [docs[c] for c in docs.columns if c != "copies"]
    return _by_source(docs, plan).select(*kept, copies.alias("copies")).where("copies > 0")


def _thresholds(sized: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """Per source its size and target, the copies that every document gets, and the limit of hash
    buckets below which documents get one more."""
    sized = sized.withColumn("bucket", F.shiftright("fine", BUCKET_BITS))
    coarse = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "mixing-histogram")
    targets = source_targets(coarse.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("copies", copies)
    targets = targets.withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    edges = (
        _by_source(coarse.withColumn("before", upto - F.col("size")), targets)
        .where(F.col("before") <= F.col("rest"))
        .groupBy("source", "source_size", "target", "copies", "rest")
        .agg(F.max(F.struct("bucket", "before")).alias("edge"))
        .select("source", "source_size", "target", "copies", "edge.bucket", (F.col("rest") - F.col("edge.before")).alias("rest"))
    )
    edges = stored(edges, "mixing-boundaries")
    inner = _by_source(sized, edges.select("source", F.col("bucket").alias("edge"), "rest")).where("bucket = edge")
    inner = inner.groupBy("source", "rest", "fine").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("fine"))
    limits = inner.withColumn("middle", upto - F.col("size") / 2).where(F.col("middle") <= F.col("rest"))
    limits = limits.groupBy("source").agg((F.max("fine") + 1).alias("limit"))
    first = F.shiftleft("bucket", BUCKET_BITS)
    plan = _by_source(edges, limits, "left").withColumn("limit", F.coalesce("limit", first))
    return stored(plan.select("source", "source_size", "target", "copies", "limit"), "mixing-thresholds")


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, where null is a source too."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")

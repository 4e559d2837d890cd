"""Variants of the z-score outlier rule: per point of sale, iterated to a fixed point, and scored
against statistics frozen from earlier history."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgate.constants import ZSCORE_THRESHOLD
from salesgate.functions.numeric import zscore
from salesgate.operators import rules
from salesgate.sources.tables import read_folder, wide_sales
from salesgate.sources.workspace import checkpoint_root, new_run_dir

QTY = "cantidad_vendida"
ROW_COLUMNS = ["upload_id", "pos_id", "fecha", "codigo_atc", QTY]


def _survivors(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return rules.survivors_of_row_rules(wide_sales(spark, tables_dir)).select(*ROW_COLUMNS, *extra)


def zscore_outliers_per_pos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers judged against each point of sale's own history in a category.

    The statistics are keyed by (pos_id, code), which grows with the network. They are stored before
    the join: adaptive execution then knows their size, and splits the rows of a hot point of sale.
    """
    checkpoint_root(spark)
    survivors = _survivors(spark, tables_dir)
    keys = ["pos_id", "codigo_atc"]
    own = rules.group_statistics(survivors, keys).checkpoint()
    scored = rules.with_group_zscore(survivors, F.lit(True), keys, bounded_groups=False, stats=own)
    return scored.where(rules.outlier_flag(F.col("z_score"))).select(*ROW_COLUMNS, "z_score")


def _by_code(values: dict[str, float | None]) -> Column:
    """A per-code literal lookup (at most one entry per catalog code)."""
    pairs = []
    for code, v in values.items():
        pairs += [F.lit(code), F.lit(v).cast("double")]
    return F.create_map(*pairs)[F.col("codigo_atc")] if pairs else F.lit(None).cast("double")


def _inside(bounds: dict[str, tuple[float | None, float | None]] | None) -> Column:
    """Rows whose value lies in their code's current interval (all rows before the first pass)."""
    if bounds is None:
        return F.lit(True)
    lo = _by_code({c: b[0] for c, b in bounds.items()})
    hi = _by_code({c: b[1] for c, b in bounds.items()})
    return F.coalesce((F.col(QTY) >= lo) & (F.col(QTY) <= hi), F.lit(False))


def _from_sums(rows, shift: dict[str, float]) -> tuple[dict[str, float | None], dict[str, float | None]]:
    """Mean and sample deviation per code from counts and sums of (value - shift) and its square."""
    mean: dict[str, float | None] = {}
    sd: dict[str, float | None] = {}
    for r in rows:
        code, cnt, s1, s2 = r["codigo_atc"], r["cnt"], r["s1"], r["s2"]
        if not cnt:
            mean[code], sd[code] = None, None
            continue
        mean[code] = shift[code] + s1 / cnt
        m2 = max(s2 - s1 * s1 / cnt, 0.0)
        sd[code] = (m2 / (cnt - 1)) ** 0.5 if cnt >= 2 else None
    return mean, sd


def _moments(values: DataFrame, inside: Column, shift: dict[str, float]):
    """Mean and sample deviation per code of the (value, occurrences) rows selected by ``inside``."""
    d = F.col(QTY) - _by_code(shift)
    rows = values.where(inside).groupBy("codigo_atc").agg(
        F.sum("n").alias("cnt"),
        F.sum(F.col("n") * d).alias("s1"),
        F.sum(F.col("n") * d * d).alias("s2"),
    ).collect()
    return _from_sums(rows, shift)


def iterative_outlier_trim(
    spark: SparkSession, tables_dir: str, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Repeat the per-code z-score rule on the survivors until a pass removes nothing.

    For a fixed mean and deviation, |z| <= threshold keeps an interval of values, so the rows left
    after any number of passes are, per code, exactly the values between two bounds that are
    themselves values of the code. The job therefore checkpoints one compact table of
    (code, value, occurrences) and runs each pass as one small aggregation over it: the count
    the pass removes, the bounds of what it keeps and the moments of the kept values (shifted by
    the current mean for numerical stability), which give the next pass's statistics. Only
    per-code numbers
    (at most one row per catalog code and pass) reach the driver, and each pass's expressions have
    a fixed size. Each pass's bounds lie within those of the pass before, so a row fell in the pass
    after the last one whose bounds hold it.
    """
    checkpoint_root(spark)
    survivors = _survivors(spark, tables_dir)
    values = (
        survivors.where(F.col(QTY).isNotNull())
        .groupBy("codigo_atc", QTY)
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint(eager=True)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    shift = {r["codigo_atc"]: r["m"] for r in values.groupBy("codigo_atc").agg(
        (F.sum(F.col("n") * F.col(QTY)) / F.sum("n")).alias("m")).collect()}
    mean, sd = _moments(values, F.lit(True), shift)
    bounds: dict[str, tuple[float | None, float | None]] | None = None
    history: list[tuple[int, str, float | None, float | None]] = []
    k = 0
    while True:
        k += 1
        inside = _inside(bounds)
        z = zscore(F.col(QTY), _by_code(mean), _by_code(sd))
        removed = rules.outlier_flag(z, threshold)
        # One aggregation per pass: what this pass removes, the bounds of what it keeps, and the
        # moments of the kept values, which are the next pass's statistics.
        d = F.col(QTY) - _by_code(mean)
        kept_n = F.when(~removed, F.col("n"))
        step = values.where(inside).groupBy("codigo_atc").agg(
            F.sum(F.when(removed, F.col("n")).otherwise(0)).alias("removed"),
            F.min(F.when(~removed, F.col(QTY))).alias("lo"),
            F.max(F.when(~removed, F.col(QTY))).alias("hi"),
            F.sum(kept_n).alias("cnt"),
            F.sum(kept_n * d).alias("s1"),
            F.sum(kept_n * d * d).alias("s2"),
        ).collect()
        if sum(r["removed"] for r in step) == 0:
            break
        bounds = {r["codigo_atc"]: (r["lo"], r["hi"]) for r in step}
        history += [(k, code, lo, hi) for code, (lo, hi) in bounds.items()]
        mean, sd = _from_sums(step, mean)
    values.unpersist()
    if not history:
        return survivors.where(F.lit(False)).withColumn("pass_number", F.lit(None).cast("int"))
    passes = spark.createDataFrame(history, "pass_number int, codigo_atc string, lo double, hi double")
    final = F.col("pass_number") == k - 1
    kept = passes.groupBy("codigo_atc").agg(
        F.collect_list(F.struct("lo", "hi")).alias("kept"),
        F.max(F.when(final, F.col("lo"))).alias("lo"),
        F.max(F.when(final, F.col("hi"))).alias("hi"),
    )
    # One row per catalog code, with one interval per pass: safe to broadcast.
    bounded = survivors.where(F.col(QTY).isNotNull()).join(F.broadcast(kept), "codigo_atc")
    trimmed = bounded.where(~F.coalesce(F.col(QTY).between(F.col("lo"), F.col("hi")), F.lit(False)))
    survived = F.size(F.filter("kept", lambda b: F.col(QTY).between(b["lo"], b["hi"])))
    return trimmed.select(*ROW_COLUMNS, (survived + 1).alias("pass_number"))


def outlier_frozen_statistics(
    spark: SparkSession,
    tables_dir: str,
    cutoff: str = "2025-01-01 00:00:00",
    baseline_path: str | None = None,
    threshold: float = ZSCORE_THRESHOLD,
) -> DataFrame:
    """Score rows received at or after ``cutoff`` against statistics of the rows received before it.

    The baseline (per-code count, mean and sample deviation, with the cutoff) is computed once and
    written to ``baseline_path``. Later runs read it from there, so old verdicts never change; a
    baseline of another cutoff is refused. It has one row per catalog code, so it is broadcast.
    """
    survivors = _survivors(spark, tables_dir, extra=("received_at",))
    cut = F.lit(cutoff).cast("timestamp_ntz")
    path = baseline_path or new_run_dir(spark, "frozen_baseline")
    frozen = read_folder(spark, path)
    if frozen is None:
        history = survivors.where(F.col("received_at") < cut)
        rules.group_statistics(history, ["codigo_atc"]).withColumn("cutoff", cut).write.mode("append").parquet(path)
        frozen = spark.read.parquet(path)
    if not frozen.where(F.col("cutoff") != cut).isEmpty():
        raise ValueError(f"{path} holds the statistics of another cutoff than {cutoff}")
    scored = survivors.where(F.col("received_at") >= cut)
    joined = scored.join(F.broadcast(frozen.select("codigo_atc", "mean_quantity", "stddev_quantity")), "codigo_atc", "left")
    z = zscore(F.col(QTY), F.col("mean_quantity"), F.col("stddev_quantity"))
    return joined.select(
        *ROW_COLUMNS,
        z.alias("z_score"),
        rules.outlier_flag(z, threshold).alias("is_outlier"),
    )

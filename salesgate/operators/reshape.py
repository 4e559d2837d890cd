"""Wide-to-long reshaping of extract lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesgate.constants import LONG_NAMES, WIDE_IDENTIFIERS
from salesgate.functions.parsing import sales_date


def quote(name: str) -> str:
    """Quote a column name so that dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def measure_columns(wide: DataFrame, identifiers: Sequence[str] = WIDE_IDENTIFIERS) -> list[str]:
    """Every column that is not an identifier, in file order."""
    ids = set(identifiers)
    return [c for c in wide.columns if c not in ids]


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Fail when a required column is missing (names are matched exactly)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing identifier columns: {missing}")


def with_sales_date(wide: DataFrame, raw: str = "datum", out: str = "fecha") -> DataFrame:
    """Parse the sales date once per wide line (cheaper than once per long row)."""
    return wide.withColumn(out, sales_date(F.col(raw)))


def unpivot_wide_to_long(
    wide: DataFrame,
    identifiers: Sequence[str] = WIDE_IDENTIFIERS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One long row per wide line and measure column: R lines and M measures give R x M rows.

    Identifiers keep their values under the standard long names; ``codigo_atc`` is the measure
    column's name upper-cased and ``cantidad_raw`` the untouched cell text. Nulls and repeats are
    kept. Extra ``carry`` columns (for example a parsed date) ride along unchanged. This is a
    narrow ``Expand``: no shuffle, one pass, inside whole-stage code generation.
    """
    require_columns(wide, identifiers)
    keep = list(identifiers) + [c for c in carry if c not in identifiers]
    measures = [c for c in measure_columns(wide, keep)]
    renamed = [F.col(quote(c)).alias(LONG_NAMES.get(c, c)) for c in keep]
    if not measures:
        # R x 0 = 0 rows, with the long schema.
        return wide.select(
            *renamed,
            F.lit(None).cast(T.StringType()).alias("codigo_atc"),
            F.lit(None).cast(T.StringType()).alias("cantidad_raw"),
        ).where(F.lit(False))
    if len({m.upper() for m in measures}) != len(measures):
        raise ValueError("measure columns must differ in more than letter case")
    # Measures travel under positional names so that no code can clash with an identifier.
    base = wide.select(
        *renamed,
        *[F.col(quote(m)).cast(T.StringType()).alias(f"__m{i}") for i, m in enumerate(measures)],
    )
    long_ids = [LONG_NAMES.get(c, c) for c in keep]
    return base.unpivot(
        long_ids,
        [F.col(f"__m{i}").alias(m.upper()) for i, m in enumerate(measures)],
        "codigo_atc",
        "cantidad_raw",
    )

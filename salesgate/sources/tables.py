"""Reading the warehouse tables that the jobs work on.

Tables are Parquet folders named ``<tables_dir>/<name>.parquet``. Parquet carries its schema, so
nothing is inferred; column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one warehouse table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_folder(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder, or None when it does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def with_line_id(df: DataFrame, name: str = "line_id") -> DataFrame:
    """Give every line a stable id, assigned at the scan where row order per split is fixed.

    Ids assigned after a shuffle can change between evaluations (shuffle blocks arrive in any
    order); ids assigned on the scan are the same on every read and every task retry.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def wide_sales(spark: SparkSession, tables_dir: str, line_ids: bool = False) -> DataFrame:
    """The raw wide extract lines (pos_sales_wide), optionally with stable line ids."""
    wide = read_table(spark, tables_dir, "pos_sales_wide")
    if line_ids:
        wide = with_line_id(wide)
    return wide


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of received files."""
    return read_table(spark, tables_dir, "uploads")


def points_of_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The list of pharmacy points of sale."""
    return read_table(spark, tables_dir, "points_of_sale")


def atc_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master catalog of category codes."""
    return read_table(spark, tables_dir, "atc_catalog")


def rejection_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investigators' verdicts on quarantined values."""
    return read_table(spark, tables_dir, "rejection_reviews")

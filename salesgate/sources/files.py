"""Report, staging and summary files: declared schemas on the way in, full replace on the way out."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("pos_id", T.LongType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("anio", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
        T.StructField("hora", T.IntegerType()),
        T.StructField("dia_semana", T.StringType()),
        T.StructField("codigo_atc", T.StringType()),
        T.StructField("cantidad_vendida", T.DoubleType()),
    ]
)

REJECTION_SCHEMA = T.StructType(
    [
        T.StructField("fecha", T.StringType()),
        T.StructField("anio", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
        T.StructField("hora", T.IntegerType()),
        T.StructField("dia_semana", T.StringType()),
        T.StructField("codigo_atc", T.StringType()),
        T.StructField("cantidad_vendida", T.DoubleType()),
        T.StructField("rejection_reason", T.StringType()),
        T.StructField("fecha_raw", T.StringType()),
        T.StructField("cantidad_raw", T.StringType()),
        T.StructField("pos_id", T.LongType()),
        T.StructField("upload_id", T.LongType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("initial_rows", T.LongType()),
        T.StructField("final_rows", T.LongType()),
        T.StructField("total_rejected", T.LongType()),
        T.StructField("retention_percentage", T.DoubleType()),
        T.StructField("audit_log", T.ArrayType(T.StringType())),
    ]
)

#: Texts come back as they were written: padding, quotes and line breaks included. As quoted texts may hold line
#: breaks, one task reads a whole file; files are therefore compressed and hold a limited number of rows.
_TEXT_OPTIONS = {
    "compression": "gzip",
    "maxRecordsPerFile": "1000000",
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "quoteAll": "true",
    "nullValue": "\\N",
    "emptyValue": "",
}


def _changed(df: DataFrame, schema: T.StructType, other: Callable[[str], Column]) -> DataFrame:
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.startswith(c, F.lit("\\")), other(c)).otherwise(F.col(c)) for c in texts})


def _escaped(df: DataFrame, schema: T.StructType) -> DataFrame:
    r"""Put a backslash before texts that begin with one, so that the text \N differs from a null."""
    return _changed(df, schema, lambda c: F.concat(F.lit("\\"), c))


def _unescaped(df: DataFrame, schema: T.StructType) -> DataFrame:
    return _changed(df, schema, lambda c: F.expr(f"substring({c}, 2)"))


def write_staging(clean: DataFrame, path: str) -> None:
    """Clean rows as delimited text with a header and ISO dates, replacing earlier staging files."""
    _escaped(clean.select(*CLEAN_SCHEMA.fieldNames()), CLEAN_SCHEMA).write.mode("overwrite").options(**_TEXT_OPTIONS).csv(path)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Read a staging folder with the declared clean schema (no inference)."""
    return _unescaped(spark.read.schema(CLEAN_SCHEMA).options(**_TEXT_OPTIONS).csv(path), CLEAN_SCHEMA)


def write_rejections(rejections: DataFrame, path: str) -> None:
    """The rejection report as delimited text with a header; replaces the previous one, even when empty."""
    _escaped(rejections.select(*REJECTION_SCHEMA.fieldNames()), REJECTION_SCHEMA).write.mode("overwrite").options(**_TEXT_OPTIONS).csv(path)


def read_rejections(spark: SparkSession, path: str) -> DataFrame:
    """Read a rejection report; a missing report means no rejections (a typed empty frame)."""
    try:
        return _unescaped(spark.read.schema(REJECTION_SCHEMA).options(**_TEXT_OPTIONS).csv(path), REJECTION_SCHEMA)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], REJECTION_SCHEMA)
        raise


def write_packs(rejections: DataFrame, path: str, pack: str) -> None:
    """Rejected rows as delimited text with a header, one sub-folder per value of ``pack``.

    Every earlier pack is replaced, whatever the session says about overwriting single partitions.
    """
    rows = _escaped(rejections.select(*REJECTION_SCHEMA.fieldNames(), pack), REJECTION_SCHEMA)
    writer = rows.write.mode("overwrite").partitionBy(pack).option("partitionOverwriteMode", "static")
    writer.options(**_TEXT_OPTIONS).csv(path)


def read_packs(spark: SparkSession, path: str, pack: str) -> DataFrame:
    """The rows of all packs, with the name of each row's pack."""
    schema = T.StructType([*REJECTION_SCHEMA.fields, T.StructField(pack, T.StringType())])
    return _unescaped(spark.read.schema(schema).options(**_TEXT_OPTIONS).csv(path), REJECTION_SCHEMA)


def write_summary(summary: DataFrame, path: str) -> None:
    """The one-row run summary as a single JSON object, replacing the old one."""
    summary.select(*SUMMARY_SCHEMA.fieldNames()).coalesce(1).write.mode("overwrite").json(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a run summary; fails when it is missing."""
    return spark.read.schema(SUMMARY_SCHEMA).json(path)

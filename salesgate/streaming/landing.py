"""Loading landed text files continuously.

The stream hands over whole files: columns are bound by each file's header, and a file that the batch scan
would refuse is refused here too, with all its lines. Every micro-batch writes clean rows, quarantined rows
and refused files to folders of its own, so a replay replaces its earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesgate.constants import CLEAN_COLUMNS
from salesgate.sources.files import CLEAN_SCHEMA
from salesgate.sources.landing import bind_records, read_records
from salesgate.sources.tables import read_folder
from salesgate.streaming.gate import REASON, StreamPaths, gate_rows, run_batches
from salesgate.streaming.sinks import batch_folder

#: Files in a micro-batch at most, so that a backlog is worked off in steps.
FILES_AT_ONCE = 50_000


def run_landing_stream(
    spark: SparkSession,
    landing_glob: str,
    schema: T.StructType,
    paths: StreamPaths,
    available_now: bool = True,
    files_at_once: int = FILES_AT_ONCE,
):
    """Gate the files that match ``landing_glob`` as they arrive.

    ``landed_sales`` reads the clean rows, ``quarantined_rows`` the others with their reason; malformed files
    are listed with theirs under ``paths.output/refused``. ``schema`` is that of the wide lines.
    """

    def load(records: DataFrame, batch_id: int) -> None:
        scan = bind_records(records, schema)
        scan.refused.write.mode("overwrite").parquet(batch_folder(f"{paths.output}/refused", batch_id))
        # Stored once with both verdicts: the partition tells the table from the quarantine.
        tagged = gate_rows(scan.rows).withColumn("passed", F.col(REASON).isNull())
        tagged.write.mode("overwrite").partitionBy("passed").parquet(batch_folder(f"{paths.output}/rows", batch_id))

    reader = spark.readStream.option("maxFilesPerTrigger", files_at_once)
    return run_batches(read_records(reader, landing_glob), load, paths, available_now=available_now)


def landed_sales(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The table of clean rows."""
    rows = read_folder(spark, f"{paths.output}/rows")
    if rows is None:
        return spark.createDataFrame([], CLEAN_SCHEMA).select(*CLEAN_COLUMNS)
    return rows.where("passed").select(*CLEAN_COLUMNS)


def quarantined_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame | None:
    """The rejected rows with their reason, or None before the first file."""
    rows = read_folder(spark, f"{paths.output}/rows")
    return None if rows is None else rows.where("NOT passed").drop("passed", "batch")

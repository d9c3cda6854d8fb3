"""Intermediate tables of the corpus operators, in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir

# Rows sent to a Python worker at a time; long texts make larger batches than this needs.
BATCH_ROWS = 2000


def materialised(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back, which cuts its lineage and survives lost executors."""
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in small batches, so that a run of long documents fits a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it has at most ``max_rows``; larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= max_rows else df

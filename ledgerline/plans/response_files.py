"""AWS cost responses landed from the files they were saved in: one JSON file each, in one folder ``export_date=...`` per day.

The files can be loaded all at once or as they arrive. Each load keeps the responses of a day it touches beside the landing
table and judges the whole day anew, so the order of arrival changes nothing: a late file that can't be read takes back the
rows that its day had landed.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import SUM_MONEY, sum_money
from ledgerline.operators import aws_responses
from ledgerline.plans import sinks
from ledgerline.sources import tables
from ledgerline.streaming import feeds

log = logging.getLogger(__name__)

FILES_SCHEMA = "value string, export_date date"
LOADED, EMPTY, REJECTED = "loaded", "empty", "rejected"


def _as_responses(files: DataFrame) -> DataFrame:
    """Files as saved responses, told apart by their path; the day is the folder's."""

    def column(name: str) -> Column:
        known = {"response_id": F.xxhash64(F.col("_metadata.file_path")), "body": F.col("value"), "export_date": F.col("export_date")}
        return known.get(name, F.lit(None).cast(tables.AWS_COST_RESPONSES[name].dataType)).alias(name)

    return files.select(*[column(name) for name in tables.AWS_COST_RESPONSES.fieldNames()])


def land_folders(spark: SparkSession, folder: str, warehouse: str) -> None:
    """Land all files below a folder in one batch. A file without any content is no response."""
    files = spark.read.schema(FILES_SCHEMA).option("wholetext", True).text(folder)
    feeds.merge_response_days(spark, _as_responses(files), warehouse, map_tags=False)


def land_arriving_files(
    spark: SparkSession, folder: str, warehouse: str, checkpoint: str, files_per_batch: int = feeds.FILES_PER_BATCH
) -> None:
    """Land the files that came since the last call with the same checkpoint, a limited number at a time."""
    files = spark.readStream.schema(FILES_SCHEMA).option("wholetext", True).option("maxFilesPerTrigger", files_per_batch).text(folder)
    feeds.merge_batches(_as_responses(files), checkpoint, lambda batch, _id: feeds.merge_response_days(spark, batch, warehouse, map_tags=False))


def landed(spark: SparkSession, warehouse: str) -> DataFrame:
    """The landing table, tags as landed."""
    path = f"{warehouse}/aws_billing"
    return tables.read_table(spark, path, tables.AWS_BILLING) if sinks.path_exists(spark, path) else tables.empty(spark, tables.AWS_BILLING)


def folder_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per day: its files, whether it was loaded, empty or rejected, and the rows and cost that it landed; rejections are logged."""
    store = f"{warehouse}/aws_responses"
    kept = tables.read_table(spark, store, tables.AWS_COST_RESPONSES) if sinks.path_exists(spark, store) else tables.empty(spark, tables.AWS_COST_RESPONSES)
    bad = aws_responses.rejected_days(aws_responses.problems(aws_responses.parse_bodies(kept)))
    sinks.publish(bad, f"{warehouse}/aws_rejected_days")
    bad = sinks.read_published(spark, f"{warehouse}/aws_rejected_days", bad.schema)
    for row in bad.orderBy("export_date").collect():
        log.warning("AWS day %s rejected: %s", row["export_date"], row["reasons"])
    rows = landed(spark, warehouse).groupBy("export_date").agg(F.count(F.lit(1)).alias("rows"), sum_money("line_item_unblended_cost").alias("cost"))
    days = kept.groupBy("export_date").agg(F.count(F.lit(1)).alias("files"))
    status = F.when(F.col("reasons").isNotNull(), REJECTED).when(F.col("rows").isNull(), EMPTY).otherwise(LOADED)
    return days.join(bad, "export_date", "left").join(rows, "export_date", "left").select(
        "export_date",
        "files",
        status.alias("status"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("cost", F.lit(0)).cast(SUM_MONEY).alias("cost"),
    )

"""Structured Streaming versions of the landing and merge jobs.

Each stream reads Parquet files as they arrive in a folder, with a declared schema, and keeps its progress in a
checkpoint folder, so a restarted query resumes where it stopped. A backlog is read in batches of a limited number of
files. Sinks are either Spark's file sink (exactly once
through its commit log) or ``foreachBatch`` merges that are idempotent: a replayed micro-batch rewrites the same days
with the same rows, and a merge stopped half way is completed first, so nothing is lost or doubled across restarts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.money import SUM_MONEY
from ledgerline.operators import aws_responses, gcp_export, gcp_reports, normalize, staging
from ledgerline.plans import coverage_ledger, line_item_store, sinks
from ledgerline.sources import tables

GCP_DAILY_KEYS = ["usage_start_date", "project_id", "service_description", "label_cost_centre"]
# Files that a stream takes into one batch at most; the rest of a backlog follows in further batches.
FILES_PER_BATCH = 1000
RESPONSES_SCHEMA = T.StructType([*tables.AWS_COST_RESPONSES.fields])


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files of a table: a folder of arriving files, or a single file named by its path."""
    fs, jpath = sinks._fs(spark, path)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def merge_batches(stream: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # merges read a batch more than once
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(handle)
        .start()
    )
    run_to_end(query)


def land_gcp_export_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Flatten arriving export rows into the ``gcp_billing`` landing table, partitioned by usage day.

    No watermark: a late row is landed like any other. The file sink commits each micro-batch once.
    """
    rows = gcp_export.flatten_export(read_stream(spark, source, tables.GCP_EXPORT, files_per_batch))
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("usage_start_date")
        .trigger(availableNow=True)
        .start(table)
    )
    run_to_end(query)


def _days(batch: DataFrame, date_col: str) -> list[dt.date]:
    """The days that a batch touches."""
    return sorted(r[0] for r in batch.where(F.col(date_col).isNotNull()).select(date_col).distinct().collect())


def _merge_latest(
    spark: SparkSession, batch: DataFrame, table: str, before_merge: Callable[[DataFrame, DataFrame], None] | None = None
) -> None:
    """Upsert a batch into the keep-latest table: only the usage days it touches are rewritten.

    ``max`` over the preference order is associative and idempotent, so merging in any order, in any batch sizes,
    or replaying a batch, gives the same table. ``before_merge`` sees the touched days' rows as they are and as they will be.
    """
    sinks.finish_merges(spark, table)
    merged = staging.keep_latest_export(batch)
    days = _days(batch, "usage_start_date")
    if not days:
        return
    stored = tables.empty(spark, tables.GCP_BILLING)
    if sinks.path_exists(spark, table):
        stored = spark.read.schema(tables.GCP_BILLING).parquet(table).where(F.col("usage_start_date").isin(days))
        merged = staging.keep_latest_export(merged.unionByName(stored.select(*merged.columns)))
    if before_merge:
        before_merge(stored, merged)
    sinks.merge_days(merged, table, "usage_start_date", days)


def latest_export_upsert_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Maintain the latest-export-wins GCP table continuously."""
    rows = gcp_export.flatten_export(read_stream(spark, source, tables.GCP_EXPORT, files_per_batch))
    merge_batches(rows, checkpoint, lambda df, _id: _merge_latest(spark, df, table))


def _upsert_daily_cost(spark: SparkSession, updated: DataFrame, table: str) -> None:
    """Replace the stored rows of updated keys (NULL-safe) with their new running totals."""
    sinks.finish_merges(spark, table)
    days = _days(updated, "usage_start_date")
    if not days:
        return
    merged = updated
    if sinks.path_exists(spark, table):
        stored = spark.read.parquet(table).where(F.col("usage_start_date").isin(days))
        stored = stored.select(*updated.columns)
        cond = [stored[k].eqNullSafe(updated[k]) for k in GCP_DAILY_KEYS]
        merged = stored.join(updated, cond, "left_anti").unionByName(updated)
    sinks.merge_days(merged, table, "usage_start_date", days)


def gcp_daily_cost_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Running daily GCP cost per project, service and cost-centre label, updated in place as rows arrive.

    The aggregation state lives in the checkpoint's state store; each micro-batch emits the new totals of the keys
    it changed (update mode), which replace the stored rows. No watermark, so late rows still update their day.
    """
    rows = gcp_export.flatten_export(read_stream(spark, source, tables.GCP_EXPORT, files_per_batch))
    totals = rows.groupBy(*GCP_DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("cost").cast(SUM_MONEY).alias("cost"),
        F.sum("credits_amount").cast(SUM_MONEY).alias("credits_amount"),
    )
    merge_batches(totals, checkpoint, lambda df, _id: _upsert_daily_cost(spark, df, table), mode="update")


def line_items_merge_stream(
    spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Merge arriving AWS line items into the current-state table, batch by batch."""
    items = read_stream(spark, source, tables.AWS_LINE_ITEMS, files_per_batch)
    merge_batches(items, checkpoint, lambda df, _id: line_item_store.merge_line_items(spark, df, root))


def late_row_alerts_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """One alert row per export row that arrives more than three days after its usage ended, delivered once."""
    alerts = gcp_reports.late_row_alerts(read_stream(spark, source, tables.GCP_EXPORT, files_per_batch))
    query = (
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table)
    )
    run_to_end(query)


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id:012d}"


def response_quarantine_stream(
    spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Parse arriving responses: good groups land in ``aws_billing``, problems go to an error table with raw text.

    A response_id seen before is dropped by the stream's de-duplication state. Each micro-batch writes its own
    batch folder in overwrite mode, so a replayed batch replaces itself instead of adding rows twice.
    """
    responses = read_stream(spark, source, RESPONSES_SCHEMA, files_per_batch).dropDuplicates(["response_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = aws_responses.quarantine_responses(batch)
        bad.write.mode("overwrite").parquet(_batch_folder(f"{root}/aws_response_errors", batch_id))
        good.write.mode("overwrite").parquet(_batch_folder(f"{root}/aws_billing", batch_id))

    merge_batches(responses, checkpoint, handle)


def merge_response_days(
    spark: SparkSession, batch: DataFrame, root: str, before_merge: Callable[[DataFrame, DataFrame], None] | None = None, map_tags: bool = True
) -> None:
    """Keep every response seen per day and re-land the touched days, so a day's verdict uses all its responses.

    ``before_merge`` sees the touched days' landing rows as they are and as they will be.
    """
    store, landing = f"{root}/aws_responses", f"{root}/aws_billing"
    for path in (store, landing):
        sinks.finish_merges(spark, path)
    days = _days(batch, "export_date")
    if not days:
        return
    combined = batch
    if sinks.path_exists(spark, store):
        stored = spark.read.schema(RESPONSES_SCHEMA).parquet(store).where(F.col("export_date").isin(days))
        combined = batch.unionByName(stored.select(*batch.columns))
    combined = aws_responses.distinct_responses(combined).checkpoint(eager=True)
    rows, _ = aws_responses.land_responses(combined)
    if map_tags:
        rows = normalize.apply_tag_map(rows, "cost_center_tag")
    if before_merge:
        landed = tables.read_table(spark, landing, tables.AWS_BILLING) if sinks.path_exists(spark, landing) else tables.empty(spark, tables.AWS_BILLING)
        before_merge(landed.where(F.col("export_date").isin(days)), rows)
    sinks.merge_days(combined, store, "export_date", days)
    sinks.merge_days(rows, landing, "export_date", days, on_empty="clear")


def tag_coverage_streams(
    spark: SparkSession, response_source: str, export_source: str, root: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Land both feeds and keep tag coverage current: after each batch the published figures are those of all rows so far.

    A batch reads only the days it touches; rows that it supersedes are taken back through signed changes per resource.
    """
    ledgers = {"aws": f"{root}/_coverage/aws", "gcp": f"{root}/_coverage/gcp"}

    def keep(cloud: str, stage: Callable[[DataFrame], DataFrame], merge: Callable) -> Callable[[DataFrame, int], None]:
        def handle(batch: DataFrame, batch_id: int) -> None:
            merge(spark, batch, lambda before, after: coverage_ledger.record(ledgers[cloud], batch_id, stage(before), stage(after)))
            coverage_ledger.publish_coverage(spark, list(ledgers.values()), f"{root}/tag_coverage")

        return handle

    responses = read_stream(spark, response_source, RESPONSES_SCHEMA, files_per_batch)
    merge_batches(responses, f"{checkpoint}/aws", keep("aws", staging.stage_aws, lambda s, df, note: merge_response_days(s, df, root, note)))
    export = gcp_export.flatten_export(read_stream(spark, export_source, tables.GCP_EXPORT, files_per_batch))
    export = normalize.apply_tag_map(export, "label_cost_centre")
    merge_batches(export, f"{checkpoint}/gcp", keep("gcp", staging.stage_gcp_rows, lambda s, df, note: _merge_latest(s, df, f"{root}/gcp_latest", note)))

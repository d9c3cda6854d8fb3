"""A current-state table of AWS line items, merged batch by batch.

Two tables, both partitioned by usage_date: ``versions`` keeps each distinct delivered row once, and ``current`` holds
the preferred version of every line with its version count. A batch rewrites only the days it touches: the stored
versions of those days are unioned with the batch, exact copies collapse, and the current rows of those days are
recomputed. The result does not depend on batch sizes or order, and merging a batch twice changes nothing.
A merge that was stopped half way is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import usage_date
from ledgerline.operators.line_items import ITEM_COLUMNS, current_from_versions
from ledgerline.plans import sinks
from ledgerline.sources import tables

VERSIONS_SCHEMA = T.StructType([*tables.AWS_LINE_ITEMS.fields, T.StructField("usage_date", T.DateType())])


def _paths(root: str) -> tuple[str, str]:
    return f"{root.rstrip('/')}/versions", f"{root.rstrip('/')}/current"


def merge_line_items(spark: SparkSession, batch: DataFrame, root: str) -> dict | None:
    """Upsert a batch of delivered line items; returns the days rewritten, or None for an empty batch.

    A restatement can move a line to another usage day, so the days touched are the batch's days plus every day
    that already holds a version of a line in the batch (found from a two-column scan of the versions table). Those
    days are rewritten: versions gain the new distinct rows, and the current rows of the batch's lines are
    recomputed from all their versions while other lines' current rows pass through.
    """
    versions_path, current_path = _paths(root)
    for path in (versions_path, current_path):
        sinks.finish_merges(spark, path)
    new = batch.select(*ITEM_COLUMNS).withColumn("usage_date", usage_date(F.col("usage_start_time")))
    ids = new.select("line_item_id").distinct()
    day_sets = new.select("usage_date")
    has_store = sinks.path_exists(spark, versions_path)
    if has_store:
        stored_days = (
            spark.read.schema(VERSIONS_SCHEMA).parquet(versions_path)
            .select("line_item_id", "usage_date")
            .join(ids, "line_item_id", "left_semi")
            .select("usage_date")
        )
        day_sets = day_sets.unionByName(stored_days)
    days = sorted(r[0] for r in day_sets.distinct().collect())
    if not days:
        return None
    merged = new
    if has_store:
        stored = tables.read_table(spark, versions_path, VERSIONS_SCHEMA).where(F.col("usage_date").isin(*days))
        merged = new.unionByName(stored.select(*new.columns))
    merged = merged.dropDuplicates(ITEM_COLUMNS)
    if has_store:
        # Materialised, as the current rows are computed from it after the days it was read from are replaced.
        merged = merged.checkpoint(eager=True)
        sinks.merge_days(merged, versions_path, "usage_date", days, on_empty="keep")
    else:
        sinks.replace_days(merged, versions_path, "usage_date", days, on_empty="keep")
    fresh = current_from_versions(merged.join(ids, "line_item_id", "left_semi"))
    if not sinks.path_exists(spark, current_path):
        sinks.replace_days(fresh, current_path, "usage_date", days, on_empty="clear")
    else:
        kept = (
            tables.read_table(spark, current_path, tables.CURRENT_LINE_ITEMS)
            .where(F.col("usage_date").isin(*days))
            .join(ids, "line_item_id", "left_anti")
        )
        sinks.merge_days(kept.unionByName(fresh), current_path, "usage_date", days, on_empty="clear")
    return {"days": [d.isoformat() for d in days]}


def read_current(spark: SparkSession, root: str) -> DataFrame:
    _, current_path = _paths(root)
    if not sinks.path_exists(spark, current_path):
        return tables.empty(spark, tables.CURRENT_LINE_ITEMS)
    df = tables.read_table(spark, current_path, tables.CURRENT_LINE_ITEMS)
    return df.select(*tables.CURRENT_LINE_ITEMS.fieldNames())

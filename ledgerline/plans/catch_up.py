"""Jobs that repair a warehouse after daily runs: fill days that never came, reload days that changed since.

Both replace whole days of the landing tables and publish daily spend through the same tests as the daily run, so running
them again changes no table. Lists of days are as long as the calendar, whatever the amount of data.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import usage_date
from ledgerline.functions.money import SUM_MONEY, sum_money
from ledgerline.operators import aws_responses, line_items
from ledgerline.operators.aws_responses import AWS_BILLING_SQL
from ledgerline.operators.gcp_export import GCP_BILLING_SQL
from ledgerline.operators.line_items import AWS_DAILY_COST_GROUPS_SQL
from ledgerline.operators.staging import GCP_KEPT_SQL
from ledgerline.plans import daily_run, sinks
from ledgerline.plans.daily_run import RunParams, Warehouse
from ledgerline.sources import tables

log = logging.getLogger(__name__)

REJECTED, NOT_DELIVERED = "rejected", "not delivered"
FILLED_DAYS = T.StructType([T.StructField("export_date", T.DateType()), T.StructField("reason", T.StringType())])
CHANGED_DAYS = "cloud_provider string, day date"


def fill_missing_aws_days(spark: SparkSession, source_root: str, warehouse_root: str, params: RunParams | None = None) -> DataFrame:
    """Run the daily job with AWS days that landed no responses filled from line items; returns the filled rows.

    Each missing day is logged and kept in ``aws_filled_days`` as rejected or not delivered. Days that responses did fill
    stay as they are.
    """
    p = params or RunParams(tags=daily_run.MAP_IN_STAGING)
    wh = Warehouse(warehouse_root)
    daily_run.daily_billing_run(spark, source_root, warehouse_root, p, until="land_gcp")
    landed, bad = aws_responses.land_responses(tables.read_raw(spark, source_root, "aws_cost_responses"))
    current = line_items.current_line_items(tables.read_raw(spark, source_root, "aws_line_items"))
    groups = line_items.daily_cost_groups(current).withColumnRenamed("usage_date", "export_date")
    rows = line_items.landing_rows_from_groups(groups.join(landed.select("export_date").distinct(), "export_date", "left_anti"))
    reason = F.when(F.col("problems").isNotNull(), F.lit(REJECTED)).otherwise(F.lit(NOT_DELIVERED)).alias("reason")
    folder = wh.path("_filled_rows/" + sinks.new_name())
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    missing = rows.select("export_date").distinct().join(bad.select("export_date", "problems"), "export_date", "left")
    sinks.publish(missing.select("export_date", reason).distinct(), wh.path("aws_filled_days"))
    report = sinks.read_published(spark, wh.path("aws_filled_days"), FILLED_DAYS).collect()
    for row in sorted(report):
        log.warning("AWS day %s filled from line items: responses %s", row["export_date"], row["reason"])
    days = sorted({row["export_date"] for row in report})
    if days:
        daily_run.note_landing(spark, wh, days)
        sinks.replace_days(rows, wh.aws_billing, "export_date", days)
    daily_run.daily_billing_run(spark, source_root, warehouse_root, p)
    return tables.read_table(spark, wh.aws_billing, tables.AWS_BILLING).where(F.col("export_date").isin(days)) if days else rows


def _day_figures(spark: SparkSession, wh: Warehouse, changed: DataFrame, suffix: str) -> DataFrame:
    """Landing rows and staged cost of each changed day, 0 when there are none."""
    aws, gcp = daily_run.read_landing(spark, wh)
    stg = daily_run.read_staging(spark, wh)
    rows = aws.groupBy(F.lit("AWS").alias("cloud_provider"), F.col("export_date").alias("day")).count().unionByName(
        gcp.groupBy(F.lit("GCP").alias("cloud_provider"), F.col("usage_start_date").alias("day")).count()
    )
    cost = stg.groupBy("cloud_provider", F.col("date").alias("day")).agg(sum_money("cost_usd").alias("cost"))
    found = changed.join(rows, ["cloud_provider", "day"], "left").join(cost, ["cloud_provider", "day"], "left")
    return found.select(
        "cloud_provider",
        "day",
        F.coalesce("count", F.lit(0)).cast("long").alias(f"rows_{suffix}"),
        F.coalesce("cost", F.lit(0)).cast(SUM_MONEY).alias(f"cost_{suffix}"),
    )


def reload_changed_days(
    spark: SparkSession, source_root: str, warehouse_root: str, since: dt.datetime, params: RunParams | None = None
) -> DataFrame:
    """Reload the days for which a cloud delivered anything after ``since``, publish daily spend, return what changed.

    A changed day is loaded from all its rows or responses. An AWS day that now lands nothing keeps its earlier rows and
    is logged with the reasons.
    """
    p, wh = params or RunParams(), Warehouse(warehouse_root)
    export = tables.read_raw(spark, source_root, "gcp_billing_export")
    responses = tables.read_raw(spark, source_root, "aws_cost_responses")
    late = (
        responses.where(F.col("fetched_at") > F.lit(since)).select(F.lit("AWS").alias("cloud_provider"), F.col("export_date").alias("day"))
        .unionByName(export.where(F.col("export_time") > F.lit(since)).select(F.lit("GCP").alias("cloud_provider"), usage_date("usage_start_time").alias("day")))
    )
    changes = wh.path("_changed_days/" + sinks.new_name())
    late.where("day IS NOT NULL").distinct().write.parquet(f"{changes}/days")
    changed = spark.read.schema(CHANGED_DAYS).parquet(f"{changes}/days")
    _day_figures(spark, wh, changed, "before").write.parquet(f"{changes}/before")

    days = {cloud: sorted(r["day"] for r in changed.collect() if r["cloud_provider"] == cloud) for cloud in ("AWS", "GCP")}
    if days["AWS"]:
        daily_run.land_aws_days(spark, responses, wh, p, days=days["AWS"])
    if days["GCP"]:
        daily_run.land_gcp_days(spark, export, wh, p, days=days["GCP"])
    latest = daily_run.build_staging(spark, source_root, wh, p)
    daily_run.release_spend(spark, wh, daily_run.tested_spend(spark, wh, p, latest), latest)
    before = spark.read.parquet(f"{changes}/before")
    after = _day_figures(spark, wh, changed, "after")
    return before.join(after, ["cloud_provider", "day"]).select(
        "cloud_provider", "day", "rows_before", "rows_after", "cost_before", "cost_after"
    )


# Reference SQL (DuckDB dialect) over the raw tables.
FILLED_AWS_DAYS_SQL = f"""
SELECT usage_date AS export_date, service_name, linked_account_id,
       CASE WHEN replace(tag_key, 'CostCenter$', '') = '' THEN 'untagged' ELSE replace(tag_key, 'CostCenter$', '') END
         AS cost_center_tag,
       amount AS line_item_unblended_cost, 'Usage' AS line_item_type,
       linked_account_id || '/' || service_name AS line_item_resource_id
FROM ({AWS_DAILY_COST_GROUPS_SQL})
WHERE usage_date NOT IN (SELECT export_date FROM ({AWS_BILLING_SQL}))
"""

_SINCE = "TIMESTAMPTZ '2026-03-01 06:00:00+00'"


def _earlier(sql: str) -> str:
    """The same query over what had been delivered before the reload."""
    return sql.replace("FROM aws_cost_responses", f"FROM (SELECT * FROM aws_cost_responses WHERE fetched_at <= {_SINCE})").replace(
        "FROM gcp_billing_export", f"FROM (SELECT * FROM gcp_billing_export WHERE export_time <= {_SINCE})"
    )


def _per_day(sql: str, day: str, cost: str) -> str:
    return f"(SELECT {day} AS day, count(*) AS n, sum({cost}) AS cost FROM ({sql}) GROUP BY 1)"


RELOADED_DAYS_SQL = f"""
WITH aws_changed AS (SELECT DISTINCT export_date AS day FROM aws_cost_responses WHERE fetched_at > {_SINCE}),
gcp_changed AS (SELECT DISTINCT CAST(usage_start_time AS DATE) AS day FROM gcp_billing_export WHERE export_time > {_SINCE})
SELECT 'AWS' AS cloud_provider, day, coalesce(b.n, 0) AS rows_before, coalesce(a.n, b.n, 0) AS rows_after,
       coalesce(b.cost, 0) AS cost_before, coalesce(a.cost, b.cost, 0) AS cost_after
FROM aws_changed
LEFT JOIN {_per_day(_earlier(AWS_BILLING_SQL), "export_date", "line_item_unblended_cost")} b USING (day)
LEFT JOIN {_per_day(AWS_BILLING_SQL, "export_date", "line_item_unblended_cost")} a USING (day)
UNION ALL
SELECT 'GCP', day, coalesce(b.n, 0), coalesce(a.n, 0), coalesce(bk.cost, 0), coalesce(ak.cost, 0)
FROM gcp_changed
LEFT JOIN {_per_day(_earlier(GCP_BILLING_SQL), "usage_start_date", "cost")} b USING (day)
LEFT JOIN {_per_day(GCP_BILLING_SQL, "usage_start_date", "cost")} a USING (day)
LEFT JOIN {_per_day(_earlier(GCP_KEPT_SQL), "usage_start_date", "cost")} bk USING (day)
LEFT JOIN {_per_day(GCP_KEPT_SQL, "usage_start_date", "cost")} ak USING (day)
"""

"""Morning runs: the daily job as it ran each morning, adding only the day before from what had arrived by then.

A run writes its own day in the landing tables, staging and daily spend and leaves all other days alone, so its cost follows
the day, not the history. What a run could see depends only on a row's own day and delivery time. A range of mornings is
therefore replayed in one pass over the raw tables, with the same result as morning by morning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import as_date, day_sequence, usage_date
from ledgerline.functions.money import SUM_MONEY, sum_money
from ledgerline.operators import aws_responses, gcp_export, normalize, quality, spend, staging
from ledgerline.operators.staging import STG_BILLING_RAW_SQL
from ledgerline.plans import daily_run, sinks
from ledgerline.plans.daily_run import RunParams, Warehouse
from ledgerline.sources import tables

# A day's run starts at 07:30 UTC on the next day.
RUN_AFTER = "INTERVAL '31:30' HOUR TO MINUTE"


def run_time(day: Column) -> Column:
    return day.cast("timestamp") + F.expr(RUN_AFTER)


def _days(spark: SparkSession, path: str, schema: T.StructType, day: str, first: dt.date, last: dt.date) -> DataFrame:
    found = tables.read_table(spark, path, schema) if sinks.path_exists(spark, path) else tables.empty(spark, schema)
    return found.where(F.col(day).between(F.lit(first), F.lit(last)))


def replay_mornings(spark: SparkSession, source_root: str, warehouse_root: str, params: RunParams | None = None) -> None:
    """Run the job of each day from ``first_day`` to ``last_day`` with what had been delivered by its morning.

    Landing tables, ``staging_days`` and ``daily_spend_days`` are kept by day; days that left the window of the last run are
    emptied in daily spend. A failing column test stops the run before daily spend changes. Each run appends an audit row.
    """
    p, wh = params or RunParams(), Warehouse(warehouse_root)
    first, last = as_date(p.first_day), as_date(p.last_day)
    responses = tables.read_raw(spark, source_root, "aws_cost_responses").where(F.col("export_date").between(F.lit(first), F.lit(last)))
    landed, _ = aws_responses.land_responses(responses.where(F.col("fetched_at") <= run_time(F.col("export_date"))))
    export = gcp_export.select_usage_days(tables.read_raw(spark, source_root, "gcp_billing_export"), first, last)
    arrived = gcp_export.flatten_export(export.where(F.col("export_time") <= run_time(usage_date(F.col("usage_start_time")))))
    sinks.replace_days(normalize.apply_tag_map(landed, "cost_center_tag", p.mapping), wh.aws_billing, "export_date", (first, last), "keep")
    sinks.replace_days(normalize.apply_tag_map(arrived, "label_cost_centre", p.mapping), wh.gcp_billing, "usage_start_date", (first, last), "clear")
    aws = _days(spark, wh.aws_billing, tables.AWS_BILLING, "export_date", first, last)
    gcp = _days(spark, wh.gcp_billing, tables.GCP_BILLING, "usage_start_date", first, last)

    staged, published = wh.path("staging_days"), wh.path("daily_spend_days")
    sinks.replace_days(staging.build_staging(aws, gcp), staged, "date", (first, last), "clear")
    own = _days(spark, staged, tables.STG_BILLING_RAW, "date", first, last)
    day_spend = spend.aggregate_daily_spend(own)
    quality.raise_if_blocked(quality.column_tests(own, day_spend).collect())
    window = spark.range(1).select(F.add_months(F.lit(last + dt.timedelta(days=1)), -p.months)).first()[0]
    if window <= last:
        sinks.replace_days(day_spend, published, "date", (max(first, window), last), "clear")
    stored = [as_date(name.removeprefix("date=")) for name in sinks.list_children(spark, published) if name.startswith("date=2")]
    if expired := [day for day in stored if day < window]:
        sinks.replace_days(day_spend.limit(0), published, "date", expired, "clear")
    counts = quality.landing_counts_by_day(spark, aws, gcp, first, last, p.minimums)
    audit = quality.audit_rows(counts, None, p.pipeline).withColumn("completed_at", run_time(F.col("run_date")))
    daily_run.append_audit(audit, wh.pipeline_runs)


def _figures(stg: DataFrame, name: str) -> DataFrame:
    return stg.groupBy(F.col("date").alias("day"), "cloud_provider").agg(F.count(F.lit(1)).alias(f"{name}_rows"), sum_money("cost_usd").alias(f"{name}_cost"))


def completeness(spark: SparkSession, warehouse_root: str, final: DataFrame, params: RunParams | None = None) -> DataFrame:
    """Per day and cloud, the rows and cost that the day's own run staged, beside those of ``final``, staging with all data."""
    p, wh = params or RunParams(), Warehouse(warehouse_root)
    first, last = as_date(p.first_day), as_date(p.last_day)
    seen = _days(spark, wh.path("staging_days"), tables.STG_BILLING_RAW, "date", first, last)
    days = day_sequence(spark, first, last).select("day", F.explode(F.array(F.lit("AWS"), F.lit("GCP"))).alias("cloud_provider"))
    found = days.join(_figures(seen, "first"), ["day", "cloud_provider"], "left").join(_figures(final, "final"), ["day", "cloud_provider"], "left")
    return found.select(
        "day",
        "cloud_provider",
        *[F.coalesce(c, F.lit(0)).cast("long" if c.endswith("rows") else SUM_MONEY).alias(c) for c in ("first_rows", "first_cost", "final_rows", "final_cost")],
    )


_SEEN_SQL = STG_BILLING_RAW_SQL.replace(
    "FROM aws_cost_responses", "FROM (SELECT * FROM aws_cost_responses WHERE fetched_at <= CAST(export_date AS TIMESTAMPTZ) + INTERVAL '31 hours 30 minutes')"
).replace(
    "FROM gcp_billing_export",
    "FROM (SELECT * FROM gcp_billing_export WHERE export_time <= CAST(CAST(usage_start_time AS DATE) AS TIMESTAMPTZ) + INTERVAL '31 hours 30 minutes')",
)

# Reference SQL (DuckDB dialect) over the raw tables, for the default days.
MORNING_RUNS_SQL = f"""
WITH days AS (SELECT CAST(unnest(range(DATE '2025-01-01', DATE '2026-04-01', INTERVAL 1 DAY)) AS DATE) AS day),
clouds AS (SELECT unnest(['AWS', 'GCP']) AS cloud_provider),
seen AS (SELECT date AS day, cloud_provider, count(*) AS n, sum(cost_usd) AS cost FROM ({_SEEN_SQL}) GROUP BY 1, 2),
final AS (SELECT date AS day, cloud_provider, count(*) AS n, sum(cost_usd) AS cost FROM ({STG_BILLING_RAW_SQL}) GROUP BY 1, 2)
SELECT day, cloud_provider, coalesce(s.n, 0) AS first_rows, CAST(coalesce(s.cost, 0) AS DECIMAL(38,10)) AS first_cost,
       coalesce(f.n, 0) AS final_rows, CAST(coalesce(f.cost, 0) AS DECIMAL(38,10)) AS final_cost
FROM days CROSS JOIN clouds LEFT JOIN seen s USING (day, cloud_provider) LEFT JOIN final f USING (day, cloud_provider)
"""

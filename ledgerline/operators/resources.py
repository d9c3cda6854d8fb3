"""Per-resource views of staging: daily cost, first and last billed day, and a type-2 cost-centre history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import sum_money
from ledgerline.operators.staging import GCP_STAGED_SQL, STG_BILLING_RAW_SQL


def resource_daily_cost(stg: DataFrame) -> DataFrame:
    return stg.groupBy("date", "cloud_provider", "resource_id").agg(
        F.count(F.lit(1)).alias("rows"),
        sum_money("cost_usd").alias("cost_usd"),
        sum_money("on_demand_cost").alias("on_demand_cost"),
    )


def resource_first_seen(stg: DataFrame) -> DataFrame:
    """First and last day, active days and cost per resource.

    Active days are counted from a per-(resource, day) pre-aggregate instead of a distinct count, so the shuffle
    carries one row per resource-day and no task holds a resource's raw rows.
    """
    per_day = (
        stg.where(F.col("resource_id").isNotNull())
        .groupBy("cloud_provider", "resource_id", "date")
        .agg(F.sum("cost_usd").alias("cost"))
    )
    return per_day.groupBy("cloud_provider", "resource_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
        sum_money("cost").alias("cost_usd"),
    )


def daily_tag_values(gcp_stg: DataFrame) -> DataFrame:
    """Each resource's cost centre per day: the smallest value among the day's rows (byte order)."""
    return (
        gcp_stg.where(F.col("resource_id").isNotNull())
        .groupBy("resource_id", "date")
        .agg(F.min("cost_centre").alias("cost_centre"))
    )


def tag_history_from_days(day_values: DataFrame) -> DataFrame:
    """Collapse (resource, date, value) into runs of the same value, ordered by date; gaps do not split a run.

    Window partitions hold one row per resource-day, never raw billing rows.
    """
    w = Window.partitionBy("resource_id").orderBy("date")
    marked = day_values.withColumn(
        "_new", F.coalesce(F.col("cost_centre") != F.lag("cost_centre").over(w), F.lit(True)).cast("int")
    )
    runs = marked.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    history = runs.groupBy("resource_id", "_run").agg(
        F.min("date").alias("valid_from"),
        F.max("date").alias("valid_to"),
        F.first("cost_centre").alias("cost_centre"),
        F.count(F.lit(1)).alias("days"),
    )
    last = Window.partitionBy("resource_id")
    return history.select(
        "resource_id",
        "valid_from",
        "valid_to",
        "cost_centre",
        F.col("days").cast("long"),
        (F.col("_run") == F.max("_run").over(last)).alias("is_current"),
    )


def resource_tag_history(gcp_stg: DataFrame) -> DataFrame:
    return tag_history_from_days(daily_tag_values(gcp_stg))


def merge_tag_history(history: DataFrame, new_days: DataFrame) -> DataFrame:
    """Merge later days into a stored history without rebuilding it.

    ``new_days`` holds (resource_id, date, cost_centre) for dates after each resource's current version. Only the
    current version of the touched resources is reopened: it joins the new day values as a seed row, the runs are
    recomputed over that short series, and the seed's run is widened back to the stored start. Closed versions and
    untouched resources pass through unchanged.
    """
    touched = new_days.select("resource_id").distinct()
    current = history.where("is_current").join(touched, "resource_id", "left_semi")
    untouched = history.join(current.select("resource_id", "valid_from"), ["resource_id", "valid_from"], "left_anti")
    seed = current.select(
        "resource_id",
        F.col("valid_to").alias("date"),
        "cost_centre",
        F.col("valid_from").alias("_seed_from"),
        (F.col("days") - 1).alias("_seed_extra"),
    )
    fresh = new_days.select(
        "resource_id",
        "date",
        "cost_centre",
        F.lit(None).cast("date").alias("_seed_from"),
        F.lit(0).cast("long").alias("_seed_extra"),
    )
    series = seed.unionByName(fresh)
    w = Window.partitionBy("resource_id").orderBy("date")
    marked = series.withColumn(
        "_new", F.coalesce(F.col("cost_centre") != F.lag("cost_centre").over(w), F.lit(True)).cast("int")
    )
    runs = marked.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    reopened = runs.groupBy("resource_id", "_run").agg(
        F.coalesce(F.min("_seed_from"), F.min("date")).alias("valid_from"),
        F.max("date").alias("valid_to"),
        F.first("cost_centre").alias("cost_centre"),
        (F.count(F.lit(1)) + F.sum("_seed_extra")).cast("long").alias("days"),
    )
    last = Window.partitionBy("resource_id")
    reopened = reopened.select(
        "resource_id",
        "valid_from",
        "valid_to",
        "cost_centre",
        "days",
        (F.col("_run") == F.max("_run").over(last)).alias("is_current"),
    )
    return untouched.unionByName(reopened)


# Reference SQL (DuckDB dialect) over views aws_cost_responses and gcp_billing_export.
RESOURCE_DAILY_COST_SQL = f"""
SELECT date, cloud_provider, resource_id, count(*) AS rows,
       CAST(sum(cost_usd) AS DECIMAL(38,10)) AS cost_usd, CAST(sum(on_demand_cost) AS DECIMAL(38,10)) AS on_demand_cost
FROM ({STG_BILLING_RAW_SQL}) GROUP BY 1, 2, 3
"""

RESOURCE_FIRST_SEEN_SQL = f"""
SELECT cloud_provider, resource_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS active_days, CAST(sum(cost_usd) AS DECIMAL(38,10)) AS cost_usd
FROM ({STG_BILLING_RAW_SQL}) WHERE resource_id IS NOT NULL GROUP BY 1, 2
"""

RESOURCE_TAG_HISTORY_SQL = f"""
WITH days AS (
    SELECT resource_id, date, min(cost_centre) AS cost_centre
    FROM ({GCP_STAGED_SQL}) WHERE resource_id IS NOT NULL GROUP BY 1, 2),
marked AS (
    SELECT *, CASE WHEN cost_centre IS DISTINCT FROM lag(cost_centre) OVER (PARTITION BY resource_id ORDER BY date)
                   THEN 1 ELSE 0 END AS new_run
    FROM days),
runs AS (SELECT *, sum(new_run) OVER (PARTITION BY resource_id ORDER BY date) AS run FROM marked),
versions AS (
    SELECT resource_id, run, min(date) AS valid_from, max(date) AS valid_to, any_value(cost_centre) AS cost_centre,
           count(*) AS days
    FROM runs GROUP BY 1, 2)
SELECT resource_id, valid_from, valid_to, cost_centre, days,
       run = max(run) OVER (PARTITION BY resource_id) AS is_current
FROM versions
"""

"""Estimates with stated error bounds: quantiles, distinct counts and the costliest resources.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``), whose returned values are observed
values with a rank error of at most rows / accuracy. Distinct counts use HyperLogLog++ (``approx_count_distinct``),
whose partial sketches merge across tasks. Both are partial aggregates, so a hot group is summarised on every map
task and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import hours_between, month_start, usage_date

# Rank error of percentile_approx is at most rows / ACCURACY: 0.01% of rows, well inside a 1% rank tolerance.
ACCURACY = 10_000
# Relative standard error for HyperLogLog++; the bounds asked for are several standard errors wide.
RSD_TIGHT = 0.004
RSD_LOOSE = 0.01


def cost_quantiles_by_service(stg: DataFrame, probabilities=(0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    rows = stg.where(F.col("cost_usd").isNotNull())
    q = F.percentile_approx(F.col("cost_usd").cast("double"), list(probabilities), ACCURACY)
    out = rows.groupBy("cloud_provider", "service_name").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    return out.select(
        "cloud_provider", "service_name", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def export_lag_percentiles(export: DataFrame, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    delay = hours_between(F.col("export_time"), F.col("usage_end_time"))
    q = F.percentile_approx(delay, list(probabilities), ACCURACY)
    out = export.groupBy(F.col("service.description").alias("service_description")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return out.select("service_description", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def daily_active_resources(export: DataFrame) -> DataFrame:
    return export.groupBy(usage_date(F.col("usage_start_time")).alias("usage_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.col("resource.name"), RSD_TIGHT).cast("double").alias("active_resources_est"),
    )


def distinct_resources_by_cost_centre(stg_window: DataFrame) -> DataFrame:
    return stg_window.groupBy(month_start(F.col("date")).alias("month"), "cloud_provider", "cost_centre").agg(
        F.approx_count_distinct("resource_id", RSD_LOOSE).cast("double").alias("distinct_resources_est")
    )


def top_resources_by_cost(export: DataFrame, top: int = 20) -> DataFrame:
    """The costliest resources by name in one aggregation pass.

    The per-resource sums are exact (partial aggregation per task, one row per resource after the shuffle), which
    is inside any error bound; only the ``top`` largest are returned, via a bounded top-k rather than a full sort.
    """
    sums = (
        export.where(F.col("resource.name").isNotNull())
        .groupBy(F.col("resource.name").alias("resource_name"))
        .agg(F.sum("cost").alias("cost"))
    )
    return sums.orderBy(F.col("cost").desc()).limit(top).select(
        "resource_name", F.col("cost").cast("double").alias("cost_est")
    )

"""Distinct resources and typical cost for any period, from one small stored summary per day and cloud.

A summary holds two sketches that can be merged: one of the day's resources, one of its costs. Merging the days of a period
counts a resource once however many days it was billed on, so billing history is read once, when a day is loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans import sinks
from ledgerline.sources import tables

# Precision of the sketches: 0.8% standard error for distinct resources, ranks within 0.5% for costs.
RESOURCE_PRECISION = 14
COST_PRECISION = 800

SUMMARIES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("cloud_provider", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("resources", T.BinaryType()),
        T.StructField("costs", T.BinaryType()),
    ]
)


def daily_summaries(stg: DataFrame) -> DataFrame:
    """One row per day and cloud of staging: the number of rows and the two sketches."""
    return stg.groupBy("date", "cloud_provider").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("resource_id", RESOURCE_PRECISION).alias("resources"),
        F.kll_sketch_agg_double(F.col("cost_usd").cast("double"), COST_PRECISION).alias("costs"),
    )


def store_days(stg_days: DataFrame, path: str, days: tuple[dt.date, dt.date] | list[dt.date]) -> dict:
    """Replace the summaries of the given days; other days stay, and a day without rows loses its summary."""
    return sinks.replace_days(daily_summaries(stg_days), path, "date", days, on_empty="clear")


def figures_of_periods(spark: SparkSession, path: str, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Rows, estimated distinct resources, median and 95th percentile of cost per period (first and last day inclusive) and cloud."""
    asked = spark.createDataFrame(periods, "first_day date, last_day date").distinct()
    days = asked.select("*", F.explode(F.sequence("first_day", "last_day")).alias("date"))
    stored = tables.read_table(spark, path, SUMMARIES)
    merged = stored.join(F.broadcast(days), "date").groupBy("first_day", "last_day", "cloud_provider").agg(
        F.sum("rows").alias("rows"),
        F.hll_union_agg("resources").alias("resources"),
        F.kll_merge_agg_double("costs", COST_PRECISION).alias("costs"),
    )
    some = F.kll_sketch_get_n_double("costs") > 0
    return merged.select(
        "first_day",
        "last_day",
        "cloud_provider",
        "rows",
        F.hll_sketch_estimate("resources").cast("double").alias("resources_est"),
        F.when(some, F.kll_sketch_get_quantile_double("costs", F.lit(0.5))).alias("cost_p50"),
        F.when(some, F.kll_sketch_get_quantile_double("costs", F.lit(0.95))).alias("cost_p95"),
    )


def month_spans(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Every span of whole calendar months from the month of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    begins = {m: dt.date(m // 12, m % 12 + 1, 1) for m in range(months.start, months.stop + 1)}
    return [(begins[a], begins[b + 1] - dt.timedelta(days=1)) for a in months for b in months if a <= b]

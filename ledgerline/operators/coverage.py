"""Tag coverage: how much of each cloud's staging has no usable cost centre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import SUM_MONEY, ratio, sum_money
from ledgerline.functions.tags import is_untagged
from ledgerline.operators.staging import STG_BILLING_RAW_SQL


RESOURCE = ["cloud_provider", "resource_id"]
FIGURES = ["rows", "untagged_rows", "cost", "costs", "untagged_cost"]


def resource_coverage(stg: DataFrame) -> DataFrame:
    """Per provider and resource: rows and cost, all and untagged, and how many rows have a cost."""
    untagged = is_untagged(F.col("cost_centre"))
    return stg.groupBy(*RESOURCE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(untagged).alias("untagged_rows"),
        F.coalesce(sum_money("cost_usd"), F.lit(0).cast(SUM_MONEY)).alias("cost"),
        F.count("cost_usd").alias("costs"),
        F.coalesce(sum_money(F.when(untagged, F.col("cost_usd"))), F.lit(0).cast(SUM_MONEY)).alias("untagged_cost"),
    )


def summed(figures: DataFrame) -> DataFrame:
    """Figures of several lists added up per resource; resources without any left are gone."""
    sums = [F.sum(c).cast(figures.schema[c].dataType).alias(c) for c in FIGURES]
    return figures.groupBy(*RESOURCE).agg(*sums).where(F.greatest(*[F.abs(c) for c in FIGURES]) > 0)


def coverage_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed changes per resource that turn the figures of one set of staging rows into those of another."""
    gone = resource_coverage(before).select(*RESOURCE, *[(-F.col(c)).cast(SUM_MONEY if "cost" in c and c != "costs" else "long").alias(c) for c in FIGURES])
    return summed(resource_coverage(after).unionByName(gone))


def coverage_of_resources(per_resource: DataFrame) -> DataFrame:
    """Per provider: resources, rows and cost, and the untagged share of each, from one row per resource."""
    has_id = F.col("resource_id").isNotNull()
    out = per_resource.groupBy("cloud_provider").agg(
        F.count_if(has_id).alias("resources"),
        F.count_if(has_id & (F.col("untagged_rows") > 0)).alias("untagged_resources"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("untagged_rows").cast("long").alias("untagged_rows"),
        F.when(F.sum("costs") > 0, sum_money("cost")).alias("cost"),
        sum_money("untagged_cost").alias("untagged_cost"),
    )
    return out.select(
        "cloud_provider",
        "resources",
        "untagged_resources",
        "rows",
        "untagged_rows",
        "cost",
        "untagged_cost",
        ratio(F.col("untagged_resources"), F.col("resources")).alias("resource_share"),
        ratio(F.col("untagged_rows"), F.col("rows")).alias("row_share"),
        ratio(F.col("untagged_cost"), F.col("cost")).alias("cost_share"),
    )


def tag_coverage(stg: DataFrame) -> DataFrame:
    """Per provider: resources, rows and cost, and the untagged share of each.

    Rows are first reduced to one per (provider, resource) with partial aggregation; distinct resources are then
    counted as rows of that reduction, so no distinct aggregate holds a provider's raw rows in one task.
    """
    return coverage_of_resources(resource_coverage(stg))


# Reference SQL (DuckDB dialect) over views aws_cost_responses and gcp_billing_export.
TAG_COVERAGE_SQL = f"""
WITH stg AS ({STG_BILLING_RAW_SQL}),
flagged AS (SELECT *, cost_centre IS NULL OR cost_centre IN ('', 'untagged', 'Unallocated') AS untagged FROM stg),
per AS (
    SELECT cloud_provider,
           count(DISTINCT resource_id) AS resources,
           count(DISTINCT resource_id) FILTER (WHERE untagged) AS untagged_resources,
           count(*) AS rows, count(*) FILTER (WHERE untagged) AS untagged_rows,
           CAST(sum(cost_usd) AS DECIMAL(38,10)) AS cost,
           CAST(coalesce(sum(cost_usd) FILTER (WHERE untagged), 0) AS DECIMAL(38,10)) AS untagged_cost
    FROM flagged GROUP BY 1)
SELECT *,
       CASE WHEN resources <> 0 THEN untagged_resources / resources END AS resource_share,
       CASE WHEN rows <> 0 THEN untagged_rows / rows END AS row_share,
       CASE WHEN cost <> 0 THEN CAST(untagged_cost AS DOUBLE) / CAST(cost AS DOUBLE) END AS cost_share
FROM per
"""

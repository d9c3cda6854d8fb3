"""The unified staging table ``stg_billing_raw``: AWS lines without credits and refunds, plus GCP rows with
repeated exports resolved, in one schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import MONEY
from ledgerline.functions.tags import tag_map_sql
from ledgerline.operators.aws_responses import AWS_BILLING_SQL
from ledgerline.operators.gcp_export import GCP_BILLING_SQL, GCP_BILLING_WITH_CURRENCY_SQL

# The key of the keep-latest-export rule. It omits project, SKU and hour, so distinct charges that share it are
# discarded along with the repeated exports it targets; duplicate_report measures that loss.
DEDUP_KEY = ["usage_start_date", "resource_name", "service_description"]

# Order of preference among rows of one key, each descending with NULLs last: the latest export wins, and the rest
# break ties deterministically.
DEDUP_ORDER = ["export_time", "cost", "project_id", "sku_description", "credits_amount", "label_cost_centre"]

EXCLUDED_LINE_TYPES = ["Credit", "Refund"]


def _preference(df: DataFrame, order: list[str]) -> Column:
    """A struct that compares like the preference order, carrying every other column too.

    Struct comparison puts NULL fields first, so ``max`` of it is a descending, NULLs-last choice. Whole-row ties
    are identical rows, so the choice is deterministic.
    """
    rest = [c for c in df.columns if c not in order]
    return F.struct(*[F.col(c) for c in order + rest])


def keep_latest_export(gcp_landing: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per key (NULL equals NULL): the most recently exported, ties broken by the preference order.

    A hash aggregate of ``max(struct)`` rather than a ranked window: each map task reduces its rows of a key to one
    before the shuffle, so a hot key (every row without a resource name, say) costs one row per task, not a sort of
    all its rows in one task.
    """
    key = key or DEDUP_KEY
    cols = gcp_landing.columns
    others = [c for c in cols if c not in key]
    best = gcp_landing.groupBy(*key).agg(F.max(_preference(gcp_landing.select(*others), DEDUP_ORDER)).alias("_k"))
    return best.select(*[F.col(c) if c in key else F.col(f"_k.{c}").alias(c) for c in cols])


def keep_latest_with_losses(gcp_landing: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Per key: the kept row's columns plus ``landed_rows`` and ``landed_cost`` of all rows of the key."""
    key = key or DEDUP_KEY
    cols = gcp_landing.columns
    others = [c for c in cols if c not in key]
    best = gcp_landing.groupBy(*key).agg(
        F.max(_preference(gcp_landing.select(*others), DEDUP_ORDER)).alias("_k"),
        F.count(F.lit(1)).alias("landed_rows"),
        F.sum("cost").alias("landed_cost"),
    )
    return best.select(
        *[F.col(c) if c in key else F.col(f"_k.{c}").alias(c) for c in cols], "landed_rows", "landed_cost"
    )


def filter_line_types(aws_landing: DataFrame, excluded: list[str] | None = None) -> DataFrame:
    """Drop credit and refund lines, case-sensitively; a NULL line type is dropped too."""
    excluded = EXCLUDED_LINE_TYPES if excluded is None else excluded
    return aws_landing.where(~F.col("line_item_type").isin(*excluded))


def stage_aws(aws_landing: DataFrame) -> DataFrame:
    """AWS landing rows in the staging schema; committed cost is 0 and on-demand cost equals cost."""
    return filter_line_types(aws_landing).select(
        F.col("export_date").alias("date"),
        F.lit("AWS").alias("cloud_provider"),
        F.col("cost_center_tag").alias("cost_centre"),
        F.col("service_name"),
        F.col("line_item_unblended_cost").cast(MONEY).alias("cost_usd"),
        F.lit(0).cast(MONEY).alias("committed_cost"),
        F.col("line_item_unblended_cost").cast(MONEY).alias("on_demand_cost"),
        F.col("line_item_resource_id").alias("resource_id"),
        F.col("linked_account_id").alias("account_id"),
    )


def stage_gcp_rows(gcp_kept: DataFrame) -> DataFrame:
    """Kept GCP rows in the staging schema.

    A missing label becomes ``untagged`` (an empty one stays empty); committed cost is the committed-use credit sum
    and stays NULL without one; on-demand cost is cost minus credits, so with negative credits it is above cost.
    """
    cols = [
        F.col("usage_start_date").alias("date"),
        F.lit("GCP").alias("cloud_provider"),
        F.coalesce(F.col("label_cost_centre"), F.lit("untagged")).alias("cost_centre"),
        F.col("service_description").alias("service_name"),
        F.col("cost").cast(MONEY).alias("cost_usd"),
        F.col("credits_amount").cast(MONEY).alias("committed_cost"),
        (F.col("cost") - F.coalesce(F.col("credits_amount"), F.lit(0).cast(MONEY))).cast(MONEY).alias(
            "on_demand_cost"
        ),
        F.col("resource_name").alias("resource_id"),
        F.col("project_id").alias("account_id"),
    ]
    extra = [c for c in gcp_kept.columns if c == "currency"]
    return gcp_kept.select(*cols, *extra)


def stage_gcp(gcp_landing: DataFrame) -> DataFrame:
    return stage_gcp_rows(keep_latest_export(gcp_landing))


def union_providers(aws_rows: DataFrame, gcp_rows: DataFrame) -> DataFrame:
    """UNION ALL by name; duplicates stay."""
    return aws_rows.unionByName(gcp_rows)


def build_staging(aws_landing: DataFrame, gcp_landing: DataFrame) -> DataFrame:
    """``stg_billing_raw`` from normalised landing tables, all days."""
    return union_providers(stage_aws(aws_landing), stage_gcp(gcp_landing))


# Reference SQL (DuckDB dialect) for staging, over views aws_cost_responses and gcp_billing_export.
_KEEP_LATEST_ORDER = """
    PARTITION BY usage_start_date, resource_name, service_description
    ORDER BY export_time DESC NULLS LAST, cost DESC NULLS LAST, project_id DESC NULLS LAST,
             sku_description DESC NULLS LAST, credits_amount DESC NULLS LAST, label_cost_centre DESC NULLS LAST"""

AWS_STAGED_SQL = f"""
SELECT export_date AS date, 'AWS' AS cloud_provider, {tag_map_sql('cost_center_tag')} AS cost_centre, service_name,
       line_item_unblended_cost AS cost_usd, CAST(0 AS DECIMAL(28,10)) AS committed_cost,
       line_item_unblended_cost AS on_demand_cost, line_item_resource_id AS resource_id,
       linked_account_id AS account_id
FROM ({AWS_BILLING_SQL}) WHERE line_item_type NOT IN ('Credit', 'Refund')
"""

# GCP rows kept by the keep-latest rule after tag mapping, with the billing currency carried along.
GCP_KEPT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER ({_KEEP_LATEST_ORDER}) AS rn
    FROM (SELECT * REPLACE ({tag_map_sql('label_cost_centre')} AS label_cost_centre)
          FROM ({GCP_BILLING_WITH_CURRENCY_SQL})))
WHERE rn = 1
"""

GCP_STAGED_SQL = f"""
SELECT usage_start_date AS date, 'GCP' AS cloud_provider, coalesce(label_cost_centre, 'untagged') AS cost_centre,
       service_description AS service_name, cost AS cost_usd, credits_amount AS committed_cost,
       CAST(cost - coalesce(credits_amount, 0) AS DECIMAL(28,10)) AS on_demand_cost,
       resource_name AS resource_id, project_id AS account_id
FROM ({GCP_KEPT_SQL})
"""

STG_BILLING_RAW_SQL = f"SELECT * FROM ({AWS_STAGED_SQL}) UNION ALL SELECT * FROM ({GCP_STAGED_SQL})"

# Keep-latest rule alone, over raw landing rows.
DEDUP_LATEST_EXPORT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY usage_start_date, resource_name, service_description
        ORDER BY export_time DESC NULLS LAST, cost DESC NULLS LAST, project_id DESC NULLS LAST,
                 sku_description DESC NULLS LAST, credits_amount DESC NULLS LAST,
                 label_cost_centre DESC NULLS LAST) AS rn
    FROM ({GCP_BILLING_SQL})) WHERE rn = 1
"""

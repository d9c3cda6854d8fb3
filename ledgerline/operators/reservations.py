"""Reservation fees charged to those who used the reserved capacity, instead of those who bought it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start
from ledgerline.functions.money import RAW_SUM, sum_raw
from ledgerline.functions.tags import map_tag, tag_map_sql
from ledgerline.operators.line_items import CURRENT_LINE_ITEMS_SQL

FEE, COVERED = "RIFee", "DiscountedUsage"
POOL = ["month", "service_name", "currency_code"]
GROUP = ["month", "linked_account_id", "cost_centre", "service_name", "currency_code"]


def spread_reservation_fees(current: DataFrame) -> DataFrame:
    """Per month, account, cost centre, service and currency: covered lines, own usage cost and the fees it bears.

    The fees of a month, service and currency are split equally among its covered lines, whatever their account; without any
    they stay where they were bought. Lines are summed per group first, so only groups meet the totals of their pool.
    """
    tag = F.when(F.coalesce("cost_center_tag", F.lit("")) == "", F.lit("untagged")).otherwise(F.col("cost_center_tag"))
    lines = current.where(~F.col("line_item_type").isin("Credit", "Refund"))
    lines = lines.withColumn("month", month_start(F.col("usage_date"))).withColumn("cost_centre", map_tag(tag))
    none, is_fee = F.lit(0).cast(RAW_SUM), F.col("line_item_type") == FEE
    groups = lines.groupBy(*GROUP).agg(
        F.count_if(F.col("line_item_type") == COVERED).alias("covered_lines"),
        F.coalesce(sum_raw(F.when(~is_fee, F.col("unblended_cost"))), none).alias("usage_cost"),
        F.coalesce(sum_raw(F.when(is_fee, F.col("unblended_cost"))), none).alias("_fees"),
    )
    pools = groups.groupBy(*[F.col(c).alias(f"_{c}") for c in POOL]).agg(sum_raw("_fees").alias("_pool"), F.sum("covered_lines").alias("_covered"))
    shared = F.col("_pool").cast("double") * F.col("covered_lines") / F.col("_covered")
    cost = F.when(F.col("_covered") > 0, shared).otherwise(F.col("_fees").cast("double"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in POOL]
    return groups.join(pools, same).select(*GROUP, "covered_lines", "usage_cost", cost.alias("reservation_cost"))


# Reference SQL (DuckDB dialect) over a view named aws_line_items: every fee dealt to every covered line.
RESERVATION_FEES_SQL = f"""
WITH lines AS (
    SELECT CAST(date_trunc('month', usage_date) AS DATE) AS month, linked_account_id, service_name, currency_code,
           {tag_map_sql("CASE WHEN coalesce(cost_center_tag, '') = '' THEN 'untagged' ELSE cost_center_tag END")} AS cost_centre,
           line_item_type, unblended_cost
    FROM ({CURRENT_LINE_ITEMS_SQL}) WHERE line_item_type NOT IN ('Credit', 'Refund')),
shares AS (
    SELECT *, sum(unblended_cost) FILTER (WHERE line_item_type = 'RIFee') OVER pool AS fees,
           count(*) FILTER (WHERE line_item_type = 'DiscountedUsage') OVER pool AS covered
    FROM lines WINDOW pool AS (PARTITION BY month, service_name, currency_code))
SELECT month, linked_account_id, cost_centre, service_name, currency_code,
       count(*) FILTER (WHERE line_item_type = 'DiscountedUsage') AS covered_lines,
       coalesce(sum(unblended_cost) FILTER (WHERE line_item_type <> 'RIFee'), 0) AS usage_cost,
       sum(CASE WHEN line_item_type = 'DiscountedUsage' THEN coalesce(CAST(fees AS DOUBLE), 0) / covered
                WHEN line_item_type = 'RIFee' AND covered = 0 THEN CAST(unblended_cost AS DOUBLE) ELSE 0 END) AS reservation_cost
FROM shares GROUP BY ALL
"""

"""Monthly statements: what each cost centre is charged, and why its bill changed since the month before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start
from ledgerline.functions.money import SUM_MONEY, sum_money
from ledgerline.functions.tags import is_untagged
from ledgerline.operators.line_items import AWS_STAGED_FROM_LINE_ITEMS_SQL
from ledgerline.operators.spend import DAILY_SPEND_SQL
from ledgerline.operators.staging import GCP_STAGED_SQL

UNALLOCATED = "Unallocated"


def chargeback_statement(spend: DataFrame) -> DataFrame:
    """Charge a month's whole spend to cost centres, per cloud.

    Spend without a usable cost centre is split among the cost centres with positive spend, in proportion to it. Where
    there is none, it stays in one row named ``Unallocated``. The window runs over monthly totals, one row per cost centre.
    """
    cost_centre = F.when(is_untagged(F.col("cost_centre")), F.lit(UNALLOCATED)).otherwise(F.col("cost_centre"))
    totals = spend.groupBy(month_start(F.col("date")).alias("month"), "cloud_provider", cost_centre.alias("cost_centre")).agg(
        sum_money("total_cost_usd").alias("direct_cost")
    )
    month = Window.partitionBy("month", "cloud_provider")
    unallocated = F.col("cost_centre") == UNALLOCATED
    takes_part = ~unallocated & (F.col("direct_cost") > 0)
    pools = totals.withColumns(
        {
            "_pool": F.sum(F.when(unallocated, F.col("direct_cost"))).over(month).cast("double"),
            "_base": F.sum(F.when(takes_part, F.col("direct_cost"))).over(month).cast("double"),
        }
    )
    share = F.coalesce(F.col("_pool"), F.lit(0.0)) * F.col("direct_cost").cast("double") / F.col("_base")
    return pools.where(~unallocated | F.col("_base").isNull()).select(
        "month",
        "cloud_provider",
        "cost_centre",
        "direct_cost",
        F.when(takes_part, share).otherwise(F.lit(0.0)).alias("allocated_cost"),
    ).withColumn("charged_cost", F.col("direct_cost").cast("double") + F.col("allocated_cost"))


def monthly_resource_cost(stg: DataFrame) -> DataFrame:
    """Cost per month, cloud, resource and cost centre; a NULL id or cost centre is a value of its own."""
    return stg.groupBy(month_start(F.col("date")).alias("month"), "cloud_provider", "resource_id", "cost_centre").agg(
        F.coalesce(sum_money("cost_usd"), F.lit(0).cast(SUM_MONEY)).alias("cost")
    )


def explain_monthly_change(resource_cost: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Split each cost centre's change since the month before into resources that are new, ended, retagged or changed.

    ``resource_cost`` comes from ``monthly_resource_cost`` and spans ``first_month`` to ``last_month``. Every row counts
    once in its own month and once in the next, so one aggregate sets both months side by side without a self-join.
    """
    zero, yes, no = F.lit(0).cast(SUM_MONEY), F.lit(True), F.lit(False)

    def seen(month, cost, previous_cost, now):
        return F.struct(
            month.alias("month"), cost.alias("cost"), previous_cost.alias("previous_cost"),
            (yes if now else no).alias("now"), (no if now else yes).alias("before"),
        )

    both = F.array(
        seen(F.col("month"), F.col("cost"), zero, True), seen(F.add_months("month", 1), zero, F.col("cost"), False)
    )
    placed = resource_cost.select("cloud_provider", "resource_id", "cost_centre", F.inline(both))
    compared = (
        placed.where((F.col("month") > F.lit(first_month)) & (F.col("month") <= F.lit(last_month)))
        .groupBy("month", "cloud_provider", "resource_id", "cost_centre")
        .agg(
            sum_money("cost").alias("cost"), sum_money("previous_cost").alias("previous_cost"),
            F.bool_or("now").alias("now"), F.bool_or("before").alias("before"),
        )
    )
    anywhere = Window.partitionBy("month", "cloud_provider", "resource_id")
    known = compared.withColumns(
        {"known_now": F.bool_or("now").over(anywhere), "known_before": F.bool_or("before").over(anywhere)}
    )
    only_now, only_before = F.col("now") & ~F.col("before"), F.col("before") & ~F.col("now")

    def total(condition, column):
        return F.coalesce(sum_money(F.when(condition, F.col(column))), zero)

    in_both = F.col("now") & F.col("before")
    return known.groupBy("month", "cloud_provider", "cost_centre").agg(
        sum_money("previous_cost").alias("previous_cost"),
        sum_money("cost").alias("cost"),
        F.coalesce(
            sum_money(F.when(in_both, F.col("cost").cast("decimal(37,10)") - F.col("previous_cost").cast("decimal(37,10)"))), zero
        ).alias("changed_cost"),
        total(only_now & ~F.col("known_before"), "cost").alias("new_cost"),
        total(only_now & F.col("known_before"), "cost").alias("moved_in_cost"),
        total(only_before & ~F.col("known_now"), "previous_cost").alias("ended_cost"),
        total(only_before & F.col("known_now"), "previous_cost").alias("moved_out_cost"),
    )


# Reference SQL (DuckDB dialect) over the raw tables.
CHARGEBACK_STATEMENT_SQL = f"""
WITH totals AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, cloud_provider, cost_centre, sum(total_cost_usd) AS direct_cost
    FROM ({DAILY_SPEND_SQL}) GROUP BY 1, 2, 3),
centres AS (SELECT * FROM totals WHERE cost_centre NOT IN ('', 'untagged', 'Unallocated')),
pools AS (
    SELECT month, cloud_provider, sum(direct_cost) AS pool FROM totals
    WHERE cost_centre IS NULL OR cost_centre IN ('', 'untagged', 'Unallocated') GROUP BY 1, 2),
bases AS (SELECT month, cloud_provider, sum(direct_cost) AS base FROM centres WHERE direct_cost > 0 GROUP BY 1, 2),
charged AS (
    SELECT month, cloud_provider, cost_centre, direct_cost,
           CASE WHEN direct_cost > 0
                THEN coalesce(CAST(pool AS DOUBLE), 0) * CAST(direct_cost AS DOUBLE) / CAST(base AS DOUBLE) ELSE 0 END AS allocated_cost
    FROM centres LEFT JOIN pools USING (month, cloud_provider) LEFT JOIN bases USING (month, cloud_provider)
    UNION ALL
    SELECT month, cloud_provider, 'Unallocated', pool, 0
    FROM pools ANTI JOIN bases USING (month, cloud_provider))
SELECT month, cloud_provider, cost_centre, direct_cost, CAST(allocated_cost AS DOUBLE) AS allocated_cost,
       CAST(direct_cost AS DOUBLE) + allocated_cost AS charged_cost
FROM charged
"""

EXPLAIN_MONTHLY_CHANGE_SQL = f"""
WITH costs AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, cloud_provider, resource_id, cost_centre,
           coalesce(sum(cost_usd), 0) AS cost
    FROM (SELECT * FROM ({AWS_STAGED_FROM_LINE_ITEMS_SQL}) UNION ALL SELECT * FROM ({GCP_STAGED_SQL})) GROUP BY 1, 2, 3, 4),
later AS (SELECT * REPLACE (CAST(month + INTERVAL 1 MONTH AS DATE) AS month) FROM costs),
pairs AS (
    SELECT coalesce(c.month, p.month) AS month, coalesce(c.cloud_provider, p.cloud_provider) AS cloud_provider,
           CASE WHEN c.month IS NULL THEN p.resource_id ELSE c.resource_id END AS resource_id,
           CASE WHEN c.month IS NULL THEN p.cost_centre ELSE c.cost_centre END AS cost_centre,
           c.cost AS cost, p.cost AS previous_cost
    FROM costs c FULL OUTER JOIN later p
      ON c.month = p.month AND c.cloud_provider = p.cloud_provider
     AND c.resource_id IS NOT DISTINCT FROM p.resource_id AND c.cost_centre IS NOT DISTINCT FROM p.cost_centre),
known AS (
    SELECT *,
           EXISTS (SELECT 1 FROM costs k WHERE k.month = pairs.month AND k.cloud_provider = pairs.cloud_provider
                   AND k.resource_id IS NOT DISTINCT FROM pairs.resource_id) AS known_now,
           EXISTS (SELECT 1 FROM later k WHERE k.month = pairs.month AND k.cloud_provider = pairs.cloud_provider
                   AND k.resource_id IS NOT DISTINCT FROM pairs.resource_id) AS known_before
    FROM pairs)
SELECT month, cloud_provider, cost_centre,
       coalesce(sum(previous_cost), 0) AS previous_cost, coalesce(sum(cost), 0) AS cost,
       coalesce(sum(cost - previous_cost), 0) AS changed_cost,
       coalesce(sum(cost) FILTER (WHERE previous_cost IS NULL AND NOT known_before), 0) AS new_cost,
       coalesce(sum(cost) FILTER (WHERE previous_cost IS NULL AND known_before), 0) AS moved_in_cost,
       coalesce(sum(previous_cost) FILTER (WHERE cost IS NULL AND NOT known_now), 0) AS ended_cost,
       coalesce(sum(previous_cost) FILTER (WHERE cost IS NULL AND known_now), 0) AS moved_out_cost
FROM known
WHERE month > (SELECT min(month) FROM costs) AND month <= (SELECT max(month) FROM costs)
GROUP BY 1, 2, 3
"""

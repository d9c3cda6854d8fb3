"""Daily spend and the reports built on it.

``daily_spend`` is the flagship aggregate: one row per day, provider, cost centre, service and account. The reports
roll it up by month, compare days and months, rank services and accounts, and flag anomalies. Every roll-up groups
with partial aggregation before its shuffle; windows run over the already-aggregated daily series, which has one row
per day and series, so no window partition holds raw billing rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, month_start, months_ago
from ledgerline.functions.money import SUM_MONEY, money_minus, money_plus, ratio, sum_money
from ledgerline.functions.tags import CANONICAL_NAMES, is_untagged, tag_map_sql
from ledgerline.operators.line_items import AWS_STAGED_FROM_LINE_ITEMS_SQL
from ledgerline.operators.staging import AWS_STAGED_SQL, GCP_KEPT_SQL, GCP_STAGED_SQL, STG_BILLING_RAW_SQL

SPEND_KEYS = ["date", "cloud_provider", "cost_centre", "service_name", "account_id"]
DEFAULT_AS_OF = dt.date(2026, 4, 1)
DEFAULT_MONTHS = 13


def rolling_window(stg: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Dates on or after as_of minus ``months`` calendar months; no upper bound.

    The cutoff folds to a date literal, so it prunes partitions and pushes into both scans under the union.
    """
    return stg.where(F.col("date") >= months_ago(F.lit(as_date(as_of)), months))


def aggregate_daily_spend(stg: DataFrame) -> DataFrame:
    """Group staging rows by the five keys (NULL is its own key); sums skip NULLs and all-NULL sums are NULL."""
    return stg.groupBy(*SPEND_KEYS).agg(
        sum_money("cost_usd").alias("total_cost_usd"),
        sum_money("committed_cost").alias("committed_usd"),
        sum_money("on_demand_cost").alias("on_demand_usd"),
        F.count(F.lit(1)).alias("row_count"),
    )


def daily_spend(stg: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    return aggregate_daily_spend(rolling_window(stg, as_of, months))


def spend_groups_with_null_costs(stg: DataFrame) -> DataFrame:
    """The daily-spend aggregate over all dates, with the number of NULL-cost rows in each group.

    The window filters on a grouping key, so windowing these groups gives daily spend, and the staging column tests
    can be counted from them; one read of staging serves both.
    """
    return stg.groupBy(*SPEND_KEYS).agg(
        sum_money("cost_usd").alias("total_cost_usd"),
        sum_money("committed_cost").alias("committed_usd"),
        sum_money("on_demand_cost").alias("on_demand_usd"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("cost_usd").isNull()).alias("null_cost_rows"),
    )


def monthly_spend_by_cost_centre(spend: DataFrame) -> DataFrame:
    return spend.groupBy(month_start(F.col("date")).alias("month"), "cloud_provider", "cost_centre").agg(
        sum_money("total_cost_usd").alias("total_cost_usd"),
        sum_money("committed_usd").alias("committed_usd"),
        sum_money("on_demand_usd").alias("on_demand_usd"),
        F.sum("row_count").cast("long").alias("row_count"),
    )


def committed_discount_share(spend: DataFrame) -> DataFrame:
    """Per month and provider: total, committed (0 when all NULL) and minus committed over total."""
    out = spend.groupBy(month_start(F.col("date")).alias("month"), "cloud_provider").agg(
        sum_money("total_cost_usd").alias("total"),
        F.coalesce(sum_money("committed_usd"), F.lit(0).cast(SUM_MONEY)).alias("committed"),
    )
    return out.withColumn("discount_share", ratio(-F.col("committed"), F.col("total")))


def cross_cloud_pivot(spend: DataFrame) -> DataFrame:
    """Monthly cost per cost centre with AWS and GCP side by side; a pivot over a fixed provider list."""
    monthly = spend.groupBy(month_start(F.col("date")).alias("month"), "cost_centre").agg(
        sum_money(F.when(F.col("cloud_provider") == "AWS", F.col("total_cost_usd"))).alias("aws_cost"),
        sum_money(F.when(F.col("cloud_provider") == "GCP", F.col("total_cost_usd"))).alias("gcp_cost"),
        F.count_if(F.col("cloud_provider") == "AWS").alias("_aws_rows"),
        F.count_if(F.col("cloud_provider") == "GCP").alias("_gcp_rows"),
    )
    zero = F.lit(0).cast(SUM_MONEY)
    return monthly.where((F.col("_aws_rows") > 0) | (F.col("_gcp_rows") > 0)).select(
        "month",
        "cost_centre",
        "aws_cost",
        "gcp_cost",
        money_plus(F.coalesce("aws_cost", zero), F.coalesce("gcp_cost", zero)).alias("total"),
    )


def unallocated_spend_trend(spend: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(SUM_MONEY)
    out = spend.groupBy("date", "cloud_provider").agg(
        sum_money("total_cost_usd").alias("total"),
        F.coalesce(
            sum_money(F.when(is_untagged(F.col("cost_centre")), F.col("total_cost_usd"))), zero
        ).alias("unallocated"),
    )
    return out.withColumn("share", ratio(F.col("unallocated"), F.col("total")))


def unmapped_tags_report(spend: DataFrame) -> DataFrame:
    """Cost centres that are NULL or not canonical (the six names and ``untagged``), compared exactly."""
    canonical = CANONICAL_NAMES + ["untagged"]
    return (
        spend.where(F.col("cost_centre").isNull() | ~F.col("cost_centre").isin(*canonical))
        .groupBy("cloud_provider", "cost_centre")
        .agg(F.sum("row_count").cast("long").alias("rows"), sum_money("total_cost_usd").alias("cost"))
    )


def _top_by_month(spend: DataFrame, dims: list[str], partition: list[str], top: int) -> DataFrame:
    monthly = spend.groupBy(month_start(F.col("date")).alias("month"), *dims).agg(
        sum_money("total_cost_usd").alias("cost")
    )
    w = Window.partitionBy(*partition).orderBy(F.col("cost").desc_nulls_last())
    return monthly.withColumn("cost_rank", F.rank().over(w).cast("int")).where(F.col("cost_rank") <= top)


def top_services_by_month(spend: DataFrame, top: int = 5) -> DataFrame:
    """Costliest services per month and provider; equal costs share a rank (1, 1, 3) and ties are all kept."""
    return _top_by_month(spend, ["cloud_provider", "service_name"], ["month", "cloud_provider"], top)


def top_accounts_by_month(spend: DataFrame, top: int = 10) -> DataFrame:
    """Costliest accounts or projects per month across both providers; ties share a rank and are all kept."""
    return _top_by_month(spend, ["cloud_provider", "account_id"], ["month"], top)


def cost_centre_totals(spend: DataFrame) -> DataFrame:
    """One total per (date, provider, cost centre): the daily series the trend reports work on."""
    return spend.groupBy("date", "cloud_provider", "cost_centre").agg(sum_money("total_cost_usd").alias("total"))


def _series_by_day(series: DataFrame) -> Window:
    """Rows of one provider and cost centre ordered by day number, for calendar-day range frames."""
    return Window.partitionBy("cloud_provider", "cost_centre").orderBy(F.unix_date(F.col("date")))


def spend_day_over_day(spend: DataFrame) -> DataFrame:
    """Total against the calendar day before (NULL when that day has no row)."""
    totals = cost_centre_totals(spend)
    w = _series_by_day(totals).rangeBetween(-1, -1)
    out = totals.withColumn("previous", F.max("total").over(w).cast(SUM_MONEY))
    out = out.withColumn("change", money_minus(F.col("total"), F.col("previous")))
    return out.withColumn("pct_change", ratio(F.col("change"), F.col("previous")))


def spend_rolling_7d(spend: DataFrame) -> DataFrame:
    """Sum over calendar days date-6 .. date; missing days count as nothing."""
    totals = cost_centre_totals(spend)
    w = _series_by_day(totals).rangeBetween(-6, 0)
    return totals.select(
        "date",
        "cloud_provider",
        "cost_centre",
        F.sum("total").over(w).cast(SUM_MONEY).alias("rolling_7d"),
        F.count("total").over(w).cast("int").alias("days_with_data"),
    )


def spend_anomalies_zscore(
    spend: DataFrame, lookback_days: int = 28, min_days: int = 14, threshold: float = 3.0
) -> DataFrame:
    """Days whose total departs from the previous four weeks by more than ``threshold`` standard deviations.

    Baseline: totals of the same series on dates date-28 .. date-1 that have a row, with population statistics.
    """
    totals = cost_centre_totals(spend).withColumn("total", F.col("total").cast("double"))
    w = _series_by_day(totals).rangeBetween(-lookback_days, -1)
    stats = totals.select(
        "date",
        "cloud_provider",
        "cost_centre",
        "total",
        F.count("total").over(w).alias("n"),
        F.avg("total").over(w).alias("mean"),
        F.stddev_pop("total").over(w).alias("sd"),
    )
    scored = stats.where((F.col("n") >= min_days) & (F.col("sd") > 0)).withColumn(
        "z", (F.col("total") - F.col("mean")) / F.col("sd")
    )
    return scored.where(F.abs(F.col("z")) > threshold).select(
        "date", "cloud_provider", "cost_centre", "total", "mean", "sd", "z"
    )


def month_to_date_spend(spend: DataFrame, day: str | dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Month-to-date spend against the same span of the previous month (clamped at that month's end)."""
    d = as_date(day)
    cur_start = d.replace(day=1)
    prev_end_month = cur_start - dt.timedelta(days=1)
    prev_start = prev_end_month.replace(day=1)
    prev_end = prev_end_month.replace(day=min(d.day, prev_end_month.day))
    in_cur = (F.col("date") >= F.lit(cur_start)) & (F.col("date") <= F.lit(d))
    in_prev = (F.col("date") >= F.lit(prev_start)) & (F.col("date") <= F.lit(prev_end))
    zero = F.lit(0).cast(SUM_MONEY)
    out = (
        spend.where(in_cur | in_prev)
        .groupBy("cloud_provider", "cost_centre")
        .agg(
            F.coalesce(sum_money(F.when(in_cur, F.col("total_cost_usd"))), zero).alias("mtd_cost"),
            F.coalesce(sum_money(F.when(in_prev, F.col("total_cost_usd"))), zero).alias("previous_cost"),
        )
    )
    return out.withColumn("change", money_minus(F.col("mtd_cost"), F.col("previous_cost")))


# Reference SQL (DuckDB dialect) over views aws_cost_responses and gcp_billing_export, with the default as-of date
# 2026-04-01 and 13 months, whose cutoff is 2025-03-01.
DAILY_SPEND_SQL = f"""
SELECT date, cloud_provider, cost_centre, service_name, account_id,
       CAST(sum(cost_usd) AS DECIMAL(38,10)) AS total_cost_usd,
       CAST(sum(committed_cost) AS DECIMAL(38,10)) AS committed_usd,
       CAST(sum(on_demand_cost) AS DECIMAL(38,10)) AS on_demand_usd,
       count(*) AS row_count
FROM ({STG_BILLING_RAW_SQL}) WHERE date >= DATE '2025-03-01'
GROUP BY date, cloud_provider, cost_centre, service_name, account_id
"""


def _registry_name_sql(column: str) -> str:
    return f"""coalesce((SELECT min(cost_centre) FROM cost_centre_registry r WHERE r.tag = {column}
              HAVING count(DISTINCT cost_centre) = 1), {column})"""


# Daily spend with names from Finance's registry in place of the fixed map.
DAILY_SPEND_FROM_REGISTRY_SQL = DAILY_SPEND_SQL.replace(
    tag_map_sql("cost_center_tag"), _registry_name_sql("cost_center_tag")
).replace(tag_map_sql("label_cost_centre"), _registry_name_sql("label_cost_centre"))

_DS = f"daily_spend AS ({DAILY_SPEND_SQL})"
_TOTALS = f"""{_DS},
totals AS (SELECT date, cloud_provider, cost_centre, sum(total_cost_usd) AS total
           FROM daily_spend GROUP BY date, cloud_provider, cost_centre)"""

MONTHLY_SPEND_BY_COST_CENTRE_SQL = f"""
WITH {_DS}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, cloud_provider, cost_centre,
       sum(total_cost_usd) AS total_cost_usd, sum(committed_usd) AS committed_usd,
       sum(on_demand_usd) AS on_demand_usd, CAST(sum(row_count) AS BIGINT) AS row_count
FROM daily_spend GROUP BY 1, 2, 3
"""

COMMITTED_DISCOUNT_SHARE_SQL = f"""
WITH {_DS}, m AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, cloud_provider,
           sum(total_cost_usd) AS total, coalesce(sum(committed_usd), 0) AS committed
    FROM daily_spend GROUP BY 1, 2)
SELECT month, cloud_provider, total, committed,
       CASE WHEN total <> 0 THEN -CAST(committed AS DOUBLE) / CAST(total AS DOUBLE) END AS discount_share
FROM m
"""

CROSS_CLOUD_PIVOT_SQL = f"""
WITH {_DS}, m AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, cost_centre,
           sum(total_cost_usd) FILTER (WHERE cloud_provider = 'AWS') AS aws_cost,
           sum(total_cost_usd) FILTER (WHERE cloud_provider = 'GCP') AS gcp_cost
    FROM daily_spend GROUP BY 1, 2)
SELECT month, cost_centre, aws_cost, gcp_cost, coalesce(aws_cost, 0) + coalesce(gcp_cost, 0) AS total FROM m
"""

UNALLOCATED_SPEND_TREND_SQL = f"""
WITH {_DS}, d AS (
    SELECT date, cloud_provider, sum(total_cost_usd) AS total,
           coalesce(sum(total_cost_usd) FILTER (
               WHERE cost_centre IS NULL OR cost_centre IN ('', 'untagged', 'Unallocated')), 0) AS unallocated
    FROM daily_spend GROUP BY 1, 2)
SELECT date, cloud_provider, total, unallocated,
       CASE WHEN total <> 0 THEN CAST(unallocated AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM d
"""

UNMAPPED_TAGS_REPORT_SQL = f"""
WITH {_DS}
SELECT cloud_provider, cost_centre, CAST(sum(row_count) AS BIGINT) AS rows, sum(total_cost_usd) AS cost
FROM daily_spend
WHERE cost_centre IS NULL OR cost_centre NOT IN ({", ".join("'" + n + "'" for n in CANONICAL_NAMES)}, 'untagged')
GROUP BY 1, 2
"""

TOP_SERVICES_BY_MONTH_SQL = f"""
WITH {_DS}, m AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, cloud_provider, service_name,
           sum(total_cost_usd) AS cost
    FROM daily_spend GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month, cloud_provider ORDER BY cost DESC NULLS LAST) AS INTEGER)
              AS cost_rank FROM m)
SELECT * FROM r WHERE cost_rank <= 5
"""

TOP_ACCOUNTS_BY_MONTH_SQL = f"""
WITH {_DS}, m AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, cloud_provider, account_id,
           sum(total_cost_usd) AS cost
    FROM daily_spend GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY cost DESC NULLS LAST) AS INTEGER) AS cost_rank
      FROM m)
SELECT * FROM r WHERE cost_rank <= 10
"""

SPEND_DAY_OVER_DAY_SQL = f"""
WITH {_TOTALS}
SELECT t.date, t.cloud_provider, t.cost_centre, t.total, p.total AS previous, t.total - p.total AS change,
       CASE WHEN p.total <> 0 THEN CAST(t.total - p.total AS DOUBLE) / CAST(p.total AS DOUBLE) END AS pct_change
FROM totals t LEFT JOIN totals p
  ON p.cloud_provider = t.cloud_provider AND p.cost_centre IS NOT DISTINCT FROM t.cost_centre
 AND p.date = t.date - 1
"""

SPEND_ROLLING_7D_SQL = f"""
WITH {_TOTALS}
SELECT t.date, t.cloud_provider, t.cost_centre, sum(p.total) AS rolling_7d,
       CAST(count(p.total) AS INTEGER) AS days_with_data
FROM totals t JOIN totals p
  ON p.cloud_provider = t.cloud_provider AND p.cost_centre IS NOT DISTINCT FROM t.cost_centre
 AND p.date BETWEEN t.date - 6 AND t.date
GROUP BY 1, 2, 3
"""

SPEND_ANOMALIES_ZSCORE_SQL = f"""
WITH {_TOTALS}, s AS (
    SELECT t.date, t.cloud_provider, t.cost_centre, CAST(any_value(t.total) AS DOUBLE) AS total,
           count(p.total) AS n, avg(CAST(p.total AS DOUBLE)) AS mean, stddev_pop(CAST(p.total AS DOUBLE)) AS sd
    FROM totals t JOIN totals p
      ON p.cloud_provider = t.cloud_provider AND p.cost_centre IS NOT DISTINCT FROM t.cost_centre
     AND p.date BETWEEN t.date - 28 AND t.date - 1
    GROUP BY 1, 2, 3)
SELECT date, cloud_provider, cost_centre, total, mean, sd, (total - mean) / sd AS z
FROM s WHERE n >= 14 AND sd > 0 AND abs((total - mean) / sd) > 3
"""

MONTH_TO_DATE_SPEND_SQL = f"""
WITH {_DS}, m AS (
    SELECT cloud_provider, cost_centre,
           coalesce(sum(total_cost_usd) FILTER (WHERE date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'), 0)
             AS mtd_cost,
           coalesce(sum(total_cost_usd) FILTER (WHERE date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'), 0)
             AS previous_cost
    FROM daily_spend
    WHERE date BETWEEN DATE '2026-02-01' AND DATE '2026-03-31'
    GROUP BY 1, 2)
SELECT cloud_provider, cost_centre, mtd_cost, previous_cost, mtd_cost - previous_cost AS change FROM m
"""

_SPEND_GROUPING = """
SELECT date, cloud_provider, cost_centre, service_name, account_id,
       CAST(sum(cost_usd) AS DECIMAL(38,10)) AS total_cost_usd,
       CAST(sum(committed_cost) AS DECIMAL(38,10)) AS committed_usd,
       CAST(sum(on_demand_cost) AS DECIMAL(38,10)) AS on_demand_usd,
       count(*) AS row_count"""

DAILY_SPEND_FROM_LINE_ITEMS_SQL = f"""
{_SPEND_GROUPING}
FROM (SELECT * FROM ({AWS_STAGED_FROM_LINE_ITEMS_SQL}) UNION ALL SELECT * FROM ({GCP_STAGED_SQL}))
WHERE date >= DATE '2025-03-01'
GROUP BY date, cloud_provider, cost_centre, service_name, account_id
"""

DAILY_SPEND_IN_USD_SQL = f"""
WITH rates AS (SELECT DISTINCT rate_date, currency, usd_rate FROM fx_rates),
gcp AS (
    SELECT usage_start_date AS date, 'GCP' AS cloud_provider, coalesce(label_cost_centre, 'untagged') AS cost_centre,
           service_description AS service_name, cost, credits_amount,
           CAST(cost - coalesce(credits_amount, 0) AS DECIMAL(28,10)) AS on_demand,
           resource_name AS resource_id, project_id AS account_id,
           CASE WHEN k.currency = 'USD' THEN CAST(1 AS DECIMAL(14,8)) ELSE r.usd_rate END AS rate
    FROM ({GCP_KEPT_SQL}) k LEFT JOIN rates r ON r.rate_date = k.usage_start_date AND r.currency = k.currency),
converted AS (
    SELECT date, cloud_provider, cost_centre, service_name,
           CAST(round(CAST(cost AS DECIMAL(23,6)) * rate, 10) AS DECIMAL(28,10)) AS cost_usd,
           CAST(round(CAST(credits_amount AS DECIMAL(23,6)) * rate, 10) AS DECIMAL(28,10)) AS committed_cost,
           CAST(round(CAST(on_demand AS DECIMAL(23,6)) * rate, 10) AS DECIMAL(28,10)) AS on_demand_cost,
           resource_id, account_id, rate IS NULL AS unconverted
    FROM gcp),
rows AS (SELECT *, false AS unconverted FROM ({AWS_STAGED_SQL}) UNION ALL SELECT * FROM converted)
{_SPEND_GROUPING}, count(*) FILTER (WHERE unconverted) AS unconverted_rows
FROM rows WHERE date >= DATE '2025-03-01'
GROUP BY date, cloud_provider, cost_centre, service_name, account_id
"""

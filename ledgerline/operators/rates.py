"""Exchange rates for days without one: the currency's last known rate, up to an age limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.normalize import NORMALIZE_CURRENCY_SQL, daily_rates, to_usd

MAX_RATE_AGE = 7


def with_last_rate(gaps: DataFrame, fx_rates: DataFrame, max_age: int = MAX_RATE_AGE) -> DataFrame:
    """Give each (usage_date, currency) the rate of the latest earlier day, if at most ``max_age`` days before.

    An as-of join without a range condition: days to fill and rates are put in one list and the last rate is carried along
    each currency, whose list is as long as the calendar. A day's own rate and later ones are never used.
    """
    rates = daily_rates(fx_rates).select("currency", F.col("rate_date").alias("_day"), F.struct("rate_date", "usd_rate").alias("_rate"))
    wanted = gaps.withColumn("_day", F.col("usage_date"))
    along = Window.partitionBy("currency").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    days = F.datediff("_day", F.lit("1970-01-01"))
    last = F.last("_rate", ignorenulls=True).over(along)
    both = wanted.unionByName(rates, allowMissingColumns=True).withColumn("_day", days)
    found = both.withColumn("_last", last).where(F.col("usage_date").isNotNull())
    recent = F.datediff("usage_date", F.col("_last.rate_date")) <= max_age
    return found.select(
        *gaps.columns,
        F.when(recent, F.col("_last.rate_date")).alias("rate_date"),
        F.when(recent, F.col("_last.usd_rate")).alias("usd_rate"),
    )


def filled_gaps(usd_by_day: DataFrame, fx_rates: DataFrame, max_age: int = MAX_RATE_AGE) -> DataFrame:
    """The days and currencies of a conversion report that have no rate, converted at the last known one."""
    gaps = usd_by_day.where(F.col("usd_rate").isNull()).select("usage_date", "currency", "rows", "cost")
    return with_last_rate(gaps, fx_rates, max_age).withColumn("cost_usd", to_usd(F.col("cost"), F.col("usd_rate")))


def with_filled_rates(fx_rates: DataFrame, filled: DataFrame) -> DataFrame:
    """All known rates and those that fill a gap, as a rate table of its own."""
    new = filled.where(F.col("usd_rate").isNotNull()).select(F.col("usage_date").alias("rate_date"), "currency", "usd_rate")
    return daily_rates(fx_rates).unionByName(new)


# Reference SQL (DuckDB dialect) over views gcp_billing_export and fx_rates.
FILLED_RATES_SQL = f"""
WITH gaps AS (SELECT usage_date, currency, rows, cost FROM ({NORMALIZE_CURRENCY_SQL}) WHERE usd_rate IS NULL),
ranked AS (
    SELECT g.*, r.rate_date, r.usd_rate, row_number() OVER (PARTITION BY g.usage_date, g.currency ORDER BY r.rate_date DESC) AS n
    FROM gaps g LEFT JOIN fx_rates r
      ON r.currency = g.currency AND r.rate_date < g.usage_date AND r.rate_date >= g.usage_date - {MAX_RATE_AGE})
SELECT usage_date, currency, rows, cost, rate_date, usd_rate,
       CAST(round(CAST(cost AS DECIMAL(23,6)) * usd_rate, 10) AS DECIMAL(38,10)) AS cost_usd
FROM ranked WHERE n = 1
"""

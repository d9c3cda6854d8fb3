"""Data-quality checks, volume warnings, the audit row, delivery deadlines and row growth.

Checks return small report DataFrames (a handful of rows, or one per calendar day) built from single-pass aggregates
over the checked tables; the caller decides whether a failed row blocks the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, day_sequence, months_ago
from ledgerline.operators.aws_responses import AWS_BILLING_SQL
from ledgerline.operators.gcp_export import GCP_BILLING_SQL
from ledgerline.operators.spend import DAILY_SPEND_SQL
from ledgerline.operators.staging import STG_BILLING_RAW_SQL

ACCEPTED_PROVIDERS = ["AWS", "GCP"]
DEFAULT_MINIMUMS = {"aws_billing": 500, "gcp_billing": 200}
DEFAULT_PIPELINE = "cloud_spend_daily"
SLA_HOUR, SLA_MINUTE = 7, 30


class QualityGateError(RuntimeError):
    """Raised when a blocking column test fails; nothing is published and no audit row is written."""


def column_tests(stg: DataFrame, spend: DataFrame) -> DataFrame:
    """The five blocking column tests as (table_name, column_name, check, failures, passed, blocked).

    One aggregate pass per table counts every test's failures; the five result rows are stacked with ``unpivot``.
    """
    stg_counts = stg.agg(
        F.count_if(F.col("date").isNull()).alias("date|not_null"),
        F.count_if(F.col("cloud_provider").isNull()).alias("cloud_provider|not_null"),
        F.count_if(_unaccepted_provider()).alias("cloud_provider|accepted_values"),
        F.count_if(F.col("cost_usd").isNull()).alias("cost_usd|not_null"),
    )
    return _test_report(stg_counts, spend)


def column_tests_from_groups(groups: DataFrame, spend: DataFrame) -> DataFrame:
    """The same report, with the staging tests counted from staging already grouped by the daily-spend keys.

    ``groups`` holds one row per (date, provider, cost centre, service, account) with ``row_count`` and
    ``null_cost_rows``; date and provider are keys, so their failures are the row counts of the groups that fail.
    The job that builds daily spend then reads staging once for both the table and its tests.
    """

    def rows_where(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("row_count"))), F.lit(0))

    stg_counts = groups.agg(
        rows_where(F.col("date").isNull()).alias("date|not_null"),
        rows_where(F.col("cloud_provider").isNull()).alias("cloud_provider|not_null"),
        rows_where(_unaccepted_provider()).alias("cloud_provider|accepted_values"),
        F.coalesce(F.sum("null_cost_rows"), F.lit(0)).alias("cost_usd|not_null"),
    )
    return _test_report(stg_counts, spend)


def _unaccepted_provider() -> F.Column:
    return F.col("cloud_provider").isNotNull() & ~F.col("cloud_provider").isin(*ACCEPTED_PROVIDERS)


def _test_report(stg_counts: DataFrame, spend: DataFrame) -> DataFrame:
    spend_counts = spend.agg(F.count_if(F.col("date").isNull()).alias("date|not_null"))

    def stack(counts: DataFrame, table: str) -> DataFrame:
        long = counts.unpivot([], counts.columns, "test", "failures")
        parts = F.split(F.col("test"), r"\|")
        return long.select(
            F.lit(table).alias("table_name"),
            parts[0].alias("column_name"),
            parts[1].alias("check"),
            F.col("failures").cast("long"),
        )

    tests = stack(stg_counts, "stg_billing_raw").unionByName(stack(spend_counts, "daily_spend"))
    tests = tests.withColumn("passed", F.col("failures") == 0)
    return tests.withColumn("blocked", F.max(~F.col("passed")).over(Window.partitionBy()))


def raise_if_blocked(report_rows: list) -> None:
    failed = [r for r in report_rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['table_name']}.{r['column_name']} {r['check']}: {r['failures']}" for r in failed)
        raise QualityGateError(f"column tests failed: {detail}")


def landing_counts_by_day(
    spark: SparkSession,
    aws_landing: DataFrame,
    gcp_landing: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    minimums: dict[str, int] | None = None,
) -> DataFrame:
    """For every day in [start, end] and each landing table: rows (0 when absent), minimum and below_minimum.

    Each table is counted per day with partial aggregation, then matched to a calendar generated from the two
    bounds, so absent days appear with 0.
    """
    minimums = minimums or DEFAULT_MINIMUMS
    lo, hi = F.lit(as_date(start)), F.lit(as_date(end))
    parts = []
    for table, df, col in (("aws_billing", aws_landing, "export_date"), ("gcp_billing", gcp_landing, "usage_start_date")):
        counts = (
            df.where((F.col(col) >= lo) & (F.col(col) <= hi))
            .groupBy(F.col(col).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        days = day_sequence(spark, start, end)
        parts.append(
            days.join(counts, "day", "left").select(
                "day",
                F.lit(table).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                F.lit(minimums[table]).cast("long").alias("minimum"),
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.withColumn("below_minimum", F.col("rows") < F.col("minimum"))


def audit_rows(
    counts: DataFrame, completed_at: dt.datetime | None = None, pipeline: str = DEFAULT_PIPELINE
) -> DataFrame:
    """One audit row per run day from the per-day counts: warnings in table order (AWS first), NULL when none.

    ``completed_at`` is the run's clock, injectable for reproducible runs; by default the current UTC time.
    """
    message = F.when(
        F.col("below_minimum"),
        F.format_string("%s: only %d rows (expected ≥ %d)", F.col("table_name"), F.col("rows"), F.col("minimum")),
    )
    per_day = counts.groupBy(F.col("day").alias("run_date")).agg(
        F.max(F.when(F.col("table_name") == "aws_billing", message)).alias("_aws"),
        F.max(F.when(F.col("table_name") == "gcp_billing", message)).alias("_gcp"),
    )
    warnings = F.nullif(F.concat_ws("; ", F.col("_aws"), F.col("_gcp")), F.lit(""))
    clock = F.current_timestamp() if completed_at is None else F.lit(completed_at).cast("timestamp")
    return per_day.select(
        "run_date",
        F.lit(pipeline).alias("pipeline"),
        F.when(warnings.isNull(), F.lit("success")).otherwise(F.lit("warning")).alias("status"),
        warnings.alias("warnings"),
        clock.alias("completed_at"),
    )


def check_sla(spark: SparkSession, audit: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Each day's first completion against 07:30 UTC the next day: on_time, late or missing."""
    first = audit.groupBy(F.col("run_date").alias("day")).agg(
        F.min("completed_at").alias("first_completed_at"), F.count(F.lit(1)).alias("runs")
    )
    deadline = F.date_add(F.col("day"), 1).cast("timestamp") + F.make_interval(
        hours=F.lit(SLA_HOUR), mins=F.lit(SLA_MINUTE)
    )
    out = day_sequence(spark, start, end).join(first, "day", "left")
    return out.select(
        "day",
        "first_completed_at",
        F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs"),
        F.when(F.col("first_completed_at").isNull(), F.lit("missing"))
        .when(F.col("first_completed_at") <= deadline, F.lit("on_time"))
        .otherwise(F.lit("late"))
        .alias("verdict"),
    )


def audit_history_summary(
    spark: SparkSession, audit: DataFrame, first_month: str | dt.date, last_month: str | dt.date
) -> DataFrame:
    """Per calendar month: days run, runs, reruns, warning days, days without a run and late days."""
    start = as_date(first_month).replace(day=1)
    last = as_date(last_month)
    end = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    per_day = audit.groupBy(F.col("run_date").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(F.col("status") == "warning").alias("warned"),
        F.min("completed_at").alias("first_completed_at"),
    )
    deadline = F.date_add(F.col("day"), 1).cast("timestamp") + F.make_interval(
        hours=F.lit(SLA_HOUR), mins=F.lit(SLA_MINUTE)
    )
    days = day_sequence(spark, start, end).join(per_day, "day", "left")
    return days.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count("runs").alias("days_run"),
        F.coalesce(F.sum("runs"), F.lit(0)).cast("long").alias("runs"),
        (F.coalesce(F.sum("runs"), F.lit(0)) - F.count("runs")).cast("long").alias("reruns"),
        F.count_if(F.col("warned")).alias("warning_days"),
        F.count_if(F.col("runs").isNull()).alias("missing_days"),
        F.count_if(F.col("first_completed_at") > deadline).alias("late_days"),
    )


def check_row_growth(
    spark: SparkSession, groups: DataFrame, start: str | dt.date, end: str | dt.date, months: int = 13
) -> DataFrame:
    """Groups retained as of each day (dates within the trailing ``months`` window) and an alert when not growing.

    Works on per-date group counts (one row per date) over a calendar from start minus the window to end: a running
    sum gives the count up to each date, and the window total is that sum minus the sum just before the window's
    first day. Only equi-joins to the calendar are used.
    """
    lo = as_date(start)
    calendar_start = dt.date(lo.year - (months // 12) - 1, lo.month, 1)
    per_date = groups.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    cal = day_sequence(spark, calendar_start, end, "date").join(per_date, "date", "left")
    running = cal.withColumn(
        "upto", F.sum(F.coalesce(F.col("n"), F.lit(0))).over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    )
    before = running.select(F.date_add(F.col("date"), 1).alias("lower"), F.col("upto").alias("below"))
    days = running.where(F.col("date") >= F.lit(lo)).withColumn("lower", months_ago(F.col("date"), months))
    totals = days.join(before, "lower", "left").select(
        F.col("date").alias("day"), (F.col("upto") - F.coalesce(F.col("below"), F.lit(0))).cast("long").alias("total")
    )
    w = Window.orderBy("day")
    out = totals.withColumn("previous", F.lag("total").over(w))
    return out.withColumn("alert", F.coalesce(F.col("total") <= F.col("previous"), F.lit(False)))


# Reference SQL (DuckDB dialect) over a view named run_audit, for the default days 2025-01-01 .. 2026-03-31.
_AUDIT_DAYS = "SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)"
_DEADLINE = "CAST(day + 1 AS TIMESTAMPTZ) + INTERVAL '7 hours 30 minutes'"

CHECK_SLA_SQL = f"""
WITH days AS ({_AUDIT_DAYS}),
firsts AS (SELECT run_date, min(completed_at) AS first_completed_at, count(*) AS runs FROM run_audit GROUP BY 1)
SELECT day, first_completed_at, coalesce(runs, 0) AS runs,
       CASE WHEN first_completed_at IS NULL THEN 'missing'
            WHEN first_completed_at <= {_DEADLINE} THEN 'on_time' ELSE 'late' END AS verdict
FROM days LEFT JOIN firsts ON firsts.run_date = days.day
"""

AUDIT_HISTORY_SUMMARY_SQL = f"""
WITH days AS ({_AUDIT_DAYS}),
per_day AS (SELECT run_date, count(*) AS runs, bool_or(status = 'warning') AS warned,
                   min(completed_at) AS first_completed_at FROM run_audit GROUP BY 1),
joined AS (SELECT * FROM days LEFT JOIN per_day ON per_day.run_date = days.day)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(runs) AS days_run, coalesce(sum(runs), 0) AS runs,
       coalesce(sum(runs), 0) - count(runs) AS reruns, count(*) FILTER (WHERE warned) AS warning_days,
       count(*) FILTER (WHERE runs IS NULL) AS missing_days,
       count(*) FILTER (WHERE first_completed_at > {_DEADLINE}) AS late_days
FROM joined GROUP BY 1
"""

LANDING_ROW_COUNTS_SQL = f"""
WITH days AS ({_AUDIT_DAYS}),
aws AS (SELECT export_date AS day, count(*) AS n FROM ({AWS_BILLING_SQL}) GROUP BY 1),
gcp AS (SELECT usage_start_date AS day, count(*) AS n FROM ({GCP_BILLING_SQL}) GROUP BY 1),
counts AS (
    SELECT d.day, 'aws_billing' AS table_name, coalesce(aws.n, 0) AS rows, 500 AS minimum
    FROM days d LEFT JOIN aws USING (day)
    UNION ALL
    SELECT d.day, 'gcp_billing' AS table_name, coalesce(gcp.n, 0) AS rows, 200 AS minimum
    FROM days d LEFT JOIN gcp USING (day))
SELECT day, table_name, rows, minimum, rows < minimum AS below_minimum FROM counts
"""

COLUMN_TESTS_SQL = f"""
WITH stg AS ({STG_BILLING_RAW_SQL}),
spend AS ({DAILY_SPEND_SQL}),
tests AS (
    SELECT 'stg_billing_raw' AS table_name, 'date' AS column_name, 'not_null' AS "check",
           count(*) FILTER (WHERE date IS NULL) AS failures FROM stg
    UNION ALL SELECT 'stg_billing_raw', 'cloud_provider', 'not_null', count(*) FILTER (WHERE cloud_provider IS NULL)
    FROM stg
    UNION ALL SELECT 'stg_billing_raw', 'cloud_provider', 'accepted_values',
           count(*) FILTER (WHERE cloud_provider NOT IN ('AWS', 'GCP')) FROM stg
    UNION ALL SELECT 'stg_billing_raw', 'cost_usd', 'not_null', count(*) FILTER (WHERE cost_usd IS NULL) FROM stg
    UNION ALL SELECT 'daily_spend', 'date', 'not_null', count(*) FILTER (WHERE date IS NULL) FROM spend)
SELECT *, failures = 0 AS passed, bool_or(failures > 0) OVER () AS blocked FROM tests
"""

CHECK_ROW_GROWTH_SQL = f"""
WITH groups AS (
    SELECT DISTINCT date, cloud_provider, cost_centre, service_name, account_id FROM ({STG_BILLING_RAW_SQL})),
per_date AS (SELECT date, count(*) AS n FROM groups GROUP BY 1),
days AS ({_AUDIT_DAYS}),
totals AS (
    SELECT d.day, coalesce(sum(p.n), 0) AS total
    FROM days d LEFT JOIN per_date p ON p.date BETWEEN CAST(d.day - INTERVAL 13 MONTH AS DATE) AND d.day
    GROUP BY 1)
SELECT day, total, lag(total) OVER (ORDER BY day) AS previous,
       coalesce(total <= lag(total) OVER (ORDER BY day), false) AS alert
FROM totals
"""

# The audit rows without their clock column, which is the run's own time.
AUDIT_ROWS_SQL = f"""
WITH counts AS ({LANDING_ROW_COUNTS_SQL}),
msgs AS (
    SELECT day,
           max(CASE WHEN table_name = 'aws_billing' AND below_minimum
                    THEN 'aws_billing: only ' || rows || ' rows (expected ≥ ' || minimum || ')' END) AS aws,
           max(CASE WHEN table_name = 'gcp_billing' AND below_minimum
                    THEN 'gcp_billing: only ' || rows || ' rows (expected ≥ ' || minimum || ')' END) AS gcp
    FROM counts GROUP BY day),
joined AS (SELECT day, nullif(concat_ws('; ', aws, gcp), '') AS warnings FROM msgs)
SELECT day AS run_date, 'cloud_spend_daily' AS pipeline,
       CASE WHEN warnings IS NULL THEN 'success' ELSE 'warning' END AS status, warnings
FROM joined
"""

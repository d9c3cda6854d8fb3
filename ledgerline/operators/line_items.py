"""AWS line items: the current state of restated lines, and the reports built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, usage_date
from ledgerline.functions.money import MONEY, RAW_MONEY, RAW_SUM, money_minus, sum_money, sum_raw
from ledgerline.functions.tags import AWS_TAG_PREFIX, aws_tag_from_key, map_tag, tag_map_sql
from ledgerline.operators import normalize
from ledgerline.operators.aws_responses import AWS_BILLING_SQL

ITEM_COLUMNS = [
    "line_item_id",
    "usage_start_time",
    "linked_account_id",
    "service_name",
    "resource_id",
    "cost_center_tag",
    "line_item_type",
    "unblended_cost",
    "currency_code",
    "loaded_at",
]
# Preference among versions of a line: the latest load wins, then the highest cost; the remaining columns make
# whole-row ties identical rows.
VERSION_ORDER = ["loaded_at", "unblended_cost"]


def distinct_versions(items: DataFrame) -> DataFrame:
    """Exact copies of a row count once."""
    return items.select(*ITEM_COLUMNS).dropDuplicates()


def current_from_versions(versions: DataFrame) -> DataFrame:
    """One row per line_item_id from its distinct versions: the preferred one, with the number of versions.

    ``max`` of a struct ordered like the preference is a partial aggregate, so a line with very many versions is
    reduced on each map task before the shuffle.
    """
    rest = [c for c in ITEM_COLUMNS if c not in VERSION_ORDER and c != "line_item_id"]
    pick = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER + rest])).alias("_v")
    best = versions.groupBy("line_item_id").agg(pick, F.count(F.lit(1)).alias("versions"))
    out = best.select("line_item_id", *[F.col(f"_v.{c}").alias(c) for c in VERSION_ORDER + rest], "versions")
    return out.select(
        "line_item_id",
        usage_date(F.col("usage_start_time")).alias("usage_date"),
        *[c for c in ITEM_COLUMNS if c != "line_item_id"],
        F.col("versions").cast("long"),
    )


def current_line_items(items: DataFrame) -> DataFrame:
    return current_from_versions(distinct_versions(items))


def restated_line_items(items: DataFrame) -> DataFrame:
    """Lines with two or more distinct versions: first and last load, first and last cost, and the change.

    Ties on loaded_at: the lowest cost is first and the highest is last.
    """
    versions = distinct_versions(items)
    per_line = versions.groupBy("line_item_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("loaded_at", "unblended_cost")).alias("_first"),
        F.max(F.struct("loaded_at", "unblended_cost")).alias("_last"),
    )
    return per_line.where(F.col("versions") >= 2).select(
        "line_item_id",
        F.col("versions").cast("long"),
        F.col("_first.loaded_at").alias("first_loaded_at"),
        F.col("_last.loaded_at").alias("last_loaded_at"),
        F.col("_first.unblended_cost").alias("first_cost"),
        F.col("_last.unblended_cost").alias("last_cost"),
        (F.col("_last.unblended_cost") - F.col("_first.unblended_cost")).cast("decimal(19,6)").alias("delta"),
    )


def restatement_impact_by_day(items: DataFrame) -> DataFrame:
    """Per usage day and currency: the cost as first loaded, the cost now, and the change restatements made.

    Each line counts its first version (earliest load; on a tie the lowest in the version preference) on that
    version's day, and its current version (the one the current-state table keeps) on that version's day; a
    restatement may move a line to another day, which shows as a line moved out of one day and into another. One
    aggregate per line gives both ends, and each line then emits two rows, so no join or second scan is needed.
    """
    versions = distinct_versions(items)
    order = VERSION_ORDER + [c for c in ITEM_COLUMNS if c not in VERSION_ORDER and c != "line_item_id"]
    version = F.struct(*[F.col(c) for c in order])
    per_line = versions.groupBy("line_item_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min(version).alias("_first"), F.max(version).alias("_last")
    )
    first_day = usage_date(F.col("_first.usage_start_time"))
    last_day = usage_date(F.col("_last.usage_start_time"))
    moved = ~first_day.eqNullSafe(last_day)
    zero = F.lit(0).cast(RAW_MONEY)

    def end(day, currency, first_cost, current_cost, is_first, is_current, restated, moved_in, moved_out):
        return F.struct(
            day.alias("usage_date"),
            currency.alias("currency_code"),
            first_cost.alias("first_cost"),
            current_cost.alias("current_cost"),
            is_first.alias("is_first"),
            is_current.alias("is_current"),
            restated.alias("restated"),
            moved_in.alias("moved_in"),
            moved_out.alias("moved_out"),
        )

    yes, no = F.lit(1), F.lit(0)
    ends = per_line.select(
        F.inline(
            F.array(
                end(first_day, F.col("_first.currency_code"), F.col("_first.unblended_cost"), zero,
                    yes, no, no, no, F.when(moved, yes).otherwise(no)),
                end(last_day, F.col("_last.currency_code"), zero, F.col("_last.unblended_cost"),
                    no, yes, F.when(F.col("versions") >= 2, yes).otherwise(no), F.when(moved, yes).otherwise(no), no),
            )
        )
    )
    out = ends.groupBy("usage_date", "currency_code").agg(
        F.sum("is_first").alias("first_load_lines"),
        sum_raw("first_cost").alias("first_load_cost"),
        F.sum("is_current").alias("current_lines"),
        sum_raw("current_cost").alias("current_cost"),
        F.sum("restated").alias("restated_lines"),
        F.sum("moved_in").alias("lines_moved_in"),
        F.sum("moved_out").alias("lines_moved_out"),
    )
    return out.select(
        "usage_date",
        "currency_code",
        F.col("first_load_lines").cast("long"),
        "first_load_cost",
        F.col("current_lines").cast("long"),
        "current_cost",
        (F.col("current_cost") - F.col("first_load_cost")).cast(RAW_SUM).alias("cost_change"),
        F.col("restated_lines").cast("long"),
        F.col("lines_moved_in").cast("long"),
        F.col("lines_moved_out").cast("long"),
    )


def cost_in_usd(current_items: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Per usage day, linked account, service and currency of current AWS lines: lines, cost, rate and USD cost.

    Every line type counts, as in the cost API's daily groups. Lines are aggregated first, so the rate lookup meets
    one row per group; USD lines take rate 1, and a missing rate leaves the USD cost NULL.
    """
    per_group = current_items.groupBy("usage_date", "linked_account_id", "service_name", "currency_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("unblended_cost").cast("decimal(28,6)").alias("cost")
    )
    rated = normalize.with_usd_rate(per_group, "usage_date", "currency_code", fx_rates)
    return rated.select(
        "usage_date",
        "linked_account_id",
        "service_name",
        "currency_code",
        F.col("lines").cast("long"),
        "cost",
        "usd_rate",
        normalize.to_usd(F.col("cost"), F.col("usd_rate")).alias("cost_usd"),
    )


def line_type_summary(current: DataFrame) -> DataFrame:
    """Lines and cost per day and line type, with whether the credit and refund filter keeps the type."""
    out = current.groupBy("usage_date", "line_item_type").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("unblended_cost").cast(RAW_SUM).alias("cost")
    )
    kept = F.col("line_item_type").isNotNull() & ~F.col("line_item_type").isin("Credit", "Refund")
    return out.select("usage_date", "line_item_type", F.col("lines").cast("long"), "cost", kept.alias("kept"))


def daily_cost_groups(
    current: DataFrame, start: str | dt.date | None = None, end: str | dt.date | None = None
) -> DataFrame:
    """The cost API's daily groups from line items: per day, service, account and ``CostCenter$<tag>`` key.

    The period is half-open [start, end); all line types count; a NULL tag gives the bare prefix.
    """
    rows = current
    if start is not None:
        rows = rows.where(F.col("usage_date") >= F.lit(as_date(start)))
    if end is not None:
        rows = rows.where(F.col("usage_date") < F.lit(as_date(end)))
    tag_key = F.concat(F.lit(AWS_TAG_PREFIX), F.coalesce(F.col("cost_center_tag"), F.lit("")))
    return rows.groupBy("usage_date", "service_name", "linked_account_id", tag_key.alias("tag_key")).agg(
        F.sum("unblended_cost").cast(MONEY).alias("amount")
    )


def landing_rows_from_groups(groups: DataFrame) -> DataFrame:
    """Daily cost groups, with their day as ``export_date``, in the form of landed responses; groups stay separate rows."""
    account, service = F.col("linked_account_id"), F.col("service_name")
    return groups.select(
        "export_date",
        "service_name",
        "linked_account_id",
        aws_tag_from_key(F.col("tag_key")).alias("cost_center_tag"),
        F.col("amount").alias("line_item_unblended_cost"),
        F.lit("Usage").alias("line_item_type"),
        F.concat(account, F.lit("/"), service).alias("line_item_resource_id"),
    )


def sample_lines(current: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each line independently with probability ``fraction``.

    The draw is a hash of the line id and the seed, so the same seed gives the same sample whatever the
    partitioning or row order, and a line is never drawn twice.
    """
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(F.col("line_item_id"), F.lit(seed)), F.lit(buckets))
    return current.where(draw < F.lit(int(fraction * buckets)))


def stage_line_items(current: DataFrame, mapping=None) -> DataFrame:
    """Current AWS lines as staging rows: credits and refunds dropped, empty tags untagged, then mapped."""
    kept = current.where(F.col("line_item_type").isNotNull() & ~F.col("line_item_type").isin("Credit", "Refund"))
    tag = F.when(F.col("cost_center_tag").isNull() | (F.col("cost_center_tag") == ""), F.lit("untagged")).otherwise(
        F.col("cost_center_tag")
    )
    return kept.select(
        F.col("usage_date").alias("date"),
        F.lit("AWS").alias("cloud_provider"),
        map_tag(tag, mapping).alias("cost_centre"),
        "service_name",
        F.col("unblended_cost").cast(MONEY).alias("cost_usd"),
        F.lit(0).cast(MONEY).alias("committed_cost"),
        F.col("unblended_cost").cast(MONEY).alias("on_demand_cost"),
        "resource_id",
        F.col("linked_account_id").alias("account_id"),
    )


def responses_vs_line_items(aws_landing: DataFrame, groups: DataFrame) -> DataFrame:
    """Reconcile landed response amounts with line-item groups per day, service, account and tag.

    Both sides are aggregated first; the full outer match is null-safe on every key.
    """
    left = aws_landing.groupBy(
        F.col("export_date").alias("day"),
        "service_name",
        "linked_account_id",
        F.col("cost_center_tag").alias("tag"),
    ).agg(sum_money("line_item_unblended_cost").alias("response_amount"))
    right = groups.groupBy(
        F.col("usage_date").alias("r_day"),
        F.col("service_name").alias("r_service"),
        F.col("linked_account_id").alias("r_account"),
        aws_tag_from_key(F.col("tag_key")).alias("r_tag"),
    ).agg(sum_money("amount").alias("line_items_amount"))
    cond = (
        left["day"].eqNullSafe(right["r_day"])
        & left["service_name"].eqNullSafe(right["r_service"])
        & left["linked_account_id"].eqNullSafe(right["r_account"])
        & left["tag"].eqNullSafe(right["r_tag"])
    )
    both = left.join(right, cond, "full_outer")
    in_left, in_right = F.col("day").isNotNull(), F.col("r_day").isNotNull()
    zero = F.lit(0).cast("decimal(38,10)")
    return both.select(
        F.coalesce("day", "r_day").alias("day"),
        F.when(in_left, F.col("service_name")).otherwise(F.col("r_service")).alias("service_name"),
        F.when(in_left, F.col("linked_account_id")).otherwise(F.col("r_account")).alias("linked_account_id"),
        F.when(in_left, F.col("tag")).otherwise(F.col("r_tag")).alias("tag"),
        "response_amount",
        "line_items_amount",
        money_minus(F.coalesce("response_amount", zero), F.coalesce("line_items_amount", zero)).alias("difference"),
        F.when(in_left & in_right, F.lit("both"))
        .when(in_left, F.lit("responses_only"))
        .otherwise(F.lit("line_items_only"))
        .alias("status"),
    )


# Reference SQL (DuckDB dialect) over a view named aws_line_items.
CURRENT_LINE_ITEMS_SQL = """
WITH versions AS (SELECT DISTINCT line_item_id, usage_start_time, linked_account_id, service_name, resource_id,
                                  cost_center_tag, line_item_type, unblended_cost, currency_code, loaded_at
                  FROM aws_line_items),
ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY line_item_id
               ORDER BY loaded_at DESC NULLS LAST, unblended_cost DESC NULLS LAST,
                        usage_start_time DESC NULLS LAST, linked_account_id DESC NULLS LAST,
                        service_name DESC NULLS LAST, resource_id DESC NULLS LAST,
                        cost_center_tag DESC NULLS LAST, line_item_type DESC NULLS LAST,
                        currency_code DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY line_item_id) AS versions
    FROM versions)
SELECT line_item_id, CAST(usage_start_time AS DATE) AS usage_date, usage_start_time, linked_account_id,
       service_name, resource_id, cost_center_tag, line_item_type, unblended_cost, currency_code, loaded_at, versions
FROM ranked WHERE rn = 1
"""

# Spark orders structs with NULL below any value, so the first version sorts NULLS FIRST and the current one
# NULLS LAST.
RESTATEMENT_IMPACT_SQL = """
WITH versions AS (SELECT DISTINCT line_item_id, usage_start_time, linked_account_id, service_name, resource_id,
                                  cost_center_tag, line_item_type, unblended_cost, currency_code, loaded_at
                  FROM aws_line_items),
ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY line_item_id
               ORDER BY loaded_at NULLS FIRST, unblended_cost NULLS FIRST, usage_start_time NULLS FIRST,
                        linked_account_id NULLS FIRST, service_name NULLS FIRST, resource_id NULLS FIRST,
                        cost_center_tag NULLS FIRST, line_item_type NULLS FIRST, currency_code NULLS FIRST) AS rn_first,
           row_number() OVER (
               PARTITION BY line_item_id
               ORDER BY loaded_at DESC NULLS LAST, unblended_cost DESC NULLS LAST, usage_start_time DESC NULLS LAST,
                        linked_account_id DESC NULLS LAST, service_name DESC NULLS LAST, resource_id DESC NULLS LAST,
                        cost_center_tag DESC NULLS LAST, line_item_type DESC NULLS LAST,
                        currency_code DESC NULLS LAST) AS rn_last,
           count(*) OVER (PARTITION BY line_item_id) AS versions
    FROM versions),
first_v AS (SELECT line_item_id, CAST(usage_start_time AS DATE) AS d, currency_code, unblended_cost
            FROM ranked WHERE rn_first = 1),
last_v AS (SELECT line_item_id, CAST(usage_start_time AS DATE) AS d, currency_code, unblended_cost, versions
           FROM ranked WHERE rn_last = 1),
ends AS (
    SELECT f.d AS usage_date, f.currency_code, f.unblended_cost AS first_cost, CAST(0 AS DECIMAL(18,6)) AS current_cost,
           1 AS is_first, 0 AS is_current, 0 AS restated, 0 AS moved_in,
           CASE WHEN f.d IS NOT DISTINCT FROM l.d THEN 0 ELSE 1 END AS moved_out
    FROM first_v f JOIN last_v l USING (line_item_id)
    UNION ALL
    SELECT l.d, l.currency_code, CAST(0 AS DECIMAL(18,6)), l.unblended_cost, 0, 1,
           CASE WHEN l.versions >= 2 THEN 1 ELSE 0 END,
           CASE WHEN f.d IS NOT DISTINCT FROM l.d THEN 0 ELSE 1 END, 0
    FROM first_v f JOIN last_v l USING (line_item_id))
SELECT usage_date, currency_code, sum(is_first) AS first_load_lines, sum(first_cost) AS first_load_cost,
       sum(is_current) AS current_lines, sum(current_cost) AS current_cost,
       sum(current_cost) - sum(first_cost) AS cost_change, sum(restated) AS restated_lines,
       sum(moved_in) AS lines_moved_in, sum(moved_out) AS lines_moved_out
FROM ends GROUP BY 1, 2
"""

AWS_COST_IN_USD_SQL = f"""
WITH rates AS (SELECT DISTINCT rate_date, currency, usd_rate FROM fx_rates),
per_group AS (SELECT usage_date, linked_account_id, service_name, currency_code, count(*) AS lines,
                     sum(unblended_cost) AS cost
              FROM ({CURRENT_LINE_ITEMS_SQL}) GROUP BY 1, 2, 3, 4),
rated AS (SELECT p.*, CASE WHEN p.currency_code = 'USD' THEN CAST(1 AS DECIMAL(14,8)) ELSE r.usd_rate END AS usd_rate
          FROM per_group p LEFT JOIN rates r ON r.rate_date = p.usage_date AND r.currency = p.currency_code)
SELECT usage_date, linked_account_id, service_name, currency_code, lines, cost, usd_rate,
       round(CAST(cost AS DECIMAL(23,6)) * usd_rate, 10) AS cost_usd
FROM rated
"""

LINE_TYPE_SUMMARY_SQL = f"""
SELECT usage_date, line_item_type, count(*) AS lines, sum(unblended_cost) AS cost,
       coalesce(line_item_type NOT IN ('Credit', 'Refund'), false) AS kept
FROM ({CURRENT_LINE_ITEMS_SQL}) GROUP BY 1, 2
"""

AWS_DAILY_COST_GROUPS_SQL = f"""
SELECT usage_date, service_name, linked_account_id, 'CostCenter$' || coalesce(cost_center_tag, '') AS tag_key,
       CAST(sum(unblended_cost) AS DECIMAL(28,10)) AS amount
FROM ({CURRENT_LINE_ITEMS_SQL}) GROUP BY 1, 2, 3, 4
"""

RESTATED_LINE_ITEMS_SQL = """
WITH versions AS (SELECT DISTINCT * FROM aws_line_items),
ends AS (
    SELECT line_item_id, loaded_at,
           first_value(unblended_cost) OVER (PARTITION BY line_item_id ORDER BY loaded_at, unblended_cost)
             AS first_cost,
           first_value(unblended_cost) OVER (PARTITION BY line_item_id ORDER BY loaded_at DESC, unblended_cost DESC)
             AS last_cost
    FROM versions)
SELECT line_item_id, count(*) AS versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       any_value(first_cost) AS first_cost, any_value(last_cost) AS last_cost,
       any_value(last_cost) - any_value(first_cost) AS delta
FROM ends GROUP BY 1 HAVING count(*) >= 2
"""

RESPONSES_VS_LINE_ITEMS_SQL = f"""
WITH resp AS (
    SELECT export_date AS day, service_name, linked_account_id, cost_center_tag AS tag,
           CAST(sum(line_item_unblended_cost) AS DECIMAL(38,10)) AS response_amount
    FROM ({AWS_BILLING_SQL}) GROUP BY 1, 2, 3, 4),
items AS (
    SELECT usage_date AS day, service_name, linked_account_id,
           CASE WHEN replace(tag_key, 'CostCenter$', '') = '' THEN 'untagged'
                ELSE replace(tag_key, 'CostCenter$', '') END AS tag,
           CAST(sum(amount) AS DECIMAL(38,10)) AS line_items_amount
    FROM ({AWS_DAILY_COST_GROUPS_SQL}) GROUP BY 1, 2, 3, 4)
SELECT coalesce(r.day, i.day) AS day,
       CASE WHEN r.day IS NOT NULL THEN r.service_name ELSE i.service_name END AS service_name,
       CASE WHEN r.day IS NOT NULL THEN r.linked_account_id ELSE i.linked_account_id END AS linked_account_id,
       CASE WHEN r.day IS NOT NULL THEN r.tag ELSE i.tag END AS tag,
       r.response_amount, i.line_items_amount,
       coalesce(r.response_amount, 0) - coalesce(i.line_items_amount, 0) AS difference,
       CASE WHEN r.day IS NOT NULL AND i.day IS NOT NULL THEN 'both'
            WHEN r.day IS NOT NULL THEN 'responses_only' ELSE 'line_items_only' END AS status
FROM resp r FULL OUTER JOIN items i
  ON r.day = i.day AND r.service_name IS NOT DISTINCT FROM i.service_name
 AND r.linked_account_id IS NOT DISTINCT FROM i.linked_account_id AND r.tag IS NOT DISTINCT FROM i.tag
"""

# Current lines as staging rows, for daily spend built from line items.
AWS_STAGED_FROM_LINE_ITEMS_SQL = f"""
SELECT usage_date AS date, 'AWS' AS cloud_provider,
       {tag_map_sql("CASE WHEN cost_center_tag IS NULL OR cost_center_tag = '' THEN 'untagged' ELSE cost_center_tag END")}
         AS cost_centre,
       service_name, CAST(unblended_cost AS DECIMAL(28,10)) AS cost_usd, CAST(0 AS DECIMAL(28,10)) AS committed_cost,
       CAST(unblended_cost AS DECIMAL(28,10)) AS on_demand_cost, resource_id, linked_account_id AS account_id
FROM ({CURRENT_LINE_ITEMS_SQL}) WHERE line_item_type NOT IN ('Credit', 'Refund')
"""

"""Saved AWS cost responses: parse, validate, flatten into ``aws_billing`` landing rows, and quarantine problems.

A response body is JSON text holding ``ResultsByTime[].Groups[]``, each group with ``Keys`` (service, linked account,
``CostCenter$<tag>``) and ``Metrics.UnblendedCost.Amount``. Bodies are decoded with a declared schema and a
corrupt-record column, so a malformed body is a value to report, not a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.money import MONEY
from ledgerline.functions.tags import aws_tag_from_key

CORRUPT = "_corrupt_body"

GROUP = T.StructType(
    [
        T.StructField("Keys", T.ArrayType(T.StringType())),
        T.StructField(
            "Metrics",
            T.MapType(T.StringType(), T.StructType([T.StructField("Amount", T.StringType())])),
        ),
    ]
)
BODY = T.StructType(
    [
        T.StructField(
            "ResultsByTime",
            T.ArrayType(T.StructType([T.StructField("Groups", T.ArrayType(GROUP))])),
        ),
        T.StructField(CORRUPT, T.StringType()),
    ]
)
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

METRIC = "UnblendedCost"

# Reasons a response or group is refused.
MALFORMED_BODY = "malformed_body"
BAD_KEYS = "bad_keys"
MISSING_AMOUNT = "missing_amount"
BAD_AMOUNT = "bad_amount"


def distinct_responses(responses: DataFrame) -> DataFrame:
    """A repeated response_id is an exact copy of the same saved response; keep one.

    The day is part of the key so that filters on it reach the scan.
    """
    return responses.dropDuplicates(["response_id", "export_date"])


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``buckets`` (the decoded ResultsByTime, NULL for a refused body) and ``body_ok``.

    Both come from one projection, so whole-stage codegen decodes each body once; nothing downstream filters on the
    decoded struct itself, which would make the optimizer repeat the decoding inside the pushed-down filter.
    """
    parsed = F.from_json(F.col("body"), BODY, JSON_OPTIONS)
    ok = parsed.isNotNull() & parsed[CORRUPT].isNull()
    return responses.select(
        "*", F.when(ok, parsed["ResultsByTime"]).alias("buckets"), ok.alias("body_ok")
    )


def amount_text(group: Column) -> Column:
    return F.try_element_at(group["Metrics"], F.lit(METRIC))["Amount"]


def group_reason(group: Column) -> Column:
    """The first check a group fails, or NULL for a loadable group."""
    keys = group["Keys"]
    text = amount_text(group)
    return (
        F.when(group.isNull() | keys.isNull() | (F.size(keys) != 3), F.lit(BAD_KEYS))
        .when(text.isNull(), F.lit(MISSING_AMOUNT))
        .when(text.try_cast(MONEY).isNull(), F.lit(BAD_AMOUNT))
    )


def response_groups(parsed: DataFrame) -> DataFrame:
    """One row per group of every time bucket of every valid body, with 0-based positions and a reason.

    A body or bucket without the list gives nothing (generators, not outer generators). No shuffle.
    """
    buckets = parsed.select(
        "response_id",
        "export_date",
        F.posexplode(F.col("buckets")).alias("bucket_index", "bucket"),
    )
    groups = buckets.select(
        "response_id",
        "export_date",
        "bucket_index",
        F.posexplode(F.col("bucket.Groups")).alias("group_index", "grp"),
    )
    return groups.withColumn("reason", group_reason(F.col("grp")))


def landing_rows(groups: DataFrame) -> DataFrame:
    """The seven ``aws_billing`` columns of loadable groups; repeated groups stay separate rows."""
    keys = F.col("grp.Keys")
    service, account = F.get(keys, 0), F.get(keys, 1)
    return groups.where(F.col("reason").isNull()).select(
        F.col("export_date"),
        service.alias("service_name"),
        account.alias("linked_account_id"),
        aws_tag_from_key(F.get(keys, 2)).alias("cost_center_tag"),
        amount_text(F.col("grp")).try_cast(MONEY).alias("line_item_unblended_cost"),
        F.lit("Usage").alias("line_item_type"),
        F.concat(account, F.lit("/"), service).alias("line_item_resource_id"),
    )


def problems(parsed: DataFrame) -> DataFrame:
    """Every refused body and group: response, day, positions, reason and the raw text.

    All come from one projection of the decoded body; the text of a refused group is cut out of the body itself, so it
    keeps every field it came with. Good groups are never copied.
    """
    found = "array<struct<bucket_index:int,group_index:int,reason:string>>"

    def refused(bucket: Column, bucket_index: Column) -> Column:
        groups = F.transform(
            bucket["Groups"],
            lambda g, n: F.struct(bucket_index.alias("bucket_index"), n.alias("group_index"), group_reason(g).alias("reason")),
        )
        return F.coalesce(F.filter(groups, lambda g: g["reason"].isNotNull()), F.array().cast(found))

    body = F.array(F.struct(F.lit(None).cast("int").alias("bucket_index"), F.lit(None).cast("int").alias("group_index"), F.lit(MALFORMED_BODY).alias("reason")))
    all_refused = F.when(~F.col("body_ok"), body).otherwise(F.flatten(F.transform("buckets", refused)))
    place = F.format_string("$.ResultsByTime[%d].Groups[%d]", "bucket_index", "group_index")
    return parsed.select("response_id", "export_date", "body", F.inline(all_refused)).select(
        "response_id",
        "export_date",
        "bucket_index",
        "group_index",
        "reason",
        F.when(F.col("group_index").isNull(), F.col("body")).otherwise(F.call_function("get_json_object", F.col("body"), place)).alias("raw_text"),
    )


def rejected_days(problem_rows: DataFrame) -> DataFrame:
    """Days with any problem, with the distinct reasons, sorted and joined. Small: one row per bad day."""
    return problem_rows.groupBy("export_date").agg(
        F.array_join(F.array_sort(F.collect_set("reason")), ", ").alias("reasons"),
        F.count(F.lit(1)).alias("problems"),
    )


def land_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All-or-nothing per day: returns (landing rows of clean days, rejected days with reasons).

    The rejected-day side is an aggregate with one row per bad day; the anti join lets adaptive execution broadcast
    it when its measured size is small and fall back to a shuffle otherwise.
    """
    parsed = parse_bodies(distinct_responses(responses))
    groups = response_groups(parsed)
    bad_days = rejected_days(problems(parsed))
    rows = landing_rows(groups).join(bad_days.select("export_date"), "export_date", "left_anti")
    return rows, bad_days


def quarantine_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group-level split: returns (landing rows of every good group, problem rows with raw text).

    Good groups land whatever problems other groups of the day have.
    """
    parsed = parse_bodies(distinct_responses(responses))
    groups = response_groups(parsed)
    return landing_rows(groups), problems(parsed)


# Reference SQL (DuckDB dialect) for the landed rows, over a view named aws_cost_responses: a day with a malformed
# body or any refused group lands nothing.
AWS_BILLING_SQL = """
WITH responses AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id) AS copy FROM aws_cost_responses)
    WHERE copy = 1),
parsed AS (
    SELECT response_id, export_date, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
    FROM responses),
buckets AS (
    SELECT export_date, unnest(json_extract(body, '$.ResultsByTime[*]')) AS bucket FROM parsed WHERE ok),
groups AS (
    SELECT export_date, unnest(json_extract(bucket, '$.Groups[*]')) AS grp FROM buckets),
checked AS (
    SELECT export_date,
           CAST(json_extract(grp, '$.Keys') AS VARCHAR[]) AS keys,
           json_extract_string(grp, '$.Metrics.UnblendedCost.Amount') AS amount,
           coalesce(json_array_length(grp, '$.Keys') = 3, false)
             AND json_extract_string(grp, '$.Metrics.UnblendedCost.Amount') IS NOT NULL
             AND TRY_CAST(json_extract_string(grp, '$.Metrics.UnblendedCost.Amount') AS DECIMAL(28,10)) IS NOT NULL
             AS good
    FROM groups),
bad_days AS (
    SELECT export_date FROM parsed WHERE NOT ok
    UNION SELECT export_date FROM checked WHERE NOT good)
SELECT export_date,
       keys[1] AS service_name,
       keys[2] AS linked_account_id,
       CASE WHEN replace(keys[3], 'CostCenter$', '') = '' THEN 'untagged'
            ELSE replace(keys[3], 'CostCenter$', '') END AS cost_center_tag,
       CAST(amount AS DECIMAL(28,10)) AS line_item_unblended_cost,
       'Usage' AS line_item_type,
       keys[2] || '/' || keys[1] AS line_item_resource_id
FROM checked
WHERE good AND export_date NOT IN (SELECT export_date FROM bad_days)
"""


def flag_provisional(responses: DataFrame, final_hour: int = 33) -> DataFrame:
    """Per distinct response: fetched before the day's data was final (09:00 UTC the next day), and whether every
    response of its day was. The per-day verdict is an aggregate joined back, one row per day."""
    distinct = distinct_responses(responses)
    final_at = F.col("export_date").cast("timestamp") + F.make_interval(hours=F.lit(final_hour))
    flagged = distinct.select(
        "response_id", "export_date", "fetched_at", (F.col("fetched_at") < final_at).alias("is_provisional")
    )
    per_day = flagged.groupBy("export_date").agg(F.bool_and("is_provisional").alias("day_needs_reload"))
    return flagged.join(per_day, "export_date").select(
        "response_id", "export_date", "fetched_at", "is_provisional", "day_needs_reload"
    )


FLAG_PROVISIONAL_SQL = """
WITH responses AS (SELECT DISTINCT response_id, export_date, fetched_at FROM aws_cost_responses),
flagged AS (SELECT *, fetched_at < CAST(export_date AS TIMESTAMPTZ) + INTERVAL 33 HOUR AS is_provisional
            FROM responses)
SELECT response_id, export_date, fetched_at, is_provisional,
       bool_and(is_provisional) OVER (PARTITION BY export_date) AS day_needs_reload
FROM flagged
"""

# Problems with 0-based positions: a malformed body, or the first failing check of a group.
QUARANTINE_SQL = """
WITH responses AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id) AS copy FROM aws_cost_responses)
    WHERE copy = 1),
parsed AS (
    SELECT response_id, export_date, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
    FROM responses),
buckets AS (
    SELECT response_id, export_date, body,
           unnest(range(CAST(coalesce(json_array_length(body, '$.ResultsByTime'), 0) AS BIGINT))) AS bucket_index
    FROM parsed WHERE ok),
groups AS (
    SELECT response_id, export_date, bucket_index,
           json_extract(body, '$.ResultsByTime[' || bucket_index || ']') AS bucket
    FROM buckets),
items AS (
    SELECT response_id, export_date, bucket_index, bucket,
           unnest(range(CAST(coalesce(json_array_length(bucket, '$.Groups'), 0) AS BIGINT))) AS group_index
    FROM groups),
checked AS (
    SELECT response_id, export_date, CAST(bucket_index AS INTEGER) AS bucket_index,
           CAST(group_index AS INTEGER) AS group_index,
           json_extract(bucket, '$.Groups[' || group_index || ']') AS grp
    FROM items)
SELECT response_id, export_date, NULL::INTEGER AS bucket_index, NULL::INTEGER AS group_index,
       'malformed_body' AS reason
FROM parsed WHERE NOT ok
UNION ALL
SELECT response_id, export_date, bucket_index, group_index,
       CASE WHEN coalesce(json_array_length(grp, '$.Keys') <> 3, true) THEN 'bad_keys'
            WHEN json_extract_string(grp, '$.Metrics.UnblendedCost.Amount') IS NULL THEN 'missing_amount'
            ELSE 'bad_amount' END AS reason
FROM checked
WHERE coalesce(json_array_length(grp, '$.Keys') <> 3, true)
   OR json_extract_string(grp, '$.Metrics.UnblendedCost.Amount') IS NULL
   OR TRY_CAST(json_extract_string(grp, '$.Metrics.UnblendedCost.Amount') AS DECIMAL(28,10)) IS NULL
"""

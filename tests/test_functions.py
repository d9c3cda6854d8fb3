"""Column expressions on small rows built here, including awkward values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import dates, nested, tags


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_aws_tag_from_key_strips_every_prefix_and_defaults_empty(spark):
    df = one_column(spark, ["CostCenter$aCostCenter$b", "CostCenter$", "plain", "CostCenter$ eng-data ", None])
    got = [r[0] for r in df.select(tags.aws_tag_from_key(F.col("v"))).collect()]
    assert got == ["ab", "untagged", "plain", " eng-data ", None]


def test_map_tag_is_exact_and_idempotent(spark):
    values = ["eng-data", "data", "ENG-DATA", " data", "Engineering / Data", "untagged", "", None, "research"]
    df = one_column(spark, values)
    once = df.select(tags.map_tag(F.col("v")).alias("v"))
    twice = once.select(tags.map_tag(F.col("v")).alias("v"))
    got = [r[0] for r in once.collect()]
    assert got == [
        "Engineering / Data", "Engineering / Data", "ENG-DATA", " data", "Engineering / Data",
        "Unallocated", "", None, "research",
    ]
    assert [r[0] for r in twice.collect()] == got


def test_credit_sum_shapes(spark):
    rows = [
        (None,),
        ([],),
        ([("p", Decimal("-0.5"), "PROMOTION")],),
        ([("c", Decimal("-1.25"), "COMMITTED_USAGE_DISCOUNT")],),
        ([("c", Decimal("-1.25"), "COMMITTED_USAGE_DISCOUNT"), ("p", Decimal("-0.5"), "PROMOTION"),
          ("c", Decimal("-2"), "COMMITTED_USAGE_DISCOUNT")],),
        ([("c", None, "COMMITTED_USAGE_DISCOUNT"), ("c", Decimal("-0.75"), "COMMITTED_USAGE_DISCOUNT")],),
        ([("c", None, "COMMITTED_USAGE_DISCOUNT")],),
        ([("c", Decimal("-9"), "committed_usage_discount")],),
    ]
    df = spark.createDataFrame(rows, "credits array<struct<name string, amount decimal(18,6), type string>>")
    got = [r[0] for r in df.select(nested.credit_sum(F.col("credits"))).collect()]
    assert got == [None, None, None, Decimal("-1.25"), Decimal("-3.25"), Decimal("-0.75"), None, None]


def test_first_label_value_takes_first_exact_key(spark):
    rows = [
        (None,), ([],), ([("env", "prod")],), ([("cost-center", "x")],), ([("cost-centre", None)],),
        ([("cost-centre", "untagged"), ("cost-centre", "data")],), ([("env", "prod"), ("cost-centre", "")],),
        ([("Cost-Centre", "x")],),
    ]
    df = spark.createDataFrame(rows, "labels array<struct<key string, value string>>")
    got = [r[0] for r in df.select(nested.first_label_value(F.col("labels"), "cost-centre")).collect()]
    assert got == [None, None, None, None, None, "untagged", "", None]


def test_dates(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 31),)], "d date")
    assert df.select(dates.months_ago(F.col("d"), 13)).first()[0] == dt.date(2024, 2, 29)
    texts = one_column(spark, ["2024-02-28", "2024-12-31"])
    assert [r[0] for r in texts.select(dates.next_day_text(F.col("v"))).collect()] == ["2024-02-29", "2025-01-01"]
    assert len(dates.day_range("2025-01-01", "2026-03-31")) == 455

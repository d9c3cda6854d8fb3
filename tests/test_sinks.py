"""Day replacement and versioned publishing on small tables built here."""

import datetime as dt

import pytest

from ledgerline.plans import sinks
from ledgerline.sources import tables

SCHEMA = "day date, v string"


def read(spark, path):
    return sorted((r["day"], r["v"]) for r in spark.read.schema(SCHEMA).parquet(path).collect())


def test_replace_days_keep_and_clear(spark, work_dir):
    path = f"{work_dir}/t"
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    first = spark.createDataFrame([(d1, "a"), (d2, "b"), (d3, "c")], SCHEMA)
    sinks.replace_days(first, path, "day", (d1, d3))
    # Day 2 is reloaded with a new row; day 3 has no rows in the new batch.
    batch = spark.createDataFrame([(d2, "b2")], SCHEMA)
    out = sinks.replace_days(batch, path, "day", (d2, d3), on_empty="keep")
    assert out == {"written": ["2024-01-02"], "empty": ["2024-01-03"]}
    assert read(spark, path) == [(d1, "a"), (d2, "b2"), (d3, "c")]
    sinks.replace_days(batch, path, "day", (d2, d3), on_empty="clear")
    assert read(spark, path) == [(d1, "a"), (d2, "b2")]
    sinks.replace_days(batch, path, "day", (d2, d3), on_empty="clear")
    assert read(spark, path) == [(d1, "a"), (d2, "b2")]


def test_publish_makes_a_new_version_that_readers_switch_to(spark, work_dir):
    root = f"{work_dir}/published"
    d1 = dt.date(2024, 1, 1)
    assert sinks.current_version(spark, root) is None
    sinks.publish(spark.createDataFrame([(d1, "old")], SCHEMA), root, "day")
    sinks.publish(spark.createDataFrame([(d1, "new")], SCHEMA), root, "day")
    schema = tables._struct(("day", tables.D), ("v", tables.S))
    assert [r["v"] for r in sinks.read_published(spark, root, schema).collect()] == ["new"]
    tested = sinks.write_version(spark.createDataFrame([(d1, "tested")], SCHEMA), root, "day")
    assert [r["v"] for r in sinks.read_published(spark, root, schema).collect()] == ["new"]
    sinks.release(spark, tested)
    assert [r["v"] for r in sinks.read_published(spark, root, schema).collect()] == ["tested"]
    with pytest.raises(RuntimeError):
        sinks.release(spark, f"{root}/version=none")

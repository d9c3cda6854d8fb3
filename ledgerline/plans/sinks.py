"""Table writes: day replacement, full refresh, partition layout, views and appends.

All tables are plain Parquet folders. Only Spark's own write modes replace data:

* ``replace_days`` uses dynamic partition overwrite: Spark writes the new day folders to a staging area and swaps
  each one in at commit, so new rows are written before the old rows of the day are removed, and days the batch
  does not touch stay as they are. The days a write produced are observed during the write itself, so finding the
  empty days costs no extra pass.
* ``merge_days`` is for rows computed from the table they go into. It saves them next to the table as a complete
  pending merge before any day is replaced; ``finish_merges`` completes the merges of a run that was stopped half way,
  when some day folders may be gone. Call it before reading a table in order to merge into it.
* ``publish`` writes every refresh into a new version folder and then releases it with a marker file; readers take the
  newest released version. A reader therefore never sees a partly written table, and a stopped refresh leaves the
  previous version current. ``write_version`` and ``release`` are the two halves, for tables that are tested in
  between; nothing is renamed, so this holds on object stores too.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import as_date, day_range
from ledgerline.sources import tables

log = logging.getLogger(__name__)

VERSION_PREFIX = "version="
RELEASED = "_RELEASED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def stored_days(spark: SparkSession, path: str, date_col: str) -> set[dt.date]:
    """The days that a table has a folder for."""
    prefix = f"{date_col}="
    names = [n.removeprefix(prefix) for n in list_children(spark, path) if n.startswith(prefix)]
    return {as_date(n) for n in names if n[0].isdigit()}


def replace_days(
    df: DataFrame,
    path: str,
    date_col: str,
    days: tuple[str | dt.date, str | dt.date] | list[dt.date],
    on_empty: str = "keep",
) -> dict:
    """Replace the processed days that the batch has rows for; other days stay.

    ``days`` is a (first, last) range or an explicit list of days. ``on_empty`` decides a processed day without
    rows: ``keep`` leaves its earlier rows and warns, ``clear`` overwrites that one day folder with no rows.
    Returns {"written": [...], "empty": [...]} as ISO days.
    """
    if on_empty not in ("keep", "clear"):
        raise ValueError("on_empty must be 'keep' or 'clear'")
    # A merge left over from a stopped run is older than these rows, so it must not come after them.
    finish_merges(df.sparkSession, path)
    return _write_days(df, path, date_col, days, on_empty)


def _write_days(
    df: DataFrame, path: str, date_col: str, days: tuple[str | dt.date, str | dt.date] | list[dt.date], on_empty: str
) -> dict:
    spark = df.sparkSession
    if isinstance(days, tuple):
        first, last = as_date(days[0]), as_date(days[1])
        processed = day_range(first, last)
        rows = df.where((F.col(date_col) >= F.lit(first)) & (F.col(date_col) <= F.lit(last)))
    else:
        processed = sorted({as_date(d) for d in days})
        rows = df.where(F.col(date_col).isin(*processed))
    seen = Observation(f"days_{uuid.uuid4().hex[:8]}")
    rows = rows.observe(seen, F.collect_set(F.col(date_col)).alias("days"))
    # Small days end up in one file each, large ones are split; without this every task writes a file for every day.
    (
        rows.hint("rebalance", date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )
    written = {as_date(d) for d in _observed_days(seen, rows, date_col)}
    empty = [d for d in processed if d not in written]
    if empty and on_empty == "keep":
        log.warning("no rows for %d day(s) of %s; earlier rows kept: %s", len(empty), path, spans(empty))
    if empty and on_empty == "clear":
        schema = T.StructType([f for f in df.schema.fields if f.name != date_col])
        nothing = spark.createDataFrame([], schema)
        for day in empty:
            if path_exists(spark, f"{path}/{date_col}={day.isoformat()}"):
                nothing.write.mode("overwrite").parquet(f"{path}/{date_col}={day.isoformat()}")
    return {"written": sorted(d.isoformat() for d in written), "empty": [d.isoformat() for d in empty]}


def _observed_days(seen: Observation, rows: DataFrame, date_col: str) -> list[dt.date]:
    """The days that a finished write saw; Spark drops the observation if it finds while running that there are no rows."""
    try:
        return seen.get.get("days") or []
    except Py4JJavaError:
        return [r[0] for r in rows.select(date_col).distinct().collect()]


def new_name() -> str:
    """A name that sorts by time and is never used twice."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _pending(path: str) -> str:
    return f"{path.rstrip('/')}_pending"


def save_merge(df: DataFrame, path: str, date_col: str, days: list[dt.date], on_empty: str = "keep") -> str:
    """Save merged rows and what to do with them as a pending merge of the table; returns its name."""
    name = new_name()
    plan = [(day, date_col, on_empty) for day in days]
    spark = df.sparkSession
    spark.createDataFrame(plan, "day date, date_col string, on_empty string").write.parquet(f"{_pending(path)}/{name}/days")
    df.write.parquet(f"{_pending(path)}/{name}/rows")
    return name


def _apply_merge(spark: SparkSession, path: str, name: str) -> dict:
    folder = f"{_pending(path)}/{name}"
    plan = spark.read.parquet(f"{folder}/days").collect()
    result = {"written": [], "empty": []}
    if plan:
        rows = spark.read.parquet(f"{folder}/rows")
        result = _write_days(rows, path, plan[0]["date_col"], [r["day"] for r in plan], plan[0]["on_empty"])
    fs, done = _fs(spark, f"{folder}.done")
    fs.create(done).close()
    return result


def merge_days(df: DataFrame, path: str, date_col: str, days: list[dt.date], on_empty: str = "keep") -> dict:
    """Replace days of a table by rows computed from that table, such that a stop at any time loses nothing."""
    name = save_merge(df, path, date_col, days, on_empty)
    result = _apply_merge(df.sparkSession, path, name)
    fs, folder = _fs(df.sparkSession, f"{_pending(path)}/{name}")
    fs.delete(folder, True)
    return result


def finish_merges(spark: SparkSession, path: str) -> None:
    """Complete saved merges that a stopped run left; one that was not saved completely has changed nothing."""
    names = set(list_children(spark, _pending(path)))
    for name in sorted(n for n in names if not n.endswith(".done") and f"{n}.done" not in names):
        if path_exists(spark, f"{_pending(path)}/{name}/rows/_SUCCESS"):
            _apply_merge(spark, path, name)


def unbroken_runs(days: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each unbroken run of sorted days."""
    runs: list[tuple[dt.date, dt.date]] = []
    for day in days:
        if runs and day - runs[-1][1] == dt.timedelta(days=1):
            runs[-1] = (runs[-1][0], day)
        else:
            runs.append((day, day))
    return runs


def spans(days: list[dt.date]) -> str:
    """Sorted days as text, unbroken runs as first..last."""
    return ", ".join(str(first) if first == last else f"{first}..{last}" for first, last in unbroken_runs(days))


def write_version(
    df: DataFrame,
    root: str,
    partition_by: str | None = None,
    cluster_by: list[str] | None = None,
) -> str:
    """Write a full refresh as a new version of the table at ``root``, not yet released, and return its folder.

    Rows that left the result are gone from the new version. With ``partition_by``, rows are range-partitioned on
    the partition and cluster keys so large days are split across tasks, and sorted within each file by the cluster
    keys for tight min/max statistics.
    """
    stamp = time.time_ns() // 1000
    folder = f"{root.rstrip('/')}/{VERSION_PREFIX}{stamp:020d}-{uuid.uuid4().hex[:8]}"
    writer_df = df
    if partition_by:
        keys = [partition_by, *(cluster_by or [])]
        writer_df = df.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
        writer_df.write.mode("errorifexists").partitionBy(partition_by).parquet(folder)
    else:
        writer_df.write.mode("errorifexists").parquet(folder)
    return folder


def release(spark: SparkSession, folder: str) -> None:
    """Let readers see a finished version; releasing it again changes nothing."""
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        raise RuntimeError(f"{folder} is not a finished version")
    touch(spark, f"{folder}/{RELEASED}")


def publish(df: DataFrame, root: str, partition_by: str | None = None, cluster_by: list[str] | None = None) -> str:
    """Write a full refresh as a new version, release it and return its folder."""
    folder = write_version(df, root, partition_by, cluster_by)
    release(df.sparkSession, folder)
    return folder


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest released version folder of a published table, or None."""
    names = sorted(n for n in list_children(spark, root) if n.startswith(VERSION_PREFIX))
    for name in reversed(names):
        if path_exists(spark, f"{root.rstrip('/')}/{name}/{RELEASED}"):
            return f"{root.rstrip('/')}/{name}"
    return None


def read_published(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    folder = current_version(spark, root)
    if folder is None:
        return spark.createDataFrame([], schema)
    return tables.read_table(spark, folder, schema)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model as a temporary view; the rows are the same as the table's."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def append(df: DataFrame, path: str) -> None:
    """Append rows; one job commit, so a rerun adds a second set of rows rather than a partial one."""
    df.repartition(1).write.mode("append").parquet(path)

"""The whole daily job over a day or a range of days, as one Spark application.

Steps, in order: land AWS responses, land the GCP export, normalise tags in both landing tables, build staging,
run the blocking column tests, publish daily spend, then count landing volumes and append the audit rows.

Every step is idempotent: landing and staging replace whole days, daily spend is published as a new version, and tag
mapping is a fixed point. The cost of a run follows the days it loads, not the history: only days landed since daily spend
was last published are staged, tested and added up again, the others are taken over from the last version. A run that stops part way is restarted with the same parameters; steps
that already finished are skipped by their completion markers, the rest are redone, and the tables end as after one
uninterrupted run. Tag normalisation is applied in the same pass that lands each day, which saves rewriting the
landing days a second time; ``normalize_landing_days`` does the in-place rewrite on its own for existing tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import as_date, day_range
from ledgerline.operators import aws_responses, gcp_export, normalize, quality, spend, staging
from ledgerline.plans import sinks
from ledgerline.session import prepare
from ledgerline.sources import tables

log = logging.getLogger(__name__)

REJECTED_DAYS = T.StructType(
    [
        T.StructField("export_date", T.DateType()),
        T.StructField("reasons", T.StringType()),
        T.StructField("problems", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

STEPS = ["land_aws", "land_gcp", "normalize", "stage", "test", "publish", "audit"]
# Where landed tags get their canonical names: as days land, through the fixed map; or when staging is built, from the
# landed values, through the fixed map or Finance's registry.
MAP_ON_LANDING, MAP_IN_STAGING, MAP_FROM_REGISTRY = "landing", "staging", "registry"
# Marks a run that its column tests ended.
BLOCKED = "blocked"


@dataclass
class Warehouse:
    """Table locations under one root folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def aws_billing(self) -> str:
        return self.path("aws_billing")

    @property
    def gcp_billing(self) -> str:
        return self.path("gcp_billing")

    @property
    def staging(self) -> str:
        return self.path("staging")

    @property
    def daily_spend(self) -> str:
        return self.path("daily_spend")

    @property
    def pipeline_runs(self) -> str:
        return self.path("pipeline_runs")

    @property
    def rejected_days(self) -> str:
        return self.path("aws_rejected_days")


@dataclass
class RunParams:
    first_day: dt.date = dt.date(2025, 1, 1)
    last_day: dt.date = dt.date(2026, 3, 31)
    as_of: dt.date = spend.DEFAULT_AS_OF
    months: int = spend.DEFAULT_MONTHS
    mapping: Mapping[str, str] | None = None
    minimums: dict[str, int] = field(default_factory=lambda: dict(quality.DEFAULT_MINIMUMS))
    pipeline: str = quality.DEFAULT_PIPELINE
    tags: str = MAP_ON_LANDING
    # Only what the clouds had delivered by then; None takes everything.
    delivered_until: dt.datetime | None = None

    def __post_init__(self) -> None:
        self.first_day, self.last_day, self.as_of = (as_date(d) for d in (self.first_day, self.last_day, self.as_of))

    def key(self, source_root: str = "") -> str:
        text = json.dumps(
            [source_root, str(self.first_day), str(self.last_day), str(self.as_of), self.months,
             sorted((self.mapping or {}).items()), sorted(self.minimums.items()), self.pipeline,
             self.tags, str(self.delivered_until)]
        )
        return hashlib.sha1(text.encode()).hexdigest()[:16]


class RunMarkers:
    """Completion markers of one run of one parameter set: a small file per finished step.

    Runs of the same parameters and source are numbered; a call continues the latest run unless it finished or its
    column tests failed (or ``fresh`` is asked for), in which case it starts the next one and reads its input again.
    """

    def __init__(
        self, spark: SparkSession, warehouse: Warehouse, params: RunParams, fresh: bool = False, source_root: str = ""
    ):
        self.spark = spark
        base = warehouse.path(f"_run_state/{params.key(source_root)}")
        runs = sorted(int(n) for n in sinks.list_children(spark, base) if n.isdigit())
        latest = runs[-1] if runs else 0
        ended = any(sinks.path_exists(spark, f"{base}/{latest:06d}/{name}") for name in (STEPS[-1], BLOCKED))
        if not runs or fresh or ended:
            latest += 1
        self.folder = f"{base}/{latest:06d}"

    def done(self, step: str) -> bool:
        return sinks.path_exists(self.spark, f"{self.folder}/{step}")

    def mark(self, step: str, note: str = "") -> None:
        """Record a finished step; a note (a plain name, such as a version folder) is kept beside the marker."""
        names = [f"{step}.{note}", step] if note else [step]
        for name in names:
            sinks.touch(self.spark, f"{self.folder}/{name}")

    def note(self, step: str) -> str:
        prefix = f"{step}."
        found = [n[len(prefix):] for n in sinks.list_children(self.spark, self.folder) if n.startswith(prefix)]
        return found[0] if found else ""


def note_landing(spark: SparkSession, wh: Warehouse, days: tuple[dt.date, dt.date] | list[dt.date]) -> None:
    """Record that days of the landing tables are about to change, so that they are staged again."""
    for first, last in [days] if isinstance(days, tuple) else sinks.unbroken_runs(sorted(days)):
        sinks.touch(spark, wh.path(f"_landings/{sinks.new_name()}.{first}.{last}"))


def changed_days(spark: SparkSession, wh: Warehouse, latest: str = "") -> tuple[list[dt.date], str]:
    """Days landed since daily spend was last published, up to the landing ``latest``, and the last landing among them."""
    published = max(sinks.list_children(spark, wh.path("_published_landings")), default="")
    names = sorted(n for n in sinks.list_children(spark, wh.path("_landings")) if n > published and (not latest or n <= latest))
    days = {day for name in names for day in day_range(*map(as_date, name.split(".")[1:]))}
    return sorted(days), names[-1] if names else published


def append_audit(rows: DataFrame, path: str) -> None:
    """Append audit rows, one per run day; a failed write warns and does not fail the run, a failed count does."""
    rows = rows.sparkSession.createDataFrame(rows.collect(), rows.schema)
    try:
        sinks.append(rows, path)
    except Exception as exc:
        log.warning("could not write audit rows: %s", exc)


def land_aws_days(
    spark: SparkSession, responses: DataFrame, wh: Warehouse, p: RunParams, map_tags: bool | None = None,
    days: list[dt.date] | None = None,
) -> dict:
    """Land saved responses for the run days, or the given ones; a rejected day lands nothing and is recorded with its reasons."""
    day = F.col("export_date")
    map_tags = p.tags == MAP_ON_LANDING if map_tags is None else map_tags
    responses = responses.where(day.isin(days) if days else (day >= F.lit(p.first_day)) & (day <= F.lit(p.last_day)))
    if p.delivered_until:
        responses = responses.where(F.col("fetched_at") <= F.lit(p.delivered_until))
    rows, bad = aws_responses.land_responses(responses)
    if map_tags:
        rows = normalize.apply_tag_map(rows, "cost_center_tag", p.mapping)
    note_landing(spark, wh, days or (p.first_day, p.last_day))
    result = sinks.replace_days(rows, wh.aws_billing, "export_date", days or (p.first_day, p.last_day), on_empty="keep")
    sinks.append(bad.withColumn("recorded_at", F.current_timestamp()), wh.rejected_days)
    for row in tables.read_table(spark, wh.rejected_days, REJECTED_DAYS).where(
        day.isin(days) if days else (day >= F.lit(p.first_day)) & (day <= F.lit(p.last_day))
    ).select("export_date", "reasons").distinct().collect():
        log.warning("AWS day %s rejected: %s", row["export_date"], row["reasons"])
    return result


def land_gcp_days(
    spark: SparkSession, export: DataFrame, wh: Warehouse, p: RunParams, map_tags: bool | None = None,
    days: list[dt.date] | None = None,
) -> dict:
    """Land the export for the run days, or the given ones, by usage day; a day without source rows is cleared."""
    map_tags = p.tags == MAP_ON_LANDING if map_tags is None else map_tags
    if p.delivered_until:
        export = export.where(F.col("export_time") <= F.lit(p.delivered_until))
    first, last = (min(days), max(days)) if days else (p.first_day, p.last_day)
    rows = gcp_export.flatten_export(gcp_export.select_usage_days(export, first, last))
    if map_tags:
        rows = normalize.apply_tag_map(rows, "label_cost_centre", p.mapping)
    note_landing(spark, wh, days or (p.first_day, p.last_day))
    return sinks.replace_days(rows, wh.gcp_billing, "usage_start_date", days or (p.first_day, p.last_day), on_empty="clear")


def normalize_landing_days(
    spark: SparkSession, path: str, date_col: str, tag_col: str, schema, first_day, last_day, mapping=None
) -> dict:
    """Rewrite the tag column of the given days of a landing table in place; other days and columns stay.

    The mapped days are saved before any day is replaced, so a stopped rewrite loses nothing.
    """
    sinks.finish_merges(spark, path)
    day = F.col(date_col)
    current = tables.read_table(spark, path, schema).where(
        (day >= F.lit(as_date(first_day))) & (day <= F.lit(as_date(last_day)))
    )
    mapped = normalize.apply_tag_map(current, tag_col, mapping)
    return sinks.merge_days(mapped, path, date_col, day_range(as_date(first_day), as_date(last_day)), on_empty="keep")


def read_landing(spark: SparkSession, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    aws = tables.read_table(spark, wh.aws_billing, tables.AWS_BILLING) if sinks.path_exists(spark, wh.aws_billing) \
        else tables.empty(spark, tables.AWS_BILLING)
    gcp = tables.read_table(spark, wh.gcp_billing, tables.GCP_BILLING) if sinks.path_exists(spark, wh.gcp_billing) \
        else tables.empty(spark, tables.GCP_BILLING)
    return aws, gcp


def map_from_registry(
    spark: SparkSession, source_root: str, wh: Warehouse, aws: DataFrame, gcp: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Landing rows with Finance's names; registry tags with several names and landed tags without one are reported."""
    registry = tables.read_raw(spark, source_root, "cost_centre_registry")
    report, rejected = normalize.registry_mapping_report(aws, gcp, registry)
    sinks.publish(report.where(~F.col("is_mapped")).drop("is_mapped", "mapped_tag"), wh.path("unmapped_tags"))
    sinks.publish(rejected, wh.path("rejected_registry_tags"))
    for row in rejected.collect():
        log.warning("registry tag %r rejected: conflicting names %s", row["tag"], row["names"])
    return (
        normalize.map_rows_from_registry(aws, "cost_center_tag", registry).drop("is_mapped"),
        normalize.map_rows_from_registry(gcp, "label_cost_centre", registry).drop("is_mapped"),
    )


def read_staging(spark: SparkSession, wh: Warehouse) -> DataFrame:
    if not sinks.path_exists(spark, wh.staging):
        return tables.empty(spark, tables.STG_BILLING_RAW)
    return tables.read_table(spark, wh.staging, tables.STG_BILLING_RAW)


def build_staging(spark: SparkSession, source_root: str, wh: Warehouse, p: RunParams) -> str:
    """Stage the days landed since daily spend was last published; returns the last landing among them.

    The key of the latest-export rule holds the usage day, so each day is staged on its own. When tags are mapped here
    rather than on landing, the names of any day may have changed, and all days are staged.
    """
    days, latest = changed_days(spark, wh)
    aws, gcp = read_landing(spark, wh)
    if p.tags == MAP_FROM_REGISTRY:
        aws, gcp = map_from_registry(spark, source_root, wh, aws, gcp)
    elif p.tags == MAP_IN_STAGING:
        aws = normalize.apply_tag_map(aws, "cost_center_tag", p.mapping)
        gcp = normalize.apply_tag_map(gcp, "label_cost_centre", p.mapping)
    if p.tags != MAP_ON_LANDING or not sinks.path_exists(spark, wh.staging):
        places = ((wh.aws_billing, "export_date"), (wh.gcp_billing, "usage_start_date"), (wh.staging, "date"))
        days = sorted(set().union(*(sinks.stored_days(spark, *place) for place in places)))
    sinks.replace_days(staging.build_staging(aws, gcp), wh.staging, "date", days, on_empty="clear")
    return latest


def tested_spend(spark: SparkSession, wh: Warehouse, p: RunParams, latest: str) -> str:
    """Write daily spend as a new version and test it with staging; returns its folder, or raises if a test fails.

    Days without a landing up to ``latest`` are taken over from the last released version, whose tests they passed.
    """
    stg, day = read_staging(spark, wh), F.col("date")
    previous = sinks.current_version(spark, wh.daily_spend)
    if previous and p.tags == MAP_ON_LANDING:
        changed, _ = changed_days(spark, wh, latest)
        same = sorted(sinks.stored_days(spark, previous, "date") - set(changed))
        kept = tables.read_table(spark, previous, tables.DAILY_SPEND).where(day.isin(same))
        stg = stg.where(~day.isin(same))
        found = spend.daily_spend(stg, p.as_of, p.months).unionByName(spend.rolling_window(kept, p.as_of, p.months))
        stg = stg.where(day.isin(changed))
    else:
        found = spend.daily_spend(stg, p.as_of, p.months)
    folder = sinks.write_version(found, wh.daily_spend, "date", ["cloud_provider", "cost_centre"])
    quality.raise_if_blocked(quality.column_tests(stg, tables.read_table(spark, folder, tables.DAILY_SPEND)).collect())
    return folder


def release_spend(spark: SparkSession, wh: Warehouse, folder: str, latest: str) -> None:
    """Let readers see tested daily spend, and record which landings it holds."""
    sinks.release(spark, folder)
    if latest:
        sinks.touch(spark, wh.path(f"_published_landings/{latest}"))


def daily_billing_run(
    spark: SparkSession,
    source_root: str,
    warehouse_root: str,
    params: RunParams | None = None,
    completed_at: dt.datetime | None = None,
    until: str | None = None,
    fresh: bool = False,
) -> DataFrame | None:
    """Run the daily job; returns the published daily spend, or None when stopped early by ``until``.

    ``until`` names the last step to run (one of STEPS). A later call with the same parameters resumes after the
    last finished step; ``fresh`` ignores earlier markers and redoes every step.
    """
    prepare(spark)
    p = params or RunParams()
    wh = Warehouse(warehouse_root)
    markers = RunMarkers(spark, wh, p, fresh, source_root)
    if until is not None and until not in STEPS:
        raise ValueError(f"until must be one of {STEPS}")

    def step(name: str, fn) -> bool:
        if not markers.done(name):
            note = fn()
            markers.mark(name, note if isinstance(note, str) else "")
        return until == name

    if step("land_aws", lambda: land_aws_days(spark, tables.read_raw(spark, source_root, "aws_cost_responses"), wh, p)):
        return None
    if step("land_gcp", lambda: land_gcp_days(spark, tables.read_raw(spark, source_root, "gcp_billing_export"), wh, p)):
        return None
    # Tags are mapped as days land or when staging is built; the map is a fixed point, so there is nothing left to do.
    if step("normalize", lambda: None):
        return None

    if step("stage", lambda: build_staging(spark, source_root, wh, p)):
        return None

    def run_tests():
        try:
            return tested_spend(spark, wh, p, markers.note("stage")).rsplit("/", 1)[1]
        except quality.QualityGateError:
            markers.mark(BLOCKED)
            raise

    if step("test", run_tests):
        return None

    if step("publish", lambda: release_spend(spark, wh, f"{wh.daily_spend}/{markers.note('test')}", markers.note("stage"))):
        return None

    def audit():
        aws, gcp = read_landing(spark, wh)
        counts = quality.landing_counts_by_day(spark, aws, gcp, p.first_day, p.last_day, p.minimums)
        append_audit(quality.audit_rows(counts, completed_at, p.pipeline), wh.pipeline_runs)

    step("audit", audit)
    return sinks.read_published(spark, wh.daily_spend, tables.DAILY_SPEND)

"""Cost-centre tag expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Finance's canonical cost-centre names, keyed by tag value; the last three keys are legacy aliases.
DEFAULT_TAG_MAP: dict[str, str] = {
    "eng-platform": "Engineering / Platform",
    "eng-data": "Engineering / Data",
    "eng-backend": "Engineering / Backend",
    "finance-ops": "Finance / Operations",
    "marketing-growth": "Marketing / Growth",
    "untagged": "Unallocated",
    "platform": "Engineering / Platform",
    "data": "Engineering / Data",
    "backend": "Engineering / Backend",
}

CANONICAL_NAMES = sorted(set(DEFAULT_TAG_MAP.values()))

# Values that mean "no usable cost centre" (besides NULL).
UNTAGGED_VALUES = ["", "untagged", "Unallocated"]

AWS_TAG_PREFIX = "CostCenter$"
GCP_LABEL_KEY = "cost-centre"


def map_tag(c: Column, mapping: Mapping[str, str] | None = None) -> Column:
    """Exact lookup in the tag map; unknown values and NULL pass through unchanged.

    The map is a literal, so this stays a JVM expression inside whole-stage codegen with no join.
    """
    mapping = DEFAULT_TAG_MAP if mapping is None else mapping
    if not mapping:
        return c
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)


def strip_tag_prefix(c: Column) -> Column:
    """Remove every literal ``CostCenter$``; ``replace`` is literal, so ``$`` is not an anchor."""
    return F.replace(c, F.lit(AWS_TAG_PREFIX), F.lit(""))


def empty_to_untagged(c: Column) -> Column:
    """An empty tag becomes ``untagged``; whitespace is not trimmed."""
    return F.when(c == F.lit(""), F.lit("untagged")).otherwise(c)


def aws_tag_from_key(c: Column) -> Column:
    """The landing tag of an AWS group key such as ``CostCenter$eng-data``."""
    return empty_to_untagged(strip_tag_prefix(c))


def is_untagged(c: Column) -> Column:
    """True for NULL, empty, ``untagged`` and ``Unallocated`` cost centres."""
    return c.isNull() | c.isin(*UNTAGGED_VALUES)


def tag_map_sql(column: str, mapping: Mapping[str, str] | None = None) -> str:
    """The map as a SQL CASE over ``column``, for the reference SQL that tests the Spark plans."""
    mapping = DEFAULT_TAG_MAP if mapping is None else mapping
    whens = " ".join(f"WHEN {column} = {_sql_text(k)} THEN {_sql_text(v)}" for k, v in mapping.items())
    return f"CASE {whens} ELSE {column} END"


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"

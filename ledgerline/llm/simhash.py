"""Near-duplicate documents by SimHash: fingerprints, a hierarchical index in Gray order, and linked components.

Every document gets a 64-bit fingerprint of its word shingles. Two fingerprints that differ in at most three bits agree
in at least one of their four 16-bit bands, so each distinct fingerprint is dealt to four groups by (band, value). Within
a group fingerprints are sorted by Gray rank, which keeps equal leading bit patterns together; those shared patterns
form the upper nodes of an index, and whole pairs of nodes are pruned once the differences added up on the way down pass
the limit. Pairs inside one known component are pruned as well, so a large group of near copies costs no more than its
links need, and each group returns links that span its components rather than all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerline.llm.storage import broadcast_if_small, materialised, read_table, text_batches

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BAND_BITS = 16
_LEVELS = (16, 24, 32, 40, 48, 64)
# Fingerprints held in a task at a time, and pairs of nodes compared at a time.
_INDEX_ROWS = 1 << 20
_PAIRS = 1 << 20
_HASHES = 1 << 16
_BROADCAST_ROWS = 1_000_000


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: bit b is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    begins, ends = begins[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(begins), _HASHES):
        part = zip(begins[at : at + _HASHES].tolist(), ends[at : at + _HASHES].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in part], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(begins), bitorder="little").view(np.uint64)[0])


@F.arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    codes = [fingerprint_of(t) if t else 0 for t in texts.cast(pa.binary()).to_pylist()]
    return pa.array(np.array(codes, np.uint64).view(np.int64))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _united(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of each pair; a label is the smallest position in its component."""
    while True:
        x, y = labels[a], labels[b]
        open_ = x != y
        if not open_.any():
            return labels
        np.minimum.at(labels, np.maximum(x, y)[open_], np.minimum(x, y)[open_])
        while not np.array_equal(up := labels[labels], labels):
            labels = up


def linked(codes: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Components of distinct codes, sorted by Gray rank, that share a band in their top bits and differ in few bits.

    Returns for each position the smallest position of its component.
    """
    n = len(codes)
    prefixes = [codes >> np.uint64(64 - bits) for bits in _LEVELS]
    begins = [np.flatnonzero(np.concatenate(([True], p[1:] != p[:-1]))) for p in prefixes]
    patterns = [p[b] for p, b in zip(prefixes, begins)]
    children = [np.searchsorted(lower, np.append(upper, n)) for upper, lower in zip(begins, begins[1:])]
    labels = np.arange(n)
    for limit in range(1, max_bits + 1):
        low = [np.minimum.reduceat(labels, b) for b in begins]
        high = [np.maximum.reduceat(labels, b) for b in begins]
        roots = np.flatnonzero(np.diff(np.append(begins[0], n)) > 1)
        stack = [(0, roots, roots, np.zeros(len(roots), np.int64))]
        while stack:
            level, a, b, apart = stack.pop()
            if level == len(_LEVELS) - 1:
                labels = _united(labels, a, b)
                continue
            first, count = children[level][:-1], np.diff(children[level])
            made = count[a] * count[b]
            if made.sum() > _PAIRS and len(a) > 1:
                half = len(a) // 2
                stack += [(level, a[half:], b[half:], apart[half:]), (level, a[:half], b[:half], apart[:half])]
                continue
            pair = np.repeat(np.arange(len(a)), made)
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(made) - made, made)
            x, y = first[a[pair]] + nth // count[b[pair]], first[b[pair]] + nth % count[b[pair]]
            differ = apart[pair] + np.bitwise_count((patterns[level + 1][x] ^ patterns[level + 1][y]) & np.uint64((1 << (_LEVELS[level + 1] - _LEVELS[level])) - 1))
            one = (low[level + 1][x] == high[level + 1][x]) & (low[level + 1][y] == high[level + 1][y]) & (low[level + 1][x] == low[level + 1][y])
            keep = (differ <= limit) & (x <= y) & ~one
            stack.append((level + 1, x[keep], y[keep], differ[keep]))
    return labels


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that span the components of each group; rows arrive sorted by band and code, groups stay whole."""

    def of(held: np.ndarray) -> Iterator[pa.RecordBatch]:
        for band in np.unique(held[0]):
            codes, ids = held[1][held[0] == band].view(np.uint64), held[2][held[0] == band]
            order = np.argsort(gray_rank(codes))
            labels = linked(codes[order])
            child = np.flatnonzero(labels != np.arange(len(labels)))
            if len(child):
                ids = ids[order]
                yield pa.RecordBatch.from_arrays([pa.array(ids[child]), pa.array(ids[labels[child]])], names=["a", "b"])

    held = np.zeros((3, 0), np.int64)
    for batch in batches:
        held = np.concatenate((held, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])), axis=1)
        if held.shape[1] >= _INDEX_ROWS:
            group = (held[0] << BAND_BITS) | (held[1] >> (64 - BAND_BITS) & ((1 << BAND_BITS) - 1))
            whole = int(np.searchsorted(group != group[-1], False)) if group[0] == group[-1] else int(np.flatnonzero(group != group[-1])[-1]) + 1
            if whole:
                yield from of(held[:, :whole])
                held = held[:, whole:]
    if held.shape[1]:
        yield from of(held)


def band_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``MAX_BITS`` bits apart."""
    code = F.col("fingerprint")
    turned = [
        F.struct(
            F.lit(band).cast("long").alias("band"),
            (F.shiftleft(code, band * BAND_BITS).bitwiseOR(F.shiftrightunsigned(code, 64 - band * BAND_BITS)) if band else code).alias("code"),
        )
        for band in range(64 // BAND_BITS)
    ]
    dealt = fingerprints.select(F.inline(F.array(*turned)), code.alias("id"))
    group = F.shiftrightunsigned("code", 64 - BAND_BITS)
    return dealt.repartition("band", group).sortWithinPartitions("band", group).mapInArrow(_links, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): rows (node, component), the component being its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours move to its smallest neighbour, then its
    smaller ones do. Both are joins against a pre-aggregated minimum, so a node with very many links is no bottleneck,
    and the number of rounds grows with the logarithm of the longest chain. Each round is written to shared storage.
    """

    def towards_least(pairs: DataFrame, least: DataFrame) -> DataFrame:
        return pairs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))

    links = materialised(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = towards_least(both.where("b > a"), least).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = towards_least(large, least).unionByName(least.select("a", F.col("least").alias("b")))
        links = materialised(small.where("a <> b").distinct(), "links")


def _grouped(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint, component_id and ``root``, a fingerprint that names the component, of every document."""
    text_batches(docs.sparkSession)
    marked = materialised(docs.select("doc_id", fingerprint("text").alias("fingerprint")), "fingerprints")
    distinct = materialised(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct")
    found = components(band_links(distinct.where("doc_id IS NOT NULL")))
    found = found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
    members = found.join(distinct, F.col("node") == F.col("fingerprint"))
    least = materialised(members.groupBy("component").agg(F.min("doc_id").alias("component_id")), "components")
    linked_ids = found.join(broadcast_if_small(least, _BROADCAST_ROWS), "component")
    component = distinct.join(linked_ids, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("component", "fingerprint").alias("root")
    )
    return marked.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id", "root")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (signed 64-bit) and component_id of every document.

    ``component_id`` is the smallest doc_id reachable over fingerprints at most ``MAX_BITS`` bits apart, the document's
    own included. Texts that are NULL, empty or blank have fingerprint zero and link like any other. Rows without a
    doc_id take part in no link; they carry the component of equal fingerprints, or NULL. Different texts under one
    doc_id are not linked by it.
    """
    return _grouped(docs).drop("root")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document with the smallest doc_id of each component, all columns kept.

    Rows that repeat a doc_id and its text are one document, of which one row stays; different texts under one doc_id are
    judged one by one. Rows without a doc_id all stay.
    """
    found = materialised(_grouped(docs).where("doc_id IS NOT NULL"), "grouped")
    several = found.groupBy("doc_id").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a <> b").select("doc_id")
    several = broadcast_if_small(materialised(several, "several"), _BROADCAST_ROWS)
    dropped = found.where("doc_id <> component_id").select("doc_id").join(several, "doc_id", "left_anti")
    named = docs.where("doc_id IS NOT NULL")
    kept = named.join(several, "doc_id", "left_anti").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    first = found.where("doc_id = component_id").join(several, "doc_id", "left_semi").groupBy("doc_id", "root").agg(F.min("fingerprint").alias("_fingerprint"))
    apart = named.join(several, "doc_id", "left_semi").withColumn("_fingerprint", fingerprint("text"))
    apart = apart.join(first.select("doc_id", "_fingerprint"), ["doc_id", "_fingerprint"], "left_semi").dropDuplicates(["doc_id", "_fingerprint"])
    return kept.select(docs.columns).unionByName(apart.select(docs.columns)).unionByName(docs.where("doc_id IS NULL"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

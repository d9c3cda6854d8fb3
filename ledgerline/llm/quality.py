"""Quality classifier by importance resampling: keep the documents that a model of good text explains better.

Two generative models over hashed word n-grams are counted, one from documents labelled good and one from the whole raw
corpus. A document's importance weight is the ratio of its likelihoods under the two. The sample is drawn without
replacement by Gumbel top-k: every document's log weight gets Gumbel noise that depends only on its id, and the highest
keys stay. The sample is as large as the number of good documents that the weights and the labels lead to expect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerline.llm.storage import materialised, read_table, text_batches
from ledgerline.llm.tokens import WORDS_AND_MARKS, mixed, token_hashes

BUCKETS = 1 << 12
# Labelled good documents that the target model is counted from, about this many, chosen by a hash of their ids.
TARGET_DOCUMENTS = 20_000
# Every text is weighed as if so many n-grams that speak for neither model came with it: a short text says little, and
# small drifts don't add up to certainty over a long one.
EVIDENCE = 100
_SMOOTHING = 1.0
# A word right after itself is the same event whatever the word, so that repetition shows.
_REPEATED = np.uint64(1)
# Values collected at most when the last place of the sample is settled.
_SETTLED = 10_000


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, marks and pairs of them, two to a token, and where each row's begin.

    The last token of a row has no pair; its second bucket is ``BUCKETS``, which belongs to neither model.
    """
    hashes, bounds = token_hashes(texts, WORDS_AND_MARKS, fold_case=False)
    buckets = np.full((len(hashes), 2), BUCKETS, np.int64)
    if len(hashes):
        after = np.append(hashes[1:], np.uint64(0))
        pairs = np.where(hashes == after, _REPEATED, mixed(hashes * np.uint64(3) + after))
        buckets[:, 0], buckets[:, 1] = hashes % np.uint64(BUCKETS), pairs % np.uint64(BUCKETS)
        buckets[bounds[1:][bounds[1:] > bounds[:-1]] - 1, 1] = BUCKETS
    return buckets.ravel(), bounds * 2


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each bucket over a task's texts: in all of them and in the target's."""
    raw, target = np.zeros((2, BUCKETS + 1), np.int64)
    for batch in batches:
        buckets, bounds = ngram_buckets(batch.column(0))
        raw += np.bincount(buckets, minlength=BUCKETS + 1)
        good = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), np.diff(bounds))
        target += np.bincount(buckets[good], minlength=BUCKETS + 1)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw[:-1]), pa.array(target[:-1])], names=["bucket", "raw", "target"])


def log_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log of target over raw probability of every bucket, counted over all documents.

    Without a document labelled good the models are equal.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * F.lit(2.0**-53)
    sample = good.where(draw < TARGET_DOCUMENTS / max(good.count(), 1)).withColumn("good", F.lit(True))
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))
    counts = marked.mapInArrow(_counts, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    table = np.zeros((2, BUCKETS))
    for row in counts.collect():
        table[:, row["bucket"]] = row["target"], row["raw"]
    if not table[0].sum():
        return np.zeros(BUCKETS + 1)
    # The target's counts are smoothed towards the raw model, so an event that neither knows speaks for neither.
    raw = (table[1] + _SMOOTHING) / (table[1] + _SMOOTHING).sum()
    target = (table[0] + _SMOOTHING * BUCKETS * raw) / (table[0].sum() + _SMOOTHING * BUCKETS)
    return np.append(np.log(target) - np.log(raw), 0.0)


def log_weight(ratios: np.ndarray):
    """Column function: the log importance weight of a text; a text without any word or mark has none (NULL)."""

    @F.arrow_udf(DoubleType())
    def weigh(texts: pa.Array) -> pa.Array:
        buckets, bounds = ngram_buckets(texts)
        total = np.concatenate(([0.0], np.cumsum(ratios[buckets])))
        count = np.diff(bounds)
        weights = (total[bounds[1:]] - total[bounds[:-1]]) * EVIDENCE / (count + EVIDENCE)
        return pa.array(np.round(weights, 6), mask=count == 0)

    return weigh


def kth_highest(values: DataFrame, k: int) -> float:
    """The k-th highest of a column ``key``, exactly, by counting in ever finer bins instead of sorting all values."""
    low, high = values.agg(F.min("key"), F.max("key")).first()
    while True:
        within = values.where(F.col("key").between(low, high))
        width = (high - low) / 1024
        if width <= 0 or within.count() <= _SETTLED:
            return sorted((r["key"] for r in within.select("key").limit(_SETTLED).collect()), reverse=True)[min(k, _SETTLED) - 1]
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(1023))
        bins = within.groupBy(place.alias("place")).agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for row in bins.orderBy(F.desc("place")).collect():
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]


def expected_good(weights: DataFrame, labels: DataFrame) -> int:
    """How many documents are good, judging by the labelled ones of about the same weight.

    Where no labelled document has such a weight, those that the target model explains better count as good.
    """
    bins = F.floor(F.col("log_weight") * 2).alias("bin")
    judged = weights.join(labels.where("quality IS NOT NULL").select("doc_id", "quality").distinct(), "doc_id").groupBy(bins)
    share = judged.agg(F.avg(F.col("quality").cast("double")).alias("good"))
    sizes = weights.groupBy(bins).count().join(share, "bin", "left")
    good = F.coalesce("good", (F.col("bin") >= 0).cast("double"))
    return round(sizes.agg(F.sum(F.col("count") * good)).first()[0] or 0)


def resampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that importance resampling keeps, with ``log_weight`` and the sampling key ``sampling_key`` added.

    ``labels`` gives some doc_ids a quality of 0 or 1. Texts that are NULL or hold no word or mark have no weight and are
    never kept; rows that repeat a document share its fate. Columns with the names of the added ones are replaced.
    """
    text_batches(docs.sparkSession)
    gumbel = -F.log(-F.log((F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), "doc_id"), 11) + F.lit(0.5)) * F.lit(2.0**-53)))
    weighed = docs.withColumn("log_weight", log_weight(log_ratios(docs, labels))("text")).withColumn("sampling_key", F.col("log_weight") + gumbel)
    weights = materialised(weighed.select("doc_id", "log_weight", F.col("sampling_key").alias("key")).where("key IS NOT NULL"), "weights")
    size = expected_good(weights, labels)
    return weighed.where(F.col("sampling_key") >= kth_highest(weights, size)) if size else weighed.where(F.lit(False))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents worth training on, with their log importance weight and sampling key."""
    kept = resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return kept.select("doc_id", "log_weight", "sampling_key")

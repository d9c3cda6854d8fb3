"""Token ids in training order, written as fixed-stride binary shards.

Texts are tokenised and packed end to end into sequences of equal length. A keyed Feistel permutation gives every sequence
its global slot: it is a bijection on the sequence numbers, so nothing is sorted or drawn, any slot can be recomputed
from the key alone, and values that fall outside are walked along their cycle until they land inside. Each range of
slots is one shard. A record is the ids as little-endian 16-bit numbers and a newline byte, all records are equally long,
and a reader resumes at slot n by seeking to its record. Shards are written by Spark's own writer, so they can lie on any
file system it knows, and a lost executor leaves no half-written shard.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerline.llm.storage import broadcast_if_small, read_table, text_batches
from ledgerline.session import new_work_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Ends every text and fills up the last sequence of a task.
END_OF_TEXT = 50256
SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 16384
STRIDE = 2 * SEQUENCE_TOKENS + 1
KEY = 20240229
_ROUNDS = 6
_BROADCAST_ROWS = 200_000


@functools.lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def permuted(index: np.ndarray, count: int, key: int = KEY) -> np.ndarray:
    """The slot of each sequence number below ``count``: a keyed bijection on 0..count-1."""
    half = np.uint64(max(1, -(-max(count - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(index, np.uint64).copy()
    inside = np.zeros(len(out), bool)
    while not inside.all():
        left, right = out[~inside] >> half, out[~inside] & mask
        for turn in range(_ROUNDS):
            mixed = (right + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1342543DE82EF95) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(64) - half)
        out[~inside] = left << half | right
        inside = out < count
    return out.astype(np.int64)


def packed_sequences(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Sequences (task, nth, doc_ids, tokens) of all texts; a sequence lists the documents that have tokens in it."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, nth = _encoding(ranks), TaskContext.get().partitionId(), 0
        tokens, ids, ends = np.zeros(0, np.uint16), [], np.zeros(0, np.int64)

        def cut(sequences: int) -> pa.RecordBatch:
            begins = np.arange(sequences) * SEQUENCE_TOKENS
            first, last = np.searchsorted(ends, begins, side="right"), np.searchsorted(ends, begins + SEQUENCE_TOKENS, side="left") + 1
            data = tokens[: sequences * SEQUENCE_TOKENS].astype("<u2").tobytes()
            rows = [data[n : n + 2 * SEQUENCE_TOKENS] for n in range(0, len(data), 2 * SEQUENCE_TOKENS)]
            held = [ids[a:b] for a, b in zip(first, last)]
            columns = [pa.array(np.full(sequences, task)), pa.array(np.arange(nth, nth + sequences)), pa.array(held, pa.list_(pa.int64())), pa.array(rows, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["task", "nth", "doc_ids", "tokens"])

        for batch in batches:
            parts, lengths = [tokens], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if text:
                    part = encoding.encode_to_numpy(text, disallowed_special=())
                    parts += [part.astype(np.uint16), np.array([END_OF_TEXT], np.uint16)]
                    lengths.append(len(part) + 1)
                    ids.append(doc_id)
            ends = np.concatenate((ends, len(tokens) + np.cumsum(np.array(lengths, np.int64))))
            tokens = np.concatenate(parts)
            if whole := len(tokens) // SEQUENCE_TOKENS:
                yield cut(whole)
                nth += whole
                done = int(np.searchsorted(ends, whole * SEQUENCE_TOKENS, side="right"))
                tokens, ids, ends = tokens[whole * SEQUENCE_TOKENS :], ids[done:], ends[done:] - whole * SEQUENCE_TOKENS
        if len(tokens):
            tokens = np.append(tokens, np.full(SEQUENCE_TOKENS - len(tokens), END_OF_TEXT, np.uint16))
            yield cut(1)

    return docs.select("doc_id", "text").mapInArrow(pack, "task long, nth long, doc_ids array<long>, tokens binary")


def write_token_shards(docs: DataFrame, vocabulary: str, folder: str, key: int = KEY) -> DataFrame:
    """Tokenise all texts and write them in training order below ``folder``, one folder ``shard=n`` with one file each.

    ``vocabulary`` is the path of a tiktoken rank file, read once by the driver. Returns the index of the result, a row per
    sequence: slot, shard, offset (in bytes, within the shard's file) and doc_ids. NULL and empty texts have no tokens;
    rows that repeat a document are written as often as they come; an empty table gives no shards.
    """
    spark = docs.sparkSession
    text_batches(spark)
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    kept = f"{folder}/sequences"
    # Compressed hard and in large pages: this copy lies beside the shards until they are written.
    packed = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9", "parquet.page.size": str(8 << 20)}
    packed_sequences(docs, ranks).write.options(**packed).parquet(kept)
    sequences = spark.read.schema("task long, nth long, doc_ids array<long>, tokens binary").parquet(kept)
    counts = sequences.groupBy("task").agg(F.count(F.lit(1)).alias("count"))
    count = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    before = F.sum("count").over(Window.orderBy("task")) - F.col("count")
    numbered = sequences.join(broadcast_if_small(counts.select("task", before.alias("before")), _BROADCAST_ROWS), "task")

    @F.arrow_udf(LongType())
    def slot(index: pa.Array) -> pa.Array:
        return pa.array(permuted(index.to_numpy(), count, key))

    placed = numbered.withColumn("slot", slot(F.col("before") + F.col("nth"))).withColumn("shard", F.floor(F.col("slot") / SHARD_SEQUENCES).cast("int"))
    shards = max(1, -(-count // SHARD_SEQUENCES))
    ordered = placed.select("shard", "slot", "tokens").repartitionById(shards, "shard").sortWithinPartitions("shard", "slot")
    ordered.select("shard", F.col("tokens").cast("string").alias("value")).write.partitionBy("shard").text(f"{folder}/shards")
    return placed.select("slot", "shard", (F.col("slot") % SHARD_SEQUENCES * STRIDE).alias("offset"), "doc_ids")


def read_records(shard: bytes) -> np.ndarray:
    """The token ids (record, position) of a shard's file or of any run of whole records of it."""
    return np.frombuffer(shard, np.dtype([("ids", "<u2", SEQUENCE_TOKENS), ("end", "u1")]))["ids"]


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token shards in the session's shared folder, with the index of their sequences.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return write_token_shards(read_table(spark, folder, "documents"), vocabulary, new_work_dir(spark, "tokens"))

"""Compression of vectors to short codes, with one small codebook for each part of the vectors.

Vectors become integers, are dealt into chunks and written once. In a chunk, the slices of each part lie in the order of a
Hilbert curve, so that neighbours are alike, and are cut into flat blocks that keep the smallest and largest value of each
component and the sum of their slices. Each round compares a block's box with the codebook: an entry that is farther from
all of the box than another entry is from any of it can't be nearest. If one entry is left, the whole block is its own
and adds its sum without a look at the slices; otherwise exact integer distances decide among the few that are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import materialised, read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Integer components are held to this range, so that no error of a vector passes 64 bits.
LARGEST = 1 << 24
# Integers in a chunk at most, and slices in a block.
CHUNK_VALUES = 1 << 18
BLOCK = 64
# Labels whose rows are joined by broadcast: those that hold at least this share of all rows, so 1,000 at most.
HEAVY_SHARE = 1000

CHUNKS = "vec_ids array<long>, labels array<string>, orders array<int>, slices array<int>, low array<int>, high array<int>, sums array<long>"


def hilbert_rank(points: np.ndarray) -> np.ndarray:
    """Place of each point (a row of integers) on a Hilbert curve through the box that holds them all.

    The curve is as fine as 63 bits allow; beyond 63 components the first 63 decide.
    """
    points = points[:, :63].astype(np.int64)
    count, width = points.shape
    if not count or not width:
        return np.zeros(count, np.int64)
    bits = min(63 // width, 16)
    low = points.min(axis=0)
    step = max(1, -(-int((points.max(axis=0) - low).max() + 1) // (1 << bits)))
    x = ((points - low) // step).T.copy()
    # From the highest bit down, undo the turns and reflections that the curve makes in each half.
    for level in range(bits - 1, 0, -1):
        mask = (1 << level) - 1
        for axis in range(width):
            turned = (x[axis] >> level) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & mask)
            x[0] ^= np.where(turned, mask, swap)
            x[axis] ^= swap
    for axis in range(1, width):
        x[axis] ^= x[axis - 1]
    flip = np.zeros(count, np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    rank = np.zeros(count, np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(width):
            rank = rank << 1 | (x[axis] >> level) & 1
    return rank


def box_distances(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distance of each entry from the nearest and from the farthest point of each box, as (box, entry)."""
    below, above = low[:, None, :] - book, book - high[:, None, :]
    near = np.maximum(np.maximum(below, above), 0)
    far = np.maximum(-below, -above)
    return (near * near).sum(axis=2), (far * far).sum(axis=2)


def nearest_entries(slices: np.ndarray, low: np.ndarray, high: np.ndarray, book: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
    """For each block (its number, the entries that may be nearest, the nearest one of each slice).

    If only one entry is left, the slices aren't looked at and the last value is None. Ties go to the first entry.
    """
    near, far = box_distances(low, high, book)
    left = near <= far.min(axis=1)[:, None]
    for block, (row, count) in enumerate(zip(left, left.sum(axis=1))):
        entries = np.flatnonzero(row)
        if count == 1:
            yield block, entries, None
        else:
            apart = slices[block * BLOCK : (block + 1) * BLOCK, None, :] - book[entries]
            yield block, entries, entries[np.einsum("ijk,ijk->ij", apart, apart).argmin(axis=1)]


class Chunk:
    """One chunk of vectors as written: for each part the order of the slices, the slices, and the blocks' boxes and sums."""

    def __init__(self, row: dict[str, pa.ListScalar]):
        self.vec_ids = row["vec_ids"].values
        self.labels = row["labels"].values
        count = len(self.vec_ids)
        blocks = -(-count // BLOCK)
        self.orders = row["orders"].values.to_numpy().reshape(PARTS, count)
        self.slices = row["slices"].values.to_numpy().reshape(PARTS, count, -1).astype(np.int64)
        self.low, self.high, self.sums = (row[name].values.to_numpy().reshape(PARTS, blocks, -1).astype(np.int64) for name in ("low", "high", "sums"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for n in range(len(batch)):
            yield Chunk({name: batch.column(name)[n] for name in batch.schema.names})


def _pack(width: int):
    """Sort the slices of each chunk's parts and describe their blocks."""
    rows = max(BLOCK, CHUNK_VALUES // width)
    types = {"vec_ids": pa.int64(), "labels": pa.string(), "orders": pa.int32(), "slices": pa.int32(), "low": pa.int32(), "high": pa.int32(), "sums": pa.int64()}

    def packed(ids: pa.Array, labels: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
        parts = vectors.reshape(len(vectors), PARTS, -1).transpose(1, 0, 2)
        begins = np.arange(0, len(vectors), BLOCK)
        orders = [np.argsort(hilbert_rank(part), kind="stable") for part in parts]
        slices = [part[order] for part, order in zip(parts, orders)]
        columns = {
            "vec_ids": ids, "labels": labels, "orders": orders, "slices": slices,
            **{name: [fn.reduceat(part, begins, axis=0) for part in slices] for name, fn in (("low", np.minimum), ("high", np.maximum), ("sums", np.add))},
        }
        lists = []
        for name, kind in types.items():
            values = columns[name]
            flat = values.cast(kind) if isinstance(values, pa.Array) else pa.array(np.concatenate([v.ravel() for v in values]).astype(kind.to_pandas_dtype()))
            lists.append(pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat))
        return pa.RecordBatch.from_arrays(lists, names=list(types))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def emit() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            for part in table.to_batches(max_chunksize=rows):
                vectors = part.column("vector")
                lengths = vectors.value_lengths().to_numpy()
                matrix = np.zeros((len(part), width), np.int64)
                matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
                yield packed(part.column("vec_id"), part.column("label"), matrix)

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= rows:
                yield from emit()
                held = []
        if sum(map(len, held)):
            yield from emit()

    return pack


def _totals(books: list[np.ndarray]):
    """Each task's sums and counts of the slices nearest to each entry."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = [np.zeros_like(book) for book in books], [np.zeros(len(book), np.int64) for book in books]
        for chunk in _chunks(batches):
            size = np.minimum(BLOCK, len(chunk.vec_ids) - np.arange(0, len(chunk.vec_ids), BLOCK))
            for part, book in enumerate(books):
                for block, entries, nearest in nearest_entries(chunk.slices[part], chunk.low[part], chunk.high[part], book):
                    if nearest is None:
                        sums[part][entries[0]] += chunk.sums[part, block]
                        counts[part][entries[0]] += size[block]
                    else:
                        np.add.at(sums[part], nearest, chunk.slices[part][block * BLOCK : (block + 1) * BLOCK])
                        counts[part] += np.bincount(nearest, minlength=len(book))
        used = [(part, entry) for part, count in enumerate(counts) for entry in np.flatnonzero(count)]
        columns = [[p for p, _ in used], [int(e) for _, e in used], [int(counts[p][e]) for p, e in used], [sums[p][e].tolist() for p, e in used]]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", "entry", "count", "sums"])

    return total


def _codes(books: list[np.ndarray]):
    """The final entry of each slice, as (vec_id, label, code, error) per vector."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            codes = np.zeros((len(chunk.vec_ids), PARTS), np.uint8)
            errors = np.zeros(len(chunk.vec_ids), np.int64)
            for part, book in enumerate(books):
                found = np.zeros(len(chunk.vec_ids), np.int64)
                for block, entries, nearest in nearest_entries(chunk.slices[part], chunk.low[part], chunk.high[part], book):
                    found[block * BLOCK : (block + 1) * BLOCK] = entries[0] if nearest is None else nearest
                apart = chunk.slices[part] - book[found]
                codes[chunk.orders[part], part] = found
                errors[chunk.orders[part]] += (apart * apart).sum(axis=1)
            texts = pa.array([row.tobytes().hex() for row in codes], pa.string())
            yield pa.RecordBatch.from_arrays([chunk.vec_ids, chunk.labels, texts, pa.array(errors)], names=["vec_id", "label", "code", "error"])

    return code


def quantised(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, vector) with components floor(256 x); NULL vectors and those with a NULL or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int"))
    return embeddings.where(F.coalesce(finite, F.lit(False))).select("vec_id", F.col("label").cast("string"), held.alias("vector"))


def compressed(vectors: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes (vec_id, label, code, error) of integer vectors (vec_id, label, vector), and the codebook of each part.

    The 64 vectors of smallest id are the first codebook (equal ids by vector, NULL last; fewer if there are fewer), so it
    and all that reaches the driver is as large as 64 vectors. Two rounds move each entry to the mean of its slices,
    rounded down; an entry that no slice is nearest to stays. Vectors go on with zeros up to the longest one, rounded up to
    a multiple of 16. Repeated rows each get their code. An empty table gives no codes and empty codebooks.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // PARTS)) * PARTS
    chunks = materialised(vectors.mapInArrow(_pack(width), CHUNKS), "vector_chunks")
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).collect()
    start = np.array([row["vector"] + [0] * (width - len(row["vector"])) for row in first], np.int64).reshape(len(first), PARTS, width // PARTS)
    books = [start[:, part].copy() for part in range(PARTS)]
    for _ in range(ROUNDS if first else 0):
        totals = chunks.mapInArrow(_totals(books), "part int, entry int, count long, sums array<long>")
        each = totals.select("part", "entry", "count", F.posexplode("sums").alias("place", "value"))
        sums = each.groupBy("part", "entry", "place").agg(F.sum("value").alias("sum"), F.sum("count").alias("count"))
        for part, entry, place, total, count in sums.collect():
            books[part][entry, place] = total // count
    return chunks.mapInArrow(_codes(books), "vec_id long, label string, code string, error long"), books


def with_label_totals(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the summed error of all rows with the same label; NULL is a label, and a sum beyond 64 bits is NULL.

    Labels that hold a thousandth of all rows or more, of which there are 1,000 at most, meet their total by broadcast, so
    no task gets all rows of one.
    """
    totals = codes.groupBy(F.col("label").alias("key")).agg(F.try_sum("error").alias("label_error"), F.count(F.lit(1)).alias("rows"))
    totals = materialised(totals, "label_totals")
    least = (totals.agg(F.sum("rows")).first()[0] or 0) / HEAVY_SHARE
    heavy, light = totals.where(F.col("rows") >= least), totals.where(F.col("rows") < least).drop("rows")
    same = F.col("label").eqNullSafe(F.col("key"))
    met = codes.join(F.broadcast(heavy), same, "left").drop("key")
    rare = met.where(F.col("rows").isNull()).drop("label_error").join(light, same).drop("key")
    return met.where(F.col("rows").isNotNull()).drop("rows").unionByName(rare.drop("rows"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code of 16 bytes as hex digits, its error, its label's error and a digest of the codebooks."""
    codes, books = compressed(quantised(read_table(spark, folder, "embeddings")))
    numbers = ",".join(str(n) for book in books for n in book.ravel())
    digest = hashlib.sha256(numbers.encode()).hexdigest()
    return with_label_totals(materialised(codes, "vector_codes")).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

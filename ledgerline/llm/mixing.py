"""Mixing sources to target weights with exact quotas for every output shard.

Each source is cut into blocks of documents by a hash of their ids. A source's target decides how often each of its
blocks is drawn; the draws of all sources are then split over the output shards by a multivariate hypergeometric
splitting tree: a node's draws are dealt to its two halves by sampling without replacement, down to single shards, so
every shard holds its exact share and the sources are mixed as if all draws had been shuffled together. Shards take
disjoint runs of a source's permuted draws, and documents are shuffled within their shard.

Only the tables of sources and blocks pass through windows and arrays: a source has at most ``BLOCKS`` blocks however
many documents it holds. Everything here is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import broadcast_if_small, materialised, read_table

BLOCKS = 1024
SHARDS = 64
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 20240229
# Rows of a plan (about 100 bytes each) up to which it is broadcast.
_BROADCAST_ROWS = 200_000


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _uniform(*keys: Column) -> Column:
    """A reproducible number in [0, 1) for the given keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *keys), 11) * F.lit(2.0**-53)


def _block() -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(BLOCKS)).cast("int")


def source_targets(sources: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Add source_no, and the target words of each source (source, source_size).

    Sources in code-point order (NULL last) take the given weights in turn and share the words of all sources by weight,
    but none gets more than ``max_repeats`` times its own words; what that leaves over is shared by weight among the
    others. This is the level at which the capped shares add up to the whole, found in one pass in order of capacity.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    numbered = sources.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    cap = F.col("source_size") * float(max_repeats)
    by_capacity = Window.orderBy(cap / F.col("weight"), "source_no")
    capped_before = F.coalesce(F.sum(cap).over(by_capacity.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_capacity.rowsBetween(0, Window.unboundedFollowing))
    whole = F.sum("source_size").over(Window.partitionBy())
    levels = numbered.withColumn("level", (whole - capped_before) / weight_left)
    level = F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_no", "source_size", F.least(cap, level * F.col("weight")).alias("target"))


def _drawn_blocks(blocks: DataFrame) -> DataFrame:
    """How often each block is drawn: rows (source_no, block, copies).

    Every block is drawn the whole number of times that the target allows; the rest of the target goes to blocks from the
    largest to the smallest, each taken if that brings the running total nearer, so the error ends below the smallest.
    """
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("block_size")).alias("minus"), _uniform(F.col("block")).alias("by"), "block")))
    per_source = blocks.groupBy("source_no").agg(F.first(share).alias("share"), ordered.alias("blocks"))

    def step(state: Column, block: Column) -> Column:
        size = -block["minus"]
        owed = state["owed"] + size * (F.col("share") - F.floor("share"))
        more = (size > 0) & (owed * 2 >= size)
        copies = F.floor("share").cast("int") + more.cast("int")
        drawn = F.struct(block["block"].alias("block"), copies.alias("copies"))
        return F.struct(F.when(more, owed - size).otherwise(owed).alias("owed"), F.concat(state["drawn"], F.array(drawn)).alias("drawn"))

    start = F.struct(F.lit(0.0).alias("owed"), F.expr("cast(array() as array<struct<block:int,copies:int>>)").alias("drawn"))
    return per_source.select("source_no", F.inline(F.aggregate("blocks", start, step, lambda s: s["drawn"])))


def shard_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Split the draws of each source (source_no, draws) over shards: rows (shard, source_no, quota).

    The splitting tree: a node holds its range of shards and its draws by source. The left half of its shards gets a
    multivariate hypergeometric sample of the draws, taken by going through them once and choosing each with the chance
    that places left bear to draws left; the right half gets the others.
    """
    root = F.sort_array(F.collect_list(F.struct("source_no", F.col("draws").cast("long").alias("draws"))))
    nodes = quotas.groupBy().agg(root.alias("quotas")).select(F.lit(0).alias("first"), F.lit(shards).alias("count"), "quotas")

    def chosen(places: Column, left: Column, quota: Column) -> Column:
        def step(state: Column, n: Column) -> Column:
            take = _uniform(F.col("first"), F.col("count"), quota["source_no"], n) * state["left"] < state["places"]
            return F.struct((state["places"] - take.cast("long")).alias("places"), (state["left"] - 1).alias("left"))

        draws = F.when(quota["draws"] > 0, F.sequence(F.lit(1).cast("long"), quota["draws"])).otherwise(F.expr("cast(array() as array<bigint>)"))
        return F.aggregate(draws, F.struct(places.alias("places"), left.alias("left")), step)

    def deal(state: Column, quota: Column) -> Column:
        after = chosen(state["places"], state["left"], quota)
        return F.struct(
            after["places"].alias("places"), after["left"].alias("left"),
            F.concat(state["places_after"], F.array(after["places"])).alias("places_after"),
        )

    def node(first: Column, count: Column, held: Column) -> Column:
        return F.struct(first.alias("first"), count.alias("count"), held.alias("quotas"))

    for _ in range((shards - 1).bit_length()):
        draws = F.aggregate("quotas", F.lit(0).cast("long"), lambda n, q: n + q["draws"])
        half = F.floor(F.col("count") / 2).cast("int")
        nodes = nodes.withColumn("draws", draws).withColumn("places", F.round(F.col("draws") * half / F.col("count")).cast("long"))
        start = F.struct(F.col("places"), F.col("draws").alias("left"), F.expr("cast(array() as array<bigint>)").alias("places_after"))
        nodes = nodes.withColumn("after", F.aggregate("quotas", start, deal, lambda s: s["places_after"]))
        before = F.concat(F.array("places"), F.slice("after", 1, F.greatest(F.size("after") - 1, F.lit(0))))
        nodes = nodes.withColumn("taken", F.zip_with(before, "after", lambda a, b: a - b))
        left = F.zip_with("quotas", "taken", lambda q, n: F.struct(q["source_no"].alias("source_no"), n.alias("draws")))
        right = F.zip_with("quotas", "taken", lambda q, n: F.struct(q["source_no"].alias("source_no"), (q["draws"] - n).alias("draws")))
        halves = F.array(node(F.col("first"), half, left), node(F.col("first") + half, F.col("count") - half, right))
        whole = F.array(node(F.col("first"), F.col("count"), F.col("quotas")))
        nodes = nodes.select(F.inline(F.when(F.col("count") > 1, halves).otherwise(whole)))
    return nodes.select(F.col("first").alias("shard"), F.inline("quotas")).withColumnRenamed("draws", "quota")


def block_plan(sizes: DataFrame, weights: Sequence[int], max_repeats: int, shards: int) -> DataFrame:
    """Where each block of documents goes: rows (source, block, source_size, target, shards), one shard for each copy."""
    blocks = materialised(sizes.groupBy("source", "block").agg(F.sum("size").alias("block_size")), "blocks")
    sources = source_targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, max_repeats)
    blocks = materialised(blocks.join(sources, blocks["source"].eqNullSafe(sources["source"])).drop(sources["source"]), "blocks")
    copies = _drawn_blocks(blocks).where("copies > 0").select("source_no", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    order = Window.partitionBy("source_no").orderBy(_uniform(F.col("block"), F.col("copy")), "block", "copy")
    draws = materialised(copies.withColumn("place", F.row_number().over(order).cast("long")), "draws")
    quotas = shard_quotas(draws.groupBy("source_no").agg(F.count(F.lit(1)).alias("draws")), shards).where("quota > 0")
    end = F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard"))
    places = quotas.withColumn("end", end).select("source_no", "shard", F.explode(F.sequence(F.expr("end - quota + 1"), "end")).alias("place"))
    dealt = draws.join(places, ["source_no", "place"]).groupBy("source_no", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    none = F.expr("cast(array() as array<int>)")
    plan = blocks.join(dealt, ["source_no", "block"], "left").select(
        "source", "block", "source_size", "target", F.coalesce("shards", none).alias("shards")
    )
    return broadcast_if_small(materialised(plan, "mix"), _BROADCAST_ROWS)


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    same = rows["source"].eqNullSafe(plan["source"]) & (rows["block"] == plan["block"])
    return rows.join(plan, same).drop(plan["source"], plan["block"], rows["block"])


def mix_plan(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS, shards: int = SHARDS
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, shards (one entry for each copy in the mix).

    Sizes are words; a NULL or blank text has size 0. NULL is a source of its own. Rows that repeat a doc_id are drawn
    together. An empty table gives an empty plan.
    """
    sizes = materialised(docs.select("doc_id", "source", word_count("text").alias("size"), _block().alias("block")), "sizes")
    found = _with_plan(sizes, block_plan(sizes, weights, max_repeats, shards))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mixed_documents(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS, shards: int = SHARDS
) -> DataFrame:
    """The mix itself: a row of ``docs`` for each copy, all columns kept, shard by shard in shuffled order."""
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"), _block().alias("block"))
    plan = block_plan(sizes, weights, max_repeats, shards).select("source", "block", F.col("shards").alias("_shards"))
    rows = docs.select("doc_id", "source", _block().alias("block"), F.struct(*docs.columns).alias("row"))
    copies = _with_plan(rows, plan).select("doc_id", "row", F.posexplode("_shards").alias("copy", "shard"))
    order = _uniform(F.col("doc_id"), F.col("copy"))
    return copies.repartition(shards, "shard").sortWithinPartitions("shard", order, "doc_id").select("row.*")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document when sources weigh 1, 2, 3 in turn and repeat at most three times."""
    return mix_plan(read_table(spark, folder, "documents"))

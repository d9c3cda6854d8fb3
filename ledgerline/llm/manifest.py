"""A Merkle manifest of a dataset: a digest of every row, a tree of digests for each source and one root over all sources.

Rows are numbered in order within their source, without collecting a source in one task. Aligned blocks of a tree keep each
level as one string of digests. The parents of a level are hashes of fixed-width substrings; the substrings beside a node
in its run are its siblings. The tops of all blocks are the leaves of the next, smaller tree, until each tree is one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import materialised, read_table

# Nodes hashed together, hexadecimal digits of a digest, and levels of a tree within one block.
RUN = 3
WIDTH = 64
LEVELS = 5
BLOCK = RUN**LEVELS
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]

_STEPS = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row's values, each written with its length in bytes, so that no two rows run together alike."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return digest(F.concat(*parts))


def group_key(column: Column) -> Column:
    """A key without NULL that sorts like the column's bytes, NULL first."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``place``, the number from 0 of a row within its group in the given order, and ``size``, the group's rows.

    Rows are sorted in ranges that cut through large groups and written; each range then adds what lies before it.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = materialised(ranged.withColumn("_row", F.monotonically_increasing_id()), name).withColumn("_range", F.shiftright("_row", 33))
    parts = ranged.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_part")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy("_group")
    before = F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows")
    parts = parts.select("_group", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("size"))
    joined = ranged.join(parts, (F.col(group) == F.col("_group")) & (F.col("_range") == F.col("_part")))
    return joined.withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_range", "_group", "_part", "_shift")


def parents(level: Column) -> Column:
    """The level above: the digest of each run of nodes."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (RUN * WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda n: digest(F.substring(level, n * RUN * WIDTH + 1, F.lit(RUN * WIDTH)))), "")


def siblings(level: Column, node: Column) -> Column:
    """What stands left and right of a node in its run."""
    within = node % RUN
    begin = (node - within) * WIDTH + 1
    left = F.substring(level, begin, within * WIDTH)
    return F.struct(left.alias("left"), F.substring(level, begin + (within + 1) * WIDTH, (RUN - 1 - within) * WIDTH).alias("right"))


def blocks(nodes: DataFrame, name: str) -> DataFrame:
    """Blocks (tree, block, size, members, levels) of nodes (tree, place, size, hash, and any others), written.

    ``levels`` are the block's levels from its nodes up to a single digest, or to the root if the tree is one block.
    """
    heights = F.lit(0)
    for height in range(LEVELS):
        heights = heights + F.when(F.col("size") > RUN**height, 1).otherwise(0)
    members = F.array_sort(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place", "size")])))
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "size").agg(members.alias("members"))
    lowest = F.array_join(F.transform("members", lambda m: m["hash"]), "")
    climbs = F.slice(F.array(*[F.lit(n) for n in range(LEVELS)]), F.lit(1), heights)
    levels = F.aggregate(climbs, F.array("lowest"), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))
    return materialised(grouped.withColumn("lowest", lowest).withColumn("levels", levels).drop("lowest"), name)


def block_trees(nodes: DataFrame, name: str) -> list[DataFrame]:
    """The blocks of all trees, from those of the nodes up to one block for each tree."""
    stages = [blocks(nodes, name)]
    while (stages[-1].agg(F.max("size")).first()[0] or 0) > BLOCK:
        tops = stages[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.element_at("levels", -1).alias("hash"))
        stages.append(blocks(tops, name))
    return stages


def with_steps(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """All members of the lowest blocks with their ``steps``: the siblings at each level, up to the root and on through ``above``.

    ``above`` has one row per tree: its siblings further up (``steps``) and any columns that all its members get.
    """
    above = above.withColumn("block", F.lit(0).cast("long"))
    for stage in reversed(stages):
        own = F.transform(
            F.slice("levels", F.lit(1), F.size("levels") - 1),
            lambda level, height: siblings(level, F.floor((F.col("member.place") % BLOCK) / F.pow(F.lit(RUN), height)).cast("int")),
        )
        members = stage.join(above, ["tree", "block"]).select("*", F.explode("members").alias("member"))
        kept = [c for c in above.columns if c not in ("tree", "block", "steps")]
        fields = [f for f in stage.schema["members"].dataType.elementType.names if f != "place"]
        above = members.select("tree", F.col("member.place").alias("block"), *[f"member.{f}" for f in fields if f not in kept], *kept, F.concat(own, "steps").alias("steps"))
        above = above.drop("hash") if stage is not stages[0] else above
    return above.drop("block")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(steps, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def manifest(rows: DataFrame) -> DataFrame:
    """Rows (source, doc_id, leaf, and any others) with ``subroot``, ``root`` and ``steps``, the siblings on the way to the root.

    Leaves stand in the order of doc_id, NULL first, equal ones in the order of their digests.
    """
    leaves = rows.withColumn("tree", group_key(F.col("source"))).withColumnRenamed("leaf", "hash")
    stages = block_trees(numbered(leaves, "tree", ["doc_id", "hash"], "leaves"), "source_blocks")
    subroots = stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), F.element_at("levels", -1).alias("hash"))
    top = block_trees(numbered(subroots, "tree", ["source_tree"], "subroots"), "top_blocks")
    root = top[-1].select("tree", F.element_at("levels", -1).alias("root"), F.array().cast(_STEPS).alias("steps"))
    sources = with_steps(top, root).select(F.col("source_tree").alias("tree"), F.col("hash").alias("subroot"), "root", "steps")
    return with_steps(stages, sources).drop("tree").withColumnRenamed("hash", "leaf")


def without_line_breaks(text: Column) -> Column:
    """A text that lost its line breaks, as careless copying leaves it."""
    return F.replace(text, F.lit("\n"), F.lit(""))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the manifest, and whether a copy proves to be unchanged.

    To show that damage is found, the copies of about half of the documents lose their line breaks: those whose id, as
    decimal text, has an even CRC-32. A document verifies if its copy and the manifest's siblings lead to the root.
    """
    docs = read_table(spark, folder, "documents")
    damaged = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    copy = [F.when(damaged, without_line_breaks(F.col(c))).otherwise(F.col(c)) if c == "text" else F.col(c) for c in LEAF_COLUMNS]
    leaves = docs.select("doc_id", "source", leaf_digest([F.col(c) for c in LEAF_COLUMNS]).alias("leaf"), leaf_digest(copy).alias("copy_leaf"))
    beside = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    found = manifest(leaves).select("doc_id", "leaf", "subroot", "root", digest(beside).alias("proof_sha256"), folded(F.col("copy_leaf"), F.col("steps")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))

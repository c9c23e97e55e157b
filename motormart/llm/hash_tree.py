"""A Merkle tree over a table, with a version of the tree for each row that changes.

Rows are leaves. Each group of rows has a tree of its own, in the order of a key,
and the groups' roots form one more tree, whose root stands for the whole table.
Two neighbouring nodes have the digest of their joined digests as parent; a node
without a neighbour has the digest of its own.

The tree is persistent: a changed row makes a new version that shares every node
with the first one but for the row's own ancestors, which are copied. Trees are
cut into aligned blocks of 4,096 leaves. A task builds one block and copies the
ancestors of its changed rows up to the block's top. The tops are the leaves of
the next, much smaller tree, in which each version goes on upwards. So no task
sees more than a block, however many rows a group has.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.llm.places import numbered
from motormart.sources.workspace import new_folder

#: A block has 2 ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 12
PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest_of(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; a null as a dash."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def parent(left: str, node: str, right: str) -> str:
    return hashlib.sha256((left + node + right).encode()).hexdigest()


def block_paths(block: pa.Table, block_levels: int) -> pa.Table:
    """Each leaf's neighbours up to the block's top, the top, and the top of the version with the leaf's new digest."""
    block = block.sort_by("position")
    size = block.column("size")[0].as_py()
    levels = min(block_levels, (size - 1).bit_length())
    nodes = [block.column("digest").to_pylist()]
    for _ in range(levels):
        below = nodes[-1]
        nodes.append([parent("", below[i], below[i + 1] if i + 1 < len(below) else "") for i in range(0, len(below), 2)])
    left, right, versions = [], [], []
    for place, new in enumerate(block.column("version").to_pylist()):
        for level in range(levels):
            at = place >> level
            before = nodes[level][at - 1] if at % 2 else ""
            after = nodes[level][at + 1] if at % 2 == 0 and at + 1 < len(nodes[level]) else ""
            left.append(before)
            right.append(after)
            new = parent(before, new, after)
        versions.append(new)
    steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], fields=list(PATH.value_type))
    path = pa.ListArray.from_arrays(pa.array(np.arange(len(versions) + 1, dtype=np.int32) * levels), steps)
    kept = block.drop_columns(["digest", "version"])
    for name, column in (("path", path), ("top", pa.array(nodes[-1] * len(versions), pa.string())), ("version", pa.array(versions, pa.string()))):
        kept = kept.append_column(name, column)
    return kept


def follow(path: Column, node: Column) -> Column:
    """The digest at the end of a path that begins at ``node``."""
    return F.aggregate(path, node, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]).cast("binary"), 256))


def joined_digests(path: Column) -> Column:
    """All digests of a path, from the leaf upwards."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def climb(nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the trees over ``nodes`` and give each node its path to the top.

    ``nodes`` has tree, position (from 0 in each tree), size (of the tree), digest,
    version (the digest in the node's own version) and any other columns. The result
    has path and top in place of digest, and the version's top as version.
    """
    spark, folder = nodes.sparkSession, new_folder(nodes.sparkSession, "tree")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema if f.name not in ("digest", "version")]
    schema = ", ".join([*kept, "path array<struct<left: string, right: string>>", "top string", "version string"])
    (
        nodes.withColumn("block", F.shiftright("position", block_levels))
        .groupBy("tree", "block")
        .applyInArrow(lambda block: block_paths(block.drop_columns(["block"]), block_levels), schema)
        .write.parquet(folder)
    )
    blocks = spark.read.parquet(folder)
    if (blocks.agg(F.max("size")).first()[0] or 0) <= 1 << block_levels:
        return blocks
    above = climb(
        blocks.where(F.col("position") % (1 << block_levels) == 0).select(
            "tree",
            F.shiftright("position", block_levels).alias("position"),
            F.ceil(F.col("size") / (1 << block_levels)).alias("size"),
            F.col("top").alias("digest"),
            F.col("top").alias("version"),
        ),
        block_levels,
    )
    return go_on(blocks, above, (F.col("b.tree") == F.col("a.tree")) & (F.shiftright("b.position", block_levels) == F.col("a.position")))


def go_on(below: DataFrame, above: DataFrame, same: Column) -> DataFrame:
    """Extend paths and versions of ``below`` (b) by those of the nodes of ``above`` (a) that they end in."""
    ended = ("path", "top", "version")
    return below.alias("b").join(above.select(*[c for c in above.columns if c in ("tree", "position", *ended)]).alias("a"), same).select(
        *[F.col(f"b.{c}") for c in below.columns if c not in ended],
        F.concat("b.path", "a.path").alias("path"),
        F.col("a.top").alias("top"),
        follow(F.col("a.path"), F.col("b.version")).alias("version"),
    )


def table_tree(rows: DataFrame, leaf: Column, version: Column, group: str = "lang", key: str = "doc_id", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the tree of a table, and for every row the version of it in which the row has another digest.

    ``leaf`` is a row's digest and ``version`` the one in its version. Groups are
    ordered by their name, rows of a group by ``key``, nulls first; rows with the same
    key by their digest, so equal rows are leaves side by side. Returns one row for
    each row: the key, ``leaf``, ``path`` (the neighbours up to the root), ``subroot``,
    ``root`` and ``version_root``. An empty table gives no rows, and other columns don't matter.
    """
    spark, folder = rows.sparkSession, new_folder(rows.sparkSession, "leaves")
    rows.select(F.col(group).alias("name"), F.col(key).alias("key"), leaf.alias("leaf"), version.alias("version")).write.parquet(folder)
    leaves = numbered(spark.read.parquet(folder), "name", "key", "leaf", "version")
    groups = numbered(leaves.groupBy("name").agg(F.min("place").alias("first"), F.count("*").alias("size")), "name")
    groups = groups.withColumnRenamed("place", "tree").withColumnRenamed("name", "of")
    placed = leaves.join(groups, F.col("name").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("place") - F.col("first")).alias("position"), "size", "key", "leaf", F.col("leaf").alias("digest"), "version"
    )
    trees = climb(placed, block_levels)
    tops = trees.where("position = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("position"), F.lit(groups.count()).cast("long").alias("size"), F.col("top").alias("digest"), F.col("top").alias("version")
    )
    whole = go_on(trees.withColumn("subroot", F.col("top")), climb(tops, block_levels), F.col("b.tree") == F.col("a.position"))
    return whole.select(F.col("key").alias(key), "leaf", "path", "subroot", F.col("top").alias("root"), F.col("version").alias("version_root"))

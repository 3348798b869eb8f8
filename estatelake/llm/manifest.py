"""A Merkle manifest: one root digest for a whole table, and a short proof for each of its rows.

Every row is a leaf.  The leaves of one group (a source, say) are ordered by id; 16
neighbours at a time become a node, level by level, until one is left.  The groups'
top nodes, ordered by group, become one root in the same way.  A node's digest covers
the hexadecimal digests below it, so a single changed character changes the root.

Trees are stored in blocks of aligned subtrees, ``HEIGHT`` levels each, whose tops are
the leaves of the next tier of blocks.  Within a block, digests lie in van Emde Boas
order: the upper half of the levels first, then each subtree below it, both laid out
in the same way.  :func:`address` finds a node's children there by arithmetic, whatever
the size of pages or caches.  Blocks have a bounded size, so a group of any size is
built and proved by many tasks.

A NULL field is a leaf's ``-``; a row without a group or an id comes before the others, and
rows with the same id are ordered by their digests.  An empty table has no root and no rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.llm.storage import stored

FAN, HEIGHT = 16, 3
BLOCK = FAN**HEIGHT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BUILT = ("tree string, place bigint, total bigint, layout binary, digest binary, leaves int, "
         "items array<string>, own binary, received binary")
SIDES = "array<struct<left: string, right: string>>"


def runs(height: int) -> int:
    """How many runs of sibling nodes a subtree with this many levels has."""
    return (FAN**height - 1) // (FAN - 1)


def address(height: int, depth: int, run: np.ndarray) -> np.ndarray:
    """Where the children of the nodes ``run`` at ``depth`` lie in a subtree's layout, counted in runs."""
    if height == 1:
        return np.zeros_like(run)
    top = height // 2
    if depth < top:
        return address(top, depth, run)
    subtree, within = np.divmod(run, FAN ** (depth - top))
    return runs(top) + subtree * runs(height - top) + address(height - top, depth - top, within)


def levels_of(leaves: int, alone: bool) -> int:
    """Levels of a block: all of them below other blocks, as many as its leaves need in a tree of its own."""
    height = 0
    while alone and FAN**height < leaves:
        height += 1
    return height if alone else HEIGHT


def build_block(digests: Sequence[bytes], alone: bool) -> tuple[bytes, bytes]:
    """The layout of the digests below a subtree's top, and the top's digest."""
    height = levels_of(len(digests), alone)
    layout = np.zeros((runs(height), FAN, 32), np.uint8)
    nodes = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 32)
    for depth in reversed(range(height)):
        padded = np.zeros((-(-len(nodes) // FAN), FAN, 32), np.uint8)
        padded.reshape(-1, 32)[: len(nodes)] = nodes
        layout[address(height, depth, np.arange(len(padded)))] = padded
        tops = [sha256(nodes[at : at + FAN].tobytes().hex().encode()).digest() for at in range(0, len(nodes), FAN)]
        nodes = np.frombuffer(b"".join(tops), np.uint8).reshape(-1, 32)
    return layout.tobytes().rstrip(b"\0"), nodes.tobytes()


def paths(row) -> Iterator[list[tuple[str, str]]]:
    """For each leaf of a block the digests beside its path to the root, as text.

    Per level they are those on the left and on the right; ``row.sides`` holds those above the block.
    """
    height = levels_of(row.leaves, row.total <= BLOCK)
    nodes = np.frombuffer(row.layout.ljust(runs(height) * FAN * 32, b"\0"), np.uint8).reshape(-1, FAN * 32)
    levels = []
    for depth in reversed(range(height)):
        count = -(-row.leaves // FAN ** (height - depth - 1))
        at = address(height, depth, np.arange(-(-count // FAN)))
        levels.append([nodes[a].tobytes().hex()[: 64 * (count - FAN * i)] for i, a in enumerate(at.tolist())])
    above = [(side["left"], side["right"]) for side in row.sides]
    for leaf in range(row.leaves):
        sides = []
        for level in levels:
            leaf, slot = divmod(leaf, FAN)
            sides.append((level[leaf][: 64 * slot], level[leaf][64 * slot + 64 :]))
        yield sides + above


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, counted from 0 within each ``tree`` in this order, and ``total``, the rows of the tree.

    Rows are sorted over all tasks; only the number of rows that each task has of each tree is added up.
    """
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))
    tree = Window.partitionBy("tree")
    parts = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = parts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return (placed.join(shifts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
            .drop("at", "part", "shift"))


def build_block_row(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    total, own = int(rows["total"].iloc[0]), rows["digest"].tolist()
    layout, top = build_block(own, total <= BLOCK)
    found = b"".join(new or old for new, old in zip(rows["received"], own, strict=True))
    return pd.DataFrame({"tree": [key[0]], "place": key[1], "total": total, "layout": [layout], "digest": [top],
                         "leaves": len(own), "items": [rows["item"].tolist()], "own": [b"".join(own)], "received": [found]})


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """Tiers of stored blocks above numbered leaves (``item``, ``digest``, ``received``), lowest first."""
    tiers, most = [], leaves.agg(F.max("total")).first()[0] or 0
    while most:
        tiers.append(stored(leaves.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"))
                            .applyInPandas(build_block_row, BUILT)))
        leaves = tiers[-1].where(f"total > {BLOCK}").select(
            "tree", "place", F.expr(f"(total + {BLOCK - 1}) div {BLOCK}").alias("total"), "digest",
            F.lit(None).cast("string").alias("item"), F.lit(None).cast("binary").alias("received"))
        most = -(-most // BLOCK) if most > BLOCK else 0
    return tiers


def tree_tops(tiers: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of the last node of every tree."""
    return reduce(DataFrame.unionByName, [tier.where(f"total <= {BLOCK}").select("tree", "digest") for tier in tiers])


def with_sides(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks with ``sides``, the digests beside the path from their top to the root.

    ``above`` holds those above each whole tree, as ``tree`` and ``sides``.
    """
    blocks = None
    for tier in reversed(tiers):
        last = tier.where(f"total <= {BLOCK}").join(above, "tree")
        blocks = last if blocks is None else last.unionByName(
            tier.where(f"total > {BLOCK}").join(leaf_sides(blocks), ["tree", "place"]))
    return blocks


def leaf_sides(blocks: DataFrame) -> DataFrame:
    """``tree``, ``place`` and ``sides`` of every leaf of some blocks."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                found = [(row.tree, row.place * BLOCK + i, [dict(zip(("left", "right"), side, strict=True)) for side in sides])
                         for i, sides in enumerate(paths(row))]
                yield pd.DataFrame(found, columns=["tree", "place", "sides"])

    return blocks.select("tree", "place", "total", "leaves", "layout", "sides").mapInPandas(
        walk, f"tree string, place bigint, sides {SIDES}")


def leaf_digest(columns: Sequence[str | Column] = FIELDS) -> Column:
    """A row's digest: each field as its length in bytes, a colon and its text."""
    fields = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-"))
                                     for f in fields]), 256))


def merkle_manifest(docs: DataFrame, received: Column | None = None, doc_id: str = "doc_id", group: str = "source",
                    fields: Sequence[str] = FIELDS) -> DataFrame:
    """The manifest of ``docs`` and the check of every row against it.

    ``received`` is the digest of a row as it is found now, NULL where it is unchanged.  Returns per row
    ``doc_id``, ``leaf``, ``subroot`` (of its group), ``root``, ``proof_sha256`` (of the digests beside its path
    to the root), ``folded_root`` (what the path gives from the row as found) and ``verified``.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # rows without a group come first
    rows = docs.select(tree.alias("tree"), F.col(doc_id).alias("key"), leaf_digest(fields).alias("digest"),
                       (F.lit(None).cast("binary") if received is None else received).alias("received"))
    tiers = build_trees(numbered(rows, "key", "digest").withColumn("item", F.col("key").cast("string")))
    result = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    typed = [F.col("doc_id").cast(docs.schema[doc_id].dataType), *(F.col(c.split()[0]) for c in result.split(", ")[1:]),
             (F.col("folded_root") == F.col("root")).alias("verified")]
    if not tiers:
        return docs.sparkSession.createDataFrame([], result).select(*typed)

    tops = numbered(tree_tops(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest",
                                            F.lit(None).cast("binary").alias("received")), "item")
    upper = build_trees(tops)
    root = bytes(tree_tops(upper).first()["digest"]).hex()
    nothing = docs.sparkSession.createDataFrame([("", [])], f"tree string, sides {SIDES}")
    above = stored(leaf_sides(with_sides(upper, nothing)).select("place", "sides").join(
        tops.select("place", F.col("item").alias("tree"), F.lower(F.hex("digest")).alias("subroot")), "place"))

    def prove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                leaves = row.own.hex()
                found = row.received.hex()
                proofs = []
                for at, (item, sides) in enumerate(zip(row.items, paths(row), strict=True)):
                    digest = found[64 * at : 64 * at + 64]
                    for left, right in sides:
                        digest = sha256(f"{left}{digest}{right}".encode()).hexdigest()
                    beside = sha256("".join(map("".join, sides)).encode()).hexdigest()
                    proofs.append((item, leaves[64 * at : 64 * at + 64], row.subroot, root, beside, digest))
                yield pd.DataFrame(proofs, columns=[c.split()[0] for c in result.split(", ")])

    blocks = with_sides(tiers, above.select("tree", "sides")).join(above.select("tree", "subroot"), "tree")
    return blocks.mapInPandas(prove, result).select(*typed)


def manifest_report(spark: SparkSession, source_dir: str, share: int = 5) -> DataFrame:
    """The manifest of all documents, checked after one in ``share`` of them lost its capital letters."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == 0
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return merkle_manifest(docs, F.when(changed, leaf_digest([small if c == "text" else c for c in FIELDS])))

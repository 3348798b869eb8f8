"""Group texts whose SimHash fingerprints differ in few bits.

A fingerprint has a bit for each bit of a 64-bit hash: 1 if most shingles of the
text have it.  All pairs of fingerprints within the allowed distance are linked:

* Two fingerprints that differ in at most d bits agree on some r of d + r blocks
  of bits.  Each distinct fingerprint is sent to one bucket per choice of r blocks.
* In its partition, a bucket's fingerprints are sorted by Gray rank, so neighbours
  differ in few bits, and 16 at a time are put under a node that holds the bits they
  share; nodes are grouped likewise up to one root.  The search descends in pairs of
  nodes.  Where shared bits already differ too often, the whole pair is dropped,
  and so are pairs whose members are all connected by now.
* A bucket above ``BUCKET_ROWS`` is cut into slices, and each pair of slices meets
  in a bucket of its own.

Only a tree of links per bucket is kept, never all pairs of a group.

NULL text has no words, hence fingerprint zero, like an empty one.  Repeated rows
fall into one component.  A row without an id gets the component of the rows with
its fingerprint, or NULL if none of them has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.components import connected_components
from estatelake.llm.storage import stored

FAN = 16
BUCKET_ROWS = 200_000
#: Pairs of nodes looked at together.
PAIRS = 1_000_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The text's SimHash over its shingles of lower-cased words, as a signed number."""
    words = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not words:
        return 0
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(words)]
    parts = map(words.__getitem__, map(slice, starts, ends[shingle - 1 :] or [len(words)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255):  # so many bits fit into a byte's sum
        bits = np.unpackbits(hashes[at : at + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: str | Column, shingle: int = 4) -> Column:
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the order in which successive codes differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Codes of many buckets in Gray order, beneath nodes of the bits that their members share."""

    def __init__(self, bucket: np.ndarray, codes: np.ndarray):
        """``bucket`` must be sorted, and ``codes`` in Gray order within each bucket."""
        self.labels = np.arange(len(codes))
        self.levels = [(codes, codes, np.arange(len(codes) + 1))]  # bits all have, bits any has, first leaf of each
        self.children = []
        while len(bucket) and (bucket[1:] == bucket[:-1]).any():
            new = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1))
            place = np.arange(len(bucket)) - np.repeat(new, np.diff(new, append=len(bucket)))
            first = np.flatnonzero(place % FAN == 0)
            every, some, leaf = self.levels[-1]
            self.levels.append((np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first),
                                np.append(leaf[first], leaf[-1])))
            self.children.append(np.append(first, len(bucket)))
            bucket = bucket[first]

    def _merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            one, two = self.labels[a], self.labels[b]
            apart = one != two
            a, b, one, two = a[apart], b[apart], one[apart], two[apart]
            np.minimum.at(self.labels, np.maximum(one, two), np.minimum(one, two))
            while (self.labels[self.labels] != self.labels).any():
                self.labels = self.labels[self.labels]

    def _connected(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        first = self.levels[level][2][:-1]
        low, high = np.minimum.reduceat(self.labels, first), np.maximum.reduceat(self.labels, first)
        return (low[a] == high[b]) & (low[b] == high[a]) & (low[a] == low[b])

    def link(self, distance: int) -> np.ndarray:
        """For each code, the first one that it is connected to by steps of at most ``distance`` bits."""
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][0]))
        waiting = [(top, roots, roots)] if top else []
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > PAIRS // FAN**2:
                half = len(a) // 2
                waiting += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                if half >= PAIRS // FAN**2:
                    continue
                level, a, b = waiting.pop()
            open_ = ~self._connected(level, a, b) if level < top else np.diff(self.levels[level][2])[a] > 1
            a, b = a[open_], b[open_]
            child, level = self.children[level - 1], level - 1
            wide = child[b + 1] - child[b]
            size = (child[a + 1] - child[a]) * wide
            pair = np.repeat(np.arange(len(a)), size)
            place = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
            a, b = child[a[pair]] + place // wide[pair], child[b[pair]] + place % wide[pair]
            every, some, _ = self.levels[level]
            near = (a <= b if level else a < b)
            a, b = a[near], b[near]
            near = np.bitwise_count((every[a] & ~some[b]) | (every[b] & ~some[a])) <= distance
            if level:
                waiting.append((level, a[near], b[near]))
            else:
                self._merge(a[near], b[near])
        return self.labels


def bucket_masks(distance: int, codes: int) -> list[int]:
    """Bit masks such that codes within ``distance`` agree on one at least, and random ones seldom."""
    for chosen in range(2, 9):
        blocks = distance + chosen
        if codes >> (64 * chosen // blocks) < FAN:
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(some) - (sum(some) >> 63 << 64) for some in combinations(parts, chosen)]


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """A tree of links for each group of near codes in the partition's buckets."""
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if rows is None or not len(rows):
        return
    bucket, code, node = (rows.column(c).to_numpy() for c in ("bucket", "code", "node"))
    code = code.view(np.uint64)
    order = np.lexsort((gray_rank(code), bucket))
    label = GrayIndex(bucket[order], code[order]).link(distance)
    node = node[order]
    linked = np.flatnonzero(label != np.arange(len(label)))
    yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], ["a", "b"])


def near_code_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``node`` whose distinct ``code`` differ in at most ``distance`` bits."""
    masks = bucket_masks(distance, codes.count())
    bucketed = codes.select("node", "code", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))).alias("bucket"))
    large = (bucketed.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > BUCKET_ROWS)
             .select("bucket", F.ceil(F.col("n") / BUCKET_ROWS).cast("int").alias("slices")))
    sliced = (bucketed.join(large, "bucket", "left")
              .withColumn("own", F.pmod(F.xxhash64("code"), F.coalesce("slices", F.lit(1))))
              .withColumn("other", F.explode(F.expr("sequence(0, coalesce(slices, 1) - 1)")))
              .select("node", "code", F.when(F.col("slices").isNull(), F.col("bucket")).otherwise(
                  F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))).alias("bucket")))
    return sliced.repartition("bucket").mapInArrow(lambda batches: _links(batches, distance), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that is reachable by links, for every row."""
    prints = stored(docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"),
                                simhash(F.col(f"`{text}`"), shingle).alias("fingerprint")))
    distinct = stored(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    links = near_code_links(distinct.withColumnRenamed("fingerprint", "code"), distance)
    component = stored(distinct.join(connected_components(links), "node", "left")
                       .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(component, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

"""Exact nearest neighbours of a set of query vectors, by block matrix products.

Vectors are rounded to 8-bit integers with a scale of their own.  A tile of
queries times candidates is then one integer matrix product, and the lengths of
the rounding errors bound how far each product is off.  Only pairs that could still
be among a query's nearest are computed again in double precision, and heaps, one
per query, keep the best of them from tile to tile.

The queries go to the executors in blocks of bounded size, one after the other.  Each
block is compared with all candidates where they lie, and per task only the kept
neighbours of each query are shuffled.  Its result is stored before the next block
starts, so the driver never holds more than one block.

Vectors that are NULL, all zero, or hold a NULL, NaN or infinite component take no
part, nor do those of another length than most, nor rows without an id.  A query id
that occurs more than once is answered once.  Repeated candidates are all listed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.llm.storage import new_folder

#: Components of all queries of a block together.
QUERY_BLOCK = 1 << 21
TILE = 2048
#: Products of so many 8-bit components add up exactly in single precision.
EXACT = 1024


class Rounded:
    """Vectors as integers from -127 to 127, with scales, lengths and lengths of the rounding errors."""

    def __init__(self, rows: np.ndarray):
        self.scale = np.abs(rows).max(axis=1, initial=0) / 127
        self.whole = np.rint(rows / self.scale[:, None]).astype(np.int8)
        near = self.whole * self.scale[:, None]
        self.length = np.linalg.norm(rows, axis=1)
        self.near_length = np.linalg.norm(near, axis=1)
        self.error = np.linalg.norm(rows - near, axis=1)

    def products(self, other: Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Approximate inner products, and how far each may be from the true one."""
        about = np.zeros((len(self.whole), len(other.whole)))
        for at in range(0, self.whole.shape[1], EXACT):
            own, others = (x.whole[:, at : at + EXACT].astype(np.float32) for x in (self, other))
            about += own @ others.T
        about *= self.scale[:, None] * other.scale
        off = np.outer(self.error, other.near_length) + np.outer(self.length, other.error)
        return about, off + 1e-6 * np.outer(self.length, other.length)


def _first_copies(ids: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """Positions without those that ``most`` equal vectors with smaller ids precede: ties leave them no place."""
    _, group = np.unique(np.ascontiguousarray(rows).view(f"V{rows.shape[1] * 8}").ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    sizes = np.bincount(group)
    place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order[place < most]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search(candidates: DataFrame, ids: np.ndarray, rows: np.ndarray, k: int) -> DataFrame:
    """Each task's ``k`` nearest candidates of every query of one block."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Rounded(rows)
        heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        least = np.full(len(ids), -np.inf)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE):
                part = batch.slice(at, TILE)
                own_ids, own = part.column("id").to_numpy(), _matrix(part.column("vector"))
                some = _first_copies(own_ids, own, k + 1)
                own_ids, own = own_ids[some], own[some]
                rounded = Rounded(own)
                for first in range(0, len(ids), TILE):
                    block = slice(first, first + TILE)
                    view = _part(queries, block)
                    about, off = view.products(rounded)
                    if len(own) > k:  # the query itself may be among them, so one more
                        sure = np.partition(about - off, len(own) - k - 1, axis=1)[:, len(own) - k - 1]
                        least_now = np.maximum(least[block], sure)
                    else:
                        least_now = least[block]
                    q, c = np.nonzero(about + off >= least_now[:, None])
                    q, c = q[ids[first + q] != own_ids[c]], c[ids[first + q] != own_ids[c]]
                    for begin in range(0, len(q), 100_000):
                        some = slice(begin, begin + 100_000)
                        exact = (rows[first + q[some]] * own[c[some]]).sum(axis=1)
                        for query, score, key in zip((first + q[some]).tolist(), exact.tolist(),
                                                     (-own_ids[c[some]]).tolist(), strict=True):
                            heap = heaps[query]
                            if len(heap) < k:
                                heapq.heappush(heap, (score, key))
                            elif (score, key) > heap[0]:
                                heapq.heapreplace(heap, (score, key))
                    for query in np.unique(q).tolist():
                        if len(heaps[first + query]) == k:
                            least[first + query] = heaps[first + query][0][0]
        sizes = [len(h) for h in heaps]
        found = [x for h in heaps for x in h]
        for at in range(0, len(found), 100_000):
            part = found[at : at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, sizes)[at : at + 100_000]), pa.array([-x[1] for x in part], pa.int64()),
                 pa.array([x[0] for x in part], pa.float64())], ["query_id", "vec_id", "score"])

    return candidates.mapInArrow(search, "query_id bigint, vec_id bigint, score double")


def _part(rounded: Rounded, block: slice) -> Rounded:
    view = object.__new__(Rounded)
    for name, values in vars(rounded).items():
        setattr(view, name, values[block])
    return view


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner products for each row that meets the condition ``is_query``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; of equal scores the smaller id comes first.
    """
    own = vectors.select(F.col(f"`{vec_id}`").cast("bigint").alias("id"), F.col(f"`{vector}`").alias("vector"),
                         F.expr(is_query).alias("is_query"))
    usable = own.where("""id IS NOT NULL AND exists(vector, x -> x <> 0) AND
                          forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))""")
    usual = (usable.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("times"), F.count_if("is_query").alias("queries"))
             .orderBy(F.desc("times"), "n").first())
    length, queries = (usual["n"], usual["queries"]) if usual else (0, 0)
    usable = usable.where(F.size("vector") == length)
    blocks = 1 + queries * length // QUERY_BLOCK
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    path = new_folder(vectors.sparkSession)
    for block in range(blocks):
        asked = (usable.where("is_query").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
                 .select("id", "vector").dropDuplicates(["id"]).toArrow().combine_chunks())
        rows = _matrix(asked.column("vector").combine_chunks()) if len(asked) else np.empty((0, length))
        found = (_search(usable.select("id", "vector"), asked.column("id").to_numpy(), rows, k)
                 .withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))
        found.write.mode("append").parquet(path)
    return vectors.sparkSession.read.schema(found.schema).parquet(path)


def neighbour_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id % 20 = 0")

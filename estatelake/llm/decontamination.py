"""Find passages of benchmark items in training documents.

A document leaks an item where it holds a window of the item: ``window``
consecutive words, or the whole item if that is shorter.  The search is a
prefix-filtered set join.  A window is a set of three-word shingles, ordered from
rare to common by their counts over all documents.  A document that contains the
window contains all of its shingles, so it is enough to join on the first, the
rarest.  Each hit proposes one place for the window; places beyond the ends of the
document are out of bounds, and the others are compared word by word.

The items go to every executor, in blocks of bounded size.  A larger benchmark
takes more passes over the documents and gives the same result.

Words are runs of ASCII letters and digits and all other non-ASCII characters;
ASCII capitals equal small letters.  NULL texts have no words.  Items without
words match nothing; an item with a NULL id marks words but is not named.  Every
input row gives one output row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.storage import stored

SHINGLE = 3
#: Characters of benchmark text that an executor searches for at once; its index takes about 30 times as many bytes.
BLOCK_CHARS = 8_000_000
RESULT = {"n_words": "bigint", "hit_words": "array<struct<start:int,end:int>>", "item_ids": "array<string>"}

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
WORD_BYTES = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or c in LETTERS else 32
                   for c in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def shingle_codes(words: np.ndarray, size: int) -> np.ndarray:
    """One number for the ``size`` word numbers from each position on."""
    codes = words[: max(0, len(words) - size + 1)].astype(np.uint64)
    for k in range(1, size):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(codes)].astype(np.uint64)
    return codes


class PassageIndex:
    """The windows of some items, to be looked up by their rarest shingle."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split_words(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[at : at + window]), set()).add(item)
        self.owners = [sorted(x for x in o if x is not None) for o in owners.values()]
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.words = np.array([w + (0,) * (window - len(w)) for w in owners], np.int64).reshape(-1, window)
        self.sizes = np.minimum(self.lengths, SHINGLE)
        self.shingles = {int(s): np.unique(np.concatenate([shingle_codes(w[:n], s) for w, n in self._of(s)]))
                         for s in np.unique(self.sizes)}

    def _of(self, size: int) -> Iterator[tuple[np.ndarray, int]]:
        return zip(self.words[self.sizes == size], self.lengths[self.sizes == size], strict=True)

    def order_by_rarity(self, counts: dict[int, np.ndarray]) -> None:
        """Keep each window's rarest shingle and its place in the window."""
        self.prefix = {}
        for size, known in self.shingles.items():
            found = []
            for words, n in self._of(size):
                codes = shingle_codes(words[:n], size)
                best = int(counts[size][np.searchsorted(known, codes)].argmin())
                found.append((codes[best], best))
            codes, places = (np.array(x) for x in zip(*found, strict=True))
            order = np.argsort(codes, kind="stable")
            self.prefix[size] = codes[order], places[order].astype(np.int64), np.flatnonzero(self.sizes == size)[order]

    def number(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, each text followed by a 0, and where each text begins and the last ends."""
        numbers, begins = [], [0]
        for text in texts:
            numbers += map(self.vocabulary.get, split_words(text), repeat(0))
            numbers.append(0)
            begins.append(len(numbers))
        return np.array(numbers, np.int64), np.array(begins)

    def known(self, words: np.ndarray, size: int) -> np.ndarray:
        """Positions from which ``size`` words are all in the vocabulary."""
        own = words > 0
        every = own[: max(0, len(own) - size + 1)].copy()
        for k in range(1, size):
            every &= own[k : k + len(every)]
        return np.flatnonzero(every)

    def count(self, words: np.ndarray, counts: dict[int, np.ndarray]) -> None:
        for size, known in self.shingles.items():
            codes = shingle_codes(words, size)[self.known(words, size)]
            at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            counts[size] += np.bincount(at[known[at] == codes], minlength=len(known))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur, and which."""
        places, windows = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for size, (codes, offsets, owners) in self.prefix.items():
            at = self.known(words, size)
            own = shingle_codes(words, size)[at]
            first, last = np.searchsorted(codes, own), np.searchsorted(codes, own, "right")
            n = last - first
            entry = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
            window, start = owners[entry], np.repeat(at, n) - offsets[entry]
            inside = (start >= 0) & (start + self.lengths[window] <= len(words))
            window, start = window[inside], start[inside]
            for k in range(self.words.shape[1]):
                same = (k >= self.lengths[window]) | (words[np.minimum(start + k, len(words) - 1)] == self.words[window, k])
                window, start = window[same], start[same]
            places.append(start)
            windows.append(window)
        return np.concatenate(places), np.concatenate(windows)


def _texts(batch: pa.RecordBatch, text: str) -> list[bytes | None]:
    return batch.column(text).cast(pa.binary()).to_pylist()


def _count_shingles(docs: DataFrame, index: PassageIndex, text: str) -> dict[int, np.ndarray]:
    """How often each of the index's shingles occurs in all documents; each task sends one sum per shingle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {s: np.zeros(len(k), np.int64) for s, k in index.shingles.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                index.count(index.number(_texts(batch.slice(at, 1000), text))[0], counts)
        for size, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), size)), pa.array(seen), pa.array(n[seen])],
                                             ["size", "shingle", "n"])

    total = (docs.select(F.col(f"`{text}`")).mapInArrow(count, "size bigint, shingle bigint, n bigint")
             .groupBy("size", "shingle").agg(F.sum("n").alias("n")).toPandas())
    counts = {s: np.zeros(len(k), np.int64) for s, k in index.shingles.items()}
    for size, rows in total.groupby("size"):
        counts[size][rows["shingle"]] = rows["n"]
    return counts


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add to every document ``n_words``, ``hit_words`` (disjoint word ranges that windows cover) and ``item_ids``.

    Existing columns of these names are replaced.
    """
    items = items.select(F.col(f"`{item_id}`").cast("string").alias("item"),
                         F.col(f"`{item_text}`").cast("binary").alias("text")).distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = docs.drop(*RESULT).withColumns({c: F.lit(None).cast(t) for c, t in RESULT.items()})
    for block in range(blocks):
        own = items.where(F.expr(f"pmod(xxhash64(text, item), {blocks}) = {block}"))
        index = PassageIndex([tuple(r) for r in own.collect()], window)
        index.order_by_rarity(_count_shingles(docs, index, text))
        found = _search(stored(found) if block else found, index, text)
    return found


def _search(docs: DataFrame, index: PassageIndex, text: str) -> DataFrame:
    """Add one index's hits to those that the documents carry already."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                words, begins = index.number(_texts(batch, text))
                starts, windows = index.find(words)
                ends = starts + index.lengths[windows]
                names = [set(x or ()) for x in batch.column("item_ids").to_pylist()]
                pairs = np.unique(np.stack([np.searchsorted(begins, starts, "right") - 1, windows]), axis=1)
                for doc, k in pairs.T.tolist():
                    names[doc].update(index.owners[k])
                for doc, spans in enumerate(batch.column("hit_words").to_pylist()):
                    if spans:
                        starts = np.append(starts, [begins[doc] + s["start"] for s in spans])
                        ends = np.append(ends, [begins[doc] + s["end"] for s in spans])
                edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(ends, minlength=len(words) + 1)
                covered = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
                first, last = covered[::2], covered[1::2]
                doc = np.searchsorted(begins, first, "right") - 1
                spans = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(doc, np.arange(len(begins))), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(first - begins[doc], pa.int32()),
                                                pa.array(last - begins[doc], pa.int32())], ["start", "end"]))
                result = {"n_words": pa.array(np.diff(begins) - 1), "hit_words": spans,
                          "item_ids": pa.array([sorted(x) for x in names], pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays([result.get(c, batch.column(i)) for i, c in
                                                  enumerate(batch.schema.names)], batch.schema.names)

    return docs.mapInArrow(search, docs.schema)


def leak_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    n_hit = F.expr("CAST(aggregate(hit_words, 0, (n, s) -> n + s.end - s.start) AS bigint)")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("item_ids")), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))

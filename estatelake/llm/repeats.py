"""Remove passages of ``length`` bytes or more that occur earlier in a corpus.

Every string of ``length`` bytes belongs to an anchor, the 32-byte string in it with
the smallest hash.  Successive strings with the same anchor form a segment, so
equal strings lie in segments of equal anchors, wherever they start:

1. Segments meet by anchor, as numbers only.  Of equal segments all but the first
   are repeats as a whole.  The first ones matter further where an anchor has
   different segments, which may share some of their strings.
2. The bytes of those segments are put together by anchor, and their suffixes are
   sorted, which gives the Burrows-Wheeler transform.  From the interval of all
   suffixes, breadth-first backward extension derives the intervals of suffixes with
   1, 2, 3, ... common first bytes, and stops at ``length``.  In each interval that is
   left, all strings but the first are repeats.
3. An anchor with very many different segments, as at the edge of a passage that most
   documents share, is sorted in parts of bounded size.  What no part finds repeated is
   compared once more across the parts, string by string.
4. The most frequent anchors, as in a passage that a third of all documents hold, would
   send too many segments to one task.  Theirs are dealt out by document, and each task's
   share counts as parts of its own.  Which anchors are frequent is judged by a sample of
   documents; that decides only where segments meet, not which strings are repeats.

Texts count as UTF-8, NULL as empty.  Documents are ordered by id; where ids are
NULL or repeat, by id, then text, with NULL last, so of repeated rows the first is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.llm.storage import stored

ANCHOR = 32
#: Bytes hashed together; longer texts are cut, with the overlap that keeps every string whole.
CHUNK = 1 << 20
#: Different segments of one anchor that are sorted together.
TOGETHER = 1024
#: Documents sampled for each partition to find frequent anchors, and how often those occur in the sample at least.
SAMPLED, FREQUENT = 20, 200
BASE = 0x9E3779B97F4A7C15
SEGMENT = [("anchor", np.uint64), ("content", np.uint64), ("key", np.int64), ("start", np.int32), ("strings", np.uint8),
           ("periodic", np.bool_)]
RUN = ["key", "start", "strings", "text"]


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.append(np.uint64(1), np.cumprod(np.full(n, b, np.uint64))) for b in (BASE, pow(BASE, -1, 1 << 64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def find_segments(pieces: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Anchor and content hash, piece, start in it and number of strings of each segment.

    ``periodic`` marks segments whose anchor occurs in them again: only there can a string equal another one
    of its own segment.
    """
    sizes = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"".join(pieces), np.uint8).astype(np.uint64)
    up, down = _powers(2 * CHUNK)
    if len(text) >= len(up):
        raise ValueError("too much text at once")
    before = np.append(np.uint64(0), np.cumsum((text + np.uint64(1)) * up[: len(text)]))
    grams = _mixed((before[ANCHOR:] - before[:-ANCHOR]) * down[: len(text) + 1 - ANCHOR])
    # The last bits tell equal strings apart, so that one stays smallest while the window moves on.
    place = np.arange(len(grams), dtype=np.uint64) & np.uint64(127)
    grams &= ~np.uint64(127)
    least = grams | place
    wide, width = 1, length - ANCHOR + 1
    while wide < width:
        step = min(wide, width - wide)
        least, wide = np.minimum(least[:-step], least[step:]), wide + step
    ends = np.cumsum(sizes)
    piece = np.repeat(np.arange(len(pieces)), np.maximum(sizes - length + 1, 0))
    first = np.maximum(sizes - length + 1, 0)
    at = np.arange(len(piece)) - np.repeat(np.cumsum(first) - first, first) + (ends - sizes)[piece]
    own = least[at]
    new = np.flatnonzero((np.diff(own, prepend=~own[:1]) != 0) | (np.diff(piece, prepend=-1) != 0))
    strings = np.diff(new, append=len(own))
    start = at[new]
    content = _mixed((before[start + strings + length - 1] - before[start]) * down[start] + strings.astype(np.uint64))
    # Of equal anchors in the last string, the first rule prefers one and the opposite rule another.
    last = start + strings - 1
    opposite = np.append(grams | place ^ np.uint64(127), ~np.uint64(0))
    other = np.minimum.reduceat(opposite, np.column_stack([last, last + width]).ravel())[::2] if len(last) else own[new]
    periodic = (other ^ own[new]) & np.uint64(127) != np.uint64(127)
    return {"periodic": periodic, "anchor": own[new] >> np.uint64(7), "content": content, "piece": piece[new],
            "start": start - (ends - sizes)[piece[new]], "strings": strings}


def _segments(batches: Iterator[pa.RecordBatch], length: int, parts: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Segments of the texts as packed numbers, one row for each part of the anchors.

    Segments of ``frequent`` anchors go to a part by their document.
    """
    def packed(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        found = find_segments([p[2] for p in pieces], length)
        piece = found.pop("piece")
        found["key"] = np.array([p[0] for p in pieces])[piece]
        found["start"] += np.array([p[1] for p in pieces])[piece]
        spread = np.where(np.isin(found["anchor"], frequent), _mixed(found["key"].astype(np.uint64)), found["anchor"])
        part = (spread % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        part, bounds = np.unique(part[order], return_index=True)
        columns = [[x.tobytes() for x in np.split(found[c][order].astype(t), bounds[1:])] for c, t in SEGMENT]
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *map(pa.array, columns)],
                                          ["part", *(c for c, _ in SEGMENT)])

    pieces, size = [], 0
    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
            text = text.as_buffer()
            for at in range(0, max(0, text.size - length + 1), CHUNK - length):
                piece = text[at : at + CHUNK - 1].to_pybytes()
                if size + len(piece) > CHUNK:
                    yield packed(pieces)
                    pieces, size = [], 0
                pieces.append((key, at, piece))
                size += len(piece)
    if pieces:
        yield packed(pieces)


def _frequent_anchors(docs: DataFrame, length: int, parts: int) -> np.ndarray:
    """The most frequent anchors, four for each part at most: any other one fills less than a quarter of a part."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _segments(batches, length, 1, np.empty(0, np.uint64)):
            found, times = np.unique(np.frombuffer(batch.column("anchor")[0].as_buffer(), np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(times)], ["anchor", "times"])

    sample = docs.sample(min(1.0, SAMPLED * parts / max(docs.count(), 1)), seed=0)
    often = (sample.select("key", "text").mapInArrow(count, "anchor bigint, times bigint")
             .groupBy("anchor").agg(F.sum("times").alias("times")).where(F.col("times") >= FREQUENT)
             .orderBy(F.desc("times"), "anchor").limit(4 * parts).collect())
    return np.array([row["anchor"] for row in often], np.uint64)


def _compare_segments(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Repeated segments, and with their anchor the first ones that may share strings with others.

    ``part`` is 0 where all segments of the anchor are sorted together, else a number above 0 that no other task uses
    for the same anchor.
    """
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    anchor, content, key, start, strings, periodic = (
        np.frombuffer(b"".join(v.as_buffer() for b in rows for v in b.column(c)), t) for c, t in SEGMENT)
    order = np.lexsort((start, key, content, anchor))
    anchor, content, key, start, strings, periodic = (
        x[order] for x in (anchor, content, key, start, strings, periodic))
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    first = new_anchor | np.append(True, content[1:] != content[:-1])
    different = np.add.reduceat(first, np.flatnonzero(new_anchor), dtype=np.int64)
    group = np.cumsum(new_anchor) - 1
    elsewhere = np.isin(anchor, frequent)  # other tasks hold further segments of the anchor
    wanted = np.flatnonzero(~first | periodic | elsewhere | (different > 1)[group])
    place = np.cumsum(first) - 1 - (np.cumsum(different) - different)[group]
    task = rows[0].column("part")[0].as_py() << 32
    part = np.where(elsewhere | (different > TOGETHER)[group], task + place // TOGETHER + 1, 0)
    for at in range(0, len(wanted), 100_000):
        some = wanted[at : at + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[some]), pa.array(start[some], pa.int64()), pa.array(strings[some], pa.int64()),
             pa.array(anchor[some].astype(np.int64), mask=~first[some]), pa.array(part[some])],
            ["key", "start", "strings", "anchor", "part"])


def _sort_suffixes(signs: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the row of each; all must differ within ``longest`` signs.

    The known length doubles each time, and only suffixes that are still tied are sorted again.
    """
    known = 4 if signs.max() < 1 << 15 else 1
    padded, pair = np.append(signs, np.zeros(known, np.int64)), signs
    for k in range(1, known):
        pair = pair << 15 | padded[k : k + len(signs)]
    rows = np.arange(len(signs))
    suffixes, rank = rows.copy(), np.zeros(len(signs), np.int64)
    while len(rows):
        order = np.argsort(pair)
        pair, own = pair[order], suffixes[rows][order]
        new = np.append(True, pair[1:] != pair[:-1])
        suffixes[rows] = own
        rank[own] = rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
        if known >= longest:
            break
        rows = rows[~(new & np.append(new[1:], True))]
        own = suffixes[rows]
        pair = rank[own] * len(signs) + rank[np.minimum(own + known, len(signs) - 1)]
        known *= 2
    return suffixes, rank


def common_prefix_groups(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the joined texts, and for each the number of its group of equal ``length`` bytes; no single ones."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes) - 1
    # Each text ends in a sign of its own, so no two suffixes are equal.
    signs = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + len(texts)
    signs[ends] = np.arange(len(texts))
    suffixes, rank = _sort_suffixes(signs, sizes.max())
    follows = rank[(suffixes + 1) % len(signs)]  # the row of a suffix without its first sign
    starts = np.diff(signs[suffixes], prepend=-1) != 0  # where an interval with one common sign starts
    open_ = np.flatnonzero(~starts)
    above, below = follows[open_ - 1], follows[open_]
    for _ in range(length - 1):
        interval = np.cumsum(starts, dtype=np.int32)
        apart = interval[above] != interval[below]
        starts[open_[apart]] = True
        open_, above, below = open_[~apart], above[~apart], below[~apart]
    group = np.cumsum(starts)
    members = np.union1d(open_, open_ - 1)
    return suffixes[members], group[members]


def _compare_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings in the segments of the partition, a few anchors at a time.

    Where an anchor has several parts, the runs of all other strings follow with their text.
    """
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows).sort_by([("anchor", "ascending"), ("part", "ascending")])
    anchor, part, key, start = (table.column(c).to_numpy() for c in ("anchor", "part", "key", "start"))
    text = table.column("text").to_pylist()
    size = np.cumsum([len(t) for t in text])
    new = np.append(np.flatnonzero((np.diff(anchor, prepend=anchor[0] - 1) != 0) | (np.diff(part, prepend=-1) != 0)), len(anchor))
    begin = 0
    for end, after in zip(new[1:], [*new[2:], None], strict=True):
        if after is not None and size[after - 1] - size[begin] < CHUNK:
            continue
        at, group = common_prefix_groups(text[begin:end], length)
        ends = np.cumsum([len(t) + 1 for t in text[begin:end]])
        begins = np.append(0, ends)
        of = np.searchsorted(ends, at, "right")
        place = start[begin:end][of] + at - begins[of]
        own = key[begin:end][of]
        order = np.lexsort((place, own, group))
        repeated = order[1:][group[order][1:] == group[order][:-1]]
        if part[begin:end].any():
            left = np.zeros(ends[-1] + 1, np.int8)
            split = np.flatnonzero(part[begin:end])
            left[begins[split]] = 1
            left[ends[split] - length] = -1
            left = np.cumsum(left, dtype=np.int8)
            left[at[repeated]] = 0
            edge = np.diff(left, prepend=0)
            first, sizes = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - np.flatnonzero(edge == 1)
            of = np.searchsorted(ends, first, "right")
            first -= begins[of]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[begin:end][of]), pa.array(start[begin:end][of] + first), pa.array(sizes),
                 pa.array([text[begin + i][a : a + n + length - 1] for i, a, n in zip(
                     of.tolist(), first.tolist(), sizes.tolist(), strict=True)], pa.binary())], RUN)
        own, place = own[repeated], place[repeated]
        order = np.lexsort((place, own))
        own, place = own[order], place[order]
        run = np.flatnonzero((np.diff(own, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 1))
        yield pa.RecordBatch.from_arrays([pa.array(own[run]), pa.array(place[run]), pa.array(np.diff(run, append=len(own))),
                                          pa.nulls(len(run), pa.binary())], RUN)
        begin = end


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each document's wanted segments."""
    for batch in batches:
        found = [(s["anchor"], s["part"], key, s["start"], text[s["start"] : s["start"] + s["size"]])
                 for key, text, segments in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "segments")), strict=True)
                 for s in segments]
        for at in range(0, len(found), 50_000):
            columns = zip(*found[at : at + 50_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (*[pa.int64()] * 4, pa.binary()), strict=True)], ["anchor", "part", "key", "start", "text"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join touching spans and cut them out."""
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column("kept").to_pylist(), batch.column("removed").to_pylist(), strict=True):
            merged: list[dict] = []
            for span in spans or ():
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(dict(span))
            bounds = [0, *(x for s in merged for x in (s["start"], s["end"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)))
            removed.append(merged)
        new = {"kept": pa.array(kept, pa.binary()), "removed": pa.array(removed, batch.schema.field("removed").type)}
        yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in batch.schema.names], batch.schema.names)


def _repeated_across_parts(runs: DataFrame, length: int) -> DataFrame:
    """All but the first of equal strings in the runs; a string has one row at most for each part of its anchor."""
    strings = (runs.select("key", "start", "text", F.explode(F.expr("sequence(0, CAST(strings AS int) - 1)")).alias("at"))
               .select("key", (F.col("start") + F.col("at")).alias("start"),
                       F.expr(f"unhex(md5(substring(text, at + 1, {length})))").alias("digest")))
    return (strings.withColumn("nth", F.row_number().over(Window.partitionBy("digest").orderBy("key", "start")))
            .where("nth > 1").select("key", "start", F.lit(1).cast("bigint").alias("strings")))


def remove_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, the ``removed`` byte spans and the ``kept`` bytes of every document."""
    if not ANCHOR <= length <= ANCHOR + 127:
        raise ValueError(f"length must be from {ANCHOR} to {ANCHOR + 127} bytes")
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"))
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").limit(1).count():
        docs = stored(docs.orderBy(F.asc_nulls_last("doc_id"), "text").withColumn("key", F.monotonically_increasing_id()))
    else:
        docs = docs.withColumn("key", F.col("doc_id").cast("bigint"))

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbers = ", ".join(f"{c} binary" for c, _ in SEGMENT)
    frequent = _frequent_anchors(docs, length, parts)
    compared = stored(
        docs.select("key", "text").mapInArrow(lambda b: _segments(b, length, parts, frequent), f"part int, {numbers}")
        .repartitionById(parts, "part")
        .mapInArrow(lambda b: _compare_segments(b, frequent), "key bigint, start bigint, strings bigint, anchor bigint, part bigint"))
    size = F.col("strings") + length - 1
    wanted = (compared.where("anchor IS NOT NULL")
              .groupBy("key").agg(F.collect_list(F.struct("start", size.alias("size"), "anchor", "part")).alias("segments")))
    shared = stored(docs.join(wanted, "key").select("key", "text", "segments")
                    .mapInArrow(_cut, "anchor bigint, part bigint, key bigint, start bigint, text binary")
                    .repartition("anchor", "part")
                    .mapInArrow(lambda b: _compare_strings(b, length), "key bigint, start bigint, strings bigint, text binary"))
    spans = (compared.where("anchor IS NULL").select("key", "start", "strings")
             .unionByName(shared.where("text IS NULL").select("key", "start", "strings"))
             .unionByName(_repeated_across_parts(shared.where("text IS NOT NULL"), length))
             .groupBy("key").agg(F.array_sort(F.collect_list(
                 F.struct("start", (F.col("start") + size).alias("end")))).alias("removed")))
    return (docs.join(spans, "key", "left")
            .select("doc_id", F.length("text").cast("bigint").alias("n_bytes"), "removed", F.col("text").alias("kept"))
            .mapInArrow(_remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, "
                                 "removed array<struct<start:bigint,end:bigint>>, kept binary"))


def repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

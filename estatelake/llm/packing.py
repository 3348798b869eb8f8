"""Pack tokenised documents into training windows without padding.

Each task packs the documents it reads, block by block, so nothing is shuffled:

1. A document's full windows become sequences of their own; what is left is a
   piece shorter than a window.
2. The pieces' lengths, in steps of a 64th of the window, form a histogram.  All
   combinations of up to six steps that fill a window are enumerated, and
   non-negative least squares finds how often to repeat each so that together
   they use up the histogram.  The counts are rounded down and carried out.  A
   combination overruns the window by less than its longest piece, whose end is
   cut off.
3. The remaining pieces and the cut ends are packed greedily, longest first, each
   cut where a window ends.  The last, partial window of a block is dealt out to
   sequences whose lengths are powers of two.

NULL text counts as empty, and an empty document is its end token alone.
Repeated rows are packed like any others; a NULL ``doc_id`` is passed on.  A task
that is run again packs the same rows alike, so long as it reads them in the same
order: store the result of a shuffle before packing it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.tokens import word_encoder

STEPS = 64
MOST_PARTS = 6
#: Tokens packed together: about 64 MB with their copies, and enough pieces for a smooth histogram.
BLOCK_TOKENS = 4_000_000


@cache
def combinations(total: int = STEPS, parts: int = MOST_PARTS) -> np.ndarray:
    """Every way to write ``total`` as a sum of at most ``parts`` whole numbers, ascending, led by zeros."""
    rows = np.array([[total]])
    done = [np.pad(rows, ((0, 0), (parts - 1, 0)))]
    for k in range(2, parts + 1):
        # Split the largest part in two, the smaller of which is no less than the parts before it.
        low = rows[:, -2] if k > 2 else np.ones(len(rows), int)
        choices = np.maximum(rows[:, -1] // 2 - low + 1, 0)
        source = np.repeat(np.arange(len(rows)), choices)
        part = np.arange(len(source)) - np.repeat(np.cumsum(choices) - choices, choices) + low[source]
        rows = np.column_stack([rows[source, :-1], part, rows[source, -1] - part])
        done.append(np.pad(rows, ((0, 0), (parts - k, 0))))
    return np.concatenate(done)


@cache
def usage(total: int = STEPS, parts: int = MOST_PARTS) -> np.ndarray:
    """How many pieces of each length (rows) every combination (columns) takes."""
    rows = combinations(total, parts)
    return np.stack([(rows == n).sum(axis=1) for n in range(1, total + 1)]).astype(float)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``, by the active-set method."""
    x, used = np.zeros(a.shape[1]), []
    for _ in range(3 * len(b)):
        gain = a.T @ (b - a @ x)
        gain[used] = 0
        best = int(gain.argmax())
        if gain[best] <= 1e-6 * max(1.0, b.max()):
            break
        used.append(best)
        while True:
            solved = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            now = x[used]
            if (solved > 0).all():
                x[used] = solved
                break
            falling = solved <= 0
            step = (now[falling] / np.maximum(now[falling] - solved[falling], 1e-300)).min()
            now = np.maximum(now + step * (solved - now), 0)
            now[falling & (now <= 1e-9)] = 0
            x[used] = now
            if (now > 0).all():
                break
            used = [k for k, v in zip(used, now, strict=True) if v > 0]
    return x


def pack_lengths(lengths: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Pieces (doc, start, length, sequence, offset) that cover documents of these lengths."""
    full, rest = lengths // window, lengths % window
    doc = np.repeat(np.arange(len(lengths)), full)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)) * window
    placed = [(doc, start, np.full(len(doc), window), np.arange(len(doc)), np.zeros(len(doc), int))]
    sequences = len(doc)

    doc = np.flatnonzero(rest)
    start, length = full[doc] * window, rest[doc]
    step = length * STEPS // window
    order = np.argsort(step, kind="stable")
    left = np.bincount(step, minlength=STEPS + 1)
    next_of = np.cumsum(left) - left
    left[0] = 0
    repeats = np.floor(nonnegative_least_squares(usage(), left[1:].astype(float)) + 1e-6).astype(int)
    taken = np.zeros(len(doc), bool)
    ends = []
    for k in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        parts, of_each = np.unique(combinations()[k][combinations()[k] > 0], return_counts=True)
        times = min(int(repeats[k]), *(left[parts] // of_each))
        if not times:
            continue
        columns = []
        for part, n in zip(parts, of_each, strict=True):
            columns.append(order[next_of[part] : next_of[part] + times * n].reshape(times, n))
            next_of[part] += times * n
            left[part] -= times * n
        pieces = np.concatenate(columns, axis=1)
        taken[pieces] = True
        long = length[pieces]
        over = long.sum(axis=1) - window
        last = pieces[:, -1]
        long[:, -1] -= over
        sequence = np.broadcast_to(sequences + np.arange(times)[:, None], pieces.shape)
        placed.append((doc[pieces], start[pieces], long, sequence, np.cumsum(long, axis=1) - long))
        ends.append((doc[last], start[last] + long[:, -1], over))
        sequences += times

    ends.append((doc[~taken], start[~taken], length[~taken]))
    doc, start, length = (np.concatenate(x) for x in zip(*ends, strict=True))
    order = np.argsort(-length, kind="stable")[: np.count_nonzero(length)]
    doc, start, length = doc[order], start[order], length[order]
    after = np.cumsum(length)
    total = int(after[-1]) if len(after) else 0
    sizes = [window] * (total // window) + [1 << b for b in range(window.bit_length(), -1, -1) if total % window >> b & 1]
    bounds = np.concatenate([[0], np.cumsum(sizes, dtype=int)])
    cuts = np.union1d(bounds, after)
    at, piece_length = cuts[:-1], np.diff(cuts)
    piece, sequence = np.searchsorted(after, at, "right"), np.searchsorted(bounds, at, "right") - 1
    placed.append((doc[piece], start[piece] + at - (after - length)[piece], piece_length,
                   sequences + sequence, at - bounds[sequence]))
    columns = (np.concatenate([x.ravel() for x in column]) for column in zip(*placed, strict=True))
    return dict(zip(("doc", "start", "length", "sequence", "offset"), columns, strict=True))


def pack_documents(docs: DataFrame, tokenizer: str, end_token: int, window: int = 4096,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``window`` tokens.

    ``tokenizer`` is a file readable on every executor, of a kind that drops white
    space.  Returns per piece: ``doc_id``, ``start`` in the document, ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.
    """
    if window % STEPS:
        raise ValueError(f"window must be a multiple of {STEPS}")
    narrow = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        first_sequence = TaskContext.get().partitionId() << 36
        keys, held, lengths, waiting = [], [], [], 0

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal first_sequence
            n, ids = np.concatenate(lengths), np.concatenate(held)
            placed = pack_lengths(n, window)
            order = np.lexsort((placed["offset"], placed["sequence"]))
            doc, start, length = (placed[c][order] for c in ("doc", "start", "length"))
            key, begins = pa.chunked_array(keys), np.cumsum(n) - n
            for i in range(0, len(doc), 10_000):
                part = slice(i, i + 10_000)
                begin = (begins[doc[part]] + start[part]).tolist()
                data = b"".join([ids[b : b + k].tobytes() for b, k in zip(begin, length[part].tolist(), strict=True)])
                at = np.concatenate([[0], np.cumsum(length[part] * 4)]).astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [key.take(pa.array(doc[part])).combine_chunks(), pa.array(start[part]), pa.array(length[part]),
                     binary, pa.array(n[doc[part]]), pa.array(first_sequence + placed["sequence"][order][part]),
                     pa.array(placed["offset"][order][part])],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            first_sequence += int(placed["sequence"].max()) + 1

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                ids, n = encoder.encode(some.column("text").to_pylist())
                ids = np.insert(ids, np.cumsum(n), end_token)
                keys.append(some.column("doc_id"))
                held.append(ids)
                lengths.append(n + 1)
                waiting += len(ids)
                if waiting >= BLOCK_TOKENS:
                    yield from block()
                    keys, held, lengths, waiting = [], [], [], 0
        if waiting:
            yield from block()

    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(pack, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                   "sequence_id bigint, offset bigint")


def packing_report(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, tokenizer, end_token=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

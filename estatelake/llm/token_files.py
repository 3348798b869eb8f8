"""Store the token ids of documents in files from which a single short document can be read.

The files hold blocks of documents in ascending order of their ids.  Each document's
token ids are compressed by themselves, with a zstandard dictionary that all of them
share: alone, short documents would hardly shrink.  A block lists the ids of its
documents and where each one's bytes end, so reading one document decompresses nothing
else, and the smallest and largest id of a block tell Parquet which blocks to skip.
Blocks name the dictionary by its hash, which is checked before anything is decompressed.

NULL text counts as empty: such a document holds the end token alone.  Documents without
an id come first and stay; those that share an id stay too, ordered by their text.
Other columns than these two are not stored.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.llm.storage import new_folder
from estatelake.llm.tokens import spaced_word_encoder

#: Bytes of compressed ids after which a block ends.
BLOCK_BYTES = 1 << 20
#: Arrays of ids are cut into pieces of this many bytes to train the dictionary on.
PIECE = 4096
BLOCKS = "last_id {kind}, shard int, start bigint, ids array<{kind}>, tokens array<bigint>, ends array<bigint>, frames binary, dictionary string"


def _width(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _encoded(texts: list[str | None], tokenizer: str, end_token: int) -> Iterator[np.ndarray]:
    """Each text's ids with the end token, as narrow as the vocabulary allows."""
    encoder = spaced_word_encoder(tokenizer)
    kind = _width(max(encoder.tokenizer.get_vocab_size(), end_token + 1))
    for at in range(0, len(texts), 500):
        ids, n = encoder.encode([text or "" for text in texts[at : at + 500]])
        ends = np.cumsum(n)
        yield from np.split(np.insert(ids, ends, end_token).astype(kind), (ends + np.arange(1, len(n) + 1))[:-1])


def train_dictionary(docs: DataFrame, tokenizer: str, end_token: int, examples: int = 1000, size: int = 1 << 16) -> bytes:
    """A dictionary of at most ``size`` bytes for the ids of texts like those of ``docs`` (``doc_id``, ``text``).

    At most ``examples`` documents are encoded and as many pieces of their ids used.  Both are
    chosen by hashes.  Where there is too little to train on, the pieces themselves are the dictionary.
    """
    chosen = (docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in _encoded(batch.column("text").to_pylist(), tokenizer, end_token):
                data = ids.tobytes()
                yield pa.RecordBatch.from_pydict({"piece": [data[at : at + PIECE] for at in range(0, len(data), PIECE)]})

    found = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").mapInArrow(pieces, "piece binary")
    samples = [bytes(row[0]) for row in found.orderBy(F.xxhash64("piece"), "piece").limit(examples).collect()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_token: int,
                      doc_id: str | Column = "doc_id", text: str | Column = "text") -> None:
    """Encode ``docs`` and write their ids beneath ``folder``, which must not exist yet.

    ``tokenizer`` is a byte-level tokenizer file that every executor can read.
    """
    spark = docs.sparkSession
    docs = docs.select((F.col(doc_id) if isinstance(doc_id, str) else doc_id).alias("doc_id"),
                       (F.col(text) if isinstance(text, str) else text).alias("text"))
    dictionary = train_dictionary(docs, tokenizer, end_token)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "hash string, content binary") \
        .coalesce(1).write.parquet(f"{folder}/dictionary")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        shard, before = TaskContext.get().partitionId(), 0
        keys, tokens, frames, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(frame) for frame in frames]).tolist()
            last = next((key for key in reversed(keys) if key is not None), None)
            row = [last, shard, before, keys, tokens, ends, b"".join(frames), digest]
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, schema, strict=True)],
                                              schema=schema)

        for batch in batches:
            key_type = batch.schema.field("doc_id").type
            schema = pa.schema([("last_id", key_type), ("shard", pa.int32()), ("start", pa.int64()), ("ids", pa.list_(key_type)),
                                ("tokens", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("frames", pa.binary()),
                                ("dictionary", pa.string())])
            for key, ids in zip(batch.column("doc_id").to_pylist(),
                                _encoded(batch.column("text").to_pylist(), tokenizer, end_token), strict=True):
                keys.append(key)
                tokens.append(len(ids))
                frames.append(compressor.compress(ids.tobytes()))
                held += len(frames[-1]) + 24
                if held >= BLOCK_BYTES:
                    yield block()
                    before += sum(tokens)
                    keys, tokens, frames, held = [], [], [], 0
        if keys:
            yield block()

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCKS.format(kind=kind)).write.parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str, doc_ids: Sequence | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of the stored documents.

    ``ids`` are little-endian unsigned 32-bit integers.  With ``doc_ids`` only those documents
    are decompressed, from the blocks that can hold them.
    """
    dictionaries = {row.hash: bytes(row.content) for row in spark.read.parquet(f"{folder}/dictionary").collect()}
    stored = spark.read.parquet(f"{folder}/blocks")
    # One row per written partition.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy("shard").agg(F.sum(F.expr("aggregate(tokens, 0L, (a, x) -> a + x)")).alias("n"))
    shards = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    if doc_ids is not None:
        wanted = sorted(set(doc_ids))
        stored = stored.where(F.col("last_id") >= wanted[0] if wanted else F.lit(False)).where(
            F.arrays_overlap("ids", F.array(*map(F.lit, wanted)).cast(stored.schema["ids"].dataType)))
    chosen = None if doc_ids is None else frozenset(doc_ids)
    kind = stored.schema["last_id"].dataType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {}
        for batch in batches:
            key_type = batch.schema.field("ids").type.value_type
            for row in batch.to_pylist():
                if row["dictionary"] not in readers:
                    content = dictionaries[row["dictionary"]]
                    if hashlib.sha256(content).hexdigest() != row["dictionary"]:
                        raise ValueError("the dictionary is not the one that the blocks were compressed with")
                    readers[row["dictionary"]] = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
                reader, frames = readers[row["dictionary"]], memoryview(row["frames"])
                start, begin, found = row["earlier"] + row["start"], 0, []
                for key, n, end in zip(row["ids"], row["tokens"], row["ends"], strict=True):
                    if chosen is None or key in chosen:
                        ids = reader.decompress(frames[begin:end])
                        found.append((key, start, n, np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4").tobytes()))
                    start, begin = start + n, end
                if found:
                    types = (key_type, pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)],
                                                     ["doc_id", "start", "n_tokens", "ids"])

    return stored.join(shards, "shard").drop("last_id").mapInArrow(
        documents, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")


def token_file_report(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in the written files, with a checksum of its ids as read back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_folder(spark)
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), folder, tokenizer, end_token=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

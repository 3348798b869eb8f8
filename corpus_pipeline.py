"""Turn raw documents into packed training sequences.

Each stage takes the documents that the previous one kept, with all their columns,
and is stored before the next one starts, so a lost executor costs part of one stage:

1. documents of low quality go;
2. of each group of near duplicates, the document with the smallest id stays;
3. documents that hold a passage of a benchmark item go;
4. personal data is masked;
5. the rest is tokenised and packed into sequences.

Stages keep documents with NULL text, as empty ones, and documents without an id.
Repeated rows are near duplicates, so one of them stays.  Columns beyond those used
are passed on, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.decontamination import RESULT, find_benchmark_passages
from estatelake.llm.packing import pack_documents
from estatelake.llm.pii import mask_pii
from estatelake.llm.quality import learn_quality, quality_score
from estatelake.llm.simhash import near_duplicates
from estatelake.llm.storage import stored

QUALITY_THRESHOLD = 0.3


def _unused(docs: DataFrame, name: str) -> str:
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold, learnt from the labelled ones among them."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(model) >= QUALITY_THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; one without an id only where the group has no other."""
    key = _unused(docs, "key")
    beyond_ids = F.lit(1 << 62) + F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1))
    keyed = docs.withColumn(key, F.coalesce("doc_id", beyond_ids))
    kept = near_duplicates(keyed, doc_id=key).where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    aside = {c: _unused(docs, f"own_{c}") for c in docs.columns if c.lower() in RESULT}
    found = find_benchmark_passages(docs.withColumnsRenamed(aside), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return (found.where(F.size("hit_words") == 0).drop(*RESULT)
            .withColumnsRenamed({new: old for old, new in aside.items()}))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the length brought up to date."""
    masked = mask_pii(docs)
    if "n_chars" not in docs.columns:
        return masked
    length = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars"))
    return masked.withColumn("n_chars", length)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with its token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_token=2)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

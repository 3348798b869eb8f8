"""Group spelling variants: rare words one edit away from a much more frequent one.

Words are runs of letters, counted over all texts.  Two words are near if one inserted,
deleted or replaced character turns one into the other.  An edit changes the counts of
few letters, so near words have letter counts at a squared distance of at most two.
That distance comes from matrix products: blocks of letter counts are multiplied with each
other, and only the pairs within the distance are compared character by character.

Blocks hold words of one length that also agree in how many letters they have of each of a
few groups of the alphabet.  An edit moves a word to a neighbouring block, so each block
meets only those.  More words mean more groups of letters, which keeps blocks small, and
blocks beyond ``BLOCK_CHARS`` are split, so no task holds a frequent length as a whole.

NULL text has no words, and a NULL id counts as an empty one.  Repeated rows count again.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.storage import stored

#: Characters of the words in one block, at most (but for a longer single word).
BLOCK_CHARS = 20_000
#: Letters are counted in so many columns; letters that share one only bring words closer together.
COLUMNS = 32
#: Distinct words that a task counts before it hands on what it has.
HELD_WORDS = 200_000


def count_words(docs: DataFrame, least_length: int = 7, drop_one_in: int | None = None,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``word`` and ``n`` for all runs of letters with at least ``least_length`` characters.

    Only A-Z are lower-cased.  ``drop_one_in`` makes misspellings to test with: where it divides the CRC-32 of
    ``<id>:<word>``, one character is missing from the word throughout the document.
    """
    letters = re.compile(f"[A-Za-zÀ-ÿ]{{{least_length},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Counter()
        for batch in batches:
            for key, body in zip(batch["key"], batch["text"], strict=True):
                words = Counter(letters.findall(body.encode().lower().decode())) if body else {}
                start = crc32(f"{key or ''}:".encode())
                for word, n in words.items():
                    h = crc32(word.encode(), start)
                    if drop_one_in and h % drop_one_in == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1 :]
                        if len(word) < least_length:
                            continue
                    held[word] += n
                if len(held) > HELD_WORDS:
                    yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                    held = Counter()
        if held:
            yield pd.DataFrame({"word": list(held), "n": list(held.values())})

    texts = docs.select(F.col(doc_id).cast("string").alias("key"), F.col(text).alias("text"))
    return texts.mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def letter_groups(words: DataFrame, groups: int) -> dict[int, int]:
    """Deal the letters out to groups that occur about equally often."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").groupBy("letter").count()
    sizes, group = [0] * groups, {}
    for letter, n in sorted(letters.collect(), key=lambda row: (-row[1], row[0])):  # as many rows as the alphabet has
        group[ord(letter)] = least = sizes.index(min(sizes))
        sizes[least] += n
    return group


def _codes(words: list[str]) -> np.ndarray:
    """One row of code points per word; all words have the same length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each word of ``a`` is one replaced or, if ``b`` is longer, one inserted character from that of ``b``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same_start = np.cumprod(a == b[:, :-1], axis=1).sum(axis=1)
    same_end = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= a.shape[1]


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Occurrences of each letter, in a type in which products of these counts are exact."""
    rows = np.arange(len(codes))[:, None] * COLUMNS + codes % COLUMNS
    counts = np.bincount(rows.ravel(), minlength=len(codes) * COLUMNS).reshape(-1, COLUMNS)
    return counts.astype(np.float32 if codes.shape[1] < 4096 else np.float64)


def near_pairs(a: np.ndarray, b: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` that are one edit apart; each pair once if both are the ``same`` block."""
    x, y = letter_counts(a), letter_counts(b)
    distance = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    i, j = np.nonzero(distance <= 2)
    if same:
        i, j = i[i < j], j[i < j]
    found = one_edit_apart(a[i], b[j])
    return i[found], j[found]


def _best(words: list[str], i: np.ndarray, j: np.ndarray, others: list[str], n: np.ndarray) -> pd.DataFrame:
    """Per word ``i`` that has near words ``j``: their number and the most frequent one, the first of equals."""
    order = np.lexsort((j, -n[j], i))
    i, j = i[order], j[order]
    word, first, near = np.unique(i, return_index=True, return_counts=True)
    best = j[first]
    return pd.DataFrame({"word": [words[w] for w in word], "n_near": near, "form": [others[b] for b in best], "form_n": n[best]})


def compare_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            a, b = list(row.words), list(row.other_words)
            i, j = near_pairs(_codes(a), _codes(b), row.same)
            if len(i):
                yield _best(a, i, j, b, np.asarray(row.other_counts))
                yield _best(b, j, i, a, np.asarray(row.counts))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word (``form``, ``form_n``) of all words that have one.

    ``words`` holds distinct words with their frequencies ``n``.
    """
    groups = max(2, round(math.log10(words.count() + 1)) - 1)
    group = letter_groups(words, groups)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = []
            for word in batch["word"]:
                cell = np.zeros(groups, "<i4")
                for letter in word:
                    cell[group[ord(letter)]] += 1
                cells.append(cell.tobytes())
            yield batch.assign(cell=cells)

    @F.pandas_udf("array<binary>")
    def reachable(cells: pd.Series) -> pd.Series:
        """The cell itself, those with one more letter, and those with a letter of an earlier group replaced by a later one's."""
        one = np.eye(groups, dtype=int)
        moves = np.array([one[0] * 0, *one, *(one[up] - one[down] for up in range(groups) for down in range(up))])
        return cells.map(lambda cell: [(np.frombuffer(cell, "<i4") + move).astype("<i4").tobytes() for move in moves])

    placed = stored(words.mapInPandas(place, "word string, n bigint, cell binary"))
    cells = stored(placed.groupBy("cell").agg(F.ceil(F.sum(F.length("word")) / BLOCK_CHARS).alias("parts")))
    blocks = stored(placed.join(cells, "cell").groupBy("cell", F.expr("pmod(xxhash64(word), parts)").alias("part"))
                    .agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("rows"))
                    .select("cell", "part", F.col("rows.word").alias("words"), F.col("rows.n").alias("counts")))
    links = (cells.select("cell", F.explode(reachable("cell")).alias("other"))
             .join(cells.select(F.col("cell").alias("other")), "other", "left_semi"))
    others = blocks.select(F.col("cell").alias("other"), F.col("part").alias("other_part"),
                           F.col("words").alias("other_words"), F.col("counts").alias("other_counts"))
    pairs = blocks.join(links, "cell").join(others, "other").where("cell <> other OR part <= other_part").select(
        "words", "counts", "other_words", "other_counts", F.expr("cell = other AND part = other_part").alias("same"))
    found = pairs.mapInPandas(compare_blocks, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def follow(links: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``, the end of the chain that starts at ``form``; chains have at most ``steps`` links."""
    roots = stored(links.select("word", F.col("form").alias("root")))
    for _ in range(steps.bit_length()):  # each round doubles the links followed
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The form that each word is probably a variant of: its most frequent near word, if ``times`` as frequent.

    ``words`` holds distinct words and ``n``.  Returns ``word``, ``form``, ``root`` (where the chain of forms ends,
    the word itself if it has none), ``n``, ``n_near`` and ``form_n``.
    """
    near = stored(words.join(near_words(words), "word", "left").withColumn("is_variant", F.expr(f"form_n >= {times} * n")))
    most = words.agg(F.max("n")).first()[0] or 1
    roots = follow(near.where("is_variant"), int(math.log(most, times)) + 1)
    return near.join(roots, "word", "left").select(
        "word", F.expr("if(is_variant, form, NULL)").alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.expr("if(is_variant, form_n, NULL)").alias("form_n"))


def spelling_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Variants among the words of all documents, in which one of 31 words per document has lost a letter."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return spelling_variants(stored(count_words(docs, drop_one_in=31).where("n >= 2")))

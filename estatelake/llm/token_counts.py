"""Token counts that follow edits without encoding a document again.

A text is cut into leaves of about ``LEAF`` characters, at single spaces between
words, where the tokenizer cuts as well, so the counts of leaves add up.  A binary
tree over the leaves sums their characters and tokens.  An edit descends the tree to
the leaves it touches, taking in two characters of context, since those decide
whether the cuts beside it still hold.  Only these leaves are encoded again, and the
sums above them updated.

NULL text counts as empty.  A text without such spaces is one leaf.  Edits beyond the
end of the text are moved to its end; a NULL list of edits changes nothing, nor does
a NULL edit.  Rows are independent of each other, so ids may be NULL or repeat.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF = 250
CUT = re.compile(r"(?<=\S) (?=\S)")
#: How the tokenizer splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def load_encoding(ranks: str) -> tiktoken.Encoding:
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def cut_leaves(text: str) -> list[str]:
    leaves, at = [], 0
    while at < len(text):
        cut = CUT.search(text, at + LEAF)
        end = cut.start() if cut else len(text)
        leaves.append(text[at:end])
        at = end
    return leaves


def _sum_up(sums: np.ndarray, low: int, high: int) -> None:
    """Update the nodes above those from ``low`` to ``high``, which lie on one level."""
    while low > 1:
        low, high = low // 2, high // 2
        sums[low : high + 1] = sums[2 * low : 2 * high + 2].reshape(-1, 2).sum(axis=1)


class CountTree:
    """Sums of characters and tokens; node n has the children 2n and 2n + 1, node 1 is the root, node 0 is unused."""

    def __init__(self, count: Callable[[str], int], chars: np.ndarray, tokens: np.ndarray):
        self.count, self.chars, self.tokens = count, np.array(chars, np.int32), np.array(tokens, np.int32)
        self.leaves = int(np.count_nonzero(self.chars[len(self.chars) // 2 :]))
        self.encoded = 0

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> CountTree:
        tree = cls(count, [0, 0], [0, 0])
        tree._replace(0, 0, text)
        return tree

    def _replace(self, first: int, last: int, text: str) -> None:
        """Put the leaves of ``text`` in place of those from ``first`` up to ``last``."""
        new = cut_leaves(text)
        self.encoded += len(text)
        half, leaves = len(self.chars) // 2, self.leaves + len(new) - (last - first)
        size = 1 << max(0, leaves - 1).bit_length()
        updated = []
        for sums, values in ((self.chars, [len(x) for x in new]), (self.tokens, [self.count(x) for x in new])):
            if len(new) == last - first:
                sums[half + first : half + last] = values
                if new:
                    _sum_up(sums, half + first, half + last - 1)
            else:
                old, sums = sums[half : half + self.leaves], np.zeros(2 * size, np.int32)
                sums[size : size + leaves] = [*old[:first], *values, *old[last:]]
                _sum_up(sums, size, 2 * size - 1)
            updated.append(sums)
        self.chars, self.tokens = updated
        self.leaves = leaves

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it starts; the last leaf for places beyond the end."""
        half = len(self.chars) // 2
        if place >= self.chars[1]:
            return self.leaves - 1, int(self.chars[1] - self.chars[half + self.leaves - 1])
        node, start = 1, 0
        while node < half:
            node *= 2
            if place - start >= self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node - half, start

    def edit(self, text: str, start: int, end: int, new: str) -> str:
        """Replace ``text[start:end]``; returns the new text."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        if not self.leaves:
            self._replace(0, 0, new)
            return new
        first, begin = self.find(max(start - 2, 0))
        last, stop = self.find(end)
        stop += int(self.chars[len(self.chars) // 2 + last])
        self._replace(first, last + 1, text[begin:start] + new + text[end:stop])
        return text[:start] + new + text[end:]


def count_tokens(docs: DataFrame, ranks: str, text: str = "text", edits: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the sums behind it and ``encoded_chars``, the characters that this call encoded.

    ``ranks`` is a file of byte-pair ranks that every executor can read.  ``edits`` names
    a column of arrays of (``start``, ``end``, ``new``), applied in order to the text as it
    is by then; ``text`` becomes the edited text and the column is dropped.  The sums are
    ``tree_chars`` and ``tree_tokens``.  Where ``docs`` has them from an earlier call, only
    the leaves that edits touch are encoded.
    """
    made = ("tree_chars", "tree_tokens", "n_tokens", "encoded_chars")
    trees = [F.col(c) if c in docs.columns else F.lit(None).cast("array<int>") for c in made[:2]]
    changes = [F.col(f"`{edits}`.{part}") if edits else F.lit(None).cast(f"array<{kind}>")
               for part, kind in (("start", "int"), ("end", "int"), ("new", "string"))]

    @F.pandas_udf("text string, tree_chars array<int>, tree_tokens array<int>, n_tokens bigint, encoded_chars bigint")
    def update(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks)

        def count(part: str) -> int:
            return len(encoding.encode_ordinary(part))

        for columns in batches:
            rows = []
            for body, chars, tokens, *edited in zip(*columns, strict=True):
                body = body or ""
                tree = CountTree.of(body, count) if chars is None else CountTree(count, chars, tokens)
                for start, end, new in zip(*edited, strict=True) if edited[0] is not None else ():
                    if not (pd.isna(start) or pd.isna(end)):
                        body = tree.edit(body, int(start), int(end), new or "")
                rows.append((body, tree.chars, tree.tokens, int(tree.tokens[1]), tree.encoded))
            yield pd.DataFrame(rows, columns=["text", *made])

    result = "updated"
    while result in docs.columns:
        result += "_"
    updated = docs.withColumn(result, update(F.col(f"`{text}`"), *trees, *changes))
    new_text = F.col(f"{result}.text") if edits else F.col(f"`{text}`")
    others = [new_text.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c not in (*made, edits)]
    return updated.select(*others, *(f"{result}.{c}" for c in made))

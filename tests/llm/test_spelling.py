import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from estatelake.llm.spelling import _codes, count_words, near_pairs, spelling_variants
from tests.llm.rows import documents, odd_documents


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(n: dict) -> set:
    """All words compared with all others."""
    rows, forms = {}, {}
    for word in n:
        others = sorted((other for other in n if near(word, other)), key=lambda other: (-n[other], other))
        if others and n[others[0]] >= 10 * n[word]:
            forms[word] = others[0]
        rows[word] = len(others)
    found = set()
    for word, n_near in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        found.add((word, forms.get(word), root, n[word], n_near, n[forms[word]] if word in forms else None))
    return found


def test_variants_equal_plain_comparison(spark):
    pick = random.Random(5)
    n = Counter()
    for _ in range(150):
        word = "".join(pick.choices("abcdeéÀ", k=pick.randint(7, 10)))
        for times in (2000, 150, 9, 1):
            n[word] += pick.randint(times, 3 * times)
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", pick.choice("abc"), word[at] + "e"]) + word[at + 1 :]
    n["z" * 5000], n["z" * 5001] = 3, 70
    words = spark.createDataFrame(list(n.items()), "word string, n bigint")
    assert {tuple(row) for row in spelling_variants(words).collect()} == plain_variants(n)
    assert spelling_variants(words.limit(0)).count() == 0


def test_each_pair_is_found_once():
    words = ["".join(random.Random(i).choices("ab", k=8)) for i in range(90)]
    codes = _codes(sorted(set(words)))
    i, j = near_pairs(codes, codes, same=True)
    want = {(x, y) for x in range(len(codes)) for y in range(x + 1, len(codes)) if (codes[x] != codes[y]).sum() == 1}
    assert len(i) == len(want) and set(zip(i.tolist(), j.tolist(), strict=True)) == want
    assert not len(near_pairs(codes, np.empty((0, 9), codes.dtype), same=False)[0])


def test_words_are_counted_with_made_misspellings(spark):
    texts = ["Éclairage ÉCLAIRAGE x1garden-Gardens window×÷ab", None, "", "marketplace " * 50, *(f"lantern{'s' * i} lanterns" for i in range(60))]
    docs = documents(spark, texts).unionByName(odd_documents(spark), allowMissingColumns=True)
    want = Counter()
    for row in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            run = re.sub("[A-Z]", lambda letter: letter[0].lower(), run)
            h = crc32(f"{'' if row.doc_id is None else row.doc_id}:{run}".encode())
            want[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 31 == 0 else run] += 1
    found = {row.word: row.n for row in count_words(docs, drop_one_in=31).collect()}
    assert found == {word: n for word, n in want.items() if len(word) >= 7}
    assert count_words(docs.where(F.lit(False))).count() == 0

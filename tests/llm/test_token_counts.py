import os
import random

from pyspark.sql import functions as F

from estatelake.llm import token_counts
from estatelake.llm.token_counts import CountTree, count_tokens, load_encoding
from tests.llm.rows import odd_documents, sentence

PARTS = ["the ", "of", " ", "'s", "\n", "  ", "x1", " über", "…", ", ", "foo bar baz ", "\x1c", "\xa0"]
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def count(text):
    return len(load_encoding(RANKS).encode_ordinary(text or ""))


def test_counts_follow_random_edits(monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF", 20)
    pick = random.Random(1)
    for _ in range(150):
        text = "".join(pick.choices(PARTS, k=pick.randint(0, 120)))
        tree = CountTree.of(text, count)
        for _ in range(6):
            start = pick.randint(0, len(text) + 3)
            end, new = start + pick.randint(0, 30), "".join(pick.choices(PARTS, k=pick.randint(0, 12)))
            want = text[:start] + new + text[end:]
            text = tree.edit(text, start, end, new)
            assert text == want and tree.tokens[1] == count(text) and tree.chars[1] == len(text)


def test_only_edited_leaves_are_encoded_again(spark):
    docs = spark.createDataFrame([(1, sentence(1, 50_000))], "doc_id bigint, text string")
    first = count_tokens(docs, RANKS).withColumn("edits", F.expr("array(struct(1000 AS start, 1010 AS end, 'new' AS new))"))
    row = count_tokens(first, RANKS, edits="edits").first()
    assert row.n_tokens == count(row.text) and row.encoded_chars < 1000


def test_odd_rows(spark):
    edits = '[{"start": 0, "end": 1, "new": "x"}, null, {"start": 9999999, "end": 5}]'
    kind = "array<struct<start:int,end:int,new:string>>"
    docs = odd_documents(spark).withColumn("edits", F.when(F.col("doc_id") > 2, F.from_json(F.lit(edits), kind)))
    rows = count_tokens(docs, RANKS, edits="edits").collect()
    assert len(rows) == docs.count() and all(r.n_tokens == count(r.text) and r.key == "own" for r in rows)
    assert count_tokens(docs.limit(0), RANKS).count() == 0

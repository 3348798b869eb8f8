import re

from pyspark.sql import functions as F

from estatelake.llm import decontamination
from estatelake.llm.decontamination import find_benchmark_passages
from tests.llm.rows import documents, odd_documents, sentence

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, body in items:
        other = words(body)
        size = min(10, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if other else set()
        for at in range(len(own) - size + 1):
            if tuple(own[at : at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_hits_equal_brute_force_in_one_or_many_blocks(spark, monkeypatch):
    items = [(i, sentence(100 + i, n)) for i, n in enumerate((40, 12, 10, 9, 2, 1, 25))] + [(7, ""), (8, None), (9, sentence(100, 40))]
    texts = [sentence(i, 120) + ". " + (items[i % 10][1] or "").upper().replace(" ", ", ") + " – " + sentence(i, 9) for i in range(20)]
    docs = documents(spark, [*texts, items[0][1][10:], None, "", "a b"])
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for chars in (decontamination.BLOCK_CHARS, 300):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", chars)
        for row in find_benchmark_passages(docs, benchmark).collect():
            hits = sum(s.end - s.start for s in row.hit_words)
            assert (row.n_words, hits, row.item_ids) == expected(row.text, items)


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(None, sentence(1, 80)), (1, None)], "item_id bigint, text string")
    found = find_benchmark_passages(docs, items)
    assert found.count() == docs.count()
    assert {r.doc_id for r in found.where(F.size("hit_words") > 0).collect()} >= {1, 8}
    assert found.where(F.size("item_ids") > 0).count() == 0
    assert find_benchmark_passages(docs, items.limit(0)).where(F.size("hit_words") > 0).count() == 0
    assert find_benchmark_passages(docs.limit(0), items).count() == 0

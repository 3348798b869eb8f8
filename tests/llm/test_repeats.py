import random
from collections import Counter

import numpy as np
import pyarrow as pa

from estatelake.llm import repeats
from estatelake.llm.repeats import SEGMENT, TOGETHER, _compare_segments, common_prefix_groups, remove_repeats
from tests.llm.rows import documents, odd_documents, sentence


def expected(texts):
    seen, results = set(), []
    for text in texts:
        raw, covered = (text or "").encode(), set()
        for at in range(len(raw) - 99):
            part = raw[at : at + 100]
            if part in seen:
                covered.update(range(at, at + 100))
            seen.add(part)
        results.append(bytes(b for i, b in enumerate(raw) if i not in covered))
    return results


def test_groups_are_all_equal_strings():
    texts = [b"abcabcabcx", b"xabcabc", b"abc", b"", b"cabc"]
    joined = b"\0".join(texts) + b"\0"
    places, groups = common_prefix_groups(texts, 4)
    found = {}
    for place, group in zip(places.tolist(), groups.tolist(), strict=True):
        found.setdefault(group, set()).add(place)
    want = {}
    for at in range(len(joined) - 3):
        if b"\0" not in joined[at : at + 4]:
            want.setdefault(joined[at : at + 4], set()).add(at)
    assert sorted(map(sorted, found.values())) == sorted(sorted(v) for v in want.values() if len(v) > 1)


def test_kept_bytes_equal_brute_force(spark):
    pick = random.Random(4)
    passages = [sentence(i, 25) for i in range(6)] + ["Ö " * 90, "ab" * 120, "x" * 500]
    texts = [" ".join(pick.choice(passages) if pick.random() < 0.5 else sentence(1000 + 10 * i + k, 12) for k in range(6))
             for i in range(60)] + [None, "", "short", "y" * 99, "y" * 100, "y" * 101]
    texts += texts[:5]
    rows = remove_repeats(documents(spark, texts).repartition(4)).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in rows] == expected(texts)
    for row, text in zip(rows, texts, strict=True):
        raw = (text or "").encode()
        assert row.n_bytes == len(raw) == len(row.kept) + sum(s.end - s.start for s in row.removed)


def test_passage_that_very_many_documents_share(spark):
    pick = random.Random(7)
    passage = sentence(1, 30)
    texts = [f"{pick.getrandbits(400):x} {i % 7} {passage} {i % 5} {pick.getrandbits(400):x}" for i in range(3 * TOGETHER)]
    rows = remove_repeats(documents(spark, texts).repartition(4)).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in rows] == expected(texts)


def packed(part, **values):
    """One packed row of segments, as the tasks exchange them."""
    n = len(values["anchor"])
    columns = [pa.array([np.asarray(values.get(c, np.ones(n))).astype(t).tobytes()]) for c, t in SEGMENT]
    return pa.RecordBatch.from_arrays([pa.array([part]), *columns], ["part", *(c for c, _ in SEGMENT)])


def test_segments_sorted_together_are_bounded():
    n = 2 * TOGETHER + 5
    row = packed(0, anchor=np.append(np.full(n, 9), [5, 5, 12]), content=np.append(np.arange(n), [1, 2, 3]), key=np.arange(n + 3))
    found = pa.Table.from_batches(_compare_segments(iter([row]), np.empty(0, np.uint64)))
    sizes = Counter(zip(found["anchor"].to_pylist(), found["part"].to_pylist(), strict=True))
    assert sizes == {(5, 0): 2, (9, 1): TOGETHER, (9, 2): TOGETHER, (9, 3): 5, (12, 0): 1}


def test_tasks_number_their_parts_of_a_frequent_anchor_apart():
    found = [pa.Table.from_batches(_compare_segments(iter([packed(task, anchor=[9, 9], content=[4, 4], key=[task, task + 10])]),
                                                     np.array([9], np.uint64))) for task in (0, 1)]
    assert [t["anchor"].to_pylist() for t in found] == [[9, None], [9, None]]
    assert found[0]["part"][0].as_py() != found[1]["part"][0].as_py() and min(t["part"][0].as_py() for t in found) > 0


def test_segments_of_a_shared_passage_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FREQUENT", 20)
    monkeypatch.setattr(repeats, "SAMPLED", 1000)
    passage = sentence(1, 60)
    texts = [f"{sentence(100 + i, 20)} {passage if i % 3 else 'y' * 150} {sentence(900 + i, 20)}" for i in range(240)]
    docs = documents(spark, texts).repartition(4)
    frequent = repeats._frequent_anchors(docs.withColumn("key", docs.doc_id), 100, 8)
    assert 0 < len(frequent) <= 32
    rows = [(i, t.encode()) for i, t in enumerate(texts)]
    batch = pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows], pa.binary())], ["key", "text"])
    held = [np.isin(np.frombuffer(a, np.uint64), frequent).sum()
            for b in repeats._segments(iter([batch]), 100, 8, frequent) for a in b["anchor"].to_pylist()]
    assert len(held) == 8 and max(held) < 0.3 * sum(held)
    found = remove_repeats(docs).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in found] == expected(texts)


def test_odd_rows_keep_the_first_copy(spark):
    docs = odd_documents(spark)
    kept = [(r.doc_id, bytes(r.kept)) for r in remove_repeats(docs).collect()]
    assert len(kept) == docs.count()
    assert sorted(len(k) for i, k in kept if i == 2) == [0, len(sentence(2, 80).encode())]
    assert remove_repeats(docs.limit(0)).count() == 0

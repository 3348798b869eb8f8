from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelake.llm.manifest import FIELDS, address, leaf_digest, merkle_manifest, runs
from tests.llm.rows import odd_documents


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree and, for each leaf, its siblings level by level, left to right."""
    beside, members, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        higher, above = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for slot in range(len(run)):
                for leaf in members[at + slot]:
                    beside[leaf] += run[:slot] + run[slot + 1 :]
            higher.append(digest(*run))
            above.append(sum(members[at : at + 16], []))
        nodes, members = higher, above
    return nodes[0], beside


def plain_manifest(rows: list) -> dict:
    sources = {}
    for row in rows:
        text = [f"{len(str(row[c]).encode())}:{row[c]}" if row[c] is not None else "-" for c in FIELDS]
        sources.setdefault((row.source is not None, (row.source or "").encode()), []).append((row.doc_id, digest(*text)))
    tops, found = [], []
    for _, leaves in sorted(sources.items()):
        leaves.sort(key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
        top, beside = plain_tree([leaf for _, leaf in leaves])
        found.append((top, leaves, beside))
        tops.append(top)
    root, above = plain_tree(tops)
    return sorted((str(key), leaf, top, root, digest(*own, *high), root, True)
                  for (top, leaves, beside), high in zip(found, above, strict=True)
                  for (key, leaf), own in zip(leaves, beside, strict=True))


@pytest.mark.parametrize("height", [1, 2, 3, 4])
def test_every_run_has_its_own_address(height):
    at = [address(height, depth, np.arange(16**depth)) for depth in range(height)]
    assert sorted(np.concatenate(at)) == list(range(runs(height)))


def test_manifest_equals_plain_trees(spark):
    """One source is larger than a block, and there are more sources than one run holds."""
    rows = [(i * 7 % 10_007, "hot" if i % 5 < 3 else f"é{i % 39}", "en", i, f"Text {i}") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars int, text string").repartition(5)
    assert sorted((str(r[0]), *r[1:]) for r in merkle_manifest(docs).collect()) == plain_manifest(docs.collect())


def test_odd_rows_and_changes(spark):
    docs = odd_documents(spark).drop("received", "digest").withColumns(
        {"source": F.when(F.col("doc_id") > 3, F.lit("s")), "lang": F.lit(None).cast("string"), "n_chars": F.length("text"),
         "digest": F.lit("own"), "tree": F.lit("own")})
    assert sorted((str(r[0]), *r[1:]) for r in merkle_manifest(docs).collect()) == plain_manifest(docs.collect())
    now = F.when(F.col("doc_id").isin(1, 4), leaf_digest([F.upper("text") if c == "text" else c for c in FIELDS]))
    checked = merkle_manifest(docs, now).collect()
    assert {r.doc_id for r in checked if not r.verified} == {1} and len({r.root for r in checked}) == 1
    assert merkle_manifest(docs.limit(0)).count() == 0

import numpy as np
import pytest
import xxhash

from estatelake.llm import simhash
from estatelake.llm.components import connected_components
from estatelake.llm.simhash import GrayIndex, bucket_masks, fingerprint, gray_rank, near_code_links, near_duplicates
from tests.llm.rows import documents, odd_documents, sentence


def near_codes(n, seed=0):
    rng = np.random.default_rng(seed)
    codes = rng.integers(0, 2**63, max(1, n // 20), dtype=np.uint64)[rng.integers(0, max(1, n // 20), n)]
    for _ in range(5):
        codes = codes ^ np.where(rng.random(n) < 0.5, np.uint64(1) << rng.integers(0, 64, n, dtype=np.uint64), np.uint64(0))
    return codes


def labels_by_brute_force(codes, bucket):
    near = (np.bitwise_count(codes[:, None] ^ codes) <= 4) & (bucket[:, None] == bucket)
    labels = np.arange(len(codes))
    while ((new := np.where(near, labels, len(codes)).min(axis=1)) != labels).any():
        labels = new
    return labels


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One\ttwo  THREE four five six"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), seed=42) for i in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert fingerprint(text) % 2**64 == want
    assert fingerprint("Two Words") % 2**64 == xxhash.xxh64_intdigest("two words", seed=42)
    assert fingerprint(None) == fingerprint(" \n") == 0


@pytest.mark.parametrize(("n", "buckets"), [(1, 1), (300, 4), (1500, 1)])
def test_index_finds_all_links(n, buckets):
    codes, bucket = near_codes(n), np.sort(np.arange(n) % buckets)
    order = np.lexsort((gray_rank(codes), bucket))
    assert (GrayIndex(bucket, codes[order]).link(4) == labels_by_brute_force(codes[order], bucket)).all()


def test_near_codes_share_a_bucket():
    rng = np.random.default_rng(1)
    for count in (10, 10**9):
        masks = bucket_masks(4, count)
        for _ in range(200):
            flips = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert any(flips & mask == 0 for mask in masks)


def test_large_buckets_are_cut_without_losing_links(spark, monkeypatch):
    codes = np.unique(near_codes(600))
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 20)
    table = spark.createDataFrame([(i, int(c.view(np.int64))) for i, c in enumerate(codes)], "node bigint, code bigint")
    found = {r.node: r.component for r in connected_components(near_code_links(table, 4)).collect()}
    want = labels_by_brute_force(codes, np.zeros(len(codes)))
    assert [found.get(i, i) for i in range(len(codes))] == want.tolist()


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i + 1, i) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_copies_and_odd_rows(spark):
    long = sentence(5, 400)
    found = near_duplicates(documents(spark, [sentence(1, 300), long, long + " end", long, "", None], 10)).collect()
    assert [r.component_id for r in sorted(found)] == [10, 11, 11, 11, 14, 14]
    odd = near_duplicates(odd_documents(spark))
    assert odd.count() == odd_documents(spark).count()
    assert {r.component_id for r in odd.where("fingerprint = 0").collect()} == {3}
    assert near_duplicates(odd_documents(spark).limit(0)).count() == 0

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from estatelake.llm.packing import combinations, nonnegative_least_squares, pack_documents, pack_lengths
from tests.llm.rows import odd_documents


def test_combinations_are_all_partitions():
    rows = combinations(12, 3)
    assert len(rows) == 19 and (rows.sum(axis=1) == 12).all() and len(np.unique(rows, axis=0)) == 19


def test_least_squares_finds_a_known_solution():
    a = np.random.default_rng(0).random((6, 20))
    x = np.zeros(20)
    x[[3, 11]] = 2, 5
    found = nonnegative_least_squares(a, a @ x)
    assert (found >= 0).all() and np.allclose(a @ found, a @ x)


@pytest.mark.parametrize("lengths", [[], [1], [4096], [4097, 8192, 3], [700] * 3000, list(range(1, 5000, 7))])
def test_pieces_cover_documents_and_fill_sequences(lengths):
    lengths = np.array(lengths, int)
    packed = pack_lengths(lengths, 4096)
    order = np.lexsort((packed["start"], packed["doc"]))
    doc, start, length = (packed[c][order] for c in ("doc", "start", "length"))
    assert (np.bincount(doc, length, len(lengths)) == lengths).all() and (length > 0).all()
    same = doc[1:] == doc[:-1]
    assert ((start + length)[:-1][same] == start[1:][same]).all() and not start[np.append(True, ~same)[: len(start)]].any()
    totals = np.bincount(packed["sequence"], packed["length"]).astype(int)
    assert ((totals & (totals - 1)) == 0).all() and (totals <= 4096).all()
    assert (totals < 4096).sum() <= 12


def test_ids_round_trip_for_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = odd_documents(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    pieces = pack_documents(docs, path, end_token=2).toPandas().sort_values(["doc_id", "start"])
    joined = pieces.groupby("doc_id")["ids"].apply(b"".join)
    tokenizer = Tokenizer.from_file(path)
    for row in docs.collect():
        want = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(joined[row.doc_id], "<u4").tolist() == want
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id")["length"].cumsum() - placed["length"] == placed["offset"]).all()
    assert pack_documents(odd_documents(spark), path, end_token=2).where("start = 0").count() == odd_documents(spark).count()
    assert pack_documents(docs.limit(0), path, end_token=2).count() == 0

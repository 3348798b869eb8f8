import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estatelake.llm.token_files import read_token_files, write_token_files
from estatelake.llm.tokens import SpacedWordEncoder
from tests.llm.rows import documents, odd_documents, sentence


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_texts_cut_at_spaces_give_the_tokenizers_ids(tokenizer):
    pick = np.random.default_rng(3)
    parts = ["a", " ", "  ", "\n", "\t", " ", "b1", "é", "\x1f", "\x1c", ".", "'s", "　", "\r\n", "日本", " Wort", "\nNext", ","]
    texts = ["".join(pick.choice(parts, pick.integers(0, 25))) for _ in range(3000)]
    encoder = SpacedWordEncoder(tokenizer, max_words=500)
    for some in (texts[:1000], texts[1000:], texts):
        ids, n = encoder.encode(some)
        want = [e.ids for e in Tokenizer.from_file(tokenizer).encode_batch(some, add_special_tokens=False)]
        assert n.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_files_give_back_every_document_in_order(spark, scratch_dir, tokenizer):
    docs = odd_documents(spark)
    write_token_files(docs, f"{scratch_dir}/odd", tokenizer, end_token=2)
    model, start, want = Tokenizer.from_file(tokenizer), 0, []
    for row in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or "")):
        ids = [*model.encode(row.text or "", add_special_tokens=False).ids, 2]
        want.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    read = read_token_files(spark, f"{scratch_dir}/odd")
    found = read.select("doc_id", "start", "n_tokens", F.crc32("ids")).orderBy("start").collect()
    assert [tuple(row) for row in found] == want


def test_single_documents_are_found(spark, scratch_dir, tokenizer):
    docs = documents(spark, [sentence(i, 30) for i in range(300)]).repartition(7)
    write_token_files(docs, f"{scratch_dir}/some", tokenizer, end_token=2)
    every = {row.doc_id: row for row in read_token_files(spark, f"{scratch_dir}/some").collect()}
    some = read_token_files(spark, f"{scratch_dir}/some", [250, 3, 999]).collect()
    assert sorted(row.doc_id for row in some) == [3, 250] and all(row == every[row.doc_id] for row in some)
    assert read_token_files(spark, f"{scratch_dir}/some", []).count() == 0


def test_no_documents(spark, scratch_dir, tokenizer):
    write_token_files(documents(spark, ["x"]).limit(0), f"{scratch_dir}/none", tokenizer, end_token=2)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0

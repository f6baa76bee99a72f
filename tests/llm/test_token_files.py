import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecast.llm.storage import new_folder
from pricecast.llm.token_files import read_token_files, token_positions, write_token_files
from pricecast.llm.tokens import load, tokenizer_path

TEXTS = ["", None, "Plain words, and more.\nNext line", "  Two  spaces\t tab ", "It's 42% DON'T", "a <|endoftext|> b<|startoftext|>", "é é ÉCOLE straße ΑΣ Σ",
         "\x1c odd \x0b controls     wide", "word." * 400, "日本語 text 😀!", "x.,. .,x ...", "KK İstanbul"]


@pytest.fixture(scope="module")
def files(spark):
    rows = [(i * 7 % 12, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", "extra"), (3, "again", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    path = new_folder(spark, "test-tokens")
    write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"))
    return rows, path


def test_ids_equal_those_of_whole_texts(spark, files):
    rows, path = files
    whole = load(tokenizer_path("word_bpe_49k.json"))
    want = sorted((str(i), [*whole.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.ids) for r in read_token_files(spark, path).collect()) == want


def test_positions_follow_document_order(spark, files):
    rows, path = files
    stored = {(r.doc_id, zlib.crc32(np.array(r.ids, "<u4").tobytes())): len(r.ids) for r in read_token_files(spark, path).collect()}
    got = sorted(token_positions(read_token_files(spark, path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    at = 0
    for r in got:
        assert (r.start, r.n_tokens) == (at, stored[r.doc_id, r.ids_crc32])
        at += r.n_tokens


def test_single_documents_can_be_read(spark, files):
    _, path = files
    assert read_token_files(spark, path, F.col("doc_id") == 3).count() == 2


def test_empty_table(spark):
    path = new_folder(spark, "test-tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_path("word_bpe_49k.json"))
    assert token_positions(read_token_files(spark, path)).collect() == []

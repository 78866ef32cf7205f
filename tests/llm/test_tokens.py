import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import bpe, packing

TEXTS = ["", None, "plain words, it's  fine\n\n next", "é" * 300 + "  \t x", " " * 250 + "end", "a" * 500,
         "!'llama'll go 12345 ½ 漢字 <|endoftext|>", "ΑΣ İ ﬁ é \u0085x y\x1cz", "wrd one. " * 120, "\n\r\n x" * 90,
         "wrd one. " * 120]
SCHEMA = "doc_id long, text string, ids string, length string"


@pytest.fixture(scope="module")
def documents(spark):
    # made-up texts; the ids repeat and clash with the names of results
    return spark.createDataFrame([(i % 10 if i else None, t, "x", "y") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 1 << 12), (40, 12), (7, 5)])
def test_ids_equal_the_tokenizer_library(spark, documents, tokenizers_dir, chunk, overlap):
    path = os.path.join(tokenizers_dir, bpe.RANK_FILE)
    encoding = bpe.load_encoding(path)
    got = bpe.encode(documents, "doc_id", "text", path, chunk, overlap).withColumn(
        "back", bpe.decode(F.col("ids"), path)).collect()
    expected = [(r.doc_id, encoding.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in documents.collect()]
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.back)) for r in got), key=repr) == sorted(
        expected, key=repr)


def test_words_equal_the_tokenizer_library(tokenizers_dir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers_dir, packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    encode, texts = packing.WordEncoder(path), [text or "" for text in TEXTS]
    for _ in range(2):  # with new words, then with known ones
        for text, ids in zip(texts, encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_one_very_long_word(tokenizers_dir):
    from tokenizers import Tokenizer
    path, text = os.path.join(tokenizers_dir, packing.TOKENIZER_FILE), "漢字かな" * 50_000
    ids, = packing.WordEncoder(path)([text])
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packing_needs_few_more_sequences_than_the_tokens_fill(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "0 AS piece", "pmod(xxhash64(id), 300) + 1 AS length")
    packed = packing.pack(rows, ["doc_id", "piece"], length=512).agg(
        F.countDistinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens")).first()
    assert packed.sequences <= 1.02 * packed.tokens / 512 + 8  # each task leaves some sequences open


def test_packing_keeps_every_piece_and_overlaps_none(spark, documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, packing.TOKENIZER_FILE)
    pieces = packing.token_pieces(documents, "doc_id", "text", path, length=50)
    packed = packing.pack(pieces, ["doc_id", "piece", "ids"], length=50, open_sequences=3).collect()
    assert sorted((str(r.doc_id), r.piece, bytes(r.ids)) for r in packed) == sorted(
        (str(r.doc_id), r.piece, bytes(r.ids)) for r in pieces.collect())
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.length == len(r.ids) // 4
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 50
    assert packing.pack(pieces.limit(0), ["doc_id", "piece"], 50).count() == 0


def test_best_fit_prefers_the_tightest_and_closes_the_fullest():
    sequences = packing.OpenSequences(10, 2, 0)
    assert [sequences.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [sequences.place(n) for n in (9, 8, 6, 1)] == [(2, 0), (3, 0), (4, 0), (3, 8)]

import os
import random

import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import simhash, token_counts
from tidewater.llm.components import connected_components


def test_counts_equal_the_unigram_tokenizer(spark, tokenizers_dir):
    from tokenizers import Tokenizer, models, pre_tokenizers
    path = os.path.join(tokenizers_dir, token_counts.PIECE_FILE)
    tokenizer = Tokenizer(models.Unigram(token_counts.load_pieces(path), unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
    texts = ["", "a word", "  two  blanks ", "tab\tand\nline", "漢字 ½ 🙂🙂 x", "thndndti " * 40, "<0x0A> ▁▁ x", "z" * 3000]
    rows = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    got = dict(token_counts.count_tokens(rows, "doc_id", "text", path).collect())
    assert got.pop(None) == 0
    for i, text in enumerate(texts):
        assert got[i] == len(tokenizer.encode(text, add_special_tokens=False).ids), text


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text)
    words = [w for w in words.translate(dict.fromkeys(map(ord, "\t\n\v\f\r"), " ")).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in ("", " \n", "One", "one Two", "A b c d e f g", "é É x y \x1c z w", "r s t " * 50):
        assert simhash.fingerprint(text) % 2 ** 64 == slow_fingerprint(text)


def test_near_pairs_are_complete(spark):
    rng = random.Random(5)
    values = {0, 1, 3, 2 ** 64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        values |= {value, *(value ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 1, 2, 2, 3))}
    expected = {(a, b) for a in values for b in values if a != b and (a ^ b).bit_count() <= 2}
    signed = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    got = {(a % 2 ** 64, b % 2 ** 64) for a, b in simhash.near_pairs(signed).collect()}
    assert got | {(b, a) for a, b in got} == expected


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


def test_groups_hold_copies_and_odd_rows(spark):
    # made-up documents
    rows = [(5, "a b c d"), (3, "A  b c D"), (9, None), (8, " "), (None, "lone words here"), (5, "a b c d"), (1, "others")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component long")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(frame, "doc_id", "text").collect()}
    assert got == {(5, 3), (3, 3), (9, 8), (8, 8), (None, None), (1, 1)}
    assert simhash.near_duplicates(frame.limit(0), "doc_id", "text").where(F.lit(True)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # made-up texts; several documents without an id or with the same one
    rows = [(None, "a text of its own"), (None, "one two three four"), (None, "One two  three four"), (5, "one two three four"),
            (7, "red green blue black"), (7, "six seven eight nine"), (6, "six  seven eight nine"), (7, "red green blue black"),
            (None, "left right up down"), (None, "left  right up down")]
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(
        spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()]
    assert len(kept) == 5 and {(i, " ".join(text.split())) for i, text in kept} == {
        (None, "a text of its own"), (5, "one two three four"), (7, "red green blue black"), (6, "six seven eight nine"),
        (None, "left right up down")}

import itertools
import os
import random
import string

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import language
from tidewater.session import read_table


def test_forward_backward_equals_enumeration(monkeypatch):
    monkeypatch.setattr(language, "BLOCK", 2)
    rng = np.random.default_rng(3)
    sizes, moves = np.array([5, 1, 4]), rng.normal(size=(2, 2))
    scores = rng.normal(size=(10, 2))
    found, pairs = language.forward_backward(scores, sizes, moves)
    at, expected_pairs = 0, np.zeros((2, 2))
    for size in sizes:
        chance, total = np.zeros((size, 2)), 0.0
        for path in itertools.product(range(2), repeat=int(size)):
            weight = np.exp(moves[:, path[0]]).mean() * np.exp(
                sum(scores[at + i, p] for i, p in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            total += weight
            for i, p in enumerate(path):
                chance[i, p] += weight
        np.testing.assert_allclose(found[at:at + size], chance / total)
        at += size
    assert np.isclose(pairs.sum(), (sizes - 1).sum())


def test_switched_text_is_labelled_piece_by_piece():
    # made-up words of two languages
    samples = [("the thing was thanked with these " * 9, "a"), ("ciónes doña lleva que años " * 9, "b")] * 20
    model, letters = language.fit(samples), language.letter_table()
    shares = language.text_languages(["the thanked things que llevas años", "", "12 !?", "this thing"], model, letters)
    assert abs(shares[0, 0] - 0.5) < 0.15 and not shares[1:3].any() and shares[3, 0] > 0.9


def test_held_out_accuracy_and_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lang = read_table(spark, folder, "documents").select("doc_id", "lang")
    found = language.identify_documents_job(spark, folder).join(lang, "doc_id").where("held_out")
    right, total = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("lang")).first()
    assert total > 150 and right > 0.97
    rows = spark.createDataFrame([(None, None, "x"), (1, "", "y"), (1, "-- 12", "z")], "doc_id long, text string, score string")
    assert {tuple(r)[2:] for r in language.identify(rows, "text", None).collect()} == {("und", 0.0)}
    assert language.learn(rows.where("false").withColumn("lang", F.lit("en")), "text", "lang") is None


def test_copies_count_once_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_TEXTS", 20)
    monkeypatch.setattr(language, "fit", lambda samples: samples)
    # made-up texts: each of the first three has more copies than the sample has places
    rows = [(f"text {i}", tongue) for tongue in "ab" for i in range(20) for _ in range(50 if i < 3 else 1)]
    found = language.learn(spark.createDataFrame(rows, "text string, lang string"), "text", "lang")
    assert len(found) == 40 and set(found) == set(rows)


def test_a_language_of_long_texts_is_learned(spark):
    # made-up words of two languages; the long text also holds a table longer than a passage
    book = "ciónes doña lleva que años " * 900 + "12 34 " * 9000
    rows = [("the thing was thanked with these " * 9, "a"), (book, "b")]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"), "text", "lang")
    asked = spark.createDataFrame([("que llevas años",), ("these things",), (book,)], "text string")
    assert [r.lang_pred for r in language.identify(asked, "text", model).collect()] == ["b", "a", "b"]


def test_without_labels_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !?", None), (3, None, None), (4, "слово", None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_texts_that_mix_languages_stay(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents").where("lang is not null and n_chars > 200")
    parts = docs.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("doc_id", "text"))).alias("texts")).orderBy("lang").collect()
    # made-up documents: the first 30 words of one real text in each of two or more languages
    mixed = [(-1 - i, " ".join(" ".join(p.texts[i].text.split()[:30]) for p in parts[:size]), None)
             for size in range(2, len(parts) + 1) for i in range(size * 10, size * 10 + 10) if all(i < len(p.texts) for p in parts)]
    # made-up noise: random letters
    chance = random.Random(1)
    noise = [(-1000 - i, " ".join("".join(chance.choices(string.ascii_lowercase, k=6)) for _ in range(200)), None) for i in range(20)]
    assert len(parts) > 2 and len(mixed) >= 20
    both = docs.select("doc_id", "text", "lang").unionByName(
        spark.createDataFrame(mixed + noise, "doc_id long, text string, lang string"))
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, both, "").select("doc_id").collect()}
    lost = [i for i, *_ in mixed if i not in kept]
    assert not lost, f"{len(lost)} of {len(mixed)} mixed documents lost"
    assert kept >= {r.doc_id for r in docs.select("doc_id").collect()}
    assert sum(i in kept for i, *_ in noise) < 10

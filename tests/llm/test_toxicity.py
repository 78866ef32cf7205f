import random

import pytest

from tidewater.llm import toxicity

SYLLABLES = ["ka", "lo", "mi", "tu", "re", "son", "da", "pel"]


def made_up(rng, toxic, mark):
    """Invented words; a toxic text also holds insults or inflected forms of ``mark``."""
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(10, 80))]
    for _ in range(rng.randint(2, 5) * toxic):
        words.insert(rng.randrange(len(words)), rng.choice([mark + rng.choice(SYLLABLES), "idiot"]))
    return " ".join(words)


def test_held_out_accuracy(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, i % 4 == 0) for i in range(1200)]
    documents = spark.createDataFrame([(i, made_up(rng, toxic, "grobul")) for i, toxic in rows] + [(5000, None), (5001, "")],
                                      "doc_id long, text string")
    documents.selectExpr("*", "1 AS insults", "'x' AS score").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(toxic)) for i, toxic in rows] + [(9999, 1), (5000, None)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = toxicity.score_documents_job(spark, str(tmp_path)).collect()
    assert len(found) == 1202 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    held_out = [r for r in found if r.held_out and r.doc_id < 5000]
    assert 150 < len(held_out) < 350
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held_out) > 0.95 * len(held_out)


@pytest.mark.parametrize("labels, expected", [([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)])
def test_labels_of_one_kind_give_every_text_the_same_score(spark, tmp_path, labels, expected):
    spark.createDataFrame([(1, "one"), (2, None), (3, "x" * 100_000)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.score for r in toxicity.score_documents_job(spark, str(tmp_path)).collect()} == {expected}


def test_disguised_and_aimed_insults_are_seen():
    def measured(text):
        return dict(zip(toxicity.FEATURES, toxicity.text_features(text, toxicity.Evidence({}))))

    assert measured("You are an idi0t, my friend")["disguised_rate"] > 0
    assert measured("what a stuuuupid thing")["disguised_rate"] > 0
    assert measured("you clown")["near_reader_rate"] > 0 == measured("the clown left")["near_reader_rate"]
    assert measured(" ") == dict.fromkeys(toxicity.FEATURES, 0.0)

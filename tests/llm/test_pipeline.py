import random

from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["score", "lang_pred", "certainty", "kept", "row", "component_id", "fingerprint", "text_id", "spans", "ranges", "n_bytes"]


def invented(rng, words):
    return " ".join("".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 9))) for _ in range(words))


def test_repeated_passages_of_51_words_go_and_other_text_and_columns_stay(spark):
    rng = random.Random(5)
    passages = [" ".join("".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 5))) for _ in range(51)) for _ in range(5)]
    assert all(200 <= len(p) < 400 for p in passages)
    parts = [(invented(rng, 40), passages[i % 5] if i % 2 else "", invented(rng, 60)) for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(p), "xx", "s", 0) for i, p in enumerate(parts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for name in CLASHING:
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        result = stage(spark, docs, "")
        assert result.columns == docs.columns
        docs = result
    found = {r.doc_id: r for r in docs.collect()}
    assert len(found) == 60
    for i, (before, passage, after) in enumerate(parts):
        # a cut may take the few letters around a passage that happen to be shared as well
        assert found[i].text.startswith(before[:-3]) and found[i].text.endswith(after[3:])
        assert len(found[i].text) <= len(before) + len(after) + 2 and found[i].n_chars == len(found[i].text)
        assert all(found[i][name] == f"{name}{i}" for name in CLASHING)

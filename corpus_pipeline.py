"""From raw documents to packed training sequences: drop texts of no known language, keep
one of each group of near-duplicates, cut passages that repeat across the corpus, and
pack what is left.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written before
the next stage reads it, so a lost executor repeats at most one stage. All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language, packing, repeats, simhash
from tidewater.session import new_output_dir, read_table

#: A text is in no known language if its likeliest one has a lower mean probability than the
#: score and its words, each taken alone, are labelled less surely than the certainty. Texts that
#: mix languages have a low score but sure words.
LEAST_SCORE = 0.5
LEAST_CERTAINTY = 0.75

#: Bytes from which on a passage counts as repeated: fifty short words.
PASSAGE_BYTES = 200
PASSAGE_WINDOW = 112


def _unnamed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with numbered column names, so that no column of theirs can clash with one that an
    operator adds, and the new name of each column."""
    names = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _named(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    return docs.select(*[F.col(new).alias(name) for name, new in names.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a recognisable language, learned from the labels of ``docs`` themselves.
    A text may mix several. Texts without a letter go; where nothing is labelled, all others
    stay."""
    model = language.learn(docs, "text", "lang")
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    unnamed, names = _unnamed(docs)
    found = language.identify(unnamed, names["text"], model, certainty="certainty")
    known = (F.col("score") >= LEAST_SCORE) | (F.col("certainty") >= LEAST_CERTAINTY)
    return _named(found.where((F.col("lang_pred") != language.UNDETERMINED) & known), names)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates; of its repeated rows,
    one. Documents that share an id, or have none, are told apart by their texts, and one
    without an id stays only where no other of its group has one."""
    unnamed, names = _unnamed(docs)
    key, text = names["doc_id"], names["text"]
    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    rows = unnamed.withColumn("row", row)
    groups = simhash.near_duplicates(rows, "row", text)
    kept = groups.where(F.col("row") == F.col("component_id")).select(F.col("row").alias("kept")).distinct()
    return _named(rows.join(kept, F.col("row") == F.col("kept"), "left_semi").dropDuplicates([key, text]), names)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of PASSAGE_BYTES or more that also occur elsewhere. All copies of
    a passage go: what many documents share is boilerplate or quoted, and none of them owns it. A
    document that is nothing but such passages stays with an empty text."""
    unnamed, names = _unnamed(docs)
    cut = repeats.remove_repeats(unnamed, names["text"], PASSAGE_BYTES, PASSAGE_WINDOW)
    text = F.col("kept").cast("string")
    # a cut may leave part of a character at its edge
    text = F.when(F.col("spans") == "", text).otherwise(F.translate(F.make_valid_utf8(text), "�", ""))
    rest = _named(cut.withColumn(names["text"], text), names)
    return rest.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in names else rest


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document's tokens in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus_pipeline/{name.replace(' ', '_')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

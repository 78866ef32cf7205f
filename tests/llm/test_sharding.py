import zlib
from collections import Counter

from pyspark.sql import functions as F

from tidewater.llm import sharding


def test_places_beyond_the_range_of_int(spark):
    # shard number times row count reaches 3.6 thousand million
    rows = spark.range(60_000).select("id", (F.col("id") % 3).alias("source"))
    found = sharding.interleave(rows, "source", "id", shards=60_000)
    assert dict(found.dtypes)["shard"] == "int"
    assert found.agg(F.count("id"), F.countDistinct("shard"), F.max("shard"), F.max("slot")).first() == (60_000, 60_000, 59_999, 0)


def test_shards_are_equal_and_mixed(spark):
    rows = spark.range(1003).select("id", (F.col("id") % 3).alias("source"))
    found = sharding.interleave(rows, "source", "id", shards=10).groupBy("shard").agg(
        F.count("id").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last"),
        F.count_if(F.col("source") == 0).alias("first")).collect()
    assert len(found) == 10
    assert all(r.n in (100, 101) and r.slots == r.n == r.last + 1 and 32 <= r.first <= 35 for r in found)


def test_every_document_gets_a_place_with_its_size_and_checksum(spark, tmp_path):
    texts = [None, "", "é", "same", "same", "x" * 5000] * 15
    rows = [(None if i == 7 else i // 2, t, None if i % 5 == 0 else "hot") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = sharding.shard_documents_job(spark, str(tmp_path)).collect()
    known = [(i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode()), s) for i, t, s in rows]
    assert Counter((r.doc_id, r.size, r.text_crc32, r.source) for r in found) == Counter(known)
    counts = Counter(r.shard for r in found)
    assert set(counts) == set(range(40)) and set(counts.values()) == {2, 3}
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in counts.items() for i in range(n)}
    assert {(r.law, r.grown_shard) for r in found} == {("rows", None)}
    assert sharding.interleave(documents.limit(0), "source", "doc_id").count() == 0

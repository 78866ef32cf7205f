"""Ranked word search over the book catalogue, by an inverted index and BM25 scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.books import keyed_table_job
from tidewater.session import new_output_dir

SEARCHED = ["title", "short_description", "long_description"]
#: How soon a repeated word stops adding to a score, and how much a book's length counts.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words(text: Column) -> Column:
    """Longest runs of letters and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)")), F.lower)


def write_index(books: DataFrame, path: str) -> None:
    """Write ``postings`` (word, id, how often, and how many words the book has) and ``lengths``
    (id, number of words). Postings lie in the order of words, so a search reads few of them."""
    found = books.select("id", words(F.concat_ws(" ", *SEARCHED)).alias("words"))
    found.select("id", F.size("words").alias("length")).write.parquet(f"{path}/lengths")
    (found.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
     .groupBy("word", "id", "length").agg(F.count(F.lit(1)).alias("often"))
     .repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{path}/postings"))


def search(spark: SparkSession, path: str, queries: DataFrame, n: int) -> DataFrame:
    """The ``n`` best books in the index at ``path`` for each distinct text in column ``query``:
    (query, rank from 1, id, score). Equal scores go to the smaller id; a query without a hit,
    or null, gives no row."""
    postings = spark.read.parquet(f"{path}/postings")
    size = spark.read.parquet(f"{path}/lengths").agg(F.count(F.lit(1)).alias("books"), F.avg("length").alias("mean")).first()
    asked = queries.where("query is not null").select("query").distinct().select(
        "query", F.explode(F.array_distinct(words(F.col("query")))).alias("word"))
    hits = postings.join(asked.select("word").distinct(), "word", "left_semi")
    holding = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (size.books - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(size.mean or 1.0))
    weight = rarity * (SATURATION + 1) * F.col("often") / (F.col("often") + damping)
    scores = (hits.join(asked.join(holding, "word"), "word").groupBy("query", "id")
              .agg(F.round(F.sum(weight), 6).alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("query", "rank", "id", "score")


def search_job(spark: SparkSession, data_dir: str, queries: list[str] | None = None, n: int = 10,
               out_dir: str | None = None) -> DataFrame:
    """Index the catalogue and answer ``queries``; by default, the titles of the ten books with the
    smallest ids, each of which should find its own book."""
    out_dir = out_dir or new_output_dir(spark, "books_search")
    books = keyed_table_job(spark, data_dir, f"{out_dir}/catalogue").select("id", *SEARCHED)
    write_index(books, f"{out_dir}/index")
    if queries is None:
        asked = books.orderBy("id").limit(10).select(F.col("title").alias("query"))
    else:
        asked = spark.createDataFrame([(query,) for query in queries], "query string")
    found = search(spark, f"{out_dir}/index", asked, n)
    return found.join(books.select("id", "title"), "id").select("query", "rank", "id", "title", "score")

"""Book records: multi-line JSON objects placed back to back in files, and the
type-tagged CSV export of a key-value store.

Splitting back-to-back objects cannot be done by Spark's JSON reader (``multiLine``
returns only the first object of a file), so each file's body is cut into objects on
the executors with ``json.JSONDecoder.raw_decode`` (which respects braces and quotes
inside strings); the JVM then parses each object's text with ``from_json`` and a
declared schema. Files are spread over tasks; no file passes through the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.executor import ship_by_value

ship_by_value(__name__)

BOOK_JSON_SCHEMA = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("pageCount", T.LongType()),
    T.StructField("publishedDate", T.StructType([T.StructField("$date", T.StringType())])),
    T.StructField("thumbnailUrl", T.StringType()),
    T.StructField("shortDescription", T.StringType()),
    T.StructField("longDescription", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("categories", T.ArrayType(T.StringType())),
])
BOOK_COLUMNS = ["id", "title", "isbn", "page_count", "published_at", "thumbnail_url",
                "short_description", "long_description", "status", "authors", "categories"]
# Instant text: local date-time with milliseconds and a +hhmm / -hhmm offset.
DATE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
# Column order of the export's header line.
EXPORT_HEADER = ["_id", "authors", "categories", "isbn", "longDescription", "pageCount",
                 "publishedDate", "shortDescription", "status", "thumbnailUrl", "title"]

_PIECES = "file_name string, ordinal int, raw string, cut_at long"
_WS = " \t\n\r"
# Characters of object texts passed on at once.
_CHUNK = 4_000_000


def _split_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Executor side: cut each body into JSON object texts; at the first piece that
    does not parse as an object, stop and emit a cut-off marker for the file. One body is
    held as text at a time, and pieces are passed on as soon as they fill a chunk."""
    decoder = json.JSONDecoder()
    rows, size = [], 0
    for batch in batches:
        for name, body in zip(batch.column("file_name"), batch.column("body")):
            name, body = name.as_py(), body.as_py()
            pos, ordinal, n = 0, 0, len(body)
            while True:
                while pos < n and body[pos] in _WS:
                    pos += 1
                if pos >= n:
                    break
                try:
                    value, end = decoder.raw_decode(body, pos)
                except json.JSONDecodeError:
                    value, end = None, -1
                if not isinstance(value, dict):
                    rows.append((name, ordinal + 1, None, pos))
                    break
                ordinal += 1
                rows.append((name, ordinal, body[pos:end], None))
                size += end - pos
                pos = end
                if size >= _CHUNK:
                    yield _pieces_batch(rows)
                    rows, size = [], 0
    yield _pieces_batch(rows)


def _pieces_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"file_name": pa.string(), "ordinal": pa.int32(), "raw": pa.string(), "cut_at": pa.int64()}
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def split_book_files(files: DataFrame) -> DataFrame:
    """(file_name, ordinal, raw, cut_at): one row per object text, plus one marker row
    (raw null, cut_at = character offset) per file cut off mid-object."""
    return files.select("file_name", "body").mapInArrow(_split_objects, _PIECES)


def parse_books(pieces: DataFrame) -> DataFrame:
    """Typed book rows from object texts; keeps the original ``$date`` text too."""
    rec = F.from_json(F.col("raw"), BOOK_JSON_SCHEMA)
    rows = pieces.where(F.col("raw").isNotNull()).select("file_name", "ordinal", rec.alias("r"))
    date_text = F.col("r.publishedDate").getField("$date")
    return rows.select(
        "file_name", "ordinal",
        F.col("r._id").alias("id"), F.col("r.title").alias("title"), F.col("r.isbn").alias("isbn"),
        F.col("r.pageCount").alias("page_count"),
        F.try_to_timestamp(date_text, F.lit(DATE_PATTERN)).alias("published_at"),
        F.col("r.thumbnailUrl").alias("thumbnail_url"),
        F.col("r.shortDescription").alias("short_description"),
        F.col("r.longDescription").alias("long_description"),
        F.col("r.status").alias("status"), F.col("r.authors").alias("authors"),
        F.col("r.categories").alias("categories"), date_text.alias("published_date_text"))


def cut_off_files(pieces: DataFrame) -> DataFrame:
    return pieces.where(F.col("cut_at").isNotNull()).select(
        "file_name", (F.col("ordinal") - 1).alias("objects_read"), F.col("cut_at").alias("cut_at_char"))


# ---------------------------------------------------------------- typed CSV export

def _tagged_list(items: Column) -> Column:
    return F.to_json(F.transform(items, lambda x: F.struct(x.alias("S"))))


def _text_cell(text: Column) -> Column:
    """Text as is, wrapped in one more pair of double quotes when it holds a comma."""
    return F.when(text.contains(","), F.concat(F.lit('"'), text, F.lit('"'))).otherwise(text)


def export_cells(books: DataFrame) -> DataFrame:
    """Cell texts of the type-tagged export (before CSV quoting); null becomes ''."""
    date_cell = F.to_json(F.struct(F.struct(F.col("published_date_text").alias("S")).alias("$date")))
    cells = {
        "id": F.col("id").cast("string"),
        "authors": _tagged_list(F.col("authors")),
        "categories": _tagged_list(F.col("categories")),
        "isbn": _text_cell(F.col("isbn")),
        "long_description": _text_cell(F.col("long_description")),
        "page_count": F.col("page_count").cast("string"),
        "published_date": F.when(F.col("published_date_text").isNotNull(), date_cell),
        "short_description": _text_cell(F.col("short_description")),
        "status": _text_cell(F.col("status")),
        "thumbnail_url": _text_cell(F.col("thumbnail_url")),
        "title": _text_cell(F.col("title")),
    }
    return books.select("file_name", "ordinal",
                        *[F.coalesce(c, F.lit("")).alias(name) for name, c in cells.items()])


def write_typed_csv(cells: DataFrame, path: str) -> None:
    """Header line, then one line per book with every cell quoted, quotes doubled."""
    out = cells.select(*[F.col(c).alias(h) for c, h in zip(
        ["id", "authors", "categories", "isbn", "long_description", "page_count", "published_date",
         "short_description", "status", "thumbnail_url", "title"], EXPORT_HEADER)])
    (out.write.option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").csv(path))


def read_typed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed book rows from a type-tagged CSV export (quoted cells may hold commas,
    doubled quotes and line breaks; an empty cell reads as null)."""
    schema = T.StructType([T.StructField(h, T.StringType()) for h in EXPORT_HEADER])
    raw = (spark.read.schema(schema).option("header", True).option("multiLine", True)
           .option("escape", '"').option("quote", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    cell = {h: F.nullif(F.col(h), F.lit("")) for h in EXPORT_HEADER}

    def untag(c: Column) -> Column:
        return F.transform(F.from_json(c, "array<struct<S:string>>"), lambda x: x["S"])

    staged = raw.select(*[cell[h].alias(h) for h in EXPORT_HEADER])
    out = staged.select(
        F.col("_id").cast("bigint").alias("id"),
        *[_unwrap(F.col(h)).alias(n) for h, n in (("title", "title"), ("isbn", "isbn"))],
        F.col("pageCount").cast("bigint").alias("page_count"),
        F.try_to_timestamp(F.from_json(F.col("publishedDate"), "struct<`$date`:struct<S:string>>")
                           .getField("$date").getField("S"), F.lit(DATE_PATTERN)).alias("published_at"),
        _unwrap(F.col("thumbnailUrl")).alias("thumbnail_url"),
        _unwrap(F.col("shortDescription")).alias("short_description"),
        _unwrap(F.col("longDescription")).alias("long_description"),
        _unwrap(F.col("status")).alias("status"),
        untag(F.col("authors")).alias("authors"), untag(F.col("categories")).alias("categories"))
    return out


def _unwrap(c: Column) -> Column:
    """Drop the extra outer quote pair of a text cell that holds a comma."""
    wrapped = c.startswith('"') & c.endswith('"') & c.contains(",") & (F.length(c) >= 2)
    return F.when(wrapped, F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(c)

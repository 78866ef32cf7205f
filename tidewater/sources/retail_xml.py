"""Retail XML documents: purchases, products and persons under one root element.

A document looks like ``<retail><purchases><purchase>…</purchase></purchases>
<products><product>…</product></products><persons><person>…</person></persons></retail>``;
absent values are omitted elements. Documents are parsed JVM-side with ``from_xml``
and a declared schema, so the ``product`` field inside a purchase is never mistaken
for a product entity, and a malformed document yields a quarantine row instead of
failing the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.executor import ship_by_value

ship_by_value(__name__)

_S = T.StringType()
PURCHASE = T.StructType([T.StructField(n, _S) for n in ("buyer", "seller", "product", "store", "price")])
PRODUCT = T.StructType([T.StructField(n, _S) for n in ("name", "maker", "category", "OS")])
PERSON = T.StructType([T.StructField(n, _S) for n in ("name", "city", "phone")])
RETAIL_DOC_SCHEMA = T.StructType([
    T.StructField("purchases", T.StructType([T.StructField("purchase", T.ArrayType(PURCHASE))])),
    T.StructField("products", T.StructType([T.StructField("product", T.ArrayType(PRODUCT))])),
    T.StructField("persons", T.StructType([T.StructField("person", T.ArrayType(PERSON))])),
    T.StructField("_corrupt_record", _S),
])
# XML text is parsed with surrounding blanks kept, since blanks are data here.
XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}


# Bytes of a document that are parsed at once, about.
PIECE_BYTES = 65_536


def cut_document(xml: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """``xml`` as documents of about ``size`` bytes that share its records (the elements two
    levels below the root) between them, each inside the same root and section. A document that
    is malformed or has no records is returned as it is."""
    open_tags: list[str] = []
    cuts: list[tuple[int, int, int, int, str]] = []  # first section, section, from, to, end tags
    first_section = section = first_record = start = -1

    def close(at: int) -> None:
        cuts.append((section, first_record, start, at, f"</{open_tags[1]}></{open_tags[0]}>"))

    def opened(tag, _):
        nonlocal first_section, section, first_record, start
        depth = len(open_tags)
        if depth == 1:
            section, first_record = parser.CurrentByteIndex, -1
            first_section = section if first_section < 0 else first_section
        elif depth == 2:
            at = parser.CurrentByteIndex
            if first_record < 0:
                first_record = start = at
            elif at - start >= size:
                close(at)
                start = at
        open_tags.append(tag)

    def closed(_):
        if len(open_tags) == 2 and first_record >= 0:
            close(parser.CurrentByteIndex)
        open_tags.pop()

    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler, parser.EndElementHandler = opened, closed
    try:
        for at in range(0, len(xml), 1 << 20):
            parser.Parse(xml[at:at + (1 << 20)])
        parser.Parse(b"", True)
    except expat.ExpatError:
        cuts = []
    if not cuts:
        yield xml
    for section, first_record, start, end, tags in cuts:
        yield b"".join((xml[:first_section], xml[section:first_record], xml[start:end], tags.encode()))


def in_pieces(docs: DataFrame, xml_col: str = "xml") -> DataFrame:
    """``docs`` with long documents cut into several rows. The time to parse a document grows with
    the square of its number of records, and one document is parsed by one task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(xml_col)
            for i in range(batch.num_rows):
                pieces, held = [], 0
                for piece in cut_document(batch.column(at)[i].as_py().encode()):
                    pieces.append(piece.decode())
                    held += len(piece)
                    if held >= 64 * PIECE_BYTES:
                        yield with_pieces(batch, at, i, pieces)
                        pieces, held = [], 0
                if pieces:
                    yield with_pieces(batch, at, i, pieces)

    def with_pieces(batch: pa.RecordBatch, at: int, i: int, pieces: list[str]) -> pa.RecordBatch:
        columns = [c.take(pa.array([i] * len(pieces))) if k != at else pa.array(pieces, pa.string())
                   for k, c in enumerate(batch.columns)]
        return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    is_long = F.coalesce(F.octet_length(xml_col) > PIECE_BYTES, F.lit(False))
    return docs.where(~is_long).unionByName(docs.where(is_long).mapInArrow(cut, docs.schema).hint("rebalance"))


def parse_retail_docs(docs: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Add ``doc`` (parsed struct) and ``well_formed`` to each document row; long documents
    become several rows that share their records."""
    parsed = in_pieces(docs, xml_col).withColumn("doc", F.from_xml(F.col(xml_col), RETAIL_DOC_SCHEMA, XML_OPTIONS))
    return parsed.withColumn("well_formed", F.col("doc").isNotNull() & F.col("doc._corrupt_record").isNull())


def quarantine(parsed: DataFrame, id_cols: list[str]) -> DataFrame:
    """Malformed documents with a reason, one row each."""
    return parsed.where(~F.col("well_formed")).select(*id_cols, F.lit("malformed XML").alias("reason"))


def purchases_table(parsed: DataFrame) -> DataFrame:
    rows = parsed.where("well_formed").select(F.explode("doc.purchases.purchase").alias("p"))
    return rows.select("p.buyer", "p.seller", "p.product", "p.store",
                       F.col("p.price").try_cast("decimal(10,2)").alias("price"))


def products_table(parsed: DataFrame, id_cols: list[str] = ()) -> DataFrame:
    rows = parsed.where("well_formed").select(*id_cols, F.explode("doc.products.product").alias("p"))
    return rows.select(*id_cols, "p.name", "p.maker", "p.category", F.col("p.OS").alias("os"))


def persons_table(parsed: DataFrame, id_cols: list[str] = ()) -> DataFrame:
    rows = parsed.where("well_formed").select(*id_cols, F.explode("doc.persons.person").alias("p"))
    return rows.select(*id_cols, "p.name", "p.city", "p.phone")


def xpath_literal(value: str) -> str:
    """An XPath 1.0 string literal for any text (``concat`` when it holds both quotes)."""
    if '"' not in value:
        return f'"{value}"'
    if "'" not in value:
        return f"'{value}'"
    parts = value.split('"')
    return "concat(" + ", '\"', ".join(f'"{p}"' for p in parts) + ")"


def xpath_values(xml: Column, path: str) -> Column:
    """All text values selected by an XPath expression (the JVM ``xpath`` function)."""
    return F.xpath(xml, F.lit(path))

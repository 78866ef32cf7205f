"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_whitespace(text: Column) -> Column:
    """Strip blanks, tabs and line breaks at both ends (``trim`` strips only blanks)."""
    return F.btrim(text, F.lit(" \t\n\r"))


def trim_or_empty(text: Column) -> Column:
    """Trimmed text; absent text becomes ''."""
    return F.coalesce(trim_whitespace(text), F.lit(""))


def record_key(country: Column, year: Column, month: Column) -> Column:
    """Snapshot key: lower-cased country, spaces as '_', then year and unpadded month.
    Letters are mapped one by one: a final sigma and a dotted I stay one plain letter."""
    return F.concat(F.replace(F.lower(F.translate(country, "Σİ", "σi")), F.lit(" "), F.lit("_")),
                    year.cast("string"), month.cast("string"))


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split a line on every separator, with no quoting rules."""
    return F.split(line, sep, -1)


def xml_escape(text: Column) -> Column:
    """Escape text for use as XML character data or an attribute value."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(raw), F.lit(ent))
    return out

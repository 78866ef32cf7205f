"""Path expressions for a '/'-separated namespace whose root '/' is implicit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A legal XML element name here: starts with a letter or '_', continues with letters,
# digits, '_', '-' or '.', and does not start with 'xml' in any case.
XML_NAME_PATTERN = r"^[\p{L}_][\p{L}\p{Nd}_.\-]*\z"
XML_RESERVED_PREFIX = r"(?i)^xml"


def segments(path: Column) -> Column:
    """The non-empty parts between '/'."""
    return F.filter(F.split(path, "/"), lambda s: s != "")


def is_valid_path(path: Column) -> Column:
    """Absolute, not the root itself, and without empty segments ('//' or a trailing '/')."""
    return (path.isNotNull() & path.startswith("/") & (path != "/")
            & ~path.contains("//") & ~path.endswith("/"))


def parent_of(path: Column) -> Column:
    """Parent path of a valid path ('/' for a top-level path)."""
    head = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    return F.when(head == "", F.lit("/")).otherwise(head)


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def node_id(path: Column) -> Column:
    """Lower-case hex MD5 of the path's UTF-8 bytes: a re-created path gets its old id."""
    return F.md5(path)


def is_xml_name(name: Column) -> Column:
    return name.rlike(XML_NAME_PATTERN) & ~name.rlike(XML_RESERVED_PREFIX)

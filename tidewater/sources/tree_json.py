"""Nested JSON trees, one document per top-level node, read as one row per node.

A document is one row, so its tree is walked inside the task that holds it: no shuffle,
and one job however deep the trees are.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.executor import ship_by_value

NODE_FIELDS = ["path", "parent", "name", "type", "id", "content"]
ROWS_AT_ONCE = 10_000


def tree_nodes(tree: dict) -> Iterator[tuple]:
    """(path, parent, name, type, id, content) of a node and of all nodes below it; a
    missing member is null, and a child's path ends with the key it is filed under."""
    waiting = [("", tree.get("name"), tree)]
    while waiting:
        above, key, node = waiting.pop()
        path = f"{above}/{key}"
        yield path, above or "/", *(node.get(field) for field in NODE_FIELDS[2:])
        waiting.extend((path, name, child) for name, child in (node.get("children") or {}).items())


def read_tree_documents(docs: DataFrame, json_col: str = "json") -> DataFrame:
    """One row per node of every document; a null document has none, and one that is not
    JSON stops the job."""
    schema = pa.schema([(field, pa.string()) for field in NODE_FIELDS])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for document in batch.column(0):
                for node in tree_nodes(json.loads(document.as_py())):
                    found.append(node)
                    if len(found) == ROWS_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*found)], schema=schema)
                        found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*found)], schema=schema)

    return docs.select(json_col).where(F.col(json_col).isNotNull()).mapInArrow(
        walk, ", ".join(f"{field} string" for field in NODE_FIELDS))


ship_by_value(__name__)

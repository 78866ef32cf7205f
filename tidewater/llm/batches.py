"""Columns computed in Python, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tidewater.executor import ship_by_value

TYPES = {"boolean": pa.bool_(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(),
         "string": pa.string(), "binary": pa.binary(), "doubles": pa.list_(pa.float64())}


def map_batches(frame: DataFrame, keep: list[str], types: dict[str, str],
                start: Callable[[], Callable[[pa.RecordBatch], tuple[Iterable[int] | None, dict]]]) -> DataFrame:
    """Columns ``keep`` of ``frame`` beside new columns ``types`` (name: type).

    ``start`` runs once in each task and returns the function that computes a batch: from
    the Arrow batch it makes the values of each new column and the index of the row each
    belongs to (None: one for every row, in order). Kept columns are never converted, so
    nulls and large numbers stay as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            rows, columns = compute(batch)
            kept = [batch.column(c) for c in keep]
            if rows is not None:
                rows = pa.array(rows, pa.int64())
                kept = [c.take(rows) for c in kept]
            made = [pa.array(columns[c], TYPES[kind]) for c, kind in types.items()]
            yield pa.RecordBatch.from_arrays(kept + made, names=[*keep, *types])

    schema = StructType([frame.schema[c] for c in keep])
    for name, kind in types.items():
        schema = schema.add(name, from_arrow_type(TYPES[kind]))
    return frame.mapInArrow(run, schema)


ship_by_value(__name__)

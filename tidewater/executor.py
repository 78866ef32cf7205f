"""Make functions that run inside Python workers independent of the package being
installed on every executor: their module is pickled by value with the task."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Column expressions used across the workloads (all JVM-side built-ins)."""
from tidewater.functions.numeric import int_or_zero, round_half_even_ratio
from tidewater.functions.text import record_key, split_fields, trim_whitespace, xml_escape

__all__ = [
     "int_or_zero", "round_half_even_ratio",
    "record_key", "split_fields", "trim_whitespace", "xml_escape",
]

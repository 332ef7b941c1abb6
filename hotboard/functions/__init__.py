"""Column expressions shared by the operators (all Spark built-ins)."""

from hotboard.functions.ids import unsigned32
from hotboard.functions.time import batch_end, minute_label

__all__ = ["unsigned32", "batch_end", "minute_label"]

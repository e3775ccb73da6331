"""Id helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unwrap_id(col: Column) -> Column:
    """Drop the first and last character, whatever they are.

    NULL stays NULL and a value of one or two characters gives ''.
    """
    return F.substring(col, F.lit(2), F.length(col) - 2)

"""Helpers for column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """The value itself, worked out once a row however often later steps and filters use it."""
    return F.explode(F.array(value))

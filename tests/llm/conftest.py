"""Helpers for small tables built by the tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def table(spark):
    """Build a DataFrame spread over several partitions."""
    def build(rows, schema, partitions=3):
        return spark.createDataFrame(rows, schema).repartition(partitions)
    return build

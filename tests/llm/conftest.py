"""Fixtures shared by the tests of the text operators."""

from __future__ import annotations

import pytest

from .prose import prose


@pytest.fixture
def folder(spark, tmp_path):
    """Tables without a usable label, and with one benchmark item."""
    spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame([("item", prose("item", 20)), (None, None)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)

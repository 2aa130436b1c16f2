"""Reports and record clean-up on small made-up rows."""

from __future__ import annotations

from listingflow.config import OUTPUT_COLUMNS
from listingflow.operators import records as R


def test_conform_schema_adds_missing_columns_and_drops_others(spark):
    out = R.conform_schema(spark.createDataFrame([("1", "x")], "price string, extra string"))
    assert out.columns == list(OUTPUT_COLUMNS)
    row = out.first()
    assert row.price == "1" and row.record_id is None

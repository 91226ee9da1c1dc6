"""Report exports round-trip tricky text, write booleans as True/False and keep nulls."""

import glob
import json
import os
import tempfile

import pytest

from tillroll import jobs


def _frames(spark):
    # Made-up report rows; the commas, quotes, line breaks and padding are deliberate.
    top = spark.createDataFrame(
        [(1, "7", 'Ann "A", Smith', " North\n", 12.5, True), (2, "8", None, "Süd", 3.0, False)],
        "rank long, customer_id string, name string, region string, total_spend double, churned boolean",
    )
    monthly = spark.createDataFrame([("2023-01", 1.25)], "order_year_month string, total_revenue double")
    return {"top_customers": top, "monthly_revenue": monthly}


def test_json_export_keeps_nulls(spark):
    root = tempfile.mkdtemp(prefix="export-json-")
    frames = _frames(spark)
    out = jobs.export_reports_json(spark, frames, root).where("report = 'top_customers'").orderBy("position").collect()
    records = [json.loads(r.record) for r in out]
    assert [r.position for r in out] == [1, 2]
    assert records[1] == {"rank": 2, "customer_id": "8", "name": None, "region": "Süd", "total_spend": 3.0, "churned": False}
    assert records[0]["name"] == 'Ann "A", Smith' and records[0]["region"] == " North\n"

"""Jobs write their tables, and a rerun of the dataset build replaces the dates it covers."""

import os

import pytest

from gridcast.plans import dataset, ingest


def _read(spark, *parts):
    return spark.read.parquet(os.path.join(*map(str, parts)))


def test_a_failed_check_stops_the_build_before_the_dataset(spark, data_root, tmp_path):
    with pytest.raises(ValueError, match="has_premium"):
        dataset.save_dataset(spark, os.path.join(data_root, "sf0.001"), str(tmp_path), sources=[2], require_premium=True)
    assert not (tmp_path / "dataset").exists()


def test_landed_items_quarantine_and_unparsable_ends(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    items = ingest.land_adjustment_items(spark, odd, str(tmp_path))
    bad = _read(spark, tmp_path, "quarantine")
    payloads = spark.read.parquet(f"{odd}/adjustment_payloads.parquet").select("payload_id").distinct()
    assert items.select("payload_id").union(bad.select("payload_id")).distinct().count() == payloads.count()
    parsed = ingest.report_parsed_segments(spark, odd, str(tmp_path))
    counts = _read(spark, tmp_path, "unparsable_ends").first()
    assert counts["unparsable_timeFrom"] == parsed.where("timeFrom is null").count()
    assert counts["unparsable_total"] == counts["unparsable_timeFrom"] + parsed.where("timeTo is null").count()

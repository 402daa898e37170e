"""Rejected rows of the landed feeds, by hand and on feeds that break their contract."""

import json

from gridcast.plans.source_contract import CONTRACT, save_source_report
from gridcast.sources.tables import table_path


def test_broken_sources_are_reported_and_others_go_on(spark, odd_dir, tmp_path):
    data, out = f"{tmp_path}/data", f"{tmp_path}/out"
    for name in ("demand_forecasts", "demand_outturn", "adjustment_payloads", "bm_units"):
        spark.read.parquet(table_path(odd_dir, name)).write.parquet(table_path(data, name))
    # Without its volume, and with its period as text.
    spark.createDataFrame([("2024-01-01", "7", None), (" ", None, None)], "settlementDate string, settlementPeriod string, startTime timestamp").write.parquet(table_path(data, "imbalance_volumes"))
    segments = [("u", "2024-01-01", 1, "2024-01-01T00:00:00Z", "N/A", 1.0, float("nan")), ("u", "2024-01-01", 1, "2024-01-01T00:00:00Z", "2024-01-01T00:30:00Z", 1.0, 2.0)]
    spark.createDataFrame(segments, "nationalGridBmUnit string, settlementDate string, settlementPeriod int, timeFrom string, timeTo string, levelFrom double, levelTo double") \
        .write.parquet(table_path(data, "physical_notifications"))
    report = {(r.source, r.column_name): tuple(r)[2:] for r in save_source_report(spark, data, out).collect()}
    assert set(report) == {(s, c) for s, columns in CONTRACT.items() for c in columns}
    assert report["imbalance_volumes", "netImbalanceVolume"] == (2, 2, 0, 2)
    assert report["imbalance_volumes", "settlementPeriod"] == (2, 1, 1, 2)
    assert report["imbalance_volumes", "settlementDate"] == (2, 1, 0, 2)
    assert report["physical_notifications", "timeTo"] == (2, 0, 1, 1)
    assert report["physical_notifications", "levelTo"] == (2, 1, 0, 1)
    assert report["indicated_imbalance", "startTime"] == (None, None, None, None)
    assert report["demand_outturn", "startTime"][0] > 0
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert [(json.loads(r.row)["timeTo"], r.reason) for r in rejects if r.source == "physical_notifications"] == [("N/A", "timeTo invalid, levelTo missing")]
    assert [r.row for r in rejects if r.source == "indicated_imbalance"] == [None]

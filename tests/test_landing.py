"""Raw API payloads: bare and enveloped arrays, and every kind of unusable body."""

from gridcast.sources.landing import payload_items, payload_quarantine

SCHEMA = "payload_id long, http_status int, body string"
# made-up response bodies for the test
PAYLOADS = [
    (1, 200, '[{"id": 10, "settlementDate": "2024-03-01", "settlementPeriod": 3, "volume": 1.5},'
             ' {"id": 11, "settlementDate": "2024-03-01", "volume": 2.0}]'),
    (2, 200, '  {"data": [{"id": 12, "settlementDate": null, "settlementPeriod": 4, "volume": -0.25}],'
             ' "metadata": {"page": 1}}'),
    (9, 200, '\n\t[{"id": 14, "volume": 3.0}]'),
    (3, 200, "[]"),
    (4, 200, '{"data": []}'),
    (5, 200, '[{"id": 13, "settlementDate": "2024-03-0'),
    (6, 502, None),
    (7, 504, '{"error": "gateway timeout"}'),
    (8, 200, None),
]


def test_items_and_quarantine(spark):
    df = spark.createDataFrame(PAYLOADS, SCHEMA)
    items = {(r["payload_id"], r["position"]): (r["id"], r["settlementDate"], r["settlementPeriod"], r["volume"])
             for r in payload_items(df).collect()}
    assert items == {(1, 0): (10, "2024-03-01", 3, 1.5), (1, 1): (11, "2024-03-01", None, 2.0),
                     (2, 0): (12, None, 4, -0.25), (9, 0): (14, None, None, 3.0)}
    reasons = {r["payload_id"]: r["reason"] for r in payload_quarantine(df).collect()}
    assert reasons == {3: "no_items", 4: "no_items", 5: "not_an_item_array", 6: "http_status_502",
                       7: "http_status_504", 8: "null_body"}

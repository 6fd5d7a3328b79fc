"""Market snapshots: one document per kind and day, newest fetch first."""

from __future__ import annotations

import datetime as dt

from facetline.sources.snapshots import market_snapshots

DOC_SCHEMA = "kind string, fetched_at timestamp_ntz, body string"


def test_snapshot_dates_dedup_and_lifted_fields(spark):
    t = dt.datetime
    docs = [
        # Made-up index documents, including a stale fetch, a missing ts,
        # a cut-off body and a document of another kind.
        ("index", t(2024, 5, 2, 1), '{"ts":"2024-05-01T23:59:00Z","currency":"VND","index":{"value":101.5,'
                                    '"change_1d":0.01,"sample_size":4}}'),
        ("index", t(2024, 5, 2, 0), '{"ts":"2024-05-01T23:00:00Z","index":{"value":0.0}}'),
        ("index", t(2024, 5, 3, 9), '{"index":{"value":99.0,"sample_size":"many"}}'),
        ("index", t(2024, 5, 4, 9), '{"ts":"2024-05-04T10:00:00Z","ind'),
        ("index", t(2024, 5, 5, 9), '{"ts":"not a date","index":{"value":97.0}}'),
        ("depth", t(2024, 5, 2, 1), '{"ts":"2024-05-01T23:59:00Z","depth":{"listings":12}}'),
    ]
    got = {r["snapshot_date"]: r for r in market_snapshots(spark.createDataFrame(docs, DOC_SCHEMA), "index").collect()}
    assert sorted(got) == [dt.date(2024, 5, 1), dt.date(2024, 5, 3), dt.date(2024, 5, 4), dt.date(2024, 5, 5)]
    first = got[dt.date(2024, 5, 1)]
    assert (first["index_value"], first["change_1d"], first["sample_size"], first["currency"]) == (101.5, 0.01, 4,
                                                                                                      "VND")
    assert got[dt.date(2024, 5, 3)]["sample_size"] is None
    assert got[dt.date(2024, 5, 4)]["index_value"] is None
    assert got[dt.date(2024, 5, 4)]["payload"].endswith('"ind')
    assert got[dt.date(2024, 5, 5)]["index_value"] == 97.0

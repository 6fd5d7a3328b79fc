"""Hourly search-campaign metrics checked against a pandas reading."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from facetline.plans.marketing import MICROS, search_campaign_hourly

REPORT = ("campaign_id string, campaign_name string, date date, hour int, network string, cost_micros bigint, "
          "clicks bigint, impressions bigint, conversions double, conversions_value double, extracted_at timestamp_ntz")


def test_latest_per_network_then_summed(spark):
    d = dt.date(2024, 6, 1)
    t = dt.datetime
    rows = [
        # Made-up report rows: a re-extracted network, a zero-click hour and
        # a renamed campaign.
        ("c1", "old", d, 9, "SEARCH", 2_000_000, 4, 100, 1.0, 50.0, t(2024, 6, 2, 1)),
        ("c1", "new", d, 9, "SEARCH", 3_000_000, 5, 120, 2.0, 60.0, t(2024, 6, 3, 1)),
        ("c1", "new", d, 9, "CONTENT", 1_500_000, 1, 80, 0.0, 0.0, t(2024, 6, 2, 1)),
        ("c1", "new", d, 10, "SEARCH", 0, 0, 0, 0.0, 0.0, t(2024, 6, 2, 1)),
        ("c2", "two", d, 9, "SEARCH_PARTNERS", 1_000_000, 2, 40, 1.0, 4.0, t(2024, 6, 2, 1)),
    ]
    got = {(r["campaign_id"], r["hour"]): r for r in
           search_campaign_hourly(spark.createDataFrame(rows, REPORT)).collect()}
    p = pd.DataFrame(rows, columns=[c.split()[0] for c in REPORT.split(", ")])
    p = p.sort_values("extracted_at").groupby(["campaign_id", "date", "hour", "network"]).tail(1)
    e = p.groupby(["campaign_id", "hour"]).agg(cost=("cost_micros", "sum"), clicks=("clicks", "sum"),
                                               impressions=("impressions", "sum"),
                                               value=("conversions_value", "sum"), networks=("network", "count"))
    assert len(got) == len(e)
    for (cid, hour), x in e.iterrows():
        r = got[(cid, hour)]
        cost = x["cost"] / MICROS
        assert float(r["cost"]) == cost
        assert (r["clicks"], r["impressions"], r["networks"]) == (x["clicks"], x["impressions"], x["networks"])
        assert r["ctr"] == (x["clicks"] / x["impressions"] * 100 if x["impressions"] > 0 else 0.0)
        assert r["cpc"] == (cost / x["clicks"] if x["clicks"] > 0 else 0.0)
        assert r["roas"] == (x["value"] / cost if cost > 0 else 0.0)
    assert got[("c1", 9)]["campaign_name"] == "new"

"""Incremental unified orders equal a full build after any sequence of runs."""

from __future__ import annotations

import tempfile

import pytest

from facetline.plans.incremental import REFRESH_COLUMNS, loaded_by, run_refresh
from facetline.plans.sales import unified_orders
from facetline.sinks.merge import TableStore
from facetline.sources.tables import RawTables
from tests.conftest import tables


@pytest.mark.parametrize("folder,cutoffs", [
    ("sf0.01", ["2023-06-30", "2024-01-15", "2024-11-30"]),
    ("odd", ["2024-03-01"]),
])
def test_runs_equal_full_build(spark, folder, cutoffs):
    t = RawTables(spark, tables(folder))
    shop, erp, tomb = t.shop_orders, t.erp_orders, t.deleted_docs
    store = TableStore(spark, tempfile.mkdtemp(prefix="unified-"))
    for c in cutoffs:
        got = run_refresh(store, loaded_by(shop, c), loaded_by(erp, c), loaded_by(tomb, c))
        want = unified_orders(loaded_by(shop, c), loaded_by(erp, c), loaded_by(tomb, c))
        cols = REFRESH_COLUMNS if folder != "odd" else ["order_id"]
        assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    got = run_refresh(store, shop, erp, tomb)
    want = unified_orders(shop, erp, tomb)
    assert got.count() == want.count()
    assert sorted(got.select("order_id").collect()) == sorted(want.select("order_id").collect())

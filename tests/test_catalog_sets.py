"""Wedding-ring sets checked against a plain-Python grouping."""

from __future__ import annotations

from decimal import Decimal

from facetline.plans.catalog import STONE_PRODUCT_TYPE, WEB_SCOPES, WEDDING_PRODUCT_TYPE, diamond_catalog, excluded_products, wedding_ring_sets

VARIANTS = ("product_id bigint, design_code string, title string, product_type string, published_scope string, "
            "variant_id bigint, karat string, colour string, sku string, price decimal(20,4)")


def brute_sets(designs, variants, stock):
    members = {}
    for pid, code, title, ptype, scope, vid, karat, colour, sku, price in variants:
        if ptype != WEDDING_PRODUCT_TYPE:
            continue
        m = members.setdefault(pid, {"code": code, "scope": scope, "prices": [], "stock": 0})
        m["prices"].append(price)
        m["stock"] += stock.get(vid, 0)
    out = {}
    for set_id in {d[0] for d in designs}:
        genders = {}
        rows = []
        for pid, m in members.items():
            gs = {g for s, c, g in designs if s == set_id and c == m["code"]}
            for g in gs:
                rows.append((pid, g, m))
                genders.setdefault(g, 0)
                genders[g] += m["stock"]
        if set(genders) != {"female", "male"}:
            continue
        out[set_id] = {
            "price_total": sum(min(m["prices"]) for _, _, m in rows),
            "stock_total": sum(m["stock"] for _, _, m in rows),
            "pairs": max(0, min(genders.values())),
            "web": all(m["scope"] == "global" for _, _, m in rows),
            "members": len({pid for pid, _, _ in rows}),
        }
    return out


def test_sets_match_brute_force(spark):
    w = WEDDING_PRODUCT_TYPE
    variants = [
        # Made-up catalog rows: a member with several variants, a set with one
        # gender only, a product of another type sharing a design code.
        (1, "DS1", "R1", w, "global", 11, "14K", "Vàng", "DS1-0", Decimal("100")),
        (1, "DS1", "R1", w, "global", 12, "18K", "Vàng", "DS1-1", Decimal("150")),
        (2, "DS2", "R2", w, "global", 21, "14K", "Hồng", "DS2-0", Decimal("90")),
        (3, "DS3", "R3", w, "web", 31, "14K", "Trắng", "DS3-0", Decimal("80")),
        (4, "DS4", "R4", w, None, 41, "10K", "Vàng", None, Decimal("70")),
        (5, "DS4", "N4", "Nhẫn", "global", 51, "14K", "Vàng", "DS4-N", Decimal("60")),
        (6, "DS6", "R6", w, "global", 61, "14K", "Vàng", "DS6-0", Decimal("50")),
    ]
    designs = [("Nova", "DS1", "male"), ("Nova", "DS2", "Female "), ("Nova", "DS2", "female"),
               ("Sera", "DS3", "male"), ("Sera", "DS4", "female"), ("Lumi", "DS6", "female"),
               ("Vela", "DS9", "male")]
    stock = {11: 2, 12: -1, 21: 3, 31: 0, 41: 5}
    got = {r["set_id"]: r for r in wedding_ring_sets(
        spark.createDataFrame(designs, "set_id string, design_code string, gender string"),
        spark.createDataFrame(variants, VARIANTS),
        spark.createDataFrame(list(stock.items()), "variant_id bigint, available bigint")).collect()}
    norm = [(s, c, g.strip().lower()) for s, c, g in designs]
    expected = brute_sets(norm, variants, {k: v for k, v in stock.items()})
    assert set(got) == set(expected) == {"Nova", "Sera"}
    for set_id, e in expected.items():
        r = got[set_id]
        assert r["price_total"] == e["price_total"]
        assert r["stock_total"] == e["stock_total"]
        assert r["pairs_in_stock"] == e["pairs"]
        assert r["is_web_listed"] == e["web"]
        assert r["member_count"] == e["members"] == len(r["members"])
    nova = {m["design_code"]: m for m in got["Nova"]["members"]}
    assert [v["variant_id"] for v in nova["DS1"]["variants"]] == [11, 12]


def test_diamonds_are_listed_by_places_and_exclusions(spark):
    records = spark.createDataFrame(
        [(1, "collections", True, [12], [7, 8], None), (2, "collections", False, [11], [9], None), (3, "collections", None, [11], None, None),
         (7, "diamonds", None, None, None, 13), (8, "diamonds", None, None, None, None), (9, "diamonds", None, None, None, 11)],
        "id long, source_table string, is_excluded boolean, product_ids array<long>, diamond_ids array<long>, shop_product_id long")
    excluded = excluded_products(records)
    assert sorted(r.product_id for r in excluded.collect()) == [12, 13]
    variants = spark.createDataFrame([(p * 10 + n, p, STONE_PRODUCT_TYPE, WEB_SCOPES[0]) for p, n in ((11, 0), (12, 0), (13, 0), (14, 0), (15, 0), (15, 1), (16, 0))],
                                     "variant_id long, product_id long, product_type string, published_scope string")
    for name in ("title", "sku", "barcode", "price", "collection"):
        variants = variants.selectExpr("*", f"cast(null as string) as {name}")
    stock = spark.createDataFrame([(110, 1, [1]), (120, 1, [1]), (130, 1, [1]), (140, 2, [5]), (150, 1, [1]), (151, 1, [1]), (160, 0, [])],
                                  "variant_id long, available long, locations array<long>")
    images = spark.createDataFrame([(11, 3, True)], "product_id long, image_count int, has_360 boolean")
    found = lambda selling: {r.variant_id: r.is_listed for r in diamond_catalog(variants, stock, images, selling, excluded).collect()}
    assert found([1, 2]) == {110: True, 120: False, 130: False, 140: False, 150: False, 151: False}
    assert not any(found([]).values())

"""Designs, the product dimension and the feeds built on them, on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from facetline.plans.assortment import (
    catalog_designs, diamond_sales_feed, jewelry_retouch_feed, jewelry_search_feed, jewelry_variant_feed, merchandised_variants, sales_dimensions,
)
from tests.raw_rows import raw_table

T = [dt.datetime(2024, 1, d) for d in range(1, 9)]
MERCH = ("id long, source_table string, updated_at timestamp_ntz, design_code string, design_type string, gender string, collection_name string, "
         "media array<struct<id:long,material_color:string,retouch:array<string>,images:array<string>,synced:boolean,updated_at:timestamp_ntz>>, "
         "discount_type string, discount_value decimal(20,4), is_excluded boolean, start_date date, end_date date, product_ids array<long>, "
         "variant_ids array<long>, diamond_ids array<long>, report_no string, report_lab string, shape string, carat decimal(9,4), "
         "edge_size_2 decimal(9,4), price decimal(20,4), shop_product_id long, shop_variant_id long, "
         "history array<struct<happened_at:timestamp_ntz,stage:string,status:string>>, serial_number string, stock_at string")
CATALOG = ("id long, shop_product_id long, design_id long, design_code string, has_360 boolean, variants array<struct<id:long,shop_variant_id:long,"
           "category:string,applique_material:string,fineness:string,material_color:string,ring_size:string,design_code:string,"
           "final_discount_price:decimal(20,4)>>, updated_at timestamp_ntz, _db_updated_at timestamp_ntz")
RUNNING = {"start_date": dt.date(2024, 1, 1), "end_date": dt.date(2024, 12, 31)}


def rows_of(spark, schema: str, *rows: dict):
    frame = spark.createDataFrame([], schema)
    return spark.createDataFrame([tuple(r.get(n) for n in frame.columns) for r in rows], frame.schema)


def part(id, variant, **more):
    names = ("category", "applique_material", "fineness", "material_color", "ring_size", "design_code", "final_discount_price")
    return (id, variant, *({"applique_material": "Không Đính Đá", "fineness": "Vàng 14K", **more}.get(n) for n in names))


@pytest.fixture(scope="module")
def shop(spark):
    """Product 1 has three variants and two records; 2 has a deal on itself; 3 has no record; 4 is a wedding ring."""
    variant = lambda id, price=100: {"id": id, "sku": f"s{id}", "price": Decimal(price)}
    product = lambda id, kind, *variants: {"id": id, "title": f"p{id}", "product_type": kind, "published_scope": "web", "updated_at": T[0], "variants": variants}
    products = raw_table(spark, "shop_products", product(1, "Ring", variant(11), variant(12), variant(13, 0)), product(2, "Ring", variant(21)),
                         product(3, None, variant(31)), product(4, "Nhẫn cưới", variant(41, 50)))
    catalog = rows_of(
        spark, CATALOG,
        {"id": 1, "shop_product_id": 1, "design_id": 99, "variants": [part(1, 13, category="old")], "updated_at": T[0]},
        {"id": 2, "shop_product_id": 1, "design_id": 7, "design_code": "D7", "updated_at": T[1],
         "variants": [part(1, 11, category="low"), part(2, 11, category="", material_color="red", ring_size=" 7.5 "), part(3, 12, design_code="own", ring_size="x")]},
        {"id": 3, "shop_product_id": 2, "design_id": 7, "updated_at": T[0], "variants": [part(4, 21, final_discount_price=Decimal(0))]},
        {"id": 4, "shop_product_id": 4, "design_id": 8, "updated_at": T[0], "variants": [part(5, 41)]},
        {"id": 5, "design_id": 7, "updated_at": T[0]})
    media = [(1, "red", ["b", None, "a"], None, None, T[3]), (2, "red", ["a"], ["i"], True, T[2]), (3, "blue", [None], None, None, T[5]),
             (4, None, ["z"], None, None, None), (5, "green", None, None, False, T[6])]
    merch = rows_of(
        spark, MERCH, {"id": 7, "source_table": "designs", "media": media}, {"id": 8, "source_table": "designs"},
        {"id": 50, "source_table": "collections", "discount_type": "percent", "discount_value": Decimal("12.5"), "product_ids": [2, 2], "diamond_ids": [60], **RUNNING},
        {"id": 51, "source_table": "collections", "discount_type": "amount", "discount_value": Decimal(30), "product_ids": [1], "variant_ids": [12], "end_date": dt.date(2024, 1, 1)},
        {"id": 52, "source_table": "collections", "product_ids": [1], "diamond_ids": [61, 60]},
        {"id": 60, "source_table": "diamonds", "report_no": "R60", "report_lab": "GIA", "edge_size_2": Decimal("4.5"), "price": Decimal(1000), "shop_variant_id": 21,
         "shop_product_id": 2, "history": [(None, "u", None), (T[1], "b", None), (T[1], "a", "x"), (T[2], None, None)]},
        {"id": 61, "source_table": "diamonds", "report_no": "R61", "report_lab": "GIA", "edge_size_2": Decimal("4.6"), "shop_variant_id": 21},
        {"id": 62, "source_table": "diamonds", "report_lab": "GIA", "edge_size_2": Decimal("4.55"), "price": Decimal(5)},
        {"id": 70, "source_table": "serials", "serial_number": "n2", "shop_variant_id": 11, "stock_at": "A"},
        {"id": 71, "source_table": "serials", "serial_number": "n1", "shop_variant_id": 11, "stock_at": "A", "diamond_ids": []},
        {"id": 72, "source_table": "serials", "serial_number": "n3", "shop_variant_id": 12, "stock_at": None, "diamond_ids": [61]},
        {"id": 80, "source_table": "temporary_products", "report_no": "R61", "shop_variant_id": 21, "shop_product_id": 2})
    stock = raw_table(spark, "stock_levels", *({"loc_id": l, "variant_id": v, "qty_available": q, "_db_updated_at": T[0]} for l, v, q in (
        (1, 11, 2), (2, 11, 0), (3, 11, -1), (1, 21, 5), (9, 21, 1), (1, 12, -4))))
    places = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "id long, name string")
    orders = raw_table(spark, "shop_orders", {"id": 1, "line_items": [{"id": 1, "variant_id": 21, "product_id": 2}]})
    return {"variants": merchandised_variants(products, catalog), "merch": merch, "stock": stock, "places": places, "orders": orders}


def test_designs_prefer_retouched_then_newest_media(shop):
    found = {r.design_id: r for r in catalog_designs(shop["merch"]).collect()}
    assert (found[7].image_count, found[7].has_synced_image, found[7].media_id, found[7].retouch) == (5, True, 3, [None])
    assert found[7].colour_images == {"red": ["a", "a", "b"]}
    assert (found[8].image_count, found[8].has_synced_image, found[8].media_id, found[8].colour_images) == (0, False, None, {})


def test_dimension_falls_back_on_the_product(shop):
    found = {r.variant_id: (r.product_type, r.design_id, r.design_code, r.promotion_id) for r in sales_dimensions(shop["variants"], shop["merch"]).collect()}
    assert found == {11: ("", 7, "D7", 52), 12: ("Ring", 7, "own", 51), 13: ("Ring", 7, "D7", 52), 21: ("Ring", 7, None, 50),
                     31: (None, None, None, None), 41: ("Nhẫn cưới", 8, None, None)}


def test_storefront_feed_prices_and_pairs(spark, shop):
    available = spark.createDataFrame([(21,)], "variant_id long")
    found = {r.variant_id: (float(r.sale_price), r.images, r.diamond_id) for r in jewelry_variant_feed(shop["variants"], shop["merch"], available).collect()}
    assert found == {11: (84.0, ["a", "a", "b"], 60), 21: (87.5, [], 60), 41: (42.0, [], None)}
    unpaired = jewelry_variant_feed(shop["variants"], shop["merch"], available.filter("false")).collect()
    assert {r.variant_id: r.diamond_id for r in unpaired} == {11: None, 21: None, 41: None}


def test_search_feed_keeps_empty_places_and_lists_serials(shop):
    rows = jewelry_search_feed(shop["variants"], shop["merch"], shop["stock"], shop["places"], shop["orders"]).collect()
    found = {r.product_id: (r.total_quantity, [(e.variant_id, e.location_id, e.location_name, e.quantity, float(e.sale_price), e.serial_numbers, e.is_sold) for e in r.entries]) for r in rows}
    assert found == {1: (2, [(11, 1, "A", 2, 100.0, ["n1", "n2"], False), (11, 2, "B", 0, 100.0, [], False)]),
                     2: (6, [(21, 1, "A", 5, 87.5, [], True), (21, 9, None, 1, 87.5, [], True)])}


def test_retouch_feed_counts_priced_variants(shop):
    found = {r.product_id: (float(r.min_sale_price), r.total_quantity, list(map(float, r.ring_sizes)), [(v.variant_id, v.quantity) for v in r.variants])
             for r in jewelry_retouch_feed(shop["variants"], shop["merch"], shop["stock"]).collect()}
    assert found == {1: (100.0, -3, [7.5], [(11, 1), (12, -4)]), 2: (87.5, 6, [], [(21, 6)])}


def test_diamond_feed_flags_places_and_history(shop):
    found = {r.diamond_id: r for r in diamond_sales_feed(shop["merch"], shop["stock"], shop["places"], shop["orders"]).collect()}
    assert [(h.happened_at, h.stage) for h in found[60].history] == [(T[2], None), (T[1], "a"), (T[1], "b"), (None, "u")]
    facts = {k: (r.sale_price and float(r.sale_price), r.warehouses, r.collection_ids, r.is_in_combo, r.is_sold, r.is_sold_as_temporary) for k, r in found.items()}
    assert facts == {60: (1000.0, ["A"], [50, 52], False, True, False), 61: (None, ["A"], [52], True, False, True), 62: (5.0, [], [], False, False, False)}

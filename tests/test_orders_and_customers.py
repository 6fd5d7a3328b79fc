"""Orders, payments, customers and stock across storefront and ERP, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from facetline.plans.chat import conversation_tag_events
from facetline.plans.erp import erp_payment_entries
from facetline.plans.inventory import stock_availability_feed
from facetline.plans.sales import order_sources, receivable_lines, sales_all_metrics, unified_order_items, unified_orders
from facetline.plans.service import outages, uptime_sla
from tests.raw_rows import raw_table

T = [dt.datetime(2024, 1, d) for d in range(1, 29)]


def shop_order(n: int, **more) -> dict:
    return {"id": n, "created_at": T[n], "updated_at": T[n], "_db_updated_at": T[n], "order_number": f"ORDER{n}", "total_price": Decimal(200000),
            "cancelled_status": "uncancelled", **more}


def erp_order(name: str, shop: str | None = None, **more) -> dict:
    return {"name": name, "creation": T[9], "modified": T[9], "_db_updated_at": T[9], "docstatus": 1, "haravan_order_id": shop,
            "order_number": f"E-{name}", "total_amount": Decimal(300000), "paid_amount": Decimal(100000), **more}


def item(name: str, idx: int, **more) -> dict:
    return {"name": name, "idx": idx, "sku": "s", "qty": Decimal(1), "rate": Decimal(5), "amount": Decimal(5), "net_amount": Decimal(5), **more}


def line(n: int) -> dict:
    return {"id": n, "quantity": 2, "price": Decimal(7), "total_discount": Decimal(1)}


@pytest.fixture(scope="module")
def order_tables(spark):
    shop = raw_table(spark, "shop_orders", shop_order(1, line_items=[line(12), line(11)]), shop_order(2, line_items=[line(21)]))
    erp = raw_table(
        spark, "erp_orders",
        erp_order("A", " 1", financial_status="Unpaid", fulfillment_status="Open",
                  items=[item("same", 1, serial_numbers="X1"), item("gift", 2, type="gift")]),
        erp_order("B", "1", modified=T[8], items=[item("same", 1, serial_numbers="X2")]),
        erp_order("C", None), erp_order("D", "77"), erp_order("gone", "2", docstatus=2))
    return shop, erp, raw_table(spark, "deleted_docs")


def test_orders_match_once_and_the_rest_stand_alone(order_tables):
    rows = {r.order_id: (r.haravan_order_id, r.order_number, int(r.total_price)) for r in unified_orders(*order_tables).collect()}
    assert rows == {"A": (1, "ORDER1", 200000), "2": (2, "ORDER2", 200000), "B": (None, "E-B", 300000), "C": (None, "E-C", 300000),
                    "D": (None, "E-D", 300000)}


def test_lines_match_by_position_and_storefront_values_win(order_tables):
    rows = sorted((r.order_id, r.line_index, r.order_item_id, int(r.net_amount)) for r in unified_order_items(*order_tables).collect())
    assert rows == [("2", 1, "2:21", 13), ("A", 1, "same", 13), ("A", 2, "gift", 13), ("B", 1, "same", 5)]


def test_order_base_holds_only_fields_that_the_marts_read(order_tables):
    src = order_sources(*order_tables)
    assert not {"billing_address", "shipping_address", "transactions", "fulfillments"} & set(src.shop.columns)
    assert not {"variant_title", "name"} & set(src.shop.schema["line_items"].dataType.elementType.names)
    assert not {"payment_entry_references", "sales_team"} & set(src.erp.columns)


def test_orders_without_customer_lines_or_items_stay(spark):
    shop = raw_table(spark, "shop_orders", shop_order(1, customer=None, line_items=None), shop_order(2, line_items=[None, line(5)]))
    erp = raw_table(spark, "erp_orders", erp_order("A", "1", items=None), erp_order("B", " "))
    tables = shop, erp, raw_table(spark, "deleted_docs")
    assert sorted((r.order_id, r.customer_id) for r in unified_orders(*tables).collect()) == [("2", None), ("A", None), ("B", None)]
    lines = unified_order_items(*tables).collect()
    assert sorted((r.line_index, r.order_item_id, r.price) for r in lines) == [(1, "2:5", Decimal(7)), (2, "2", None)]


def test_storefront_order_goes_to_its_newest_then_greatest_claim(spark, capsys):
    erp = raw_table(spark, "erp_orders", erp_order("A", "1"), erp_order("B", "+1 "), erp_order("C", "1", modified=T[8]), erp_order("D", "x"), erp_order("E", ""),
                    erp_order("F", "2", docstatus=2, modified=T[20]), erp_order("G", "2"), erp_order("G", "2"), erp_order("H", None))
    found = order_sources(raw_table(spark, "shop_orders"), erp, raw_table(spark, "deleted_docs")).erp.select("name", "match_id", "items")
    assert sorted(map(tuple, found.select("name", "match_id").collect())) == [
        ("A", None), ("B", 1), ("C", None), ("D", None), ("E", None), ("G", 2), ("H", None)]
    found.explain("formatted")
    with_items = re.findall(r"\) Exchange\nInput [^\n]*\bitems#", capsys.readouterr().out)
    assert len(with_items) == 1  # for the newest versions; the match shuffles keys alone


def test_receivable_lines_keep_their_own_serials_and_unnamed_channels(order_tables):
    rows = receivable_lines(order_sources(*order_tables)).collect()
    assert [(r.order_id, r.order_item_id, r.serial_numbers, r.fulfillment_status, int(r.debt)) for r in rows] == [("A", "same", "X1", "Open", 200000)]


def test_wide_metrics_leave_orders_without_a_team_out_of_the_team_join(spark, capsys):
    sold = {"source_name": "web", "confirmed_status": "confirmed"}
    shop = raw_table(spark, "shop_orders", shop_order(1, line_items=[line(11), line(12)], **sold), *[shop_order(n, line_items=[line(n * 10)], **sold) for n in (2, 3)])
    member = lambda name: {"name": f"t-{name}", "sales_person": name, "allocated_percentage": Decimal(50), "allocated_amount": Decimal(100000)}
    erp = raw_table(spark, "erp_orders", erp_order("A", "1", sales_team=[member("X"), member("Y")]), erp_order("B", "2"))
    out = sales_all_metrics(order_sources(shop, erp, raw_table(spark, "deleted_docs")), shop, raw_table(spark, "staff"), raw_table(spark, "shop_products"), "2024-12-31")
    rows = sorted((r.sales_person, r.order_id, r.attribution_key, r.order_row_count, int(r.allocated_total_price), int(r.allocated_amount_by_order)) for r in out.collect())
    assert rows == [("X", "A", "A:t-X", 4, 50000, 50000)] * 2 + [("Y", "A", "A:t-Y", 4, 50000, 50000)] * 2
    # Orders that only the storefront has would all meet in one task under a NULL key.
    out.explain("extended")
    assert "LeftOuter, (erp_order_id" not in capsys.readouterr().out


@pytest.mark.parametrize("text, amounts", [
    ('[{"paid_amount": 15000000.0}, {"paid_amount": "12.5"}, {"paid_amount": " "}]', [Decimal(15000000), Decimal("12.5"), None]),
    ('[{"paid_amount": 1}] trailing', []), ("[{'paid_amount': 1}]", []), ('[{"paid_amount": 1}],[]', []), ("", []), (None, [])])
def test_payment_references_read_numbers_and_refuse_invalid_text(spark, text, amounts):
    rows = erp_payment_entries(raw_table(spark, "erp_orders", erp_order("A", payment_entry_references=text))).collect()
    assert [r.paid_amount for r in sorted(rows, key=lambda r: r.element_index)] == amounts


def test_impossible_tag_times_are_null(spark):
    tags = [{"inserted_at": t, "payload": {"action": "add", "tag": {"id": 1, "text": "x"}}} for t in ("2024-02-30T10:00:00", "2024-02-03T10:00:00")]
    chats = raw_table(spark, "chat_conversations", {"id": "c", "page_id": "p", "updated_at": T[0], "_db_updated_at": T[0], "tag_histories": tags})
    assert [r.inserted_at for r in conversation_tag_events(chats).orderBy("event_index").collect()] == [None, dt.datetime(2024, 2, 3, 10)]


def test_stock_on_sale_sums_selling_locations(spark):
    level = lambda loc, variant, available, day=1: {"loc_id": loc, "variant_id": variant, "qty_available": available, "_db_updated_at": T[day]}
    stock = raw_table(spark, "stock_levels", level(1, 10, 5), level(1, 10, 3, 2), level(2, 10, -1), level(3, 10, 50), level(9, 10, 50),
                      level(1, 11, 4), level(1, 11, 0, 2), level(2, 12, None))
    places = spark.createDataFrame([(1, "a", None), (2, "b", False), (3, "c", True)], "id long, name string, is_unavailable_quantity boolean")
    row, = stock_availability_feed(stock, places, raw_table(spark, "shop_products")).collect()
    assert (row.variant_id, row.product_id, row.available_quantity, [tuple(s) for s in row.stores]) == (10, None, 2, [(1, "a", 3)])


def test_overlapping_incidents_count_once_and_empty_ones_never(spark):
    incident = lambda n, start, end: {"record_id": str(n), "ticket_name": f"till #{n}", "created_time": start, "completed_at": end, "_db_updated_at": T[0]}
    hours = dt.timedelta(hours=1)
    tickets = raw_table(spark, "tickets", incident(1, T[1], T[1]), incident(2, T[2] - hours, T[2] + hours), incident(3, T[2], T[2] + 2 * hours))
    assert [(r.begin, r.end, r.incidents) for r in outages(tickets).collect()] == [(T[2] - hours, T[2] + 2 * hours, 2)]
    rows = {(r.period, r.starts_on.day): (r.seconds, r.down_seconds, r.complies) for r in uptime_sla(tickets).collect()}
    assert rows == {("day", 2): (86400, 3600, False), ("day", 3): (86400, 7200, False), ("month", 1): (172800, 10800, False)}

"""Contacts, trade-ins, deals and one-off products on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from facetline.plans.documents import buyback_exchanges, latest_contacts, sales_opportunities
from facetline.plans.merchandising import collection_deals, sold_temporary_products
from tests.raw_rows import raw_table

T = [dt.datetime(2024, 1, d) for d in range(1, 9)]
DOCUMENT = ("name string, doctype string, modified timestamp_ntz, _db_updated_at timestamp_ntz, full_name string, phone string, mobile_no string, "
            "pancake_customer_id string, dynamic_links array<struct<link_doctype:string,link_name:string>>, ad_ids array<string>, "
            "party_name string, opportunity_owner string, region string, status string, sales_stage string, budget_lead string, "
            "purpose_lead string, opportunity_amount decimal(20,4), expected_delivery_date date, submitted_date timestamp_ntz, "
            "instance_type string, order_code string, refund_amount decimal(20,4), items array<struct<name:string,idx:int,item_code:string,"
            "product_name:string,sale_price:decimal(20,4),buyback_percentage:decimal(9,4),buyback_price:decimal(20,4)>>")


def documents(spark, *rows: dict):
    names = [x.split()[0] for x in DOCUMENT.split(", ")]
    return spark.createDataFrame([tuple({"_db_updated_at": T[0], "modified": T[0], **r}.get(n) for n in names) for r in rows], DOCUMENT)


def contact(name: str, customer: str | None, day: int, **more) -> dict:
    return {"name": name, "doctype": "Contact", "modified": T[day], "pancake_customer_id": customer, **more}


def test_newest_contact_of_each_chat_customer(spark):
    rows = latest_contacts(documents(
        spark, contact("A", "p", 1, ad_ids=["1", "2"]), contact("B", "p", 3, ad_ids=["9"], mobile_no="m", dynamic_links=[("Lead", "L1"), ("Customer", "C")]),
        contact("C", None, 1), contact("D", None, 1, ad_ids=["7", "8", "7"], dynamic_links=[("Customer", "C"), ("Lead", "L2")]))).collect()
    assert {r.contact_id: (r.pancake_customer_id, r.phone, r.primary_lead_id, r.first_ad_id, r.last_ad_id) for r in rows} == {
        "B": ("p", "m", "L1", "9", None), "D": (None, None, None, "7", "7")}


def test_opportunities_take_person_lead_and_ads(spark):
    # People made up for the test.
    staff = raw_table(spark, "staff", *({"name": n, "employee_email": "a@x.org", "is_group": 0, "docstatus": 0, "parent_sales_person": "HN-S1-Sales"} for n in ("P2", "P1")))
    leads = raw_table(spark, "leads", {"name": "L1", "modified": T[0], "_db_updated_at": T[0], "email_id": "someone@mail.org", "pancake_data": {"customer_id": "p"}})
    opportunity = lambda name, **more: {"name": name, "doctype": "Opportunity", "region": "own", **more}
    rows = sales_opportunities(documents(
        spark, contact("A", "p", 1, ad_ids=["1"]), opportunity("O1", party_name="L1", opportunity_owner="a@x.org"), opportunity("O2", party_name="gone"),
        opportunity("O3", opportunity_owner="dev.test@corp.example")), leads, raw_table(spark, "deleted_docs"), staff).collect()
    found = {r.opportunity_id: (r.lead_id, r.sales_person_id, r.region, r.email is None, r.ad_ids) for r in rows}
    assert found == {"O1": ("L1", "P1", "HN", False, ["1"]), "O2": ("gone", None, "own", True, None)}
    assert "someone@mail.org" not in {r.email for r in rows}


def test_trade_ins_have_local_times_and_categories(spark):
    exchange = lambda name, at, *codes: {"name": name, "doctype": "Buyback Exchange", "submitted_date": at, "items": [(f"{name}{c}", 1, c, None, None, None, None) for c in codes]}
    rows = buyback_exchanges(documents(spark, exchange("E1", dt.datetime(2024, 1, 1, 5), "xGIA1", "ring"), exchange("E2", dt.datetime(2024, 1, 1, 18)), exchange("E3", None, None))).collect()
    assert sorted((r.exchange_id, r.item_id or "", r.category, r.submitted_hour, str(r.submitted_date)) for r in rows) == [
        ("E1", "E1ring", "Vỏ trang sức", "Trước 18h", "2024-01-01"), ("E1", "E1xGIA1", "Kim cương", "Trước 18h", "2024-01-01"),
        ("E2", "", "Vỏ trang sức", "Trước 12h", "2024-01-02"), ("E3", "E3None", "Vỏ trang sức", "Sau 18h", "None")]


def test_deals_rank_unknown_before_running_before_expired(spark):
    day = dt.date
    rows = [(1, "collections", [5, 5, None], None, Decimal(10), day(2024, 1, 1), day(2024, 12, 31)), (2, "collections", [5], [5], Decimal(20), day(2024, 7, 1), day(2024, 7, 1)),
            (3, "collections", [5], None, None, None, None), (4, "collections", [5], None, Decimal(99), None, day(2024, 6, 30)), (5, "designs", [5], None, None, None, None)]
    merch = spark.createDataFrame([(*r, "percent", False) for r in rows],
                                  "id long, source_table string, product_ids array<long>, diamond_ids array<long>, discount_value decimal(20,4), "
                                  "start_date date, end_date date, discount_type string, is_excluded boolean")
    found = sorted((r.entity_type, r.deal_rank, r.collection_id, r.is_active) for r in collection_deals(merch, "2024-07-01").collect())
    assert found == [("diamond", 1, 2, True), ("product", 1, 3, None), ("product", 2, 2, True), ("product", 3, 1, True), ("product", 4, 4, False)]


def test_one_off_products_need_variant_and_product(spark):
    lines = [{"id": 1, "variant_id": 10, "product_id": 1}, {"id": 2, "variant_id": 11, "product_id": 2}]
    orders = raw_table(spark, "shop_orders", {"id": 1, "line_items": lines}, {"id": 2, "line_items": lines})
    rows = [(1, "R1", 10, 1), (2, "R1", 10, 1), (3, None, 10, 1), (4, "R4", 11, 1), (5, "R5", None, 2)]
    merch = spark.createDataFrame([(i, "temporary_products", *r) for i, *r in rows], "id long, source_table string, report_no string, shop_variant_id long, shop_product_id long")
    assert sorted(r.temporary_product_id for r in sold_temporary_products(merch, orders).collect()) == [1, 2]

"""Chat waiting times, return on ad spend and merchandising loads against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from facetline.plans.campaigns import campaign_return, lead_of_order
from facetline.plans.catalog_loads import ingest_catalog
from facetline.plans.messages import chat_response_times
from facetline.sinks.merge import TableStore
from facetline.sources.tables import read_table
from tests.conftest import tables
from tests.raw_rows import raw_table

START = dt.datetime(2024, 1, 1)


def plain_waits(messages):
    talks, found = defaultdict(list), defaultdict(list)
    for name, talk, page, at, sender in {(m.id, m.conversation_id, m.page_id, m.inserted_at, m.from_id) for m in messages if m.from_id is not None}:
        talks[page, talk].append((at, name, sender == page))
    for (page, _), rows in talks.items():
        begun = None
        for at, _, by_page in sorted(rows):
            if by_page and begun:
                found[page, begun[1]].append((at - begun[0]).total_seconds())
                begun = None
            elif not by_page and not begun:
                begun = (at, (at + dt.timedelta(hours=7)).date())
        if begun:
            found[page, begun[1]].append(None)
    out = {}
    for key, waits in found.items():
        answered = [w for w in waits if w is not None]
        out[key] = (len(waits), len(waits) - len(answered), round(sum(answered) / len(answered), 4) if answered else None, max(answered, default=None))
    return out


def waits(df):
    return {(r.page_id, r.day): (r.waits, r.unanswered, r.avg_wait_seconds and round(r.avg_wait_seconds, 4), r.max_wait_seconds) for r in df.collect()}


def test_waits_over_landed_messages(spark):
    raw = read_table(spark, tables("sf0.001"), "chat_messages")
    messages = raw.selectExpr("id", "conversation_id", "page_id", "from_id", "cast(inserted_at as timestamp_ntz) inserted_at").collect()
    assert waits(chat_response_times(raw)) == plain_waits(messages)


def test_waits_over_several_days_with_ties(spark):
    # Messages made up for the test: few times and senders, so that moments tie and waits span days.
    pick = random.Random(5)
    rows = [{"id": f"m{n:03}", "conversation_id": pick.choice("ab"), "page_id": pick.choice("pq"), "from_id": pick.choice(["p", "q", "c", "c", None]),
             "inserted_at": (START + dt.timedelta(hours=6 * pick.randrange(60))).replace(tzinfo=dt.timezone.utc), "_db_updated_at": START} for n in range(200)]
    plain = raw_table(spark, "chat_messages", *rows, *rows[:20])
    messages = plain.selectExpr("id", "conversation_id", "page_id", "from_id", "cast(inserted_at as timestamp_ntz) inserted_at").collect()
    assert waits(chat_response_times(plain)) == plain_waits(messages)


def test_orders_go_to_the_newest_lead_so_far(spark):
    pick = random.Random(7)
    moment = lambda: START + dt.timedelta(hours=8 * pick.randrange(40))
    leads = [(pick.choice(["x", "y", None]), moment(), f"L{n}") for n in range(25)]
    orders = [(pick.choice(["x", "y", "z", None]), moment(), Decimal(n)) for n in range(120)]
    found = lead_of_order(spark.createDataFrame(orders, "customer string, at timestamp_ntz, amount decimal(20,4)"),
                          spark.createDataFrame(leads, "customer string, at timestamp_ntz, lead_id string"))
    expected = {}
    for customer, at, amount in orders:
        earlier = [(t, name) for c, t, name in leads if c == customer and c is not None and t <= at]
        if earlier:
            expected[amount] = max(earlier)[1]
    assert {r.amount: r.lead_id for r in found.collect()} == expected


def test_campaigns_get_the_leads_and_orders_of_their_ads(spark):
    ad = lambda ad, day, campaign, spend, extracted=0: {"ad_id": ad, "date_start": dt.date(2024, 1, day), "campaign_id": campaign, "spend": Decimal(spend),
                                                        "_airbyte_extracted_at": START + dt.timedelta(days=extracted)}
    ads = raw_table(spark, "ad_insights", ad("1", 1, "A", 99), ad("1", 1, "A", 10, 1), ad("1", 2, "B", 20), ad("2", 1, "C", 0), ad("3", 1, None, 5))
    contact = lambda name, day, ads, lead: (name, "Contact", START + dt.timedelta(days=day), START, ads, [("Customer", "x"), ("Lead", lead)])
    docs = spark.createDataFrame([contact("c1", 1, ["2"], "L1"), contact("c2", 2, ["1", "2"], "L1"), contact("c3", 3, [], "L1"), contact("c4", 1, ["2"], "L2"),
                                  contact("c5", 1, ["3"], "L3"), contact("c6", 1, ["9"], "L4")],
                                 "name string, doctype string, modified timestamp_ntz, _db_updated_at timestamp_ntz, ad_ids array<string>, "
                                 "dynamic_links array<struct<link_doctype:string,link_name:string>>")
    lead = lambda name, customer, **more: {"name": name, "customer": customer, "creation": START, "modified": START, "docstatus": 0, **more}
    leads = raw_table(spark, "leads", lead("L1", "x", status="Converted"), lead("L2", None, status="Lead"), lead("L3", "y"), lead("L4", "z"),
                      lead("L5", "x", lead_owner="dev.test@corp.example"))
    order = lambda name, customer, total: {"name": name, "customer": customer, "total_amount": Decimal(total), "creation": START, "modified": START, "docstatus": 1}
    orders = raw_table(spark, "erp_orders", order("O1", "x", 60), order("O2", "x", 40), order("O3", "y", 7), order("O4", None, 7))
    found = {r.campaign_id: (int(r.spend), r.leads, r.converted_leads, r.orders, int(r.revenue), r.return_on_spend)
             for r in campaign_return(ads, docs, leads, orders, raw_table(spark, "deleted_docs")).collect()}
    assert found == {"A": (10, 0, 0, 0, 0, 0.0), "B": (20, 1, 1, 2, 100, 5.0), "C": (0, 1, 0, 0, 0, None)}


def test_merchandising_loads_end_alike_in_any_order(spark, tmp_path):
    day = lambda n: START + dt.timedelta(days=n)
    products = lambda *rows: spark.createDataFrame(rows, "id long, updated_at timestamp_ntz, _db_updated_at timestamp_ntz, design_code string")
    records = spark.createDataFrame([(1, "designs", day(3), day(3)), (2, "designs", day(1), day(1)), (1, "others", day(9), day(9))],
                                    "id long, source_table string, updated_at timestamp_ntz, _db_updated_at timestamp_ntz")
    loads = [products((1, day(5), day(5), "new"), (2, day(5), day(5), "b")), products((1, day(2), day(6), "old"), (3, day(1), day(1), "late")),
             products((2, day(5), day(7), "reloaded"))]
    for name, order in (("forth", loads), ("back", loads[::-1]), ("twice", loads + loads)):
        store = TableStore(spark, f"{tmp_path}/{name}")
        for load in order:
            report = {r.table_name: (r.stored_rows, r.next_cursor) for r in ingest_catalog(store, load, records).collect()}
        assert report == {"catalog_products": (3, day(5)), "designs": (2, day(3))} | dict.fromkeys(("collections", "diamonds", "serials", "temporary_products"), (0, None))
        assert {r.id: r.design_code for r in store.read("catalog_products").collect()} == {1: "new", 2: "reloaded", 3: "late"}
    ingest_catalog(store, products((2, day(8), day(8), "x")).drop("design_code"), records)
    assert {r.id: (r.design_code, r.updated_at) for r in store.read("catalog_products").collect()}[2] == ("reloaded", day(8))

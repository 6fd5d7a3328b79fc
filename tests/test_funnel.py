"""Leads and their orders, against plain versions, and daily results with extreme targets."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from facetline.operators.joins import join_on_or_after
from facetline.plans.funnel import appointment_conversion, lead_order_funnel
from facetline.plans.sales import sales_kpi_daily
from tests.raw_rows import raw_table

DAY = dt.datetime(2023, 11, 20, 3)


def at(days, hours=0):
    return DAY + dt.timedelta(days=days, hours=hours)


def test_pairs_on_or_after_match_plain_pairing_for_a_busy_key(spark):
    pick = random.Random(6)
    key = lambda: pick.choice(["busy"] * 6 + ["a", "b", "c", None])
    left = [(n, key(), at(pick.randint(0, 500))) for n in range(60)] + [(90, "a", None), (91, "a", at(900))]
    right = [(n, key(), at(pick.randint(0, 400))) for n in range(80)] + [(95, "a", None)] + [(96, left[0][1] or "a", left[0][2])]
    frames = (spark.createDataFrame(rows, f"{side} int, k string, {side}_at timestamp_ntz") for side, rows in (("l", left), ("r", right)))
    found = join_on_or_after(*frames, "k", "l_at", "r_at")
    expected = sorted((a, b) for a, k, t in left for b, m, u in right if k and k == m and t and u and t <= u)
    assert sorted((r.l, r.r) for r in found.collect()) == expected
    empty = spark.createDataFrame([], "r int, k string, r_at timestamp_ntz")
    assert join_on_or_after(spark.createDataFrame(left, "l int, k string, l_at timestamp_ntz"), empty, "k", "l_at", "r_at").count() == 0


def test_funnel_has_orders_newest_opportunity_and_ordered_notes(spark):
    # Remarks made up for the test.
    lead = lambda name, **more: {"name": name, "creation": at(0), "modified": at(5), "docstatus": 0, "lead_owner": "a@x.vn", **more}
    leads = raw_table(spark, "leads", lead("L1", customer="C1", converted_on=at(2), budget_lead="<b>10</b> tr", status="Converted"),
                      lead("L2", customer="C1"), lead("L3"), lead("L4", customer="C9"))
    deal = lambda name, day, lead="L1", **more: {"name": name, "doctype": "Opportunity", "party_name": lead, "creation": at(day), "modified": at(day), **more}
    fields = ("name string, doctype string, party_name string, creation timestamp_ntz, modified timestamp_ntz, _db_updated_at timestamp_ntz, opportunity_owner string, "
              "status string, sales_stage string, budget_lead string, purpose_lead string, order_lost_reason string, opportunity_amount decimal(20,4)")
    names = [x.split()[0] for x in fields.split(", ")]
    given = (deal("O1", 3, status="Lost", order_lost_reason="too <i>late</i>"), deal("O2", 9, status="Open", opportunity_amount=Decimal(7)),
                          deal("O3", 1), deal("O9", 1, lead=None))
    documents = spark.createDataFrame([tuple(r.get(n) for n in names) for r in given], fields)
    orders = spark.createDataFrame([("C1", "early", at(1), at(1).date(), 5), ("C1", "same", at(2, 1), at(2).date(), 6), ("C1", "late", at(70), at(70).date(), 7)],
                                   "customer_id string, order_id string, created_at timestamp_ntz, order_date date, total_price int")
    rows = lead_order_funnel(leads, orders, raw_table(spark, "deleted_docs"), documents).collect()
    found = {(r.lead_id, r.order_id): r for r in rows}
    assert len(rows) == len(found) == 7
    assert {k: (r.order_timing, r.delay_band, r.is_first_order) for k, r in found.items() if k[0] == "L1"} == {
        ("L1", "same"): ("same_day", "0-7", True), ("L1", "late"): ("other_month", "61-90", False)}
    assert {k[1] for k in found if k[0] == "L2"} == {"early", "same", "late"} and ("L3", None) in found and ("L4", None) in found
    one = found["L1", "late"]
    assert (one.opportunity_id, one.opportunity_status, one.opportunity_amount) == ("O2", "Open", 7)
    assert [(n.about, n.note) for n in one.notes] == [("opportunity", "too late"), ("lead", "10 tr")]
    assert found["L3", None].notes is None and found["L3", None].opportunity_id is None


def test_only_the_latest_appointment_earns_an_order_day(spark):
    appointment = lambda lead, day, kind="first_reach": (lead, "C1", kind, at(day))
    given = spark.createDataFrame([appointment("L1", 0), appointment("L1", 1), appointment("L2", 1), appointment("L1", 50), ("L3", "C2", "x", at(0))],
                                  "lead_id string, customer_id string, kind string, appointment_at timestamp_ntz")
    orders = spark.createDataFrame([("C1", at(3).date(), Decimal(5)), ("C1", at(3).date(), Decimal(6)), ("C1", at(8).date(), Decimal(9))],
                                   "customer_id string, order_date date, total_price decimal(20,4)")
    found = {(r.lead_id, (r.appointment_at - DAY).days): (r.days_to_order, r.earns_revenue, int(r.revenue)) for r in appointment_conversion(given, orders).collect()}
    assert found == {("L1", 0): (3, False, 0), ("L1", 1): (2, True, 11), ("L2", 1): (2, True, 11), ("L1", 50): (None, False, 0), ("L3", 0): (None, False, 0)}


def test_daily_results_survive_a_tiny_target(spark):
    money = "decimal(20,4)"
    sales = spark.createDataFrame([("P1", dt.date(2024, 4, 2), "o1", *[Decimal(3_000_000_000)] * 2, Decimal(1)), ("P2", dt.date(2024, 4, 2), "o2", *[Decimal(50)] * 2, Decimal(1))],
                                  f"sales_person string, order_date date, order_id string, allocated_net {money}, allocated_gross {money}, allocated_qty {money}")
    targets = spark.createDataFrame([(p, dt.date(2024, 4, 1), dt.date(2024, 4, 30), Decimal(t)) for p, t in (("P1", 3), ("P2", 3000), ("P3", 30))],
                                    f"sales_person_id string, month_start date, month_end date, target_amount {money}")
    found = {(r.sales_person, r.date.day): r for r in sales_kpi_daily(sales, targets, dt.date(2024, 4, 30)).collect()}
    assert len(found) == 90
    assert found["P1", 2].achievement is None and found["P1", 2].mtd_net == 3_000_000_000
    assert found["P2", 1].achievement == 0 and found["P2", 2].achievement == Decimal("0.25") and found["P2", 30].achievement == Decimal("0.0167")
    assert found["P3", 30].mtd_target == 30 and found["P3", 30].orders == 0

"""Chains of parents, the staff tree and batches of message reloads, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from facetline.plans.chat import stale_conversations
from facetline.plans.message_reloads import finish_batch, message_reload_batches, next_batch, start_reload
from facetline.plans.staff_tree import sales_by_staff_tree
from facetline.sinks.merge import TableStore
from facetline.sources.tables import read_table
from tests.conftest import tables
from tests.raw_rows import raw_table


def plain_walk(parents: dict, start, limit: int = 10 ** 9) -> list:
    path = [start]
    while parents.get(path[-1]) in parents and parents[path[-1]] not in path and len(path) < limit:
        path.append(parents[path[-1]])
    return path


def test_branches_of_the_staff_tree(spark):
    # People made up for the test; two groups stand under each other.
    tree = {"All": (None, 1, "All"), "HN": ("All", 1, "HN - S1 - Sales"), "Team": ("HN", 1, "Team"), "P1": ("Team", 0, "An"), "P2": ("HN", 0, "B-C-D"),
            "P3": ("All", 0, "Chi"), "X": ("Y", 1, "X"), "Y": ("X", 1, "HCM-S2-Care"), "P4": ("X", 0, None), "P5": ("gone", 0, "Em")}
    staff = raw_table(spark, "staff", *({"name": n, "parent_sales_person": p, "is_group": g, "sales_person_name": name} for n, (p, g, name) in tree.items()))
    sold = [("P1", "o1", 10), ("P2", "o1", 5), ("P1", "o2", 1), ("P3", "o3", 7), ("P4", "o4", 2), ("Team", "o5", 3), ("nobody", "o6", 99)]
    attributions = spark.createDataFrame([(p, o, Decimal(n)) for p, o, n in sold], "sales_person string, order_id string, allocated_net decimal(20,4)")
    found = {r.staff_id: tuple(r)[1:] for r in sales_by_staff_tree(staff, attributions).collect()}
    paths = {n: plain_walk({k: v[0] for k, v in tree.items()}, n) for n in tree}
    expected = {}
    for name, (_, group, _) in tree.items():
        branch = {n for n, path in paths.items() if name in path}
        rows = [x for x in sold if x[0] in branch]
        place = next(([x.strip() for x in tree[n][2].split("-")][:2] for n in paths[name] if tree[n][1] and tree[n][2].count("-") == 2), (None, None))
        expected[name] = (group == 1, *place, sum(not tree[n][1] for n in branch), len({o for _, o, _ in rows}), sum(n for *_, n in rows))
    assert found == expected and found["P1"][1:3] == ("HN", "S1") and found["X"][3:] == (1, 1, 2)


def test_reloads_take_every_stale_conversation_once_and_resume(spark, tmp_path):
    talks, messages = (read_table(spark, tables("sf0.01"), t) for t in ("chat_conversations", "chat_messages"))
    newest = {}
    for r in messages.collect():
        key = r.conversation_id, r.page_id
        newest[key] = max(newest.get(key, r.inserted_at), r.inserted_at)
    stale = {(r.conversation_id, r.page_id): r.reason for r in stale_conversations(talks, messages).collect()}
    never = dt.datetime(1, 1, 1)
    order = sorted(stale, key=lambda k: (newest.get(k, never), k[1], k[0]))
    expected = [(c, p, stale[c, p], newest.get((c, p)), n + 1, n // 50 + 1) for n, (c, p) in enumerate(order)]
    store = TableStore(spark, str(tmp_path))
    assert next_batch(store) is None
    plan = start_reload(store, message_reload_batches(talks, messages, 50))
    assert sorted((tuple(r) for r in plan.collect()), key=lambda r: r[4]) == expected and len(expected) > 100
    done = []
    while (batch := next_batch(TableStore(spark, str(tmp_path)))) is not None and len(done) < 120:
        done += [tuple(r) for r in batch.collect()]
        finish_batch(store)
    assert done == expected[:len(done)]

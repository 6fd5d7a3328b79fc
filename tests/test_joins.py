"""Rows without a partner: plain and as NOT IN, and tombstones that name a field of the deleted document."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from facetline.functions.documents import json_field, json_kind, json_length
from facetline.operators.joins import anti_join, apply_tombstones


@pytest.mark.parametrize("right", [[], [1], [1, None], [None], [7, 7]])
def test_null_aware_anti_join_answers_as_not_in(spark, right):
    left = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k int")
    other = spark.createDataFrame([(x,) for x in right], "x int")
    left.createOrReplaceTempView("kept_rows")
    other.createOrReplaceTempView("named_rows")
    for aware, statement in ((True, "k not in (select x from named_rows)"), (False, "not exists (select 1 from named_rows where x = k)")):
        expected = spark.sql(f"select k from kept_rows where {statement}").collect()
        found = anti_join(left, other, "k", "x", null_aware=aware)
        assert sorted(map(str, found.collect())) == sorted(map(str, expected))
        assert "NestedLoop" not in found._jdf.queryExecution().toString()


def test_a_guarded_tombstone_counts_only_for_the_document_it_copied(spark):
    docs = spark.createDataFrame([("a", "p1"), ("b", "p1"), ("c", "p1"), ("d", None), ("e", "p1")], "name string, parent string")
    stones = spark.createDataFrame(
        [("a", '{"parent": "p1"}', 0), ("b", '{"parent": "p2"}', None), ("c", '{"parent": ', 0), ("d", "{}", 0), ("e", '{"parent": "p1"}', 1)],
        "deleted_name string, data string, restored int").withColumn("deleted_doctype", F.lit("Item"))
    assert [r.name for r in apply_tombstones(docs, stones, "Item", guard="parent").orderBy("name").collect()] == ["b", "c", "d", "e"]
    assert [r.name for r in apply_tombstones(docs, stones, "Item").collect()] == ["e"]


def test_fields_of_json_documents(spark):
    text = '{"a": {"b": [1, 2, {"c": "x"}]}, "n": "12"}'
    d = F.try_parse_json("t")
    row = spark.createDataFrame([(text,)], "t string").select(
        json_field(d, "a.b.0", "int"), json_field(d, "a.b.-1.c"), json_field(d, "a.b.-2", "int"), json_field(d, "a.b.9"), json_field(d, "a.b.-9"),
        json_field(d, "n", "long"), json_length(d, "a.b"), json_length(d, "n"), json_kind(d, "a.b"), json_kind(d, "a"), json_kind(d, "zz")).first()
    assert tuple(row) == (1, "x", 2, None, None, 12, 3, None, "ARRAY", "OBJECT", None)

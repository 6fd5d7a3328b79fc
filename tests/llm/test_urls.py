"""URL rules against hand-made addresses, and held-out accuracy of the trees."""

from __future__ import annotations

from facetline.llm import urls


def test_rules_and_parts_of_addresses(spark):
    rows = [(1, "http://Shop.Example.NET/en/7?x=1"), (2, "https://a.example.net/de/"), (3, "x://example.com/de/1#a"), (4, "http://b.org/fr/"),
            (5, "http://b.org/en/"), (6, None), (7, "no scheme"), (8, "http://example.net?q=/en/"), (9, "http://fakeexample.com/de/"), (10, "")]
    found = {r.page_id: r for r in urls.judge_pages(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (found[1].host, found[1].path) == ("shop.example.net", "/en/7")
    assert {n: r.rule for n, r in found.items()} == {1: "example.net/en/", 2: "net/", 3: "example.com/de/", 4: "org/fr/", 5: None, 6: None,
                                                     7: None, 8: None, 9: None, 10: None}
    assert [found[n].verdict for n in (1, 2, 3, 4)] == ["allow", "block", "block", "allow"]
    assert (found[6].host, found[6].path, found[7].host) == ("", "", "")


def test_without_labelled_addresses_all_are_allowed(spark):
    pages = spark.createDataFrame([(1, "http://b.org/en/"), (2, None)], "page_id long, url string")
    assert {r.verdict for r in urls.judge_pages(pages).collect()} == {"allow"}
    assert urls.judge_pages(pages.limit(0)).count() == 0


def test_trees_learn_lexical_differences(spark):
    # Addresses made up for the test: blocked ones have long numbers and parameters.
    bad = lambda n: f"http://h{n % 7}.bad.test/p/{10**9 + n * 7919}?a={n}&b={n * 3}&c=1"
    good = lambda n: f"http://h{n % 7}.good.test/story/about-things-{'abcdefg'[n % 7]}"
    rules = {"bad.test/p/": "block", "good.test/story/": "allow"}
    held_out = [(1000 + n, bad(5000 + n).replace("bad.test/p", "new.test/q")) for n in range(40)]
    held_out += [(2000 + n, good(5000 + n).replace("good.test/story", "new.test/tale")) for n in range(40)]
    rows = [(n, f(n)) for n in range(200) for f in (bad, good)] + held_out
    found = {r.page_id: r for r in urls.judge_pages(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()}
    right = sum((r.verdict == "block") == (n < 2000) for n, r in found.items())
    assert len(found) == 80 and right >= 72

"""Page texts of broken, repeated and oddly named input. The pages are made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from sirenworks.llm import html_text

BROKEN = {
    "links": "<a " * 300_000, "cells": "<table>" + "<td>x" * 100_000, "boxes": "<div>x" * 100_000 + "</p>" * 50_000,
    "menus": "<nav>x" * 100_000, "quotes": "<a '\"" * 150_000,
}


@pytest.mark.parametrize("kind", BROKEN)
def test_a_large_broken_page_takes_seconds(kind):
    start = time.process_time()
    html_text.read_page(BROKEN[kind])
    assert time.process_time() - start < 15


def test_cells_and_items_end_with_the_next():
    blocks, _ = html_text.read_page("<table><tr><td>a<td>b<tr><th>c</table><dl><dt>d<dd>e</dl>")
    assert [b.text for b in blocks] == list("abcde")
    assert [b.path.count("/") for b in blocks] == [3] * 3 + [2] * 2


def made_up_pages(spark, n: int = 30):
    page = "<html><body><div id=top><a href=x>Home</a> <a>News</a></div><div><h1>Title {0}</h1><p>Words of page {0}.</p></div><div>Same note</div></body></html>"
    rows = [(i, f"http://made.up/{i}", page.format(i), "s", "m", "a", "c") for i in range(n)]
    rows += [(n, None, None, "s", "m", "a", "c"), (n + 1, "http://made.up/x", "", "s", "m", "a", "c")]
    return spark.createDataFrame(rows, "page_id long, url string, html string, slots string, menus string, articles string, constants string")


def test_pages_without_article_elements_are_read_by_their_template(spark):
    pages = made_up_pages(spark)
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert all(found[i] == f"Title {i} Words of page {i}." for i in range(30))
    assert found[30] == found[31] == ""


def test_repeated_pages_change_nothing(spark):
    pages = made_up_pages(spark)
    once = html_text.extract_text(pages).select("page_id", "text")
    twice = html_text.extract_text(pages.unionByName(pages)).select("page_id", "text")
    assert sorted(map(tuple, twice.distinct().collect())) == sorted(map(tuple, once.collect()))


def test_no_pages(spark):
    assert html_text.extract_text(made_up_pages(spark).where(F.lit(False))).count() == 0

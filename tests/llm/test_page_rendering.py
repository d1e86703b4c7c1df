"""Rendering of broken and unusual pages. All pages are made up for these tests."""

import time

import pytest

from roadpulse.llm.page_text import render


@pytest.mark.parametrize("page,text", [
    ("<table><caption>Cap</caption><tr><td>p1<td>x<tr><td>longer<td>y</table>", "Cap\np1      x\nlonger  y"),
    ("<table><tr><td colspan=2>both columns<td>c<tr><td>a<td>b<td>d</table>", "both columns  c\na  b  d"),
    ("<table><tr><td colspan=2>ab<td>c<tr><td>first<td>second<td>d</table>", "ab             c\nfirst  second  d"),
    ("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b>no</div>after", "yes\nafter"),
    ("<div style='display:none'>no<b style='visibility:visible'>no</b></div>after", "after"),
    ("<p title=it's>one</p><p>two's</p>", "one\n\ntwo's"),
    ("one <a href=\"x>two</a> three", "one two three"),
    ("a < b and <i>c</i> > d <p", "a < b and c > d"),
    ("<ul><li>one<li>two</ul><p>x<div>y</div>z", "- one\n- two\n\nx\n\ny\nz"),
])
def test_pages_read_as_shown(page, text):
    assert render(page) == text


@pytest.mark.parametrize("part", ["<a ", "<b>", "<section>", "<a href='", "<a x=\"", "<i></u>", "<td><i></b>", "<!-", "<p><i>"])
def test_a_megabyte_of_broken_markup_takes_seconds(part):
    start = time.perf_counter()
    render("<u>" + part * (1_000_000 // len(part)) + "end")
    assert time.perf_counter() - start < 20

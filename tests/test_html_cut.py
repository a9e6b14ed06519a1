"""Pages cut off anywhere, and tags with stray quotes."""

import time

from courtflow.sources.html import read_elements, read_tables

# Made up for the test.
PAGE = (
    '<table id="roster"><tr><th>Name</th></tr><tr><td class="left" data-append-csv="doejo01" data-stat="player">'
    '<a href="/p">Jo</a></td></tr><tr><td data-stat="player" colspan=2>Al</td></tr></table>'
)


def test_every_cut_keeps_complete_rows():
    whole = [r[6] for r in read_tables(PAGE)]
    assert whole == [["Jo"], ["Al", "Al"]]
    for end in range(len(PAGE)):
        complete = max(0, PAGE[:end].count("</tr>") - 1)
        assert [r[6] for r in read_tables(PAGE[:end])][:complete] == whole[:complete]
        list(read_elements(PAGE[:end], ["td", "a"]))


def test_unclosed_tag_is_read_in_linear_time():
    start = time.process_time()
    assert list(read_tables("<table><tr><td " + 'data-x="y" z ' * 20_000)) == []
    assert list(read_tables("<table><tr>" + "<td " * 200_000)) == []
    assert list(read_elements("<div " * 200_000, ["div"])) == []
    assert time.process_time() - start < 5


def test_stray_quote_loses_nothing_after_its_tag():
    found = [(e[1], e[3]) for e in read_elements("<div title='it's'>x</div><a href=\"/y\">z</a>", ["div", "a"])]
    assert found == [("div", "x"), ("a", "z")]


def test_wide_cells_repeat_as_often_as_they_say():
    rows = list(read_tables("<table><tr><td colspan=1500>a</td></tr></table>"))
    assert len(rows[0][6]) == 1500

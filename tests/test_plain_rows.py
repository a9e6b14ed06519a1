"""Rows written plainly are read in one step, and others as before."""

import pytest

from courtflow.sources import html


def test_plain_rows_take_few_steps(monkeypatch):
    steps = []
    tag = html._Tables.tag
    monkeypatch.setattr(html._Tables, "tag", lambda self, *a: (steps.append(a), tag(self, *a))[1])
    row = '<tr><td><a href="/p">A &amp; B</a></td><td class="r">1</td><th></th></tr>'
    page = f'<table id="other">{row * 50}</table><table id="t"><tr><th>h</th></tr>{row * 50}</table>'
    found = list(html.read_tables(page, {"ids": {"t"}, "links": True}))
    assert len(found) == 50
    assert found[0] == (2, "t", None, 1, None, ["h"], ["A & B", "1", ""], ["/p", None, None])
    assert len(steps) < 120


@pytest.mark.parametrize(
    "row, cells",
    [
        ("<tr><td>a<td>b</td></tr>", ["a", "b"]),
        ("<tr><td colspan=2>a</td><td>b</td></tr>", ["a", "a", "b"]),
        ("<tr><td title='</td>'>a</td><TD>b</TD></tr>", ["a", "b"]),
        ("<tr><td>a<!-- </td> --></td><td>b</td></tr>", ["a", "b"]),
    ],
)
def test_rows_written_otherwise_are_read_tag_by_tag(row, cells):
    assert [r[6] for r in html.read_tables(f"<table>{row}</table>")] == [cells]

"""The tokenizer-based page reader against an event-based one from the standard
library, on every landed page of the sample: both must give the same tables."""

import os
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from courtflow.sources.html import read_tables


class _StdlibTables(HTMLParser):
    def __init__(self, shared=None):
        super().__init__(convert_charrefs=True)
        self.shared = shared if shared is not None else {"n": 0, "done": []}
        self.open = []

    def handle_starttag(self, tag, attrs):
        a = dict(reversed(attrs))
        if tag == "table":
            self.shared["n"] += 1
            self.open.append({"idx": self.shared["n"], "id": a.get("id"), "rows": [], "row": None,
                              "cell": None, "thead": False})
            return
        if not self.open:
            return
        t = self.open[-1]
        if tag == "tr":
            self._close_row(t)
            t["row"] = [t["thead"], False, []]
        elif tag in ("td", "th"):
            self._close_cell(t)
            if t["row"] is None:
                t["row"] = [t["thead"], False, []]
            if tag == "td":
                t["row"][1] = True
            try:
                span = max(1, min(1000, int(float(a.get("colspan") or 1))))
            except ValueError:
                span = 1
            t["cell"] = [span, []]
        elif tag == "thead":
            self._close_row(t)
            t["thead"] = True
        elif tag in ("tbody", "tfoot"):
            self._close_row(t)
            t["thead"] = False

    def _close_cell(self, t):
        if t["cell"] is not None and t["row"] is not None:
            span, parts = t["cell"]
            t["row"][2].extend([" ".join("".join(parts).split())] * span)
        t["cell"] = None

    def _close_row(self, t):
        self._close_cell(t)
        if t["row"] is not None:
            t["rows"].append(t["row"])
        t["row"] = None

    def handle_endtag(self, tag):
        if not self.open:
            return
        t = self.open[-1]
        if tag in ("td", "th"):
            self._close_cell(t)
        elif tag == "tr":
            self._close_row(t)
        elif tag == "thead":
            self._close_row(t)
            t["thead"] = False
        elif tag == "table":
            self._close_row(t)
            self.shared["done"].append(self.open.pop())

    def handle_data(self, data):
        if self.open and self.open[-1]["cell"] is not None:
            self.open[-1]["cell"][1].append(data)

    def handle_comment(self, data):
        if "<table" in data.lower():
            sub = _StdlibTables(self.shared)
            sub.feed(data)
            sub.finish()

    def finish(self):
        self.close()
        while self.open:
            t = self.open.pop()
            t["row"] = None
            self.shared["done"].append(t)


def stdlib_tables(html):
    r = _StdlibTables()
    r.feed(html)
    r.finish()
    out = []
    for t in sorted(r.shared["done"], key=lambda x: x["idx"]):
        first_td = next((i for i, row in enumerate(t["rows"]) if row[1]), None)
        heads, data = [], []
        for i, (th, _, cells) in enumerate(t["rows"]):
            (heads if th or first_td is None or i < first_td else data).append(cells)
        header = heads[-1] if heads else []
        for n, cells in enumerate(data, start=1):
            out.append((t["idx"], t["id"], n, header, cells))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reader_equals_stdlib_reader_on_landed_pages(data_dir, scale):
    path = os.path.join(data_dir, scale, "raw_pages.parquet")
    t = pq.read_table(path, columns=["page_id", "html", "status"])
    checked = 0
    for pid, html, status in zip(*(t.column(c).to_pylist() for c in ("page_id", "html", "status"))):
        if not html or status != 200:
            continue
        mine = [(i, tid, r, h, c) for i, tid, _, r, _, h, c in read_tables(html, None, True)]
        assert mine == stdlib_tables(html), pid
        checked += 1
    assert checked > 100


VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SIBLINGS = set("li p option dt dd tr td th".split())
SCOPES = set("ul ol table div body html dl select thead tbody tfoot".split())


class _StdlibElements(HTMLParser):
    def __init__(self, tags):
        super().__init__(convert_charrefs=True)
        self.tags = tags
        self.count = 0
        self.stack = []  # [tag, id, record]
        self.records = []

    def _pop_to(self, i):
        del self.stack[i:]

    def handle_starttag(self, tag, attrs):
        self.count += 1
        if tag in SIBLINGS:
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] == tag:
                    self._pop_to(i)
                    break
                if self.stack[i][0] in SCOPES:
                    break
        a = {}
        for k, v in attrs:
            a.setdefault(k, "" if v is None else v)
        rec = None
        if tag in self.tags:
            pid = next((e[1] for e in reversed(self.stack) if e[1]), None)
            rec = [self.count, tag, a, [], pid]
            self.records.append(rec)
        if tag not in VOID:
            self.stack.append([tag, a.get("id"), rec])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack and self.stack[-1][0] == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._pop_to(i)
                break

    def handle_data(self, data):
        if self.lasttag in ("script", "style") and self.cdata_elem:
            return
        if data[:1] == "<" and data[1:2].isalpha():
            # A tag cut off by the end of the page: a browser drops it and
            # everything after it.
            self.cut = True
        if getattr(self, "cut", False):
            return
        for entry in self.stack:
            if entry[2] is not None:
                entry[2][3].append(data)


def test_elements_equal_stdlib_reader_on_landed_pages(data_dir):
    from courtflow.sources.html import read_elements

    tags = ("a", "div", "h1", "h2", "span", "li")
    path = os.path.join(data_dir, "sf0.01", "raw_pages.parquet")
    t = pq.read_table(path, columns=["page_id", "html", "status"])
    checked = 0
    for pid, html, status in zip(*(t.column(c).to_pylist() for c in ("page_id", "html", "status"))):
        if not html or status != 200:
            continue
        std = _StdlibElements(set(tags))
        std.feed(html)
        std.close()
        want = [(r[0], r[1], r[2], " ".join("".join(r[3]).split()), r[4]) for r in std.records]
        got = [(o, tg, a, tx, p) for o, tg, a, tx, p, _, _ in read_elements(html, tags)]
        assert got == want, pid
        checked += 1
    assert checked > 100


class _Tags(HTMLParser):
    """Start tags of a page, comments included, with whether a span sits in an h1."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags = []
        self.h1_depth = 0
        self.span_in_h1 = False

    def handle_starttag(self, tag, attrs):
        a = dict(reversed(attrs))
        self.tags.append((tag, a))
        if tag == "h1":
            self.h1_depth += 1
        elif tag == "span" and self.h1_depth:
            self.span_in_h1 = True

    def handle_endtag(self, tag):
        if tag == "h1" and self.h1_depth:
            self.h1_depth -= 1

    def handle_comment(self, data):
        inner = _Tags()
        inner.feed(data)
        inner.close()
        self.tags.extend(inner.tags)
        self.span_in_h1 = self.span_in_h1 or inner.span_in_h1


def expected_reason(kind, status, html):
    if status != 200:
        return f"http_{status}"
    if html is None or not html.strip():
        return "empty_body"
    p = _Tags()
    p.feed(html)
    p.close()
    tables = [a for t, a in p.tags if t == "table"]
    ids = {a.get("id") for a in tables}
    ok = {
        "day_index": any("teams" in (a.get("class") or "").split() for a in tables),
        "shot_chart": any(t == "div" and (a.get("id") or "").startswith("shots-") for t, a in p.tags),
        "box_score": any((i or "").startswith("box-") for i in ids),
        "pbp": "pbp" in ids, "team": "roster" in ids, "ratings": "ratings" in ids,
        "schedule": "schedule" in ids, "standings": {"standings_e", "standings_w"} <= ids,
        "player": p.span_in_h1, "game_log": bool({"pgl_basic", "pgl_basic_playoffs"} & ids),
        "all_star": len(tables) >= 3, "draft": bool(tables), "splits": bool(tables), "injuries": bool(tables),
    }.get(kind, True)
    return None if ok else "missing_content"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_equals_parsed_pages(spark, data_dir, scale):
    from courtflow.plans import extract as E
    from courtflow.session import read_table

    raw = read_table(spark, os.path.join(data_dir, scale), "raw_pages")
    got = {r.page_id: r.reason for r in E.quarantine_failures(raw).collect()}
    t = pq.read_table(os.path.join(data_dir, scale, "raw_pages.parquet"), columns=["page_id", "kind", "status", "html"])
    want = {}
    for pid, kind, status, html in zip(*(t.column(c).to_pylist() for c in ("page_id", "kind", "status", "html"))):
        reason = expected_reason(kind, status, html)
        if reason:
            want[pid] = reason
    assert got == want
    assert want

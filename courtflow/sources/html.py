"""Lenient, single-pass reading of stats pages into tables and elements.

Plain Python that runs inside Spark tasks (see ``courtflow.sources.pages``),
one page at a time, so memory per task is bounded by the largest page.  A
regular-expression tokenizer finds tags and comments; Python only looks at
the table tags, or at the element tags a caller asks for, which keeps the
per-page cost close to one regex scan.

Tables: every ``<table>``, including tables written inside HTML comments, as
ordered rows of cell text.  The header is the last header row (rows in
``<thead>`` or before the first row holding a ``<td>``); the row above it is
kept as ``top`` for two-level headers.  A cell with ``colspan=n`` appears n
times; a table with a row of over 100,000 cells is unusable and left out.  A row cut off by a truncated page is dropped; complete rows are kept.
Missing ``</td>``, ``</tr>`` and ``</table>`` tags are implied as a browser
would.

Elements: chosen start tags outside comments, with their attributes, their
collapsed text, the id of the nearest enclosing element that has one, the
parent's position and a lineage string such as ``div#content>ul.page_index>li``.
"""

from __future__ import annotations

import re
from html import unescape

# What follows a tag's name: a quote holds a value only right after "=", so a
# stray one ends with its tag.  A tag that the page never closes runs to its end
# (the last group is then empty), as in a browser; nothing is tried twice.
ATTRIBUTES = (
    r"((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(>|\Z)"
)
TOKEN = re.compile(r"<!--(.*?)(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9]*+)" + ATTRIBUTES, re.S)
# Only what the table reader needs: comments and table-structure tags.
TABLE_TOKEN = re.compile(
    r"<!--(.*?)(?:-->|\Z)"
    r"|<(/?)(table|thead|tbody|tfoot|tr|td|th|script|style)\b" + ATTRIBUTES,
    re.S | re.I,
)
# The common parts of tables are read in one step each, tag by tag only where
# they are written in another way.  Both patterns end tags as TABLE_TOKEN does.
_CLOSED = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+>"
_TEXT = r"[^<]*+(?:<(?!!--|(?i:/?(?:table|thead|tbody|tfoot|tr|td|th|script|style)\b))[^<]*+)*+"
CELL = re.compile(rf"<t([dh])(?:>|\b{_CLOSED})({_TEXT})</t\1>\s*+")
PLAIN_ROW = re.compile(rf"\s*+(?:<t([dh])(?:>|\b{_CLOSED}){_TEXT}</t\1>\s*+)++(?=</tr>)")
# What lies between two tables, or inside one that is not wanted.
UNWANTED = re.compile(rf"{_TEXT}(?:</?(?i:thead|tbody|tfoot|tr|td|th)\b{_CLOSED}{_TEXT})*+")
INNER_TAG = re.compile(r"<[^>]*>")
# A '<' that starts a tag; found in the text between tokens it marks a tag
# that never closes (a page cut off inside a tag), which a browser drops.
BROKEN_TAG = re.compile(r"</?[A-Za-z]")
ATTR = re.compile(
    r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?"
)
LINK = re.compile(r"<a\s" + ATTRIBUTES, re.I)
MAX_CELLS = 100_000  # in a row; a wider one is an error in the page and could fill a task's memory
# Elements that never hold content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags a browser closes when a sibling of the same tag starts.
SIBLING_CLOSED = frozenset("li p option dt dd tr td th".split())
# Elements that stop the search for such a sibling.
SCOPE_TAGS = frozenset("ul ol table div body html dl select thead tbody tfoot".split())
TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
RAW_TEXT = frozenset(("script", "style"))
RAW_END = {name: re.compile(f"</{name}\\b", re.I) for name in RAW_TEXT}


def tokens(pattern: re.Pattern, html: str):
    """Matches of a tag pattern; what stands inside script and style elements is passed over."""
    pos = 0
    while m := pattern.search(html, pos):
        pos = m.end()
        yield m
        name = m.group(3)
        if name and not m.group(2) and (end := RAW_END.get(name.lower())):
            close = end.search(html, pos)
            pos = close.start() if close else len(html)


def collapse(text: str) -> str:
    """White space collapsed to single spaces and trimmed."""
    return " ".join(text.split())


def parse_attrs(raw: str) -> dict:
    """Attributes of a start tag: names lower-cased, first value kept."""
    out = {}
    for m in ATTR.finditer(raw):
        name = m.group(1).lower()
        if name in out:
            continue
        val = m.group(2)
        if val is None:
            val = m.group(3)
        if val is None:
            val = m.group(4)
        if val is None:
            val = ""
        out[name] = unescape(val) if "&" in val else val
    return out


def _decode(parts) -> str:
    s = "".join(parts)
    return unescape(s) if "&" in s else s


def _cell_link(parts) -> str | None:
    """Where the cell's first link with an address leads, as written."""
    s = "".join(parts)
    for m in LINK.finditer(s):
        if href := parse_attrs(m.group(1)).get("href"):
            return href
    return None


def _cell_text(parts) -> str:
    s = "".join(parts)
    if "<" in s:
        s = INNER_TAG.sub("", s)
    return unescape(s) if "&" in s else s


class _Table:
    __slots__ = ("idx", "tid", "cls", "rows", "row", "cell", "thead", "keep", "linked")

    def __init__(self, idx, attrs, spec):
        self.idx = idx
        self.tid = attrs.get("id")
        self.cls = attrs.get("class")
        self.keep = table_wanted(self.tid, self.cls, idx, spec)
        self.linked = bool(spec and spec.get("links"))
        self.rows = []  # (in_thead, has_td, [cell text], [cell link])
        self.row = None  # [in_thead, has_td, [cell text], [cell link]]
        self.cell = None  # [colspan, [raw text parts]]
        self.thead = False

    def close_cell(self):
        if self.cell is not None and self.row is not None:
            span, parts = self.cell
            if len(self.row[2]) + span > MAX_CELLS:
                self.keep, span = False, 0
            self.row[2].extend([_cell_text(parts)] * span)
            if self.linked:
                self.row[3].extend([_cell_link(parts)] * span)
        self.cell = None

    def close_row(self):
        self.close_cell()
        if self.row is not None:
            self.rows.append(tuple(self.row))
        self.row = None

    def open_row(self):
        self.close_row()
        self.row = [self.thead, False, [], []]

    def read_row(self, html, pos) -> int:
        """Fills the row just opened if all its cells are closed and span one column; returns where reading goes on."""
        m = PLAIN_ROW.match(html, pos)
        if not m or "colspan" in m.group().lower():
            return pos
        found = CELL.findall(m.group().lstrip())
        if len(found) > MAX_CELLS:
            return pos
        self.row[1] = any(kind == "d" for kind, _ in found)
        self.row[2] = [_cell_text((text,)) if "<" in text or "&" in text else text for _, text in found]
        if self.linked:
            self.row[3] = [_cell_link((text,)) if "<" in text else None for _, text in found]
        return m.end()


class _Tables:
    """Table reading state, shared by a page and the comments inside it."""

    def __init__(self, spec=None):
        self.spec = spec
        self.counter = 0
        self.done = []
        self.open = []

    def tag(self, closing, name, raw):
        t = self.open[-1] if self.open else None
        if not closing:
            if name == "table":
                self.counter += 1
                self.open.append(_Table(self.counter, parse_attrs(raw), self.spec))
            elif t is None:
                return
            elif name == "tr":
                t.open_row()
            elif name in ("td", "th"):
                t.close_cell()
                if t.row is None:
                    t.row = [t.thead, False, [], []]
                if name == "td":
                    t.row[1] = True
                span = 1
                if "colspan" in raw.lower():
                    v = parse_attrs(raw).get("colspan", "1")
                    try:
                        span = max(1, int(float(v)))
                    except (ValueError, OverflowError):
                        span = 1
                t.cell = [span, []]
            elif name == "thead":
                t.close_row()
                t.thead = True
            else:  # tbody, tfoot
                t.close_row()
                t.thead = False
        elif t is not None:
            if name in ("td", "th"):
                t.close_cell()
            elif name == "tr":
                t.close_row()
            elif name == "thead":
                t.close_row()
                t.thead = False
            elif name == "table":
                t.close_row()
                self.done.append(self.open.pop())

    def text(self, s):
        if self.open:
            t = self.open[-1]
            c = t.cell
            if c is not None and t.keep:
                c[1].append(s)

    def finish(self):
        # A truncated page: open rows and cells are incomplete and dropped.
        while self.open:
            t = self.open.pop()
            t.cell = None
            t.row = None
            self.done.append(t)


def _scan_tables(html: str, state: _Tables):
    pos = 0
    while True:
        if not (state.open and state.open[-1].keep):
            pos = UNWANTED.match(html, pos).end()
        m = TABLE_TOKEN.search(html, pos)
        if not m:
            break
        if m.start() > pos and state.open:
            state.text(html[pos:m.start()])
        pos = m.end()
        comment = m.group(1)
        if comment is not None:
            if "<table" in comment.lower():
                _scan_tables(comment, state)
            continue
        if not m.group(5):
            break
        name = m.group(3).lower()
        closing = m.group(2) == "/"
        if name in TABLE_TAGS:
            state.tag(closing, name, m.group(4))
            if name == "tr" and not closing and state.open and state.open[-1].keep:
                pos = state.open[-1].read_row(html, pos)
        elif not closing:
            end = RAW_END[name].search(html, pos)
            close = end and TABLE_TOKEN.match(html, end.start())
            if not close:
                return
            pos = close.end()
    if pos < len(html) and state.open:
        state.text(html[pos:])


def _table_rows(t: _Table):
    """(top, header, data rows) of one finished table."""
    first_td = None
    for i, row in enumerate(t.rows):
        if row[1]:
            first_td = i
            break
    header_rows = []
    data_rows = []
    for i, (in_thead, _, cells, links) in enumerate(t.rows):
        if in_thead or first_td is None or i < first_td:
            header_rows.append(cells)
        else:
            data_rows.append((cells, links))
    header = header_rows[-1] if header_rows else []
    top = header_rows[-2] if len(header_rows) > 1 else None
    return top, header, data_rows


def table_wanted(tid, cls, idx, spec) -> bool:
    """Whether a table passes a selection dict (see ``read_tables``)."""
    if spec is None or not (set(spec) - {"first", "links"}):
        return True
    ids = spec.get("ids")
    if ids and tid in ids:
        return True
    prefixes = spec.get("id_prefixes")
    if prefixes and tid is not None and tid.startswith(tuple(prefixes)):
        return True
    classes = spec.get("classes")
    if classes and cls and set(cls.split()) & set(classes):
        return True
    positions = spec.get("positions")
    if positions and idx in positions:
        return True
    return False


def read_tables(html: str, table_filter=None, collapse_text=True):
    """Yield (table_idx, table_id, table_class, row_idx, top, header, cells).

    ``table_filter`` is None (every table) or a dict with any of ``ids``,
    ``id_prefixes``, ``classes`` and ``positions`` (1-based document order);
    a table matching any of them is kept.  With ``first`` set, only the first
    kept table of the page is read out.  With ``empty`` set, a kept table without
    data rows gives one row with ``row_idx`` 0 and no cells.  With ``links`` set, rows end
    with the address that each cell's first link leads to, None without one.  Cell text has
    entities decoded and is trimmed; with ``collapse_text`` inner white space is collapsed too.
    """
    linked = bool(table_filter and table_filter.get("links"))
    state = _Tables(table_filter)
    _scan_tables(html, state)
    state.finish()
    clean = collapse if collapse_text else str.strip
    kept = sorted((t for t in state.done if t.keep), key=lambda x: x.idx)
    if table_filter and table_filter.get("first"):
        kept = kept[:1]
    for t in kept:
        top, header, rows = _table_rows(t)
        top = [clean(c) for c in top] if top is not None else None
        header = [clean(c) for c in header]
        if not rows and table_filter and table_filter.get("empty"):
            yield t.idx, t.tid, t.cls, 0, top, header, [], *([[]] if linked else [])
        for r, (cells, links) in enumerate(rows, start=1):
            yield t.idx, t.tid, t.cls, r, top, header, [clean(c) for c in cells], *([links] if linked else [])


def read_elements(html: str, tags, require_attrs=()):
    """Yield (ord, tag, attrs, text, parent_id, parent_ord, lineage).

    ``ord`` is the element's 1-based position among all start tags outside
    comments.  Only elements named in ``tags`` that carry every attribute in
    ``require_attrs`` are returned.
    """
    tags = frozenset(t.lower() for t in tags)
    parts: list[str] = []
    stack: list[list] = []  # [tag, id, record, label, ord]
    records = []
    count = 0
    pos = 0
    raw_until = None

    def pop_to(i):
        end = len(parts)
        for entry in stack[i:]:
            if entry[2] is not None:
                entry[2][4] = end
        del stack[i:]

    for m in tokens(TOKEN, html):
        start = m.start()
        if raw_until is not None:
            if m.group(3) and m.group(2) and m.group(3).lower() == raw_until:
                raw_until = None
                pos = m.end()
                if stack and stack[-1][0] == m.group(3).lower():
                    pop_to(len(stack) - 1)
            continue
        if start > pos:
            parts.append(html[pos:start])
        pos = m.end()
        if m.group(1) is not None:
            continue
        if not m.group(5):
            break
        name = m.group(3).lower()
        raw = m.group(4)
        if m.group(2):
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    pop_to(i)
                    break
            continue
        count += 1
        if name in SIBLING_CLOSED:
            for i in range(len(stack) - 1, -1, -1):
                st = stack[i][0]
                if st == name:
                    pop_to(i)
                    break
                if st in SCOPE_TAGS:
                    break
        attrs = None
        ident = None
        cls = None
        if name in tags or "id" in raw.lower() or "class" in raw.lower():
            attrs = parse_attrs(raw)
            ident = attrs.get("id")
            cls = attrs.get("class")
        record = None
        if name in tags and all(r in attrs for r in require_attrs):
            parent_id = None
            for entry in reversed(stack):
                if entry[1]:
                    parent_id = entry[1]
                    break
            record = [
                count,
                name,
                attrs,
                len(parts),
                None,
                parent_id,
                stack[-1][4] if stack else None,
                ">".join(e[3] for e in stack),
            ]
            records.append(record)
        if name in VOID_TAGS or raw.rstrip().endswith("/"):
            if record is not None:
                record[4] = record[3]
            continue
        label = name
        if ident:
            label += "#" + ident
        if cls:
            label += "." + ".".join(cls.split())
        stack.append([name, ident, record, label, count])
        if name in RAW_TEXT:
            raw_until = name
    if pos < len(html) and raw_until is None:
        tail = html[pos:]
        broken = BROKEN_TAG.search(tail)
        parts.append(tail[: broken.start()] if broken else tail)
    pop_to(0)
    for rec in records:
        text = collapse(_decode(parts[rec[3]:rec[4]]))
        yield rec[0], rec[1], rec[2], text, rec[5], rec[6], rec[7]

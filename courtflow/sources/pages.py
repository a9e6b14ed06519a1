"""Landed web pages as Spark tables: selection, tables and elements.

``raw_pages(page_id, kind, url, status, fetched_at, html, team, season,
game_date, src_ord)`` holds every landing of every page.  Jobs read the newest
usable landing of each address (``latest_pages``) and turn HTML into rows
with two table functions that run as ``mapInArrow`` (one Arrow batch of pages
in, one batch of rows out, per task):

* ``extract_tables``: one row per data row of the selected tables;
* ``extract_elements``: one row per selected element.

Both take only the key columns a job needs plus ``html``, so the scan reads
nothing else, and filters on ``kind`` are applied before the Python step so
that they reach the Parquet reader.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtflow.session import checkpointed, ship_package

TABLE_FIELDS = [
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("table_id", T.StringType()),
    T.StructField("table_class", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("top", T.ArrayType(T.StringType())),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
]
ELEMENT_FIELDS = [
    T.StructField("ord", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("text", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("parent_ord", T.IntegerType()),
    T.StructField("lineage", T.StringType()),
]
_STR_LIST = pa.list_(pa.string())
_TABLE_ARROW = [
    ("table_idx", pa.int32()),
    ("table_id", pa.string()),
    ("table_class", pa.string()),
    ("row_idx", pa.int32()),
    ("top", _STR_LIST),
    ("header", _STR_LIST),
    ("cells", _STR_LIST),
]
_ELEMENT_ARROW = [
    ("ord", pa.int32()),
    ("tag", pa.string()),
    ("attrs", pa.map_(pa.string(), pa.string())),
    ("text", pa.string()),
    ("parent_id", pa.string()),
    ("parent_ord", pa.int32()),
    ("lineage", pa.string()),
]


# The same selection in plain SQL over a raw_pages table.
LATEST_PAGES_SQL = """
SELECT page_id, kind, url, status, fetched_at, html, team, season, game_date, src_ord
FROM raw_pages
WHERE status = 200 AND html IS NOT NULL
  AND src_ord IN (
    SELECT max(src_ord) FROM raw_pages
    WHERE status = 200 AND html IS NOT NULL
    GROUP BY url)
"""


def is_usable() -> Column:
    """A landing jobs may read: fetched with status 200 and a body."""
    return (F.col("status") == 200) & F.col("html").isNotNull()


def latest_pages(raw: DataFrame, kinds=None) -> DataFrame:
    """Newest usable landing (largest ``src_ord``) of each url, columns unchanged.

    The winner of each url is found on the narrow ``(url, src_ord)``
    projection with a partially aggregated ``max``, so a url landed millions
    of times (the polled injury report) is combined map-side instead of
    landing in one task.  Pages are then kept by a semi-join on the unique
    ``src_ord``, which spreads evenly whatever the skew of urls.
    """
    pages = raw
    if kinds is not None:
        pages = pages.filter(F.col("kind").isin(list(kinds)))
    pages = pages.filter(is_usable())
    winners = pages.groupBy("url").agg(F.max("src_ord").alias("src_ord")).select("src_ord")
    return pages.join(winners, "src_ord", "left_semi").select(*raw.columns)


def usable_pages(raw: DataFrame, kinds) -> DataFrame:
    """Every usable landing of the given kinds (all landings of an address)."""
    return raw.filter(F.col("kind").isin(list(kinds)) & is_usable())


def newest_landings(raw: DataFrame, kinds) -> DataFrame:
    """``src_ord`` of the newest usable landing of each address of the kinds.

    Computed on the narrow ``(url, src_ord)`` columns only, with a partially
    aggregated ``max``.  Page jobs parse every usable landing where it lies
    and keep the rows of these landings afterwards, so the HTML itself is
    never shuffled to find the newest landing; only parsed rows are.
    """
    pages = usable_pages(raw, kinds)
    return pages.groupBy("url").agg(F.max("src_ord").alias("src_ord")).select("src_ord")


def newest_usable_by(raw: DataFrame, keys, kinds) -> DataFrame:
    """Newest usable landing per group of key columns (for example team, date)."""
    pages = raw.filter(F.col("kind").isin(list(kinds)) & is_usable())
    for k in keys:
        pages = pages.filter(F.col(k).isNotNull())
    winners = pages.groupBy(*keys).agg(F.max("src_ord").alias("src_ord")).select("src_ord")
    return pages.join(winners, "src_ord", "left_semi").select(*raw.columns)


def balance_pages(pages: DataFrame) -> DataFrame:
    """Spreads pages over the partitions that ``courtflow.parsePartitions`` names.

    Unset, pages are parsed where they lie, in the scan's own splits.  Set it
    where a few large files give fewer splits than there are cores.
    """
    partitions = pages.sparkSession.conf.get("courtflow.parsePartitions", None)
    return pages.repartition(int(partitions), "page_id") if partitions else pages


def _keep_fields(pages: DataFrame, keep):
    return [pages.schema[c] for c in keep]


# Which landings count: those of a frame of src_ord, or the newest of each value of some key columns.
Newest = DataFrame | tuple[str, ...] | None
BY_URL = ("url",)


def landing_order(raw: DataFrame, page_ids: DataFrame) -> DataFrame:
    """``src_ord`` of the landings with the given ``page_id``."""
    return raw.select("page_id", "src_ord").join(page_ids.select("page_id").distinct(), "page_id", "left_semi").select("src_ord")


def _parsed_columns(keep, newest: Newest) -> list[str]:
    more = [*newest, "src_ord"] if isinstance(newest, tuple) else [] if newest is None else ["src_ord"]
    return [*keep, *(c for c in more if c not in keep)]


def _newest_only(rows: DataFrame, newest: Newest, keep, found: str, markers: bool) -> DataFrame:
    """The parsed rows of the landings that count.

    With key columns, every landing has left a row without ``found``, so that the
    newest ones are known from the parsed rows, and no page is read again.
    """
    if newest is None:
        return rows
    if isinstance(newest, tuple):
        rows = checkpointed(rows)
        newest = rows.groupBy(*newest).agg(F.max("src_ord").alias("src_ord")).select("src_ord")
        if not markers:
            rows = rows.filter(F.col(found).isNotNull())
    rows = rows.join(newest, "src_ord", "left_semi")
    return rows if "src_ord" in keep else rows.drop("src_ord")


# Parsed rows leave a task once their texts and lists hold about this many characters and items.
CHUNK = 1 << 20


def _parse(batches, keep, kinds, read, mark: bool):
    """What ``read`` finds in each page, beside the page's ``keep`` columns, in small batches.

    Spark sends up to 64 MB of pages at once, whose rows take many times as much.
    Pages are therefore read one at a time and their rows handed on early, so that
    memory depends on the largest page only.  With ``mark``, every page leaves an
    empty row as well.
    """
    names = [*keep, *(name for name, _ in kinds)]
    for batch in batches:
        pages = batch.column("html")
        take, rows, held = [], [], 0

        def chunk():
            idx = pa.array(take, pa.int64())
            found = [pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), kinds)]
            return pa.RecordBatch.from_arrays([batch.column(k).take(idx) for k in keep] + found, names=names)

        for i in range(len(batch)):
            if mark:
                take.append(i)
                rows.append((None,) * len(kinds))
            doc = pages[i].as_py()
            for row in read(doc) if doc else ():
                take.append(i)
                rows.append(row)
                held += sum(len(v) for v in row if isinstance(v, (str, list)))
                if held >= CHUNK:
                    yield chunk()
                    take, rows, held = [], [], 0
        if rows:
            yield chunk()


def extract_tables(pages: DataFrame, keep=("page_id",), table_filter=None,
                   collapse_text=False, newest: Newest = None, markers: bool = False) -> DataFrame:
    """Rows of the tables in ``pages`` selected by ``table_filter``.

    Output: the ``keep`` columns, then ``table_idx, table_id, table_class,
    row_idx, top, header, cells`` (see ``courtflow.sources.html.read_tables``).
    ``table_filter`` is None or a dict of ``ids``, ``id_prefixes``,
    ``classes`` and ``positions``, plus ``first`` (True keeps only the first
    matching table of a page) and ``empty`` (True also reports tables without
    data rows, as ``row_idx`` 0) and ``links`` (True adds the column ``links``:
    where each cell's first link leads); selecting inside the task keeps unwanted
    tables from ever becoming rows.  ``newest`` keeps only the rows of some
    landings, applied after parsing: those of a frame of ``src_ord``, or, given
    a tuple of key columns, the newest landing of each of their values.  With key
    columns, ``markers`` keeps one row per landing without a ``table_idx`` too.
    """
    out_keep = list(dict.fromkeys([*keep, *newest])) if markers else list(keep)
    keep = _parsed_columns(out_keep, newest)
    mark = isinstance(newest, tuple)
    spec = None
    if table_filter is not None:
        spec = {
            k: (v if k in ("first", "empty", "links") else tuple(v) if k == "id_prefixes" else set(v))
            for k, v in table_filter.items()
        }
    linked = bool(spec and spec.get("links"))
    fields = TABLE_FIELDS + ([T.StructField("links", T.ArrayType(T.StringType()))] if linked else [])
    kinds = _TABLE_ARROW + ([("links", _STR_LIST)] if linked else [])
    schema = T.StructType(_keep_fields(pages, keep) + fields)

    def run(batches):
        from courtflow.sources.html import read_tables

        return _parse(batches, keep, kinds, lambda doc: read_tables(doc, spec, collapse_text), mark)

    ship_package(pages.sparkSession)
    rows = balance_pages(pages.select(*keep, "html")).mapInArrow(run, schema)
    rows = _newest_only(rows, newest, out_keep, "table_idx", markers)
    return rows.select(*out_keep, *[f.name for f in fields])


def extract_elements(pages: DataFrame, tags, keep=("page_id",), require_attrs=(),
                     newest: Newest = None, markers: bool = False) -> DataFrame:
    """Chosen elements of each page, outside comments.

    Output: the ``keep`` columns, then ``ord, tag, attrs, text, parent_id,
    parent_ord, lineage`` (see ``courtflow.sources.html.read_elements``).
    ``require_attrs`` drops, inside the task, elements lacking any of them.
    ``newest`` and ``markers`` are those of ``extract_tables``; marker rows have no ``ord``.
    """
    out_keep = list(dict.fromkeys([*keep, *newest])) if markers else list(keep)
    keep = _parsed_columns(out_keep, newest)
    mark = isinstance(newest, tuple)
    tags = tuple(t.lower() for t in tags)
    require_attrs = tuple(require_attrs)
    schema = T.StructType(_keep_fields(pages, keep) + ELEMENT_FIELDS)

    def run(batches):
        from courtflow.sources.html import read_elements

        def read(doc):
            for ord_, tag, attrs, *rest in read_elements(doc, tags, require_attrs):
                yield ord_, tag, list(attrs.items()), *rest

        return _parse(batches, keep, _ELEMENT_ARROW, read, mark)

    ship_package(pages.sparkSession)
    rows = balance_pages(pages.select(*keep, "html")).mapInArrow(run, schema)
    rows = _newest_only(rows, newest, out_keep, "ord", markers)
    return rows.select(*out_keep, *[f.name for f in ELEMENT_FIELDS])


def cell(i: int) -> Column:
    """1-based cell text of an extracted row, NULL when absent or empty."""
    c = F.get(F.col("cells"), i - 1)
    return F.when(c != "", c)


def header_pos(name: str) -> Column:
    """1-based position of the first header cell equal to ``name`` (0 if none)."""
    return F.array_position(F.col("header"), name).cast("int")


def cell_named(name: str) -> Column:
    """Cell under the first header equal to ``name``; NULL when empty."""
    p = F.array_position(F.col("header"), name).cast("int")
    c = F.when(p > 0, F.get(F.col("cells"), p - 1))
    return F.when(c != "", c)


def cells_long(rows: DataFrame, keys, skip_names=(), skip_first=0) -> DataFrame:
    """Unpivot extracted rows into ``(keys..., pos, stat, value)``.

    One output row per column of each row, with ``pos`` the 1-based column
    position, ``stat`` its header and ``value`` the cell (empty as NULL).
    Columns whose header is in ``skip_names``, and the first ``skip_first``
    columns, are left out.  Runs as a generator inside codegen, no Python.
    """
    z = F.posexplode(F.arrays_zip(F.col("header").alias("h"), F.col("cells").alias("c")))
    out = rows.select(*keys, z.alias("p0", "hc"))
    out = out.select(
        *keys,
        (F.col("p0") + 1).cast("int").alias("pos"),
        F.col("hc.h").alias("stat"),
        F.when(F.col("hc.c") != "", F.col("hc.c")).alias("value"),
    )
    if skip_first:
        out = out.filter(F.col("pos") > skip_first)
    if skip_names:
        out = out.filter(F.col("stat").isNull() | ~F.col("stat").isin(list(skip_names)))
    return out

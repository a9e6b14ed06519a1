"""Whole-column cleaning and parsing expressions.

Every function returns a native Spark ``Column``: they run inside whole-stage
codegen on the JVM, with no Python in the row path.  ANSI mode is assumed, so
parsing uses ``try_*`` forms and bad text becomes NULL instead of failing a job.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- missing values
def fill_missing(c, default: str) -> Column:
    """NULL or the exact text 'NaN' becomes ``default``; '' is kept."""
    c = _col(c)
    return F.when(c.isNull() | (c == "NaN"), F.lit(default)).otherwise(c)


def blank_to_null(c) -> Column:
    """'' becomes NULL."""
    c = _col(c)
    return F.when(c != "", c)


# ---------------------------------------------------------------------- numbers
def clean_number(c, allowed: str = "0-9.\\-", to: str = "double") -> Column:
    """Keeps only the ``allowed`` characters and casts; '' or bad text is NULL."""
    kept = F.regexp_replace(_col(c), f"[^{allowed}]", "")
    return F.when(kept != "", kept).try_cast(to)


def try_number(c, to: str) -> Column:
    """``c`` cast to ``to``, NULL when it does not parse or fit."""
    return _col(c).try_cast(to)


def clean_weight(c) -> Column:
    """-1 for NULL or 'NaN'; else digits and '.' as decimal(5,2), NULL if bad."""
    c = _col(c)
    kept = F.regexp_replace(c, "[^0-9.]", "")
    parsed = F.when(kept != "", kept).try_cast("decimal(5,2)")
    return F.when(c.isNull() | (c == "NaN"), F.lit(-1).cast("decimal(5,2)")).otherwise(parsed)


def decode_experience(c) -> Column:
    """'R' is 0, all digits that number, anything else (NULL too) -1."""
    c = _col(c)
    return (
        F.when(c == "R", F.lit(0))
        .when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))
        .otherwise(F.lit(-1))
        .cast("int")
    )


def country_code(c) -> Column:
    """'ND' for NULL or 'NaN', else the first two characters ('' stays '')."""
    c = _col(c)
    return F.when(c.isNull() | (c == "NaN"), F.lit("ND")).otherwise(F.substring(c, 1, 2))


def make_miss_flag(c) -> Column:
    """'MAKE' true, 'MISS' false, anything else NULL."""
    c = _col(c)
    return F.when(c == "MAKE", F.lit(True)).when(c == "MISS", F.lit(False))


# ------------------------------------------------------------------- game clock
CLOCK_RE = r"^([0-9]+):([0-9]{2})(?:\.([0-9]))?\z"


def clock_tenths(c) -> Column:
    """'M:SS.t' or 'M:SS' as tenths of a second; other text is NULL."""
    c = _col(c)
    m = F.regexp_extract(c, CLOCK_RE, 1).try_cast("int")
    s = F.regexp_extract(c, CLOCK_RE, 2).try_cast("int")
    t = F.regexp_extract(c, CLOCK_RE, 3)
    tenths = F.when(t == "", F.lit(0)).otherwise(t.try_cast("int"))
    return F.when(c.rlike(CLOCK_RE), ((m * 60 + s) * 10 + tenths).cast("int"))


def whole_seconds(tenths) -> Column:
    """(tenths + 5) divided by 10, rounded down: seconds rounded half up."""
    t = _col(tenths)
    return F.floor((t + 5) / 10).cast("int")


# ------------------------------------------------------------------------ dates
def parse_long_date(c) -> Column:
    """'Month D, YYYY' (for example 'October 25, 1993') as a date, else NULL."""
    return F.try_to_date(F.trim(_col(c)), "MMMM d, yyyy")


def parse_weekday_date(c) -> Column:
    """'Dow, Mon D, YYYY' (for example 'Mon, Feb 6, 2017') as a date, else NULL.

    The weekday is dropped before parsing: it cannot be parsed and adds
    nothing to the date.
    """
    s = F.regexp_replace(F.trim(_col(c)), r"^[A-Za-z]+,\s*", "")
    return F.try_to_date(s, "MMM d, yyyy")


def parse_iso_day(c) -> Column:
    """First ten characters of an ISO timestamp as a date, no time-zone shift."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def season_of_date(d) -> Column:
    """Season end year of a game date: September or later belongs to next year."""
    d = _col(d)
    return F.when(F.month(d) >= 9, F.year(d) + 1).otherwise(F.year(d)).cast("int")


def season_label(y) -> Column:
    """2025 as '2024-25'."""
    y = _col(y)
    return F.format_string("%d-%02d", y - 1, F.pmod(y, F.lit(100)))


# ------------------------------------------------------------------ shot charts
STYLE_TOP = r"top\s*:\s*(-?[0-9.]+)px"
STYLE_LEFT = r"left\s*:\s*(-?[0-9.]+)px"
# Tooltip of a shot marker, matched from its start.  The player is as long as
# possible; overtime tooltips ('1st overtime') do not match.
TIP_RE = r"^([0-9])[a-z]{2} quarter, (\S+) remaining<br>(.+) (made|missed) ([0-9])-pointer from ([0-9]*) ft"


def feet_text(pixels: Column, scale_px: float, scale_ft: float) -> Column:
    """Pixels as feet, written as the first four characters plus ' ft'.

    The arithmetic stays in doubles (px / scale_px * scale_ft) so that the
    shortest decimal text matches the double computed by the page's own
    script.
    """
    feet = pixels.cast("double") / F.lit(float(scale_px)) * F.lit(float(scale_ft))
    return F.concat(F.substring(feet.cast("string"), 1, 4), F.lit(" ft"))


def shot_x(style) -> Column:
    px = F.regexp_extract(_col(style), STYLE_LEFT, 1)
    return F.when(px != "", feet_text(px.try_cast("double"), 500.0, 50.0))


def shot_y(style) -> Column:
    px = F.regexp_extract(_col(style), STYLE_TOP, 1)
    return F.when(px != "", feet_text(px.try_cast("double"), 472.0, 47.0))


def shot_fields(tip) -> dict:
    """Columns parsed from a decoded tooltip; all NULL when it does not match."""
    tip = _col(tip)
    ok = tip.rlike(TIP_RE)

    def g(i):
        return F.when(ok, F.regexp_extract(tip, TIP_RE, i))

    return {
        "quarter": g(1).try_cast("int"),
        "time_remaining": g(2),
        "player": g(3),
        "make_miss": F.when(ok, F.when(g(4) == "made", F.lit("MAKE")).otherwise(F.lit("MISS"))),
        "value": g(5).try_cast("int"),
        "distance": F.when(ok, F.concat(g(6), F.lit(" ft"))),
    }


# ---------------------------------------------------------------- court zones
# Court zones in the order the zone dimension lists them.
SHOT_ZONES = [
    "Left Corner 3",
    "Right Corner 3",
    "Center 3",
    "Left Middy",
    "Center Middy",
    "Right Middy",
    "In the Paint",
    "Backcourt",
]


def shot_zone(x, y, d) -> Column:
    """The first zone rule that holds wins; comparisons with NULL do not hold."""
    x, y, d = _col(x), _col(y), _col(d)
    return (
        F.when((y < 14) & (d >= 22), F.when(x < 25, "Left Corner 3").otherwise("Right Corner 3"))
        .when((y >= 14) & (d >= 23.75), "Center 3")
        .when((x >= 15) & (x <= 33) & (y < 19), "In the Paint")
        .when(y > 47, "Backcourt")
        .when(x < 15, "Left Middy")
        .when(x > 33, "Right Middy")
        .otherwise("Center Middy")
    )


# ------------------------------------------------------------- name folding
# Letters written as other letters when folding, beyond dropping marks.
FOLD_EXTRA = {"ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D"}
FOLD_MULTI = {"ß": "ss", "ẞ": "SS"}
# Latin blocks whose accented letters are folded: Latin-1 Supplement,
# Latin Extended-A and -B, and Latin Extended Additional.
FOLD_RANGES = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: accented Latin letters to their
    base letter, and combining marks (U+0300 to U+036F) removed.

    Built from the Unicode decomposition of each letter, not written out.
    """
    src, dst = [], []
    for lo, hi in FOLD_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch in FOLD_EXTRA:
                continue
            base = unicodedata.normalize("NFD", ch)
            if len(base) > 1 and base[0].isascii() and base[0].isalpha() and all(
                unicodedata.combining(m) for m in base[1:]
            ):
                src.append(ch)
                dst.append(base[0])
    for k, v in FOLD_EXTRA.items():
        src.append(k)
        dst.append(v)
    marks = [chr(cp) for cp in range(0x0300, 0x0370)]
    return "".join(src) + "".join(marks), "".join(dst)


def fold_text(c) -> Column:
    """Accents and combining marks removed; ø, ł, đ, ß as o, l, d, ss."""
    src, dst = fold_table()
    out = F.translate(_col(c), src, dst)
    for k, v in FOLD_MULTI.items():
        out = F.replace(out, F.lit(k), F.lit(v))
    return out


def fold_lower(c) -> Column:
    """Folded and lower-cased, as names are compared for matching."""
    return F.lower(fold_text(c))


def fold_python(s: str | None) -> str | None:
    """The same folding in plain Python, for tests and small lookups."""
    if s is None:
        return None
    src, dst = fold_table()
    table = {ord(a): (dst[i] if i < len(dst) else None) for i, a in enumerate(src)}
    out = s.translate(table)
    for k, v in FOLD_MULTI.items():
        out = out.replace(k, v)
    return out


def is_plain_name(c) -> Column:
    """Only ASCII letters and spaces (names that need no reconciliation)."""
    return _col(c).rlike(r"^[A-Za-z ]*\z")

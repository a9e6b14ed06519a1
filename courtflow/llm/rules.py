"""Quality rules: repetition, length, and divergence from how languages are written.

How a language is written is learnt from all different texts in it: the shares of
character classes, and its most common words with their shares.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtflow.llm.common import arrow_type, few_rows, ship_package, table, with_copies

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"

MAX_CLASS_DISTANCE = 0.25  # Jensen-Shannon distance of character classes
MAX_WORD_DISTANCE = 0.28  # the same for common words
MIN_CHARS_FOR_CLASSES = 200
MIN_WORDS_FOR_WORDS = 150
COMMON_WORDS = 20  # words in a language's reference
MIN_TEXTS = 20  # different texts that a language's reference needs

_upper = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_digit = re.compile(r"[0-9]")
_stop = re.compile(r"[.,;:!?'\"()’-]")
_other = re.compile(r"[#*$%&|<>=+/\\{}\[\]~^_@`]")


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms of any scale."""
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return float(np.sqrt(max(0.0, parts.sum() / 2)))


def class_counts(text: str) -> np.ndarray:
    """How many characters of each class of a Reference the text has; letters without case count as lower."""
    upper, digit, stop, other = (len(p.findall(text)) for p in (_upper, _digit, _stop, _other))
    space = sum(map(text.count, SPACES))
    return np.array([len(text) - upper - digit - stop - other - space, upper, digit, space, stop, other], float)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in windows), np.int64, len(windows))
    again = np.bincount(ids)[ids] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


@dataclass
class Reference:
    """How a language is written."""

    classes: list[float]  # shares of lower case, upper case, digits, white space, punctuation, other signs
    words: dict[str, float]  # the most common words and their shares


def class_distance(text: str, references: list[Reference]) -> float:
    """Distance of the character classes to the nearest language; 0 for texts too short to tell."""
    if len(text) < MIN_CHARS_FOR_CLASSES or not references:
        return 0.0
    counts = class_counts(text)
    return min(js_distance(counts, np.array(r.classes)) for r in references)


def word_distance(words: list[bytes], reference: Reference | None) -> float:
    """Distance of the common words to the text's own language; 0 for texts too short to tell and unknown languages."""
    if len(words) < MIN_WORDS_FOR_WORDS or reference is None:
        return 0.0
    counts = Counter(words)
    own = [counts[w.encode()] for w in reference.words]
    shares = [*reference.words.values()]
    return js_distance(np.array([*own, len(words) - sum(own)], float), np.array([*shares, 1 - sum(shares)]))


def learn_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, Reference]:
    """The reference of every language with at least MIN_TEXTS different texts that are long enough for one.

    Every different text counts alike, whatever its length and number of copies.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            shares: dict[tuple, float] = defaultdict(float)
            for text, copies, lang in zip(*[c.to_pylist() for c in batch.columns]):
                words = (text or "").encode().lower().split()
                if len(words) < MIN_WORDS_FOR_WORDS or lang is None:
                    continue
                shares[lang, "texts", ""] += 1 / copies
                for i, n in enumerate(class_counts(text)):
                    shares[lang, "class", str(i)] += n / len(text) / copies
                for word, n in Counter(words).items():
                    shares[lang, "word", word.decode()] += n / len(words) / copies
            names = zip(*shares) if shares else ([], [], [])
            columns = [*(pa.array(x, pa.string()) for x in names), pa.array([*shares.values()], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "kind", "name", "share"])

    lang = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    counted = with_copies(lang, "text", "lang").mapInArrow(count, "lang string, kind string, name string, share double")
    totals = counted.groupBy("lang", "kind", "name").agg(F.sum("share").alias("share"))
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("share"), "name"))
    top = totals.withColumn("place", place).where(F.col("place") <= COMMON_WORDS)
    found: dict[str, dict] = defaultdict(lambda: defaultdict(dict))
    for r in top.collect():  # at most 27 rows a language
        found[r.lang][r.kind][r.name] = r.share
    return {
        lang: Reference([kinds["class"][str(i)] / n for i in range(6)], {w: x / n for w, x in kinds["word"].items()})
        for lang, kinds in found.items()
        if (n := kinds["texts"][""]) >= MIN_TEXTS
    }


def judge(text: str, lang: str | None, references: dict[str, Reference]) -> tuple:
    """Base measures of one text, its two distances and the verdict."""
    data = text.encode()
    words = data.split()
    n = len(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    repeated = repeated_words(words)
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    by_class, by_word = class_distance(text, [*references.values()]), word_distance(data.lower().split(), references.get(lang))
    return (
        n,
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        failed,
        not failed and by_class <= MAX_CLASS_DISTANCE and by_word <= MAX_WORD_DISTANCE,
        by_class,
        by_word,
    )


RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)


def judged(docs: DataFrame, keep: list[str], text_col: str, lang_col: str, references: dict[str, Reference]) -> DataFrame:
    """The struct ``row`` of the columns ``keep``, and the columns of RESULT."""
    ship_package(docs.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    rows = docs.select(row, F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL(RESULT).fields])
    kinds = [arrow_type(f.dataType) for f in schema.fields[1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, 1024):
            found = [judge(t or "", x, references) for t, x in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            columns = zip(*found) if found else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], schema.names)

    return rows.mapInArrow(run, schema)


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    references: dict[str, Reference] | None = None,
) -> DataFrame:
    """Measures and verdict of every row's whole text.

    A text fails outright with under 50 words or if over half its words lie in
    repeated three-word windows.  Otherwise it is kept if its character classes are
    near enough to those of some language, and its common words to those of its own.
    ``references`` are by default learnt from ``docs``; in a language without one,
    or a null one, common words are not compared, and texts too short for a
    histogram pass that check.  Null and empty texts have no words and fail.
    Repeated rows give repeated results.
    """
    references = learn_references(docs, text_col, lang_col) if references is None else references
    return judged(docs, [id_col], text_col, lang_col, references).select(f"row.{id_col}", *T.StructType.fromDDL(RESULT).names)


def keep_by_rules(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", references: dict[str, Reference] | None = None
) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep; null and empty texts go."""
    references = learn_references(docs, text_col, lang_col) if references is None else references
    return judged(docs, docs.columns, text_col, lang_col, references).where("kept").select("row.*")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules(table(spark, folder, "documents"))

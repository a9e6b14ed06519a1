"""Licences in texts: named by a phrase, or quoted from a known notice.

Quoted notices are found by diagonal voting.  Every run of five words of every text
is joined with the same runs of the notices.  Runs that continue each other lie on
one diagonal, the place in the text minus the place in the notice; words put in or
left out shift it a little.  Neighbouring diagonals are merged to a span, which counts
if nearly all of its words and of the notice's words are matched.
"""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.llm.common import map_texts, plain_words, small_side, table

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
RUN_WORDS = 5
SIMILARITY = 0.8  # matched share that a span and its notice need
DRIFT = 8  # diagonals this far apart are of one copy with some words changed
NAMED = 0.5  # score of a text that names a licence without quoting a notice

Notice = tuple[str, str]  # label, text


def common_notices() -> list[Notice]:
    """The notices that come with this package."""
    text = Path(__file__).with_name("license_notices.txt").read_text()
    return re.findall(r"^\[(.+)\]\n(.+)$", text, re.M)


def run_hashes(words: list[bytes], length: int = RUN_WORDS) -> np.ndarray:
    """64-bit hash of every run of ``length`` words."""
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = max(len(words) - length + 1, 0)
    total = np.zeros(runs, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + single[i : i + runs]
    return total.view(np.int64)


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase's words follow each other, by place."""
    found = []
    for phrase, label in phrases.items():
        wanted = plain_words(phrase)
        at = -1
        for _ in range(words.count(wanted[-1])):
            at = words.index(wanted[-1], at + 1)
            start = at - len(wanted) + 1
            if start >= 0 and words[start : at + 1] == wanted:
                found.append((start, label))
    return sorted(found)


def notice_runs(spark: SparkSession, notices: list[Notice]) -> DataFrame:
    """(hash, notice, label, place, words) of every run of words of every notice."""
    rows = []
    for i, (label, text) in enumerate(notices):
        words = plain_words(text)
        rows += [(int(h), i, label, place, len(words)) for place, h in enumerate(run_hashes(words))]
    return spark.createDataFrame(rows, "hash long, notice int, label string, place int, words int")


def matched_words(places: str) -> F.Column:
    """How many words the runs that start at ``places`` cover."""
    runs = F.transform(places, lambda p: F.sequence(p, p + RUN_WORDS - 1))
    return F.size(F.array_distinct(F.flatten(runs)))


def quoted_notices(texts: DataFrame, key: str, text_col: str, notices: list[Notice]) -> DataFrame:
    """(``key``, label, start, end, similarity) of every notice quoted in a text.

    ``start`` and ``end`` count words; ``similarity`` is the matched share of the
    span or of the notice, whichever is less.
    """

    def hashes():
        def work(batch: list[str]) -> list[pa.Array]:
            found = [run_hashes(plain_words(t)) for t in batch]
            offsets = np.cumsum([0, *map(len, found)])
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*found, np.empty(0, np.int64)])))]

        return work

    runs = map_texts(texts, text_col, [key], "hashes array<long>", hashes).select(key, F.posexplode("hashes").alias("at", "hash"))
    hits = runs.join(small_side(notice_runs(texts.sparkSession, notices)), "hash")
    diagonal = (F.col("at") - F.col("place")).alias("diagonal")
    voted = hits.groupBy(key, "notice", "label", "words", diagonal).agg(F.collect_set("place").alias("places"))
    along = Window.partitionBy(key, "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(True))
    merged = (
        voted.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy(key, "notice", "label", "words", "span")
        .agg(
            F.flatten(F.collect_list("places")).alias("places"),
            F.flatten(F.collect_list(F.transform("places", lambda p: p + F.col("diagonal")))).alias("found"),
        )
    )
    spans = merged.select(
        key,
        "label",
        F.array_min("found").alias("start"),
        (F.array_max("found") + RUN_WORDS).alias("end"),
        (matched_words("places") / F.col("words")).alias("of_notice"),
        matched_words("found").alias("matched"),
    )
    similarity = F.least("of_notice", F.col("matched") / (F.col("end") - F.col("start")))
    return spans.select(key, "label", "start", "end", similarity.alias("similarity")).where(F.col("similarity") >= SIMILARITY)


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: list[Notice] | None = None,
) -> DataFrame:
    """Licences of every row's whole text.

    Returns ``id_col``, n_words, named array<struct<start, label>> (places where a
    licence is named by one of ``phrases``) and quoted array<struct<start, end, label,
    similarity>> (``notices`` quoted, by default those of this package).  Places count
    words from 0, ends are exclusive.  Null and empty texts have no words and no
    licences; repeated rows give repeated results.
    """

    def read():
        def work(texts: list[str]) -> list[list]:
            words = [plain_words(t) for t in texts]
            return [[len(w) for w in words], [[{"start": s, "label": x} for s, x in phrase_places(w, phrases)] for w in words]]

        return work

    # Rows are told apart by id and text, as ids may repeat.
    text = F.col(text_col).cast("string")
    keyed = docs.select(
        F.col(id_col).alias("id"), text.alias("text"), F.md5(F.concat_ws("\n", F.col(id_col).cast("string"), text).cast("binary")).alias("key")
    )
    named = map_texts(keyed, "text", ["id", "key"], "n_words long, named array<struct<start:int,label:string>>", read)
    span = F.struct("start", "end", "label", "similarity")
    quoted = quoted_notices(keyed, "key", "text", common_notices() if notices is None else notices)
    quoted = quoted.groupBy("key").agg(F.array_sort(F.collect_list(span)).alias("quoted"))
    none = F.array().cast("array<struct<start:int,end:int,label:string,similarity:double>>")
    return named.join(quoted, "key", "left").select(F.col("id").alias(id_col), "n_words", "named", F.coalesce("quoted", none).alias("quoted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = scan_licenses(table(spark, folder, "documents"))
    labels = F.transform("named", lambda x: x["label"])
    starts = F.transform("named", lambda x: x["start"].cast("long"))
    every = F.array_union(labels, F.transform("quoted", lambda x: x["label"]))
    best = F.array_max(F.transform("quoted", lambda x: x["similarity"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.coalesce(best, F.when(F.size("named") > 0, NAMED), F.lit(0.0)).alias("score"),
    )

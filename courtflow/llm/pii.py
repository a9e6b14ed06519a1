"""Personal data in texts: fixed patterns, and terms that give their owner away.

A term that turns up in the texts of one protected entity (an e-mail address, a
number) and hardly anywhere else reveals the entity even after it is masked.
How much it reveals is estimated from the whole corpus as pointwise mutual
information, relative to the entity's own information content.  Where many words
are as rare, some of them meet the entity by chance: the more such words are to be
expected, the less a single one counts.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.common import (
    SPAN,
    checkpointed,
    count_kind,
    few_rows,
    keep_where,
    map_texts,
    ship_package,
    small_side,
    span_array,
    spans_text,
    table,
    with_copies,
)

KINDS = ("email", "ip", "card", "phone")
TERM, REMOVED = "term", "removed"
ORDER = (*KINDS, TERM, REMOVED)

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ip = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_card = re.compile(r"[0-9](?:[ -]?[0-9])++")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_digit = re.compile(r"[0-9]")
_word = re.compile(r"[^\W\d_]{3,}")

UNSEEN = 0.5  # added to a term's count: one seen once or twice may be less rare than it looks
DISCLOSURE = 0.8  # share of the entity's information that a revealing term carries
REMOVAL = 0.95  # from this share on a term is removed, below it is generalised

MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", TERM: "[TERM]", REMOVED: ""}


def _emails(text: str):
    last = 0
    at = text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(LOCAL_PART))
        last = at + 1
        if start < at and (m := _domain.match(text, at + 1)):
            yield start, m.end()
            last = m.end()
        at = text.find("@", last)


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """E-mail addresses, IPv4 addresses, card and phone numbers, by start."""
    found = [("email", *s) for s in _emails(text)]
    if _digit.search(text):
        for m in _ip.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in _card.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        for m in _phone.finditer(text):
            if 9 <= len(_digit.findall(m[0])) <= 15:
                found.append(("phone", *m.span()))
    return _ordered(found)


def _ordered(spans):
    order = {k: i for i, k in enumerate(ORDER)}
    return sorted(spans, key=lambda s: (s[1], order[s[0]], s[2]))


def other_text(text: str) -> str:
    """``text`` with the spans of the fixed patterns blanked, so that all else keeps its place."""
    out, last = [], 0
    for _, start, end in base_spans(text):
        if end > last:
            start = max(start, last)
            out += [text[last:start], " " * (end - start)]
            last = end
    return "".join(out) + text[last:]


def terms_in(text: str) -> set[str]:
    return {w.lower() for w in set(_word.findall(other_text(text)))}


def term_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """(term, n_term), the number of different texts that hold each term; the null term counts all different texts.

    Each of n copies counts as one n-th, so that no text has to be moved to its copies.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        import pyarrow as pa

        for b in few_rows(batches):
            counts = Counter()
            for t, n in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                counts.update(dict.fromkeys([None, *terms_in(t or "")], 1 / n) if n > 1 else [None, *terms_in(t or "")])
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["term", "n"])

    counted = with_copies(docs, text_col).mapInArrow(run, "term string, n double")
    return counted.groupBy("term").agg(F.round(F.sum("n")).alias("n_term"))


def disclosing_terms(docs: DataFrame, held: DataFrame, text_col: str, disclosure: float = DISCLOSURE) -> DataFrame:
    """(digest, term, share) of the terms that reveal an entity of their text, from counts over all of ``docs``.

    ``held`` has the different texts with entities.  ``share`` is the part of the
    entity's information that the term gives, the largest if it reveals several,
    lowered by how many equally rare terms are to be expected there by chance.
    """
    frequency = checkpointed(term_counts(docs, text_col))
    total, spread = frequency.agg(
        F.coalesce(F.max(F.when(F.col("term").isNull(), F.col("n_term"))), F.lit(0.0)),
        F.coalesce(F.sum(F.when(F.col("term").isNotNull(), F.col("n_term"))), F.lit(0.0)),
    ).first()
    entities = held.select("digest", F.explode("entities").alias("entity"))
    counts = entities.groupBy("entity").agg(F.count("*").alias("n_entity"))
    # All entities found in one text only share its terms and counts: the text stands for them.
    entity = F.when(F.col("n_entity") == 1, F.col("digest")).otherwise(F.col("entity")).alias("entity")
    holders = checkpointed(entities.join(counts, "entity").select("digest", entity, "n_entity").distinct())
    most = holders.agg(F.max("n_entity")).first()[0] or 1
    # Terms in more texts than this reveal no entity, not even the most frequent one.
    limit = max(total, 1) ** (1 - disclosure) * most**disclosure
    rare = F.col("n_term") + UNSEEN <= limit * (1 + 1e-9)
    terms = map_texts(held, "text", ["digest"], "terms array<string>", lambda: lambda texts: [[list(terms_in(t)) for t in texts]])
    terms = terms.select("digest", F.size("terms").alias("held"), F.explode("terms").alias("term"))
    terms = terms.join(small_side(frequency.where(~rare).select("term")), "term", "left_anti").join(frequency.where(rare), "term")
    information = F.log2(F.lit(float(total)) / F.col("n_entity"))
    rarity = F.log2(F.lit(float(total)) / (F.col("n_term") + UNSEEN))
    # A term gives the most if it is in all texts of the entity; what falls short even then is left out early.
    pairs = checkpointed(holders.join(terms, "digest").where(rarity >= disclosure * information - 1e-9))
    together = pairs.groupBy("entity", "term", "n_entity", "n_term").agg(F.count("*").alias("both"), F.avg("held").alias("held"))
    alike = small_side(frequency.where(rare).groupBy("n_term").agg(F.count("term").alias("alike")))
    # How often one such term meets the entity by chance (a text of more words meets more), and how many do so this often.
    met = F.col("n_entity") * F.col("n_term") / F.lit(float(total or 1)) * F.col("held") * F.lit(total / (spread or 1))
    often = F.least("both", F.lit(20))
    chance = F.col("alike") * F.pow(met, often) / F.factorial(often)
    share = F.when(information > 0, (rarity + F.log2(F.col("both") / F.col("n_entity"))) / information / (1 + chance)).otherwise(0.0)
    revealing = together.join(alike, "n_term").select("entity", "term", share.alias("share")).where(F.col("share") >= disclosure)
    return pairs.join(revealing, ["entity", "term"]).groupBy("digest", "term").agg(F.max("share").alias("share"))


def disclosing_places(docs: DataFrame, text_col: str, disclosure: float = DISCLOSURE) -> DataFrame:
    """(digest, terms) of every different text with revealing terms: all their spans, by the text's MD5."""

    def entities():
        return lambda texts: [[sorted({t[a:b] for _, a, b in base_spans(t)}) for t in texts]]

    def words():
        return lambda texts: [[[(m[0].lower(), *m.span()) for m in _word.finditer(other_text(t))] for t in texts]]

    hashed = docs.select(F.md5(F.col(text_col).cast("binary")).alias("digest"), F.col(text_col).cast("string").alias("text"))
    held = map_texts(hashed, "text", ["digest", "text"], "entities array<string>", entities)
    held = checkpointed(held.where(F.size("entities") > 0).dropDuplicates(["digest"]))
    revealing = disclosing_terms(docs, held, text_col, disclosure)
    placed = map_texts(held, "text", ["digest"], "words array<struct<term:string,start:int,end:int>>", words)
    placed = placed.select("digest", F.explode("words").alias("w")).select("digest", "w.*").join(revealing, ["digest", "term"])
    kind = F.when(F.col("share") >= REMOVAL, REMOVED).otherwise(TERM).alias("kind")
    return checkpointed(placed.groupBy("digest").agg(F.collect_list(F.struct(kind, "start", "end")).alias("terms")))


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", disclosure: float = DISCLOSURE
) -> DataFrame:
    """(``id_col``, personal array<struct<kind, start, end>>) of every row, whole texts.

    Kinds ``email``, ``ip``, ``card`` and ``phone`` are fixed patterns.  ``term``
    marks words, wherever they stand in a text with such an entity, that reveal at
    least ``disclosure`` of it by the counts of the whole corpus, ``removed``
    those that reveal nearly all.
    Positions are code points, ends exclusive.  Null and empty texts have no
    spans; repeated rows give repeated results.
    """
    hashed = docs.select(id_col, text_col, F.md5(F.col(text_col).cast("binary")).alias("_digest"))
    places = disclosing_places(docs, text_col, disclosure)

    def start():
        return lambda texts: [span_array([base_spans(t) for t in texts])]

    found = map_texts(hashed, text_col, [id_col, "_digest"], f"personal {SPAN}", start)
    order = F.array(*[F.lit(k) for k in ORDER])

    def compare(a, b):
        rank = lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"])
        return F.when(rank(a) < rank(b), -1).when(rank(a) > rank(b), 1).otherwise(0)

    marked = found.join(places, F.col("_digest") == F.col("digest"), "left")
    both = F.array_sort(F.concat("personal", F.coalesce("terms", F.array().cast(SPAN))), compare)
    return marked.select(id_col, both.alias("personal"))


def sanitise(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with its spans masked; where spans overlap, the first covers the rest."""
    out, last, open_end = [], 0, 0
    for kind, start, end in spans:
        if start >= open_end:
            out += [text[last:start], MASKS[kind]]
        last = open_end = max(open_end, end)
    return "".join(out) + text[last:]


def mask_personal_data(
    docs: DataFrame, text_col: str = "text", disclosure: float = DISCLOSURE
) -> DataFrame:
    """``docs`` with personal data and revealing terms masked in ``text_col``; other columns and null texts stay."""
    ship_package(docs.sparkSession)
    places = disclosing_places(docs, text_col, disclosure)
    schema = docs.schema
    at = docs.columns.index(text_col)
    # Only texts with entities have terms to look up; the others stay where they are.
    with_entities = keep_where(docs, text_col, lambda: lambda texts: [[bool(base_spans(t)) for t in texts]])
    others = keep_where(docs, text_col, lambda: lambda texts: [[not base_spans(t) for t in texts]])
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = with_entities.select(whole, F.md5(F.col(text_col).cast("binary")).alias("digest"))
    marked = keyed.join(places, "digest", "left").select("row", "terms")

    def run(batches):
        import pyarrow as pa

        for b in few_rows(batches, 1024):
            columns = b.column(0).flatten()
            masked = [
                t and sanitise(t, _ordered(base_spans(t) + [(s["kind"], s["start"], s["end"]) for s in more or ()]))
                for t, more in zip(columns[at].to_pylist(), b.column(1).to_pylist())
            ]
            columns[at] = pa.array(masked, pa.string())
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return others.union(marked.mapInArrow(run, schema))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, counted by kind, with its places."""
    found = find_personal_data(table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[count_kind("personal", k).alias(f"n_{k}") for k in KINDS],
        F.sha2(spans_text("personal", KINDS).cast("binary"), 256).alias("base_sha256"),
        spans_text("personal").alias("spans"),
    )

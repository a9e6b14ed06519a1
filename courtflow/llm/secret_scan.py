"""Secrets in texts: fixed patterns, and strings that compression finds new in a sensitive context."""

from __future__ import annotations

import re

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.common import SPAN, count_kind, map_texts, span_array, spans_text, table

KINDS = ("assign", "access", "hex")
NOVEL = "novel"

_assign = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_assign_words = ("password", "passwd", "secret", "token", "apikey", "api_key")
# The longest run is taken either way, so the least length can stand in the pattern.
_access = re.compile(r"AKIA[A-Z0-9]{14,}")
_hex = re.compile(r"[0-9a-f]{16,}")

# Words that announce a credential, and the strings near them that may be one.
_context = re.compile(r"passw|secret|token|credential|private|bearer|api.?key|auth", re.IGNORECASE | re.ASCII)
_context_words = ("passw", "secret", "token", "credential", "private", "bearer", "api", "auth")
LEAST = 12
_candidate = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST},}}")

# Identifiers and settings that are common in source code and configuration.
IDENTIFIERS = (
    "access_token refresh_token api_key secret_key private_key public_key client_id client_secret password username "
    "authorization bearer credentials environment configuration application development production localhost "
    "connection database timeout interval maximum minimum default value string integer boolean function return "
    "import export require module package version description repository dependencies undefined null true false "
    "getElementById addEventListener onClick onChange className component container controller service request "
    "response headers content-type application/json charset=utf-8 text/html abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 example placeholder your-secret-here changeme xxxxxxxxxxxxxxxx"
)

# Plain language, so that the compressor knows how common each letter is even in a short text.
PROSE = (
    "The quick answer is that most of what people write down every day, from short notes to long letters, uses the same "
    "few sounds again and again. Jack and Zoe spent six weeks in Quebec; Max, who knew the way, gave them good advice about "
    "buses, food and weather. Each of us may judge how far a habit like this can go, but nobody doubts that common words "
    "outnumber rare ones by a wide margin."
)

CONTEXT_CHARS = 200  # text on each side of an announcing word that is sensitive, and of a string that primes the compressor
NOVELTY = 0.6  # marginal compressed bytes per byte from which a string counts as incompressible


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Credential assignments, access key ids and long hex strings, by start."""
    found = []
    low = text.lower()
    if any(w in low for w in _assign_words) or not low.isascii():
        found += [("assign", *m.span()) for m in _assign.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _access.finditer(text)]
    found += [("hex", *m.span()) for m in _hex.finditer(text)]
    return _ordered(found)


def _ordered(spans):
    order = {k: i for i, k in enumerate((*KINDS, NOVEL))}
    return sorted(spans, key=lambda s: (s[1], order[s[0]], s[2]))


class Novelty:
    """Marginal compressed size of a string given its surroundings and a dictionary of identifiers."""

    def __init__(self, identifiers: str):
        known = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=False, write_content_size=False).compress

    def __call__(self, before: str, candidate: str, after: str) -> float:
        around = f"{PROSE}\n{before}\n{after}\n".encode()
        own = candidate.encode()
        return (len(self.compress(around + own)) - len(self.compress(around))) / len(own)


def novel_spans(text: str, novelty: Novelty, threshold: float) -> list[tuple[str, int, int]]:
    """Strings near an announcing word, before or after it, that do not compress.

    Strings with only white space and signs between them, such as the lines of a
    key, belong together: if one is near the word, all are measured.
    """
    low = text.lower()
    if not any(w in low for w in _context_words):
        return []
    words = [m.span() for m in _context.finditer(text)]
    blocks, last = [], None
    for m in _candidate.finditer(text) if words else ():
        if last is None or any(c.isalnum() for c in text[last : m.start()]):
            blocks.append([])
        blocks[-1].append(m.span())
        last = m.end()
    found, i = [], 0
    for block in blocks:
        while i < len(words) and words[i][1] + CONTEXT_CHARS < block[0][0]:
            i += 1
        if i == len(words):
            break
        if words[i][0] - CONTEXT_CHARS > block[-1][1]:
            continue
        for start, end in block:
            word = _context.search(text, start, end)  # as in token=...
            for a, b in [(start, word.start()), (word.end(), end)] if word else [(start, end)]:
                if b - a >= LEAST and novelty(text[max(0, a - CONTEXT_CHARS) : a], text[a:b], text[b : b + CONTEXT_CHARS]) >= threshold:
                    found.append((NOVEL, a, b))
    return found


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    identifiers: str = IDENTIFIERS,
    threshold: float = NOVELTY,
) -> DataFrame:
    """(``id_col``, secrets array<struct<kind, start, end>>) of every row, whole texts.

    Kinds ``assign``, ``access`` and ``hex`` are fixed patterns.  ``novel``
    adds strings near words such as "bearer" or "private" whose marginal
    compressed size, given the text around them and ``identifiers``, is at least
    ``threshold`` bytes per byte.  Positions are code points, ends exclusive.
    Null and empty texts have no spans; repeated rows give repeated results.
    """

    def start():
        novelty = Novelty(identifiers)
        return lambda texts: [span_array([_ordered(base_spans(t) + novel_spans(t, novelty, threshold)) for t in texts])]

    return map_texts(docs, text_col, [id_col], f"secrets {SPAN}", start)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, counted by kind, with their places."""
    found = find_secrets(table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[count_kind("secrets", k).alias(f"n_{k}") for k in KINDS],
        F.sha2(spans_text("secrets", KINDS).cast("binary"), 256).alias("base_sha256"),
        spans_text("secrets").alias("spans"),
        count_kind("secrets", NOVEL).alias("n_novel"),
    )
